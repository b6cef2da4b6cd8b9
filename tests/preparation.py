"""Constants for a test study that counts how many times its preprocessing recipe is applied to each row."""

ROWS, FOLDS = 200, 2
