"""DataFrame-to-DataFrame operators. None of them references a table by name."""
