"""Hypothesis tests and regression with standard errors. Spark aggregates the rows; NumPy only handles the results."""
