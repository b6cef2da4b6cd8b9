"""Descriptive statistics and forecasting for many daily time series in parallel.

Inputs have one row per key and date (see ``operators.windows.daily_series``), so each series is bounded by its date
range. The workload scales with the number of series, which Spark distributes across tasks.
"""
