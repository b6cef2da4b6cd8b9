"""Descriptive analysis and forecasting jobs for daily rail station ridership."""
