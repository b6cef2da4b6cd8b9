"""Survival (time-to-event) analysis.

Durations are whole days or months. Each operator first aggregates subjects to one row per group and duration, so
downstream window and table sizes are bounded by the time span rather than the number of subjects. The Cox and Weibull
fits and ``cox.cumulative_hazard`` do not rely on this bound and also accept continuous durations.
"""
