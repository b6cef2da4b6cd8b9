"""Churn analysis for telecom accounts: risk, timing and drivers."""
