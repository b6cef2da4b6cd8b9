"""Sampling and model training, tuning, evaluation and explanation, built on MLlib estimators."""
