"""Housing jobs: spatial analysis, feature engineering and price prediction."""
