"""Feature engineering: transformations that are fitted on training data and then applied unchanged to any data."""
