"""Card fraud jobs: anomaly detection, classification and class rebalancing."""
