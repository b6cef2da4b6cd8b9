"""Stock price and portfolio analysis jobs."""
