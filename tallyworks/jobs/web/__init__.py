"""Web analytics jobs: session ingestion, traffic, path analysis and experiments."""
