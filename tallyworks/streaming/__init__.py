"""Structured Streaming counterparts of the batch operators, for unbounded inputs."""
