"""Incremental ingestion and the stateful streaming jobs."""
