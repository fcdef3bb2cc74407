"""Continuous ingestion and curated tables kept current by Structured Streaming."""
