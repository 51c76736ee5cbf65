"""Continuous ingest and continuously maintained reports (Structured Streaming)."""
