"""Structured Streaming jobs: continuous ingest of landed responses and landing health."""
