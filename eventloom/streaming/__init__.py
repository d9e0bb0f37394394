"""Structured Streaming jobs: continuous ingest, joins, sessions and changelog replay with checkpoints."""
