"""Structured Streaming jobs: exactly-once roster ingest and a running per-league salary aggregate."""
