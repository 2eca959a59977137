"""Structured Streaming jobs: continuous bronze and CSV ingest, sessions, label counts and scoring."""
