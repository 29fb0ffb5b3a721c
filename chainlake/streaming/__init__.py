"""Structured Streaming jobs: broker and landing-folder ingest, continuous refresh."""
