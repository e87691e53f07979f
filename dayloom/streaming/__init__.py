"""Structured Streaming jobs: file ingests, keyed upserts and stream-stream joins."""
