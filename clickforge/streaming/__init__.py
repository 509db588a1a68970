"""Structured Streaming jobs: delivery, counting, deduplication, generation."""
