"""Structured Streaming jobs: the warehouse load and the feed monitors."""
