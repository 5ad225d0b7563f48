"""Readers for the landed tables and for the feed topic as a stream."""
