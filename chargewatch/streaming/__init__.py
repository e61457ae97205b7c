"""Structured Streaming maintenance of the Silver snapshots."""
