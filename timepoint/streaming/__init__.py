"""Structured Streaming jobs that incrementally update stored tables as snapshots arrive."""
