"""Structured Streaming jobs that read from a landing folder and resume from their checkpoint."""
