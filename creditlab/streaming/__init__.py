"""Structured Streaming jobs: record dedupe, per-day current decisions and file intake."""
