"""Structured Streaming jobs: feed pages and raw file loads consumed as they arrive."""
