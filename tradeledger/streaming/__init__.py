"""Structured Streaming jobs that keep stock and costs current as events arrive."""
