"""Incremental intake of daily files with Structured Streaming."""
