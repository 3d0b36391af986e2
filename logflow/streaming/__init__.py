"""Structured Streaming versions of the log and weather reports."""
