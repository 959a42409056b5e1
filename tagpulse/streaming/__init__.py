"""Structured Streaming jobs that incrementally update result tables from the message topic."""
