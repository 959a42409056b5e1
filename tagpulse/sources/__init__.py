"""Readers and writers for posts: Parquet datasets, CSV, JSON messages and the message topic."""
