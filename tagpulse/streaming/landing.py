"""Ingest the message topic into a typed archive."""

from __future__ import annotations

from tagpulse.store.archive import Archive, archived_messages, read_message_archive
from tagpulse.store.results import ResultStore
from tagpulse.streaming.runner import FileSink, StreamJob

_ARCHIVE_DIR = "archive"


def landing_job(store: ResultStore, cadence_seconds: int = 60) -> StreamJob:
    """Build a job that appends posts to date partitions and quarantines undecodable messages, each exactly once."""
    sink = FileSink(f"{store.path}/{_ARCHIVE_DIR}", partition_by=("zone", "day"))
    return StreamJob(_ARCHIVE_DIR, archived_messages, sink, cadence_seconds)


def read_landed_archive(store: ResultStore) -> Archive:
    return read_message_archive(store.spark, f"{store.path}/{_ARCHIVE_DIR}")
