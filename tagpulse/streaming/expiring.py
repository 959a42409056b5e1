"""Tag counts that expire after a time-to-live (TTL) without mentions, with a log of expired entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tagpulse.functions.clock import HOUR, period_number, add_seconds
from tagpulse.operators.mentions import explode_mentions
from tagpulse.scratch import materialize, scratch_scope
from tagpulse.sources.messages import posts_in
from tagpulse.store.log import ResultLog
from tagpulse.store.results import ResultStore
from tagpulse.store.table import LoadId, ResultTable
from tagpulse.streaming.runner import StreamJob, TableSink

_ENTRY_SCHEMA = "word STRING, first_seen TIMESTAMP, last_seen TIMESTAMP, count BIGINT, expired BOOLEAN"


def update_entries(
    live_entries: DataFrame, received_posts: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Sessionize new mentions into the live entries. A gap of at least the TTL starts a new entry.

    Mentions within one TTL-length period always belong to the same entry, so they are pre-aggregated
    per period. This limits skew: the window sorts only a few rows for a hot tag, not all its mentions.
    """
    intervals = (
        explode_mentions(received_posts)
        .groupBy("word", period_number("received_at", ttl_seconds).alias("period"))
        .agg(
            expr("min(received_at) AS first_seen"),
            expr("max(received_at) AS last_seen"),
            expr("count(*) AS count"),
        )
        .drop("period")
        .unionByName(live_entries.drop("expired"))
    )
    tag_window = Window.partitionBy("word").orderBy("first_seen", "last_seen")
    prev_last_seen = F.max("last_seen").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("first_seen") >= add_seconds(prev_last_seen, ttl_seconds)
        )
        .withColumn("entry", count_if("after_pause").over(tag_window))
        .groupBy("word", "entry")
        .agg(
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr("sum(count) AS count"),
        )
        .drop("entry")
    )


def _tables(store: ResultStore) -> tuple[ResultTable, ResultLog]:
    return store.open("live_entries", _ENTRY_SCHEMA), store.log(
        "expired_entries", _ENTRY_SCHEMA
    )


def expiring_counts_job(store: ResultStore, ttl_seconds: int = HOUR) -> StreamJob:
    """Build a job that maintains the live entries and moves expired ones to a log that later batches never read."""
    live_table, expired_log = _tables(store)

    def write_batch(posts: DataFrame, load: LoadId) -> bool:
        if live_table.includes(load):
            return False
        with scratch_scope():
            entries = materialize(update_entries(live_table.read(), posts, ttl_seconds))
            max_last_seen = entries.agg(F.max("last_seen")).scalar()
            entries = entries.withColumn(
                "expired", add_seconds("last_seen", ttl_seconds) <= max_last_seen
            )
            # Commit the live table last, so a retry after a partial failure computes the same entries.
            expired_log.append(entries.filter("expired"), load)
            return live_table.replace(entries.filter("NOT expired"), load)

    return StreamJob("expiring_counts", posts_in, TableSink(write_batch))


def read_entries(store: ResultStore) -> DataFrame:
    """Return all live and expired entries as ``(word, first_seen, last_seen, count, expired)``."""
    live_table, expired_log = _tables(store)
    return live_table.read().union(expired_log.read())
