"""The main job: four streaming queries that maintain the eight result tables.

The queries are stateless. Each micro-batch is upserted with its batch ID as the idempotency key,
replacing each affected key's total. As a result, a message is counted exactly once however late it
arrives, no state accumulates in executor memory, and a stream can continue from backfilled totals.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tagpulse.sources.messages import posts_in
from tagpulse.sources.topic import Topic
from tagpulse.store.results import COUNT_TABLES, CountTable, ResultStore
from tagpulse.store.table import LoadId, Transform
from tagpulse.streaming.runner import StreamJob, TableSink, run_jobs


@dataclass(frozen=True)
class TriggerIntervals:
    """Trigger interval of each streaming query, in seconds."""

    trends: int = 5
    windows: int = 30
    hours: int = 60
    pairs: int = 15

    def of(self, table: CountTable) -> int:
        return astuple(self)[COUNT_TABLES.index(table)]


DEFAULT_TRIGGER_INTERVALS = TriggerIntervals()


def build_counting_job(
    store: ResultStore,
    table: CountTable,
    to_posts: Transform = posts_in,
    cadence_seconds: int = 5,
) -> StreamJob:
    """Build a job that updates a count table and its summary, if any, with the posts extracted by ``to_posts``."""
    sink = TableSink(lambda posts, load: store.add(table, posts, load))
    return StreamJob(table.name, to_posts, sink, cadence_seconds)


def build_analytics_jobs(
    store: ResultStore,
    cadences: TriggerIntervals = DEFAULT_TRIGGER_INTERVALS,
    to_posts: Transform = posts_in,
) -> list[StreamJob]:
    return [
        build_counting_job(store, table, to_posts, cadences.of(table))
        for table in COUNT_TABLES
    ]


def run_analytics(
    spark: SparkSession,
    topic: Topic,
    output: str,
    cadences: TriggerIntervals = DEFAULT_TRIGGER_INTERVALS,
    to_posts: Transform = posts_in,
    until_caught_up: bool = False,
) -> ResultStore:
    """Run the trend, window, hour and pair queries, reading ``topic`` and writing to the ``output`` directory.

    Blocks until the queries are stopped or have caught up, and raises as soon as one of them fails.
    """
    store = ResultStore(spark, output)
    run_jobs(
        store, topic, build_analytics_jobs(store, cadences, to_posts), until_caught_up
    )
    return store


def backfill_and_stream(
    store: ResultStore, archive: DataFrame, topic: Topic, until_caught_up: bool = False
) -> None:
    """Backfill from ``archive``, then stream ``topic``, whose starting offsets mark the end of the archive.

    The backfill has a fixed load ID, so a rerun skips it and resumes the streams from their checkpoints.
    """
    store.backfill(archive, LoadId("archive before the streams"))
    run_jobs(store, topic, build_analytics_jobs(store), until_caught_up)
