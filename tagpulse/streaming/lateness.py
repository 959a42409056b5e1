"""Sliding-window counts with an allowed-lateness threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from tagpulse.functions.clock import MINUTE, add_seconds
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.mentions import explode_mentions
from tagpulse.operators.velocity import TRENDING_WINDOW_SPEC
from tagpulse.sources.messages import posts_in
from tagpulse.store.results import CountTable, ResultStore
from tagpulse.streaming.runner import FileSink, StreamJob

ALLOWED_LATENESS_SECONDS = MINUTE
_CLOSED_WINDOWS_DIR = "closed_windows"


def punctuality_tallies(
    received_posts: DataFrame, grace_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count each mention as on time if received before the window end plus the grace period, otherwise as late.

    Lateness is based on the broker timestamp rather than a watermark, so it does not depend on
    micro-batch boundaries, and late mentions are counted instead of dropped.
    """
    is_on_time = col("received_at") < add_seconds("window_end", grace_seconds)
    flagged_mentions = TRENDING_WINDOW_SPEC.assign(
        explode_mentions(received_posts)
    ).withColumn("on_time", is_on_time)
    return flagged_mentions.selectExpr(
        "word",
        "window_start",
        "bigint(on_time) AS window_count",
        "bigint(NOT on_time) AS late_count",
    )


WINDOW_PUNCTUALITY = CountTable(
    "window_punctuality",
    "word STRING, window_start TIMESTAMP, window_count BIGINT, late_count BIGINT",
    CounterSpec(keys=("word", "window_start"), sums=("window_count", "late_count")),
    punctuality_tallies,
)


def closed_windows_job(
    store: ResultStore, grace_seconds: int = ALLOWED_LATENESS_SECONDS
) -> StreamJob:
    """Build a job that appends each window's final counts and evicts its state once the watermark passes its end.

    Only messages received within the grace period after their event time are counted. This also prevents
    a future-dated post from advancing the watermark and closing windows early.
    """

    def count_by_window(messages: DataFrame) -> DataFrame:
        is_on_time = col("received_at").between(
            col("event_time"), add_seconds("event_time", grace_seconds)
        )
        mentions = explode_mentions(posts_in(messages).filter(is_on_time)).select(
            "word", "event_time"
        )
        return (
            mentions.withWatermark("event_time", f"{grace_seconds} seconds")
            .groupBy(
                "word",
                window(
                    "event_time",
                    f"{TRENDING_WINDOW_SPEC.length} seconds",
                    f"{TRENDING_WINDOW_SPEC.slide} seconds",
                ),
            )
            .count()
            .selectExpr(
                "word",
                "window.start AS window_start",
                "window.end AS window_end",
                "count AS window_count",
            )
        )

    return StreamJob(
        _CLOSED_WINDOWS_DIR,
        count_by_window,
        FileSink(f"{store.path}/{_CLOSED_WINDOWS_DIR}"),
        TRENDING_WINDOW_SPEC.slide,
    )


def read_closed_windows(store: ResultStore) -> DataFrame:
    schema = (
        "word STRING, window_start TIMESTAMP, window_end TIMESTAMP, window_count BIGINT"
    )
    return store.spark.read.schema(schema).parquet(
        f"{store.path}/{_CLOSED_WINDOWS_DIR}"
    )
