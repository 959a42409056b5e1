"""The main job with bounded tables: each batch also expires stale rows and rolls up old windows into hourly totals.

The current time is the maximum ``received_at`` seen so far, so results do not depend on wall-clock time
or micro-batch boundaries, as long as messages are processed in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from tagpulse.functions.clock import HOUR, MICROS_PER_SECOND, period_number, add_seconds
from tagpulse.functions.tags import strip_non_tags
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.upkeep import roll_up_windows, filter_unexpired
from tagpulse.operators.velocity import newest_windows
from tagpulse.scratch import materialize, scratch_scope
from tagpulse.sources.messages import posts_in
from tagpulse.store.results import (
    COUNT_TABLES,
    TRENDING_WINDOWS,
    CountTable,
    ResultStore,
)
from tagpulse.store.table import LoadId, Transform
from tagpulse.streaming.analytics import DEFAULT_TRIGGER_INTERVALS, TriggerIntervals
from tagpulse.streaming.runner import StreamJob, TableSink

RETENTION_SECONDS = 48 * HOUR


def aggregate_by_ttl_period(
    counts: DataFrame, counters: CounterSpec, ttl_seconds: int
) -> DataFrame:
    """Aggregate ``counts`` by key and TTL-length period of ``received_at``. No gap within a period reaches the TTL."""
    period_totals = counts.groupBy(
        *counters.keys, period_number("received_at", ttl_seconds).alias("period")
    ).agg(
        *counters.aggregates(),
        expr("min(received_at) AS first_added"),
        expr("max(received_at) AS refreshed_at"),
    )
    return period_totals.drop("period")


def merge_with_ttl_reset(
    existing: DataFrame,
    period_totals: DataFrame,
    counters: CounterSpec,
    ttl_seconds: int,
) -> DataFrame:
    """Merge ``aggregate_by_ttl_period`` output into rows with ``refreshed_at``. A gap of the TTL or more resets a row."""
    intervals = period_totals.unionByName(
        existing.withColumn("first_added", col("refreshed_at"))
    )
    key_window = Window.partitionBy(*counters.keys)
    prev_expiry = add_seconds(
        lag("refreshed_at").over(key_window.orderBy("refreshed_at", "first_added")),
        ttl_seconds,
    )
    since_last_reset = (
        intervals.withColumn(
            "restart", when(col("first_added") >= prev_expiry, col("first_added"))
        )
        .withColumn("restart", F.max("restart").over(key_window))
        .filter("restart IS NULL OR refreshed_at >= restart")
    )
    return replace(counters, latest=(*counters.latest, "refreshed_at")).total(
        since_last_reset
    )


def _count_by_period(spec: CountTable, ttl_seconds: int, posts: DataFrame) -> DataFrame:
    return aggregate_by_ttl_period(
        spec.tally(posts, by=["received_at"]), spec.counters, ttl_seconds
    )


def _add_and_expire(
    store: ResultStore,
    spec: CountTable,
    ttl_seconds: int,
    new: DataFrame,
    now: int,
    load: LoadId,
) -> bool:
    spec = replace(spec, schema=f"{spec.schema}, refreshed_at TIMESTAMP")
    current_time = timestamp_micros(lit(now))

    def merge_and_expire(existing: DataFrame) -> DataFrame:
        totals = merge_with_ttl_reset(existing, new, spec.counters, ttl_seconds)
        return filter_unexpired(totals, "refreshed_at", ttl_seconds, current_time)

    is_expired = col("refreshed_at") <= add_seconds(current_time, -ttl_seconds)
    applied = store.table(spec).update(new, merge_and_expire, load, also=is_expired)
    store.refresh_summary(spec, load)
    return applied


def _add_and_roll_up(
    store: ResultStore, new: DataFrame, now: int, load: LoadId
) -> bool:
    spec = TRENDING_WINDOWS
    progress_table = store.open("windows_rolled_up", "before_hour BIGINT")
    prev_cutoff_hour = max(
        (hour for (hour,) in progress_table.read().collect()), default=-(1 << 62)
    )
    cutoff_hour = max(prev_cutoff_hour, now // (HOUR * MICROS_PER_SECOND))
    cutoff = timestamp_seconds(lit(cutoff_hour * HOUR))
    is_before_cutoff = col("window_start") < cutoff

    def merge_and_roll_up(existing: DataFrame) -> DataFrame:
        return spec.counters.add(
            *(
                roll_up_windows(df, before=cutoff, summed=False)
                for df in (existing, new)
            )
        )

    def update_latest_windows(existing: DataFrame) -> DataFrame:
        return newest_windows(
            existing.union(new.select(existing.columns)).filter(~is_before_cutoff)
        )

    applied = store.table(spec).update(
        new, merge_and_roll_up, load, also=range(prev_cutoff_hour, cutoff_hour)
    )
    store.newest_windows(spec).update(
        new.filter(~is_before_cutoff),
        update_latest_windows,
        load,
        also=is_before_cutoff,
    )
    store.refresh_summary(spec, load)
    if cutoff_hour > prev_cutoff_hour:
        progress_table.replace(store.spark.sql(f"SELECT {cutoff_hour} AS before_hour"))
    return applied


def _build_arrival_time_sink(
    count_fn: Transform,
    write_fn: Callable[[DataFrame, int, LoadId], bool],
    to_posts: Transform,
) -> TableSink:
    """Build a sink that calls ``write_fn`` with each batch's counts and latest arrival time in microseconds.

    Both are computed in a single pass. Undecodable messages also advance the arrival time.
    """

    def write_batch(messages: DataFrame, load: LoadId) -> bool:
        observation = Observation()
        max_received_at = F.max(unix_micros("received_at")).alias("now")
        posts = to_posts(messages.observe(observation, max_received_at))
        with scratch_scope():
            new = materialize(
                count_fn(
                    posts.select(
                        "received_at",
                        strip_non_tags("text").alias("text"),
                        "event_time",
                    )
                )
            )
            try:
                now = observation.get["now"]
            except (KeyError, Py4JJavaError):
                # With nothing to count, Spark prunes the empty stage along with its observed metrics.
                now = messages.agg(max_received_at).first()["now"]
            return now is not None and write_fn(new, now, load)

    return TableSink(write_batch)


def build_retention_jobs(
    store: ResultStore,
    ttl_seconds: int = RETENTION_SECONDS,
    cadences: TriggerIntervals = DEFAULT_TRIGGER_INTERVALS,
    to_posts: Transform = posts_in,
) -> list[StreamJob]:
    """Build the main job's four streams, each applying retention in the same atomic write that adds a batch.

    A tag, hour or pair row expires after ``ttl_seconds`` without an update, and restarts from zero if its
    key reappears. The TTL of a backfilled row starts at its first update. Windows before the current
    hour (by arrival time) are rolled up into hourly totals, including late mentions.
    """

    def build_job(spec: CountTable) -> StreamJob:
        if spec.is_windowed:
            count_fn = spec.count
            write_fn = partial(_add_and_roll_up, store)
        else:
            count_fn = partial(_count_by_period, spec, ttl_seconds)
            write_fn = partial(_add_and_expire, store, spec, ttl_seconds)
        return StreamJob(
            spec.name,
            lambda messages: messages,
            _build_arrival_time_sink(count_fn, write_fn, to_posts),
            cadences.of(spec),
        )

    return [build_job(spec) for spec in COUNT_TABLES]
