"""Activity by UTC hour of day, aggregated across all dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tagpulse.functions.clock import HOURS_PER_DAY, hour_of_day
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.mentions import explode_mentions, filter_timestamped

HOUR_COUNTERS = CounterSpec(
    keys=("hour", "word"), sums=("count",), latest=("last_updated",)
)


def hour_tallies(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per timestamped mention for ``HOUR_COUNTERS`` to aggregate, keeping the ``by`` columns."""
    with_hour = filter_timestamped(posts).withColumn("hour", hour_of_day("event_time"))
    return explode_mentions(with_hour).selectExpr(
        *by, "hour", "word", "1L AS count", "event_time AS last_updated"
    )


def hourly_tag_counts(posts: DataFrame) -> DataFrame:
    """Return ``(hour, word, count, last_updated)`` for each hour of day in which a tag is mentioned."""
    return HOUR_COUNTERS.total(hour_tallies(posts))


def hour_chart(hourly_counts: DataFrame, *by: str) -> DataFrame:
    """Build each group's ``hour_chart``: an array of 24 counts in hour order, with 0 for missing hours."""
    by_hour = hourly_counts.groupBy(*by).agg(
        expr("map_from_entries(collect_list(struct(hour, count))) AS by_hour")
    )
    chart_sql = f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(try_element_at(by_hour, hour), 0))"
    return by_hour.filter("size(by_hour) > 0").selectExpr(
        *by, f"{chart_sql} AS hour_chart"
    )


def peak_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return one row with the peak hour (earliest on ties), its total and the chart; empty without mentions."""
    totals = hourly_counts.groupBy("hour").agg(expr("sum(count) AS count"))
    return hour_chart(totals).selectExpr(
        "int(array_position(hour_chart, array_max(hour_chart)) - 1) AS peak_hour",
        "array_max(hour_chart) AS peak_count",
        "hour_chart",
    )


def chart_rows(peak_summary: DataFrame) -> DataFrame:
    """Explode ``peak_hours`` into one row per hour: ``(hour, total, peak_hour, peak_count)``."""
    return peak_summary.selectExpr(
        "posexplode(hour_chart) AS (hour, total)", "peak_hour", "peak_count"
    )


def tag_peak_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return each tag's total, number of active hours, peak hour and that hour's share of the total."""
    by_tag = hourly_counts.groupBy("word").agg(
        expr("sum(count) AS total"),
        expr("int(count(*)) AS active_hours"),
        expr(f"max_by(hour, count * {HOURS_PER_DAY} - hour) AS peak_hour"),
        expr("max(count) AS peak_count"),
    )
    return by_tag.withColumn("peak_share", expr("peak_count / total"))


def hours_by_clock(received_posts: DataFrame) -> DataFrame:
    """Count mentions for each of the 24 hours of day, by both event time and arrival time."""
    hour_cols = hour_of_day("event_time").alias("written"), hour_of_day(
        "received_at"
    ).alias("received")
    hour_pair_counts = (
        explode_mentions(received_posts).groupBy(*hour_cols).agg(count("*").alias("n"))
    )
    totals = (
        hour_pair_counts.selectExpr(
            "stack(2, written, n, 0L, 0L, received, 0L, n, if(written IS NULL, n, 0L))"
            " AS (hour, event_total, arrival_total, untimed)"
        )
        .groupBy("hour")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("event_total", "arrival_total", "untimed")
            )
        )
    )
    all_hours = received_posts.sparkSession.range(
        HOURS_PER_DAY, numPartitions=1
    ).selectExpr("int(id) AS hour")
    return all_hours.join(broadcast(totals), "hour", "left").fillna(0)
