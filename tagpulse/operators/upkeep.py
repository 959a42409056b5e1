"""Count table maintenance: upserts, retractions, TTL expiry, roll-ups and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tagpulse.functions.clock import HOUR, period_start, add_seconds
from tagpulse.functions.tags import ascii_lower
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.skew import HotKeys
from tagpulse.operators.velocity import TRENDING_WINDOW_SPEC, SlidingWindow
from tagpulse.scratch import materialize


def merge_replace(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``stored``. ``origin`` records whether each row was replaced, inserted or kept."""
    values = struct(*(name for name in updates.columns if name not in keys))
    joined = stored.select(*keys, values.alias("old")).join(
        updates.select(*keys, values.alias("new")), list(keys), "full"
    )
    origin = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'replaced' END"
    merged = joined.selectExpr(
        *keys, "coalesce(new, old) AS winner", f"{origin} AS origin"
    )
    return merged.select(*keys, "winner.*", "origin")


def take_back(
    stored: DataFrame,
    withdrawn: DataFrame,
    counters: CounterSpec,
    remaining: DataFrame | None,
) -> DataFrame:
    """Subtract the ``withdrawn`` totals from the stored ones, and drop rows that fall to zero or below.

    If a row's latest post was withdrawn, its timestamp is recomputed from the ``remaining``
    partial counts. If ``remaining`` is None, timestamps are left unchanged.
    """
    keys, (count_col,), time_col = (
        list(counters.keys),
        counters.sums,
        counters.latest[0],
    )
    adjusted = (
        stored.join(
            withdrawn.selectExpr(
                *keys, f"{count_col} AS taken", f"{time_col} AS last_taken"
            ),
            keys,
            "left",
        )
        .withColumn(count_col, expr(f"{count_col} - coalesce(taken, 0)"))
        .filter(f"{count_col} > 0 OR taken IS NULL")
    )
    if remaining is not None:
        stale_keys = materialize(
            adjusted.filter(f"{time_col} <= last_taken").select(keys)
        )
        latest = (
            remaining.join(stale_keys, keys, "left_semi")
            .groupBy(keys)
            .agg(F.max(time_col).alias("last_left"))
        )
        adjusted = adjusted.join(latest, keys, "left")
        adjusted = adjusted.withColumn(
            time_col, expr(f"if({time_col} <= last_taken, last_left, {time_col})")
        )
    return adjusted.select(stored.columns)


def filter_unexpired(
    df: DataFrame, time: str, ttl_seconds: int, as_of: Column | None = None
) -> DataFrame:
    """Keep rows updated less than ``ttl_seconds`` before ``as_of``, which defaults to the latest timestamp.

    Rows with a null timestamp never expire.
    """
    as_of = df.agg(F.max(time)).scalar() if as_of is None else as_of
    return df.filter(
        col(time).isNull() | (col(time) > add_seconds(as_of, -ttl_seconds))
    )


def roll_up_windows(
    windows: DataFrame,
    sliding: SlidingWindow = TRENDING_WINDOW_SPEC,
    before: Column | None = None,
    summed: bool = True,
) -> DataFrame:
    """Roll up the windows ``before`` a clock hour, by default the latest, into one row per tag and hour.

    Only windows that start on a multiple of their length are summed: they cover the hour without
    overlap, while the others would double-count mentions. The roll-up is idempotent.
    Callers that aggregate all rows anyway can pass ``summed=False`` to save a scan and a shuffle.
    """
    hour_start = period_start("window_start", HOUR)
    is_recent = col("window_start") >= (
        windows.agg(F.max(hour_start)).scalar() if before is None else before
    )
    is_aligned = col("window_start") == period_start("window_start", sliding.length)
    if not summed:
        hour_bounds = {
            "window_start": hour_start,
            "window_end": add_seconds(hour_start, HOUR),
        }
        bounds = {
            name: when(is_recent, col(name)).otherwise(bound)
            for name, bound in hour_bounds.items()
        }
        return windows.filter(is_recent | is_aligned).withColumns(bounds)
    hourly_counts = (
        windows.filter(~is_recent & is_aligned)
        .groupBy("word", hour_start.alias("window_start"))
        .agg(
            F.sum("window_count").alias("window_count"),
            F.max("recorded_at").alias("recorded_at"),
        )
        .withColumn("window_end", add_seconds("window_start", HOUR))
    )
    return windows.filter(is_recent).unionByName(hourly_counts)


def exclude_rolled_up_windows(
    windows: DataFrame, sliding: SlidingWindow = TRENDING_WINDOW_SPEC
) -> DataFrame:
    """Keep only rows that span a single window, so that their counts are comparable."""
    return windows.filter(
        col("window_end") == add_seconds("window_start", sliding.length)
    )


def audit_totals(trends: DataFrame, hourly_counts: DataFrame) -> DataFrame:
    """Return tags whose stored total differs from the sum of their hourly counts, ignoring ASCII case."""
    combined = trends.selectExpr("word", "count AS trend_total").unionByName(
        hourly_counts.selectExpr("word", "count AS hourly_total"),
        allowMissingColumns=True,
    )
    totals = combined.groupBy(ascii_lower("word").alias("word")).agg(
        F.sum("trend_total").alias("trend_total"),
        F.sum("hourly_total").alias("hourly_total"),
    )
    return totals.filter("trend_total IS DISTINCT FROM hourly_total").selectExpr(
        "*",
        "coalesce(trend_total, 0) - coalesce(hourly_total, 0) AS difference",
        "CASE WHEN hourly_total IS NULL THEN 'no_hours' WHEN trend_total IS NULL THEN 'no_trend'"
        " ELSE 'mismatch' END AS finding",
    )


def audit_pairs(pairs: DataFrame, trends: DataFrame) -> DataFrame:
    """Return inconsistent pairs, where either tag's total is missing or lower than the pair count."""
    totals = materialize(
        trends.groupBy(ascii_lower("word").alias("word")).agg(
            F.sum("count").alias("total")
        )
    )
    hot_keys = HotKeys.among(totals, "word", "total")
    joined = pairs.select("tag_a", "tag_b", "count")
    for tag_col, salt_col, total_col in (
        ("tag_a", "tag_b", "total_a"),
        ("tag_b", "tag_a", "total_b"),
    ):
        keyed = joined.withColumn("word", ascii_lower(tag_col))
        joined = hot_keys.join(
            keyed, totals.toDF("word", total_col), "word", salt=salt_col, how="left"
        ).drop("word")
    finding = (
        "CASE WHEN total_a IS NULL OR total_b IS NULL THEN 'no_trend'"
        " WHEN count > least(total_a, total_b) THEN 'exceeds_total' END"
    )
    return joined.withColumn("finding", expr(finding)).filter("finding IS NOT NULL")
