"""Counts for a watchlist of tags. A tag's count is reported only while it ranks in the top N."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, expr, lit, posexplode

from tagpulse.functions.clock import period_number
from tagpulse.operators.mentions import explode_mentions, filter_timestamped
from tagpulse.operators.ranking import MOST_MENTIONED, top, top_per_group

# Default watchlist for the dashboard.
WATCHED_TAGS = ("#bigdata", "#ai", "#spark", "#kafka")


def _explode_tags(tags: Sequence[str]) -> Column:
    return explode(lit(list(tags))).alias("word")


def watchlist_counts(
    counts: DataFrame, tags: Sequence[str] = WATCHED_TAGS, among: int = 10
) -> DataFrame:
    """Return ``(word, count, rank)`` per watched tag; tags outside the top ``among`` get count 0 and a null rank."""
    top_tags = top(counts.select("word", "count"), among, MOST_MENTIONED)
    watchlist = counts.sparkSession.range(1, numPartitions=1).select(
        _explode_tags(tags)
    )
    return (
        watchlist.join(broadcast(top_tags), "word", "left")
        .fillna(0, "count")
        .select("word", "count", "rank")
    )


def watchlist_history(
    posts: DataFrame,
    tags: Sequence[str] = WATCHED_TAGS,
    step_seconds: int = 5,
    num_ticks: int = 11,
    among: int = 10,
) -> DataFrame:
    """``(tick, word, count)``: the watchlist at each of the last ticks, up to the first after the newest post."""
    posts = filter_timestamped(posts)
    event_tick = period_number("event_time", step_seconds)
    first_tick = posts.agg(
        (F.max(event_tick) + 2 - num_ticks).alias("first_tick")
    ).dropna()
    # Earlier mentions roll up into the first tick, so each tag needs one row of cumulative counts regardless of age.
    cumulative_counts = (
        explode_mentions(posts)
        .select("word", (event_tick + 1 - first_tick.scalar()).alias("counted_from"))
        .groupBy("word")
        .agg(
            array(
                *(
                    expr(f"count_if(counted_from <= {tick_no})")
                    for tick_no in range(num_ticks)
                )
            ).alias("counts")
        )
    )
    # Nearly all counts are constant over the charted range, and only the highest of those can reach the top N.
    # Prune those tags as one group; each tag whose count changes forms its own group and is retained.
    group_key = expr("if(counts[0] = element_at(counts, -1), NULL, word)")
    candidates = top_per_group(
        cumulative_counts.withColumn("moving", group_key),
        ["moving"],
        among,
        ("-counts[0]", "word"),
    )
    per_tick = candidates.select("word", posexplode("counts").alias("tick_no", "count"))
    top_tags = top_per_group(per_tick, ["tick_no"], among, MOST_MENTIONED)
    tick_tag_grid = first_tick.selectExpr(
        "first_tick", f"explode(sequence(0, {num_ticks - 1})) AS tick_no"
    ).select("*", _explode_tags(tags))
    return tick_tag_grid.join(
        broadcast(top_tags), ["tick_no", "word"], "left"
    ).selectExpr(
        f"timestamp_seconds((first_tick + tick_no) * {step_seconds}) AS tick",
        "word",
        "coalesce(count, 0) AS count",
    )
