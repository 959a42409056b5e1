"""Time series trends: hourly top tags, streaks, daily rank changes, bursts and time-decayed scores.

Mentions are aggregated per tag and period before any window function runs, so a tag's series has at
most one row per hour or day, even if it accounts for most of the mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lag, lit, row_number, when

from tagpulse.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from tagpulse.operators.mentions import explode_mentions, filter_timestamped
from tagpulse.operators.ranking import MOST_MENTIONED, top_per_group, with_rank

NEGLIGIBLE_SCORE = 1e-100


def clock_hour_counts(posts: DataFrame) -> DataFrame:
    """Return ``(hour_start, word, count)``, counting each hour of each date separately."""
    return (
        explode_mentions(filter_timestamped(posts))
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "word")
        .count()
    )


def hourly_leaders(hour_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags of every clock hour, with their ``rank``."""
    return top_per_group(hour_counts, ["hour_start"], k, MOST_MENTIONED)


def hourly_leader_shares(hour_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return ``hourly_leaders`` with each tag's ``share`` of all mentions in its hour."""
    totals = hour_counts.groupBy("hour_start").agg(F.sum("count").alias("total"))
    leaders = hourly_leaders(hour_counts, k).join(totals, "hour_start")
    return leaders.selectExpr(
        "hour_start", "rank", "word", "count", "count / total AS share"
    )


def leader_streaks(hour_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return one row per run of consecutive clock hours in which a tag ranks in the top ``k``."""
    # Gaps and islands: the hour minus the row number is constant within a run, so it identifies the run.
    run_id = period_number("hour_start", HOUR) - row_number().over(
        Window.partitionBy("word").orderBy("hour_start")
    )
    streaks = (
        hourly_leaders(hour_counts, k)
        .withColumn("run", run_id)
        .groupBy("word", "run")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            F.count("*").cast("int").alias("hours"),
            F.min("rank").alias("best_rank"),
            F.sum("count").alias("mentions"),
        )
    )
    return streaks.drop("run")


def daily_rank_changes(posts: DataFrame) -> DataFrame:
    """Return every tag's rank on each UTC date, and its rank gain (``climb``) since the previous calendar day."""
    daily_counts = (
        explode_mentions(filter_timestamped(posts))
        .groupBy(utc_date("event_time").alias("day"), "word")
        .count()
    )
    tag_window = Window.partitionBy("word").orderBy("day")
    previous_rank = when(
        lag("day").over(tag_window) == date_sub("day", 1), lag("rank").over(tag_window)
    )
    return (
        with_rank(daily_counts, MOST_MENTIONED, by=["day"])
        .withColumn("previous_rank", previous_rank)
        .withColumn("climb", col("previous_rank") - col("rank"))
    )


def detect_bursts(
    hour_counts: DataFrame,
    lookback_hours: int = 24,
    min_count: int = 5,
    min_score: int = 3,
) -> DataFrame:
    """Return the hours in which a tag's z-score against the preceding ``lookback_hours`` is at least ``min_score``.

    Hours without mentions count as 0, and the standard deviation is floored at 1. The comparison uses integer
    arithmetic (scaled by the number of hours), so an hour exactly at the threshold is never lost to rounding.
    """
    n = lookback_hours
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(-n, -1)
    )
    count = col("count").cast("decimal(19)")
    rolling_sums = hour_counts.withColumns(
        {
            "total": coalesce(F.sum("count").over(lookback_window), lit(0)),
            "squares": coalesce(F.sum(count * count).over(lookback_window), lit(0)),
        }
    )
    scaled = rolling_sums.filter(f"count >= {min_count}").selectExpr(
        "*",
        f"CAST({n} * count - total AS DECIMAL(19)) AS excess",
        f"{n} * squares - CAST(total AS DECIMAL(19)) * total AS variation",
    )
    return scaled.filter(
        f"excess >= {n * min_score} AND excess * excess >= {min_score**2} * variation"
    ).selectExpr(
        "word",
        "hour_start",
        "count",
        f"total / {n} AS baseline",
        f"sqrt(variation) / {n} AS deviation",
        f"double(excess) / greatest(sqrt(variation), {n}) AS score",
    )


def decayed_scores(posts: DataFrame, half_life_hours: float = 6) -> DataFrame:
    """``(word, count, score)``, where a mention's weight halves with every half-life before the newest post."""
    posts = filter_timestamped(posts)
    age_micros = micros_between("event_time", posts.agg(F.max("event_time")).scalar())
    weight = F.pow(0.5, age_micros / (half_life_hours * HOUR * MICROS_PER_SECOND))
    scores = (
        explode_mentions(posts.withColumn("weight", weight))
        .groupBy("word")
        .agg(F.count("*").alias("count"), F.sum("weight").alias("score"))
    )
    return scores.withColumn(
        "score", when(col("score") < NEGLIGIBLE_SCORE, 0.0).otherwise(col("score"))
    )
