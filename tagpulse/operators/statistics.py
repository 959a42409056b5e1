"""Exact summary statistics for the distribution of mentions per tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tagpulse.functions.clock import utc_date
from tagpulse.functions.rounding import rounded_ratio
from tagpulse.operators.mentions import explode_mentions
from tagpulse.operators.ranking import LEAST_MENTIONED, MOST_MENTIONED, top_list


def _count_at(position: str) -> str:
    return f"min(if(reached >= {position}, count, NULL))"


def _summarise_cumulative_histogram(
    histogram: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Summarise a histogram of ``tags`` per ``count``, with ascending cumulative frequency ``reached`` out of ``n``.

    The quartiles are the counts at positions ``floor(n / 4)`` and ``floor(3n / 4)``, clamped to at least 1.
    They can be lower than ``percentile_disc``: counts 1 to 11 give 2 and 8.
    """
    aggregates = histogram.groupBy(*by).agg(
        expr("sum(count * tags) AS total_mentions"),
        expr("sum(tags) AS unique_hashtags"),
        expr("sum(CAST(count AS DECIMAL(19)) * count * tags) AS squares"),
        expr(
            f"({_count_at('(n + 1) DIV 2')} + {_count_at('n DIV 2 + 1')}) / 2 AS median"
        ),
        expr(f"{_count_at('n DIV 4')} AS p25"),
        expr(f"{_count_at('3 * n DIV 4')} AS p75"),
        expr("min(count) AS min_count"),
        expr("max(count) AS max_count"),
    )
    n = col("unique_hashtags")
    # n times the population standard deviation. Subtracting decimals avoids catastrophic cancellation.
    scaled_std_dev = expr(
        "sqrt(unique_hashtags * squares - CAST(total_mentions AS DECIMAL(19)) * total_mentions)"
    )
    return aggregates.filter("unique_hashtags > 0").select(
        *by,
        "total_mentions",
        "unique_hashtags",
        rounded_ratio(col("total_mentions"), n, 2).alias("avg_count"),
        rounded_ratio(scaled_std_dev, n, 2).alias("std_dev"),
        *("median", "p25", "p75", "min_count", "max_count"),
    )


def count_statistics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the sum, mean, standard deviation, median, quartiles, min and max of tag counts in each group.

    Only the histogram of counts is sorted. With m mentions it has fewer than sqrt(2m) rows.
    """
    return histogram_statistics(
        counts.groupBy(*by, "count").agg(expr("count(*) AS tags")), by
    )


def histogram_statistics(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``count_statistics`` from a histogram of the number of ``tags`` per ``count``."""
    group_window = Window.partitionBy(*by)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("tags").over(group_window.orderBy("count")),
            "n": F.sum("tags").over(group_window),
        }
    )
    return _summarise_cumulative_histogram(cumulative, by)


def daily_statistics(posts: DataFrame) -> DataFrame:
    """Compute ``count_statistics`` per ``period``: each UTC date, and ``all``, which includes null timestamps."""
    daily_counts = (
        explode_mentions(posts)
        .groupBy(utc_date("event_time").alias("day"), "word")
        .count()
    )
    counts = (
        daily_counts.selectExpr(
            "explode(array(string(day), 'all')) AS period", "word", "count"
        )
        .filter("period IS NOT NULL")
        .groupBy("period", "word")
        .agg(F.sum("count").alias("count"))
    )
    return count_statistics(counts, ["period"])


def analytics_summary(ranked: DataFrame, k: int = 5) -> DataFrame:
    """Return one row with the statistics and the top and bottom ``k`` tags of a ranked trends table.

    An empty table yields no rows. Quantiles use the stored rank, so no further sort is needed.
    """
    with_total = ranked.withColumn("n", ranked.groupBy().count().scalar())
    statistics = _summarise_cumulative_histogram(
        with_total.selectExpr("count", "1 AS tags", "n - rank + 1 AS reached", "n"),
        by=[],
    )
    top_tags = ranked.filter(f"rank <= {k}")
    return statistics.withColumns(
        {
            "top5": top_list(
                top_tags.select("word", "count"), k, MOST_MENTIONED
            ).scalar(),
            "bottom5": top_list(
                ranked.select("word", "count"), k, LEAST_MENTIONED
            ).scalar(),
        }
    ).selectExpr(
        "* EXCEPT (min_count, max_count)",
        "top5[0] AS most_popular",
        "bottom5[0] AS least_popular",
    )


def flatten_summary(summary: DataFrame) -> DataFrame:
    """Flatten an ``analytics_summary`` to scalar columns, formatting lists as space-separated ``word:count``."""
    return summary.selectExpr(
        *(
            "total_mentions",
            "unique_hashtags",
            "avg_count",
            "std_dev",
            "median",
            "p25",
            "p75",
        ),
        "most_popular.word AS most_word",
        "most_popular.count AS most_count",
        "least_popular.word AS least_word",
        "least_popular.count AS least_count",
        "array_join(transform(top5, tag -> tag.word || ':' || tag.count), ' ') AS top5",
        "array_join(transform(bottom5, tag -> tag.word || ':' || tag.count), ' ') AS bottom5",
    )
