"""Tag co-occurrence: pairs of tags that appear in the same post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, expr, lag, when

from tagpulse.functions.clock import HOUR, period_start, add_seconds
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.mentions import tagged_posts, filter_timestamped
from tagpulse.operators.ranking import SortOrder, top, top_per_group
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize

PAIR_COUNT_DESC: SortOrder = ("-count", "tag_a", "tag_b")
PAIR_COUNTERS = CounterSpec(
    keys=("tag_a", "tag_b"), sums=("count",), latest=("last_seen",)
)
LEADING_TAGS_PER_CHUNK = 16


def partial_pair_counts(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return partial pair counts ``(*by, tag_a, tag_b, count, last_seen)`` from ``tagged_posts`` output.

    Pairs are generated from each post's tag array, without a self-join. Two steps prevent task skew
    without dropping any pairs. Identical arrays are aggregated first and exploded once, so duplicate
    posts add no pair generation cost. Long arrays are split into chunks that each pair only a few
    leading tags with the rest, which bounds each task's output relative to its input.
    """
    chunk_starts = (
        f"explode(sequence(1, size(tags) - 1, {LEADING_TAGS_PER_CHUNK})) AS cut"
    )
    chunks = (
        tagged.filter("size(tags) > 1")
        .selectExpr(*by, "tags", "event_time", chunk_starts)
        .groupBy(*by, expr("slice(tags, cut, size(tags)) AS tags"))
        .agg(expr("count(*) AS count"), expr("max(event_time) AS last_seen"))
    )
    leading_tags = chunks.selectExpr(
        "*", f"posexplode(slice(tags, 1, {LEADING_TAGS_PER_CHUNK})) AS (lead_no, tag_a)"
    )
    return leading_tags.selectExpr(
        *by,
        "tag_a",
        "explode(slice(tags, lead_no + 2, size(tags))) AS tag_b",
        "count",
        "last_seen",
    )


def count_pairs(tagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``tagged_posts`` output into ``(*by, tag_a, tag_b, count, last_seen)``, with ``tag_a < tag_b``."""
    return PAIR_COUNTERS.total(partial_pair_counts(tagged, by), *by)


def pair_counts(posts: DataFrame) -> DataFrame:
    """Return the post count and latest event time for each pair of distinct co-occurring tags."""
    return count_pairs(tagged_posts(posts))


def top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    return top(pairs.select("tag_a", "tag_b", "count"), k, PAIR_COUNT_DESC)


def posts_per_tag(tagged: DataFrame) -> DataFrame:
    """Count the posts containing each tag in ``tagged_posts`` output, as ``(word, posts)``."""
    return (
        tagged.select(explode("tags").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("posts"))
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``(word, partner, count)``."""
    return pairs.selectExpr(
        "stack(2, tag_a, tag_b, tag_b, tag_a) AS (word, partner)", "count"
    )


def pair_association(posts: DataFrame) -> DataFrame:
    """Return every pair with its per-tag post counts, Jaccard similarity and lift."""
    tagged = materialize(tagged_posts(posts.select("text", "event_time")))
    post_counts = materialize(posts_per_tag(tagged))
    hot_keys = HotKeys.among(post_counts, "word", "posts")
    pairs = count_pairs(tagged)
    pairs = hot_keys.join(
        pairs, post_counts.toDF("tag_a", "posts_a"), "tag_a", salt="tag_b"
    )
    pairs = hot_keys.join(
        pairs, post_counts.toDF("tag_b", "posts_b"), "tag_b", salt="tag_a"
    )
    return pairs.withColumn("all_posts", tagged.groupBy().count().scalar()).selectExpr(
        *("tag_a", "tag_b", "count", "posts_a", "posts_b"),
        "count / (posts_a + posts_b - count) AS jaccard",
        "double(count) * all_posts / (double(posts_a) * posts_b) AS lift",
    )


def related_tags(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each tag's top ``k`` co-occurring tags, with the fraction of its posts that contain each one."""
    tagged = materialize(tagged_posts(posts.select("text", "event_time")))
    top_related = top_per_group(
        symmetrise_pairs(count_pairs(tagged)), ["word"], k, ("-count", "partner")
    )
    return top_related.join(posts_per_tag(tagged), "word").selectExpr(
        "word", "rank", "partner AS related", "count", "count / posts AS confidence"
    )


def rising_pairs(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` pairs per clock hour with the largest hour-over-hour increase in post count."""
    tagged = tagged_posts(filter_timestamped(posts)).withColumn(
        "hour_start", period_start("event_time", HOUR)
    )
    pair_window = Window.partitionBy("tag_a", "tag_b").orderBy("hour_start")
    is_consecutive_hour = lag("hour_start").over(pair_window) == add_seconds(
        "hour_start", -HOUR
    )
    gains = (
        count_pairs(tagged, by=["hour_start"])
        .withColumnRenamed("count", "current_count")
        .withColumn(
            "previous_count",
            when(is_consecutive_hour, lag("current_count").over(pair_window)).otherwise(
                0
            ),
        )
        .withColumn("gain", col("current_count") - col("previous_count"))
        .filter("gain > 0")
    )
    ranked = top_per_group(
        gains, ["hour_start"], k, ("-gain", "-current_count", "tag_a", "tag_b")
    )
    return ranked.select(
        "hour_start",
        "rank",
        "tag_a",
        "tag_b",
        "current_count",
        "previous_count",
        "gain",
    )
