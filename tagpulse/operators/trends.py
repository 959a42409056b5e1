"""All-time popularity: counts per tag and the rankings, shares and tiers derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, least, lit, when

from tagpulse.functions.clock import MICROS_PER_SECOND, micros_between
from tagpulse.functions.rounding import whole_percent
from tagpulse.functions.tags import STRICT, TagGrammar
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.mentions import explode_mentions, filter_timestamped
from tagpulse.operators.ranking import MOST_MENTIONED, top, top_per_group, with_rank

TAG_COUNTERS = CounterSpec(keys=("word",), sums=("count",), latest=("last_seen",))


def tag_tallies(
    posts: DataFrame, grammar: TagGrammar = STRICT, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per mention, with the post's ``by`` columns, for aggregation by ``TAG_COUNTERS``."""
    return explode_mentions(posts, grammar).selectExpr(
        *by, "word", "1L AS count", "event_time AS last_seen"
    )


def count_tags(posts: DataFrame, grammar: TagGrammar = STRICT) -> DataFrame:
    """Return ``(word, count, last_seen)`` per tag. A tag repeated within a post counts each time."""
    return TAG_COUNTERS.total(tag_tallies(posts, grammar))


def count_tags_by_age(posts: DataFrame, period_seconds: int, oldest: int) -> DataFrame:
    """``(word, age, count)``, where ``age`` is the whole periods before the newest post, at most ``oldest``.

    The counts as they stood n periods ago are the sums over the ages from n up.
    """
    posts = filter_timestamped(posts)
    elapsed = micros_between("event_time", posts.agg(F.max("event_time")).scalar())
    age = least(floor(elapsed / (period_seconds * MICROS_PER_SECOND)), lit(oldest))
    return explode_mentions(posts.withColumn("age", age)).groupBy("word", "age").count()


def rank_tags(counts: DataFrame) -> DataFrame:
    """Return ``(word, count, rank, last_seen)`` for every tag. Ties are broken by word."""
    ranked = with_rank(counts.select("word", "count", "last_seen"), MOST_MENTIONED)
    return ranked.select("word", "count", "rank", "last_seen")


def top_tags(counts: DataFrame, k: int = 10) -> DataFrame:
    return top(counts, k, MOST_MENTIONED)


def get_top_and_bottom_tags(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top and bottom ``k`` tags. ``relative_pct`` is each count as a percentage of its list's first."""
    sides = counts.selectExpr(
        "explode(array('top', 'bottom')) AS side", "word", "count"
    )
    ranked = top_per_group(
        sides, ["side"], k, ("if(side = 'top', -count, count)", "word")
    )
    baseline = expr("first(count) OVER (PARTITION BY side ORDER BY rank)")
    return ranked.select(
        "side",
        "rank",
        "word",
        "count",
        whole_percent(col("count"), baseline).alias("relative_pct"),
    )


def compute_tag_shares(counts: DataFrame, k: int = 10, limit: int = 6) -> DataFrame:
    """Return the top ``limit`` tags with their whole-percent share of the top ``k`` tags' mentions."""
    top_tags = top(
        counts.select("word", "count"), k, MOST_MENTIONED, top_total=F.sum("count")
    )
    share = whole_percent(col("count"), col("top_total")).cast("int")
    return top_tags.filter(col("rank") <= limit).withColumn("share_pct", share)


def with_tier(counts: DataFrame, hot_pct: int = 66, mid_pct: int = 33) -> DataFrame:
    """Classify each tag as ``HOT``, ``MID`` or ``LOW`` by its count as a percentage of the maximum count."""
    scaled = col("count") * 100
    max_count = col("greatest")
    tier = (
        when(scaled >= max_count * hot_pct, "HOT")
        .when(scaled >= max_count * mid_pct, "MID")
        .otherwise("LOW")
    )
    return (
        counts.withColumn("greatest", counts.agg(F.max("count")).scalar())
        .withColumn("tier", tier)
        .drop("greatest")
    )


def get_most_active_author(posts: DataFrame) -> str | None:
    """Return the non-empty author with the most rows, breaking ties by ascending byte order."""
    top_row = (
        posts.filter("author != ''")
        .groupBy("author")
        .count()
        .orderBy(desc("count"), "author")
        .first()
    )
    return top_row and top_row.author


def compute_author_concentration(posts: DataFrame) -> DataFrame:
    """Return each tag's mention count, number of known authors, and its top author's share of mentions."""
    author_counts = (
        explode_mentions(posts)
        .groupBy("word", expr("nullif(author, '') AS author"))
        .count()
    )
    tag_stats = author_counts.groupBy("word").agg(
        expr("sum(count) AS count"),
        expr("count(author) AS authors"),
        expr(
            "min(struct(-count AS negated, author)) FILTER (WHERE author IS NOT NULL) AS busiest"
        ),
    )
    return tag_stats.selectExpr(
        "word",
        "count",
        "authors",
        "busiest.author AS top_author",
        "coalesce(-busiest.negated, 0) AS top_author_count",
    ).withColumn("top_share", expr("top_author_count / count"))
