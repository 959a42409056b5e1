"""Hashtag extraction from posts. All transformations are stateless and also work on streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, posexplode, split

from tagpulse.functions.clock import hour_of_day
from tagpulse.functions.tags import (
    PREFIX,
    STRICT,
    TagGrammar,
    sorted_distinct,
    extract_tags,
    extract_distinct_tags,
)
from tagpulse.operators.columns import with_computed_once


def filter_timestamped(df: DataFrame) -> DataFrame:
    """Keep rows with an ``event_time``. Posts without one count in totals, but not in time-based metrics."""
    return df.filter("event_time IS NOT NULL")


def filter_posts_with_hash_sign(posts: DataFrame) -> DataFrame:
    """Keep posts whose text contains a ``#``, whether or not it starts a valid tag."""
    return posts.filter(col("text").contains("#"))


def explode_mentions(posts: DataFrame, grammar: TagGrammar = STRICT) -> DataFrame:
    """Return one row per tag occurrence, keeping the post's columns with ``word`` in place of ``text``."""
    raw_mentions = posts.withColumn("word", explode(grammar.find("text"))).drop("text")
    return raw_mentions.withColumn("word", grammar.normalize(col("word")))


def tokens(posts: DataFrame) -> DataFrame:
    """Return one row per space-delimited ``token``, including empty ones, with its 1-based position ``token_no``."""
    exploded = posts.select(
        "*", posexplode(split("text", " ")).alias("token_no", "token")
    ).drop("text")
    return exploded.withColumn("token_no", col("token_no") + 1)


def explode_mentions_with_position(
    posts: DataFrame, grammar: TagGrammar = STRICT
) -> DataFrame:
    """Like ``explode_mentions``, but also add each mention's ``token_no`` and ``hour`` of day."""
    token = col("token")
    tag_tokens = tokens(posts).filter(token.startswith("#") & grammar.accepts(token))
    return tag_tokens.withColumns(
        {"word": grammar.normalize(token), "hour": hour_of_day("event_time")}
    ).drop("token")


def find_exact_mentions(posts: DataFrame, tags: Collection[str]) -> DataFrame:
    """Return the mentions that exactly match one of ``tags`` (case-sensitive)."""
    return explode_mentions(posts, PREFIX).filter(col("word").isin(*tags))


def tagged_posts(posts: DataFrame) -> DataFrame:
    """Return posts with at least one tag, with ``tags`` (distinct, ascending) in place of ``text``."""
    return (
        with_computed_once(posts, tags=extract_distinct_tags("text"))
        .drop("text")
        .filter("size(tags) > 0")
    )


def multi_tag_posts(posts: DataFrame) -> DataFrame:
    """Return posts with more than one mention, with ``tags`` in text order and their ``distinct_tags``."""
    with_tags = (
        with_computed_once(posts, tags=extract_tags("text"))
        .drop("text")
        .filter("size(tags) > 1")
    )
    return with_tags.withColumn("distinct_tags", sorted_distinct("tags"))
