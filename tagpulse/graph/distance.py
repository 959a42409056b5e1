"""Shortest distances from a set of source tags, using breadth-first search (BFS).

The search traverses the bipartite graph of tags and posts, which avoids generating tag pairs.
Each post is dropped after its first visit, so every hop scans fewer posts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
)

from tagpulse.operators.pairs import posts_per_tag
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize

_LEVELS_PER_WRITE = 32


def _iter_bfs_levels(
    waiting: DataFrame, frontier: DataFrame, hot_keys: HotKeys
) -> Iterator[DataFrame]:
    """Yield ``(word, source, hops)`` for the tags in the lists reached at each hop, including already visited tags."""
    for hops in count(1):
        exploded_tags = waiting.selectExpr("list_no", "explode(tags) AS word")
        tag_lists = materialize(
            hot_keys.join(exploded_tags, frontier, "word", salt="list_no", how="left")
            .groupBy("list_no")
            .agg(expr("collect_list(word) AS tags"), expr("min(source) AS source"))
        )
        reached_lists = tag_lists.filter("source IS NOT NULL")
        waiting = tag_lists.filter("source IS NULL")
        if reached_lists.isEmpty():
            return
        reached_tags = reached_lists.selectExpr("explode(tags) AS word", "source")
        frontier = reached_tags.groupBy("word").agg(expr("min(source) AS source"))
        yield frontier.withColumn("hops", lit(hops))


def distances(posts: DataFrame, sources: Collection[str]) -> DataFrame:
    """Return the ``hops`` to the ``nearest`` source for every tag in ``tagged_posts``, or nulls if unreachable.

    Search depth is unbounded. Ties between equidistant sources resolve to the smallest source.
    """
    tag_lists = materialize(
        posts.select("tags")
        .distinct()
        .withColumn("list_no", monotonically_increasing_id())
    )
    tags = materialize(posts_per_tag(tag_lists))
    sorted_sources = lit(sorted(sources)).cast("array<string>")
    indexed_tags = tags.select(
        "word", array_position(sorted_sources, col("word")).cast("int").alias("source")
    )
    source_tags = indexed_tags.filter("source > 0")
    levels = [source_tags.withColumn("hops", lit(0))]
    for level in _iter_bfs_levels(
        tag_lists.filter("size(tags) > 1"),
        source_tags,
        HotKeys.among(tags, "word", "posts"),
    ):
        levels.append(level)
        if len(levels) == _LEVELS_PER_WRITE:
            levels = [materialize(reduce(DataFrame.union, levels))]
    min_distances = (
        reduce(DataFrame.union, levels)
        .groupBy("word")
        .agg(expr("min(struct(hops, source)) AS first"))
    )
    nearest_source = element_at(sorted_sources, col("first.source"))
    return tags.join(min_distances, "word", "left").select(
        "word", "first.hops", nearest_source.alias("nearest")
    )
