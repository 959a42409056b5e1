"""Frequent itemset mining over tags that co-occur in posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize


def _aggregate_branches(branches: DataFrame) -> DataFrame:
    """Materialize one row per distinct ``(prefix, rest)``, with its number of ``posts`` and a unique id."""
    merged = branches.groupBy("prefix", "rest").agg(expr("sum(posts) AS posts"))
    return materialize(merged.withColumn("branch", monotonically_increasing_id()))


def frequent_tag_sets(
    tagged_posts: DataFrame, min_support: int, max_size: int = 4
) -> DataFrame:
    """Return ``(tags, size, support)`` for sets of 2 to ``max_size`` tags found in at least ``min_support`` posts.

    Itemsets grow by one tag per level. A post is represented as branches: a frequent prefix and the later
    tags that could extend it. A tag is pruned from a branch as soon as it fails to form a frequent itemset
    with the prefix, so a post with very many tags is fully counted without enumerating its subsets.
    MLlib's FP-growth has no size limit, and would enumerate all 2^k subsets of a heavily duplicated long post.
    """
    branches = _aggregate_branches(
        tagged_posts.filter("size(tags) > 1").selectExpr(
            "'' AS prefix", "tags AS rest", "1 AS posts"
        )
    )
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        candidates = branches.selectExpr(
            "branch", "prefix", "posts", "explode(rest) AS tag"
        ).withColumn("tags", expr("ltrim(prefix || ' ' || tag)"))
        support_counts = candidates.groupBy("tags").agg(expr("sum(posts) AS support"))
        frequent = materialize(support_counts.filter(f"support >= {min_support}"))
        itemsets_by_size.append(
            frequent.selectExpr("tags", f"{size} AS size", "support")
        )
        if size < max_size:
            frequent_candidates = HotKeys.among(frequent, "tags", "support").join(
                candidates, frequent, "tags", "branch", "left_semi"
            )
            branches = _aggregate_branches(
                frequent_candidates.groupBy("branch", "prefix", "posts")
                .agg(expr("sort_array(collect_list(tag)) AS kept"))
                .selectExpr(
                    "*", "posexplode(slice(kept, 1, size(kept) - 1)) AS (place, tag)"
                )
                .selectExpr(
                    "prefix || ' ' || tag AS prefix",
                    "slice(kept, place + 2, size(kept)) AS rest",
                    "posts",
                )
            )
    return reduce(DataFrame.union, itemsets_by_size).filter("size > 1")
