"""Connected components by repeated graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tagpulse.graph.tag_graph import TagGraph, label_groups, compose_groups
from tagpulse.operators.pairs import symmetrise_pairs
from tagpulse.scratch import materialize


def find_connected_groups(graph: TagGraph, level: int = 0) -> DataFrame:
    """Return ``(word, group)`` with one group per connected component.

    Each node is assigned to the highest-degree node among itself and its neighbours, and each group is
    contracted into one node. Degrees are compared by order of magnitude, with ties broken by a per-level
    hash, so hubs merge with their neighbours in one step and even long chains shrink by a constant
    factor per level.
    """
    priorities = graph.nodes.selectExpr(
        "word",
        f"shiftleft(floor(log2(degree)), 56) + shiftrightunsigned(xxhash64({level}, word), 8) AS priority",
    )
    candidates = graph.send(priorities).selectExpr(
        "partner AS word", "word AS group", "priority"
    )
    groups = materialize(
        candidates.union(priorities.select("word", "word", "priority"))
        .groupBy("word")
        .agg(expr("max_by(group, priority) AS group"))
    )
    contracted = TagGraph(graph.edges_between(groups).filter("word != partner"))
    return (
        compose_groups(groups, find_connected_groups(contracted, level + 1), graph.hubs)
        if contracted.size
        else groups
    )


def connected_components(posts: DataFrame) -> DataFrame:
    """Return ``(word, component, size)`` per tag in ``tagged_posts``, labelling each component by its smallest tag.

    Linking each tag to the first tag of its post gives the same components as linking all pairs.
    """
    pairs = posts.selectExpr("tags[0] AS tag_a", "explode(tags) AS tag_b").distinct()
    graph = TagGraph(symmetrise_pairs(pairs.withColumn("count", lit(1))))
    return label_groups(find_connected_groups(graph)).withColumnRenamed(
        "name", "component"
    )
