"""Connected components for graphs of any size, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit, min_by, struct, xxhash64

from tagpulse.llm.steps import IterationWriter, find_hot_keys
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``edges (a, b)``; each component is identified by one of its nodes.

    Duplicate edges are allowed. Self-loops and edges with a null endpoint are ignored, and nodes with
    no other edges are omitted.

    Each level assigns the nodes new pseudorandom ranks. A node is merged into the lowest-ranked of itself, its
    lowest-ranked neighbour and that neighbour's lowest-ranked neighbour, which gives a smaller, contracted graph.
    Stars and cliques collapse in one level, and a chain shrinks by a constant factor per level.
    """
    valid_edges = materialize(edges.select("a", "b").filter("a != b"))
    if not (num_edges := valid_edges.count()):
        return valid_edges.selectExpr("a AS node", "a AS component").limit(0)
    return _contract_graph(
        valid_edges, 0, IterationWriter.for_rows(edges.sparkSession, 2 * num_edges)
    )


def _contract_graph(edges: DataFrame, level: int, writer: IterationWriter) -> DataFrame:
    def rank(node_col: str) -> Column:
        return xxhash64(lit(level), node_col)

    adjacency = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    min_neighbour = min_by("other", rank("other"))
    nodes = writer.write(
        adjacency.groupBy("node").agg(
            min_neighbour.alias("near"), count("*").alias("degree")
        )
    )
    hot_nodes = HotKeys.among(nodes, "node", "degree")
    two_hop = hot_nodes.join(
        nodes, nodes.selectExpr("node AS near", "near AS far"), "near", salt="node"
    )
    target = least(
        *(
            struct(rank(name).alias("rank"), col(name).alias("id"))
            for name in ("node", "near", "far")
        )
    )
    mapping = writer.write(two_hop.select("node", target["id"].alias("merged")))

    remapped = hot_nodes.join(edges, mapping.toDF("a", "merged_a"), "a", salt="b")
    remapped = hot_nodes.join(
        remapped, mapping.toDF("b", "merged_b"), "b", salt="a"
    ).filter("merged_a != merged_b")
    contracted = remapped.selectExpr(
        "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
    ).distinct()
    if (contracted := writer.write_unless_empty(contracted)) is None:
        return mapping.toDF("node", "component")
    components = _contract_graph(contracted, level + 1, writer)
    joined = find_hot_keys(mapping, "merged").join(
        mapping, components.toDF("merged", "component"), "merged", "node", "left"
    )
    return writer.write(
        joined.selectExpr("node", "coalesce(component, merged) AS component")
    )
