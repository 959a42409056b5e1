"""Compute the k-core by iteratively removing tags with fewer than k neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagpulse.graph.tag_graph import TagGraph
from tagpulse.scratch import materialize


def k_core(graph: TagGraph, k: int = 3) -> DataFrame:
    """Return ``(word, degree, core_degree)`` for the largest subgraph where every tag has at least ``k`` neighbours.

    The edge table is never rewritten: each iteration only decrements the degrees of the removed tags' neighbours.
    """
    remaining = graph.nodes.selectExpr("word", "degree", "degree AS core_degree")
    while not (
        removed := remaining.filter(f"core_degree < {k}").select("word")
    ).isEmpty():
        degree_deltas = graph.send(removed).selectExpr(
            "partner AS word", "NULL AS degree", "-1 AS core_degree"
        )
        remaining = materialize(
            remaining.filter(f"core_degree >= {k}")
            .union(degree_deltas)
            .groupBy("word")
            .agg(expr("max(degree) AS degree"), expr("sum(core_degree) AS core_degree"))
            .filter("degree IS NOT NULL")
        )
    return remaining
