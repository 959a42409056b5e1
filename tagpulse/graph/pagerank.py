"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from tagpulse.graph.tag_graph import TagGraph
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize

_ITERATIONS_PER_WRITE = 5
_MIN_EDGES_PER_TASK = 50_000


def _build_transitions(graph: TagGraph, nodes: DataFrame) -> DataFrame:
    """Return ``(node, target, share)``, where ``share`` is the edge's transition probability."""
    out_edges = graph.send(nodes).selectExpr(
        "node", "partner AS word", "count / strength AS share"
    )
    return graph.hubs.join(
        out_edges, nodes.selectExpr("word", "node AS target"), "word", salt="node"
    ).drop("word")


def _partition_count(graph: TagGraph) -> int:
    """Return a partition count based on the edge count, capped at the session's shuffle partitions.

    Small graphs get fewer partitions because Spark does not coalesce small cached partitions.
    """
    shuffle_partitions = int(
        graph.edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(shuffle_partitions, graph.edge_count // _MIN_EDGES_PER_TASK + 1)


def pagerank(graph: TagGraph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Return ``(word, strength, score)`` after a fixed number of iterations. Scores start uniform and sum to 1.

    Nodes get numeric ids, and the edges are partitioned and cached once, so each iteration shuffles only
    scores. If an executor is lost, its cached partitions are recomputed from the materialized edges.
    """
    nodes = materialize(graph.nodes.withColumn("node", monotonically_increasing_id()))
    hot_keys = (
        HotKeys.among(nodes, "node", "degree") if graph.hubs.values else HotKeys()
    )
    join_keys = hot_keys.join_columns("node")
    salted_transitions = hot_keys.scatter(
        materialize(_build_transitions(graph, nodes)), "node", salt="target"
    )
    transitions = salted_transitions.repartition(_partition_count(graph), *join_keys)
    uniform_score = 1 / max(graph.size, 1)
    updated_score = expr(
        f"{(1 - damping) * uniform_score}D + {damping}D * sum(score * share) AS score"
    )
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    transitions.persist()
    try:
        # Populate the cache first, as the planner only uses its partitioning once it is loaded.
        transitions.count()
        for remaining_iterations in reversed(range(iterations)):
            contributions = transitions.join(
                hot_keys.replicate(scores, "node").hint("shuffle_hash"), join_keys
            )
            scores = contributions.groupBy(expr("target AS node")).agg(updated_score)
            if remaining_iterations % _ITERATIONS_PER_WRITE == 0:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return nodes.join(scores, "node").select("word", "strength", "score")
