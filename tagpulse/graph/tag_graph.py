"""Edge and node tables used by the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tagpulse.operators.pairs import symmetrise_pairs
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize


class TagGraph:
    """An undirected weighted graph, materialized in the shared directory.

    ``edges`` holds ``(word, partner, count)`` in both directions and ``nodes`` holds ``(word, degree,
    strength)``. One popular tag can account for a large share of all edges, so joins on a node
    salt these hot keys (``hubs``) to mitigate skew.
    """

    def __init__(self, edges: DataFrame):
        self.edges = materialize(edges)
        self.nodes = materialize(
            self.edges.groupBy("word").agg(
                expr("count(*) AS degree"), expr("sum(count) AS strength")
            )
        )
        stats = self.nodes.selectExpr(
            "count(*)", "sum(degree)", "sum(strength)", "max(degree)"
        ).first()
        self.size, self.edge_count, self.total_strength, max_degree = (
            value or 0 for value in stats
        )
        self.hubs = HotKeys.among(self.nodes, "word", "degree", largest=max_degree)

    @classmethod
    def of_pairs(cls, pairs: DataFrame, min_count: int = 1) -> TagGraph:
        """Build a graph from the ``(tag_a, tag_b, count)`` pairs that co-occur in at least ``min_count`` posts."""
        return cls(symmetrise_pairs(pairs.filter(col("count") >= min_count)))

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each row of ``node_values`` to that node's outgoing edges on ``word``."""
        return self.hubs.join(self.edges, node_values, "word", salt="partner")

    def weights_to_groups(self, groups: DataFrame) -> DataFrame:
        """Return ``(word, group, count)``: the total edge weight from each node to each group in ``(word, group)``."""
        labelled_edges = self.send(groups.select("word", "group"))
        return labelled_edges.groupBy(expr("partner AS word"), "group").agg(
            expr("sum(count) AS count")
        )

    def edges_between(self, groups: DataFrame) -> DataFrame:
        """Return the edges after contracting each group into one node. Internal edges become a self-loop."""
        node_groups = groups.selectExpr("word", "group AS own_group")
        group_edges = self.hubs.join(
            self.weights_to_groups(groups), node_groups, "word", salt="group"
        )
        return group_edges.groupBy(
            expr("own_group AS word"), expr("group AS partner")
        ).agg(expr("sum(count) AS count"))


def compose_groups(
    groups: DataFrame, parent_groups: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remap ``groups`` through ``parent_groups``, whose ``word`` holds their group ids. Unmatched groups are unchanged."""
    joined = hot_keys.join(
        groups,
        parent_groups.selectExpr("word AS group", "group AS merged"),
        "group",
        "word",
        "left",
    )
    return joined.selectExpr("word", "coalesce(merged, group) AS group")


def label_groups(groups: DataFrame) -> DataFrame:
    """Label each group in ``(word, group)`` by its smallest word and return ``(word, name, size)``."""
    groups = materialize(groups)
    labels = materialize(
        groups.groupBy("group").agg(expr("min(word) AS name"), expr("count(*) AS size"))
    )
    return (
        HotKeys.among(labels, "group", "size")
        .join(groups, labels, "group", salt="word")
        .drop("group")
    )
