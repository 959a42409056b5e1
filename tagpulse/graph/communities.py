"""Tag community detection by modularity optimisation (Newman and Girvan, 2004).

Groups are first merged greedily, contracting the graph at each level. If moving individual tags would
still improve modularity, Louvain-style local moves follow, and any groups they disconnect are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagpulse.graph.components import find_connected_groups
from tagpulse.graph.tag_graph import TagGraph, label_groups, compose_groups
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize

# Merge gains are divided by the neighbour's strength raised to this exponent.
HUB_DISCOUNT = 0.25
# Merging stops after a level whose modularity gain is below this threshold.
MIN_MERGE_GAIN = 0.005
# Local moves stop once their total estimated gain is below this threshold. Exceeding MAX_SWEEPS raises an error.
MIN_MOVE_GAIN = 0.02
MAX_SWEEPS = 500


def _find_best_merge_targets(graph: TagGraph, level: int) -> DataFrame:
    """Return ``(word, strength, target, gain)`` for nodes that can increase modularity by merging with a neighbour.

    Gains are discounted by the neighbour's strength so that nodes do not all choose the same hub. They
    are also jittered by a symmetric hash of the edge. This breaks ties and splits chains of
    monotonically increasing weights, which would otherwise merge only one edge per level.
    """
    candidates = graph.send(graph.nodes).selectExpr(
        "partner AS word", "word AS target", "count", "strength AS pull"
    )
    jitter_expr = f"1 + pmod(xxhash64({level}, least(word, target), greatest(word, target)), 1000000) / 4e6"
    return (
        graph.hubs.join(
            candidates.filter("word != target"), graph.nodes, "word", salt="target"
        )
        .withColumn("gain", expr(f"count - strength / {graph.total_strength} * pull"))
        .filter("gain > 0")
        .groupBy("word", "strength")
        .agg(
            expr(
                f"max(struct(gain / pow(pull, {HUB_DISCOUNT}) * ({jitter_expr}), target, gain)) AS best"
            )
        )
        .select("word", "strength", "best.target", "best.gain")
    )


def _compute_merges(graph: TagGraph, level: int) -> DataFrame:
    """Return ``(word, group, gain)`` for every node after one level of merging.

    When two nodes choose each other, the one with higher strength becomes the root of their group. Other
    nodes that chose the root also join, unless their combined strength would dilute the group.
    """
    best_targets = materialize(_find_best_merge_targets(graph, level))
    target_lookup = best_targets.selectExpr(
        "word AS target", "strength AS host_strength", "target AS host_choice"
    )
    roots = (
        best_targets.join(
            target_lookup.withColumnRenamed("host_choice", "word"), ["word", "target"]
        )
        .filter(
            "host_strength > strength OR (host_strength = strength AND target > word)"
        )
        .join(
            best_targets.groupBy("target").agg(expr("sum(strength) AS crowd")), "target"
        )
        .selectExpr("target", "word AS host_choice", "crowd")
    )
    accepted_merges = graph.hubs.join(
        best_targets, roots, "target", salt="word"
    ).filter(
        f"word = host_choice OR 2 * gain > strength / {graph.total_strength} * (crowd - strength)"
    )
    assignments = graph.nodes.join(accepted_merges, "word", "left")
    return assignments.selectExpr(
        "word", "coalesce(target, word) AS group", "coalesce(gain, 0) AS gain"
    )


def _modularity_gain(graph: TagGraph, changes: DataFrame) -> float:
    return (
        2
        * changes.selectExpr("coalesce(sum(gain), 0)").first()[0]
        / max(graph.total_strength, 1)
    )


def _merge_groups(graph: TagGraph, level: int = 0) -> DataFrame:
    """Merge recursively and return ``(word, group)``. Merges follow edges, so every group is connected."""
    groups = materialize(_compute_merges(graph, level))
    if _modularity_gain(graph, groups) < MIN_MERGE_GAIN:
        return groups.drop("gain")
    return compose_groups(
        groups,
        _merge_groups(TagGraph(graph.edges_between(groups)), level + 1),
        graph.hubs,
    )


def _find_best_moves(graph: TagGraph, groups: DataFrame) -> DataFrame:
    """Return ``(word, group, target, gain)`` with the best target group per tag, assuming no other tag moves."""
    members = groups.join(graph.nodes, "word")
    group_totals = materialize(
        members.groupBy("group").agg(
            expr("sum(strength) AS pull"), expr("sum(degree) AS links")
        )
    )
    candidates = graph.weights_to_groups(groups).union(
        groups.selectExpr("word", "group", "0 AS count")
    )
    candidates = HotKeys.among(group_totals, "group", "links").join(
        candidates, group_totals, "group", salt="word"
    )
    candidates = graph.hubs.join(
        candidates, members.withColumnRenamed("group", "own"), "word", salt="group"
    )
    score_expr = f"count - strength / {graph.total_strength} * (pull - if(group = own, strength, 0))"
    return (
        candidates.withColumn("fit", expr(score_expr))
        .groupBy("word", "own")
        .agg(
            expr("max(struct(fit, group = own, group)) AS best"),
            expr("max(if(group = own, fit, NULL)) AS fit"),
        )
        .selectExpr(
            "word", "own AS group", "best.group AS target", "best.fit - fit AS gain"
        )
    )


def _split_disconnected_groups(graph: TagGraph, groups: DataFrame) -> DataFrame:
    """Split each group into connected components using only its internal edges."""
    partner_groups = groups.selectExpr("word AS partner", "group AS partner_group")
    internal_edges = graph.hubs.join(
        graph.send(groups), partner_groups, "partner", salt="word"
    ).filter("group = partner_group")
    self_loops = groups.selectExpr("word", "word AS partner", "0 AS count")
    return find_connected_groups(
        TagGraph(internal_edges.select("word", "partner", "count").union(self_loops))
    )


def detect_communities(graph: TagGraph) -> DataFrame:
    """Return ``(word, strength, community)`` per node. Each community is connected and labelled by its smallest tag."""
    groups = initial_groups = materialize(_merge_groups(graph))
    for sweep in range(MAX_SWEEPS):
        moves = materialize(_find_best_moves(graph, groups))
        if _modularity_gain(graph, moves) < MIN_MOVE_GAIN:
            break
        # Move only half of the tags per sweep, and fewer in later sweeps, to keep neighbours from oscillating.
        should_move = f"shiftrightunsigned(xxhash64({sweep}, word), 56) < {256 // (2 + sweep // 20)}"
        groups = moves.selectExpr("word", f"if({should_move}, target, group) AS group")
    else:
        raise RuntimeError(
            f"The communities have not settled after {MAX_SWEEPS} sweeps."
        )
    if groups is not initial_groups:
        groups = _split_disconnected_groups(graph, groups)
    return (
        label_groups(groups)
        .join(graph.nodes, "word")
        .selectExpr("word", "strength", "name AS community")
    )
