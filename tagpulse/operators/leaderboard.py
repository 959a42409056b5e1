"""Tick-by-tick changes to a running top-k leaderboard.

Counts only increase, so a tick's leaderboard is the top k of the previous leaderboard and the tags updated
in that tick. Leaderboards merge the same way over longer spans, so each hour can be replayed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tagpulse.operators.ranking import MOST_MENTIONED, top_list, top_per_group

# Number of ticks a task replays at a time: one hour of five-second ticks.
SPAN_TICKS = 720

_ENTRY = "struct(-count AS negated, word)"
_LEADERBOARD_TYPE = "ARRAY<STRUCT<negated: BIGINT, word: STRING>>"


def _top_k_per_step(running_counts: DataFrame, step_col: str, k: int) -> DataFrame:
    top_k = top_per_group(running_counts, [step_col], k, MOST_MENTIONED)
    return top_k.groupBy(step_col).agg(expr(f"collect_list({_ENTRY}) AS best"))


def _build_replay_sql(step_col: str, k: int) -> str:
    """Build SQL that replays ``steps`` from the ``opening`` leaderboard, yielding ``(<step_col>, before, after)`` rows."""
    before = "element_at(boards, -1).after"
    carried_over = (
        f"filter({before}, entry -> NOT array_contains(next.best.word, entry.word))"
    )
    after = f"slice(sort_array(concat(next.best, {carried_over})), 1, {k})"
    state_type = f"STRUCT<{step_col}: BIGINT, before: {_LEADERBOARD_TYPE}, after: {_LEADERBOARD_TYPE}>"
    initial_state = f"CAST(array(struct(0L, opening, opening)) AS ARRAY<{state_type}>)"
    next_state = f"struct(next.{step_col}, {before} AS before, {after} AS after)"
    states = f"aggregate(steps, {initial_state}, (boards, next) -> concat(boards, array({next_state})))"
    return f"inline(slice({states}, 2, size(steps)))"


def leaderboard_changes(
    initial_counts: DataFrame, running_counts: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(tick, word, count, rank, previous_rank)`` for each tag that enters, leaves or changes in the top ``k``.

    ``running_counts (tick, word, count)`` has a tag's cumulative count at each numbered tick in which it
    increased. ``initial_counts (word, count)`` must include the top ``k`` tags before the first tick.
    A tag that drops off the leaderboard has a null rank.
    """
    with_span = running_counts.withColumn("span", expr(f"floor(tick / {SPAN_TICKS})"))
    initial_leaderboard = top_list(
        initial_counts.select("word", "count"), k, MOST_MENTIONED
    ).selectExpr("transform(entries, tag -> struct(-tag.count AS negated, tag.word))")
    span_start_leaderboards = (
        _top_k_per_step(
            with_span.groupBy("span", "word").agg(F.max("count").alias("count")),
            "span",
            k,
        )
        .agg(expr("sort_array(collect_list(struct(span, best))) AS steps"))
        .withColumn("opening", initial_leaderboard.scalar())
        .selectExpr(_build_replay_sql("span", k))
        .selectExpr("span", "before AS opening")
    )
    leaderboards = (
        _top_k_per_step(running_counts, "tick", k)
        .groupBy(expr(f"floor(tick / {SPAN_TICKS}) AS span"))
        .agg(expr("sort_array(collect_list(struct(tick, best))) AS steps"))
        .join(span_start_leaderboards, "span")
        .selectExpr(_build_replay_sql("tick", k))
    )
    ranks = leaderboards.selectExpr(
        "*", "explode(array_union(before.word, after.word)) AS word"
    ).selectExpr(
        "tick",
        "word",
        "int(nullif(array_position(after.word, word), 0)) AS rank",
        "int(nullif(array_position(before.word, word), 0)) AS previous_rank",
        "-element_at(before.negated, previous_rank) AS previous_count",
    )
    return (
        ranks.join(running_counts, ["tick", "word"], "left")
        .filter("count IS NOT NULL OR rank IS DISTINCT FROM previous_rank")
        .selectExpr(
            "tick",
            "word",
            "coalesce(count, previous_count) AS count",
            "rank",
            "previous_rank",
        )
    )
