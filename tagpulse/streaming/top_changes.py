"""Change log of the running top ten tags, for dashboards that receive pushed updates instead of polling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    greatest,
    lit,
    timestamp_seconds,
    when,
)

from tagpulse.functions.clock import period_number
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.leaderboard import leaderboard_changes
from tagpulse.operators.mentions import explode_mentions
from tagpulse.operators.ranking import MOST_MENTIONED, top_list
from tagpulse.scratch import materialize, scratch_scope
from tagpulse.sources.messages import posts_in
from tagpulse.store.results import ResultStore
from tagpulse.store.table import LoadId
from tagpulse.store.upserts import KeyedTable
from tagpulse.streaming.runner import StreamJob, TableSink

# Per-tag state: count over closed ticks (logged), mentions in the open tick (waiting) and top-k membership (leads).
_STATE_SCHEMA = "word STRING, logged BIGINT, waiting BIGINT, tick BIGINT, leads BOOLEAN"
_COUNTERS = CounterSpec(keys=("word",), sums=("logged", "waiting"), latest=("tick",))
_LOG_SCHEMA = "tick TIMESTAMP, word STRING, count BIGINT, rank INT, previous_rank INT"


class TopTagsChangeLog:
    """Logs ``leaderboard_changes`` at each multiple of ``tick_seconds``, counting mentions received strictly before it.

    A tick is logged only once a later message closes it, so micro-batches need not align with ticks.
    Out-of-order messages are counted in the currently open tick.
    """

    def __init__(self, store: ResultStore, k: int = 10, tick_seconds: int = 5):
        self.log = store.log("top_changes", _LOG_SCHEMA)
        self._k, self._tick_seconds = k, tick_seconds
        self._state = store.open(
            "top_changes_state",
            _STATE_SCHEMA,
            partial(KeyedTable, keys=["word"], combine=_COUNTERS.total),
        )

    def job(self) -> StreamJob:
        return StreamJob(
            "top_changes",
            lambda messages: messages,
            TableSink(self._on_batch),
            self._tick_seconds,
        )

    def finish(self) -> None:
        """Flush the open tick to the log at the end of the stream."""
        with scratch_scope():
            pending = self._state.read().filter("waiting > 0")
            if (tick := pending.agg(F.max("tick")).first()[0]) is not None:
                self._advance(
                    pending.select("word", "tick", "waiting").limit(0),
                    tick + 1,
                    LoadId(f"end at {tick}"),
                )

    def _on_batch(self, messages: DataFrame, load_id: LoadId) -> bool:
        tick = (period_number("received_at", self._tick_seconds) + 1).alias("tick")
        if (
            self._state.includes(load_id)
            or (latest_tick := messages.agg(F.max(tick)).first()[0]) is None
        ):
            return False
        with scratch_scope():
            updates = (
                explode_mentions(posts_in(messages))
                .groupBy("word", tick)
                .agg(count("*").alias("waiting"))
            )
            return self._advance(materialize(updates), latest_tick, load_id)

    def _advance(self, updates: DataFrame, latest_tick: int, load_id: LoadId) -> bool:
        """Log the ticks before ``latest_tick``. State is updated last, so a retry before then logs the same rows."""
        stored = self._state.read()
        is_active = expr("leads OR waiting > 0")
        prior = materialize(
            stored.filter(is_active).union(
                stored.filter(~is_active).join(updates, "word", "left_semi")
            )
        )
        prev_open_tick = lit(prior.agg(F.max("tick")).first()[0]).cast("bigint")
        open_tick = greatest(prev_open_tick, lit(latest_tick))

        def union_updates(state: DataFrame) -> DataFrame:
            combined = state.drop("leads").unionByName(
                updates.withColumn("logged", lit(0))
            )
            return combined.withColumn("tick", greatest("tick", prev_open_tick))

        counts = (
            union_updates(prior)
            .filter(col("tick") < open_tick)
            .groupBy("word", "tick")
            .sum("logged", "waiting")
        )
        counts = counts.toDF("word", "tick", "logged", "waiting")
        cumsum = F.sum(col("logged") + col("waiting")).over(
            Window.partitionBy("word").orderBy("tick")
        )
        totals = materialize(
            counts.withColumn("count", cumsum)
            .filter("waiting > 0")
            .select("tick", "word", "count")
        )
        changes = leaderboard_changes(
            prior.filter("logged > 0").withColumnRenamed("logged", "count"),
            totals,
            self._k,
        )
        self.log.append(
            changes.withColumn(
                "tick", timestamp_seconds(col("tick") * self._tick_seconds)
            ),
            load_id,
        )

        def compute_next_state(state: DataFrame) -> DataFrame:
            flushed = when(col("tick") < open_tick, col("waiting")).otherwise(0)
            new_cols = {
                "logged": col("logged") + flushed,
                "waiting": col("waiting") - flushed,
                "tick": open_tick,
            }
            tags = materialize(
                _COUNTERS.total(union_updates(state).withColumns(new_cols))
            )
            top_k = top_list(
                tags.selectExpr("word", "logged AS count"), self._k, MOST_MENTIONED
            ).select("entries.word")
            return tags.withColumn("leads", array_contains(top_k.scalar(), col("word")))

        return self._state.update(updates, compute_next_state, load_id, also=is_active)
