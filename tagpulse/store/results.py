"""The eight result tables: four count tables, each with a summary for the dashboard.

Backfills, incremental loads and streams all write through ``ResultStore``, so any of them can resume
from where another stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tagpulse.functions.tags import ALNUM, strip_non_tags
from tagpulse.operators import digests
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.hours import HOUR_COUNTERS, hour_tallies
from tagpulse.operators.mentions import filter_posts_with_hash_sign, tagged_posts
from tagpulse.operators.pairs import PAIR_COUNTERS, partial_pair_counts
from tagpulse.operators.trends import TAG_COUNTERS, rank_tags, tag_tallies
from tagpulse.operators.upkeep import exclude_rolled_up_windows, take_back
from tagpulse.operators.velocity import (
    WINDOW_COUNTERS,
    newest_windows,
    explode_window_mentions,
)
from tagpulse.parallel import map_concurrently, run_concurrently
from tagpulse.scratch import materialize, new_scratch_path, scratch_scope
from tagpulse.store.log import ResultLog
from tagpulse.store.table import LoadId, ResultTable, Transform
from tagpulse.store.upserts import HourlyTable, KeyedTable


@dataclass(frozen=True)
class SummaryTable:
    """A small table overwritten after every load. ``derive`` computes it from a table's digest and changes."""

    name: str
    schema: str
    derive: Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class CountTable:
    """A table of running counts.

    ``tally`` maps posts to partial counts and ``counters`` defines how they are aggregated. ``digest`` precomputes
    the summary's input. ``finish`` is a transform that needs all rows, such as ranking, and is applied on read.
    """

    name: str
    schema: str
    counters: CounterSpec
    tally: Callable[..., DataFrame]
    digest: Transform | None = None
    summary: SummaryTable | None = None
    finish: Transform | None = None

    @property
    def is_windowed(self) -> bool:
        return "window_start" in self.counters.keys

    def count(self, posts: DataFrame) -> DataFrame:
        return self.counters.total(self.tally(posts))

    def without_summary(self) -> CountTable:
        return replace(self, summary=None)


_TAG_COUNT_TYPE = "STRUCT<word: STRING, count: BIGINT>"
_WINDOW_COUNT_SCHEMA = (
    "word STRING, window_start TIMESTAMP, window_end TIMESTAMP, window_count BIGINT"
)

ANALYTICS_SUMMARY = SummaryTable(
    "analytics_summary",
    "total_mentions BIGINT, unique_hashtags BIGINT, avg_count DOUBLE, std_dev DOUBLE, median DOUBLE, p25 BIGINT,"
    f" p75 BIGINT, most_popular {_TAG_COUNT_TYPE}, least_popular {_TAG_COUNT_TYPE}, top5 ARRAY<{_TAG_COUNT_TYPE}>,"
    f" bottom5 ARRAY<{_TAG_COUNT_TYPE}>, updated_at TIMESTAMP",
    digests.tag_summary,
)
VELOCITY_ALERTS = SummaryTable(
    "velocity_alerts",
    "rank INT, word STRING, window_start TIMESTAMP, current_count BIGINT, previous_count BIGINT, pct_change DOUBLE,"
    " updated_at TIMESTAMP",
    digests.window_summary,
)
PEAK_HOURS = SummaryTable(
    "peak_hours",
    "peak_hour INT, peak_count BIGINT, hour_chart ARRAY<BIGINT>, updated_at TIMESTAMP",
    digests.hour_summary,
)
COOCCURRENCE_SUMMARY = SummaryTable(
    "cooccurrence_summary",
    "rank INT, tag_a STRING, tag_b STRING, count BIGINT, updated_at TIMESTAMP",
    digests.pair_summary,
)

# Tag totals without a rank or summary, and a variant for case-sensitive alphanumeric tags.
TAG_TOTALS = CountTable(
    "tag_totals",
    "word STRING, count BIGINT, last_seen TIMESTAMP",
    TAG_COUNTERS,
    tag_tallies,
)
RAW_TAG_TOTALS = replace(
    TAG_TOTALS, name="raw_tag_totals", tally=partial(tag_tallies, grammar=ALNUM)
)

TRENDS = replace(
    TAG_TOTALS,
    name="trends",
    digest=digests.tag_digest,
    summary=ANALYTICS_SUMMARY,
    finish=rank_tags,
)
TRENDING_WINDOWS = CountTable(
    "trending_windows",
    f"{_WINDOW_COUNT_SCHEMA}, recorded_at TIMESTAMP",
    replace(WINDOW_COUNTERS, latest=(*WINDOW_COUNTERS.latest, "recorded_at")),
    lambda posts: explode_window_mentions(posts).withColumn(
        "recorded_at", current_timestamp()
    ),
    digests.window_digest,
    VELOCITY_ALERTS,
)
HOURLY_STATS = CountTable(
    "hourly_stats",
    "hour INT, word STRING, count BIGINT, last_updated TIMESTAMP",
    HOUR_COUNTERS,
    hour_tallies,
    digests.hour_digest,
    PEAK_HOURS,
)
COOCCURRENCE = CountTable(
    "cooccurrence",
    "tag_a STRING, tag_b STRING, count BIGINT, last_seen TIMESTAMP",
    PAIR_COUNTERS,
    lambda posts, by=(): partial_pair_counts(tagged_posts(posts), by),
    digests.pair_digest,
    COOCCURRENCE_SUMMARY,
)
COUNT_TABLES = (TRENDS, TRENDING_WINDOWS, HOURLY_STATS, COOCCURRENCE)
RESULT_TABLES = (*COUNT_TABLES, *(table.summary for table in COUNT_TABLES))


def _materialize_tags_and_times(posts: DataFrame, *extra_cols: Column) -> DataFrame:
    """Materialize only the tags, event times and ``extra_cols``, so the full text is read once for all four counts."""
    return materialize(
        filter_posts_with_hash_sign(posts).select(
            strip_non_tags("text").alias("text"), "event_time", *extra_cols
        )
    )


def materialize_reduced_posts(posts: DataFrame) -> DataFrame:
    """Materialize the parts of ``posts`` that backfills and retractions need, for a job that runs more than one."""
    return _materialize_tags_and_times(posts, col("author"))


class ResultStore:
    """The result tables under one output directory, each in a subdirectory named after the table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: dict[tuple[str, str], ResultTable] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> ResultStore:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "results"))

    def open(
        self,
        name: str,
        schema: str,
        table_factory: Callable[..., ResultTable] = ResultTable,
    ) -> ResultTable:
        if (name, schema) not in self._tables:
            self._tables[name, schema] = table_factory(
                self.spark, f"{self.path}/{name}", schema
            )
        return self._tables[name, schema]

    def log(self, name: str, schema: str) -> ResultLog:
        return ResultLog(self.spark, f"{self.path}/{name}", schema)

    def table(self, spec: CountTable | SummaryTable) -> ResultTable:
        if isinstance(spec, SummaryTable):
            factory = ResultTable
        elif spec.is_windowed:
            factory = partial(
                HourlyTable,
                time="window_start",
                combine=spec.counters.total,
                keys=spec.counters.keys,
            )
        else:
            factory = partial(
                KeyedTable,
                keys=spec.counters.keys,
                combine=spec.counters.total,
                digest=spec.digest,
            )
        return self.open(spec.name, spec.schema, factory)

    def newest_windows(self, spec: CountTable) -> KeyedTable | None:
        """Return the side table of each tag's latest windows, if ``spec`` has one, so alerts never scan the history."""
        if not (spec.is_windowed and spec.digest):
            return None
        factory = partial(
            KeyedTable,
            keys=WINDOW_COUNTERS.keys,
            combine=newest_windows,
            digest=spec.digest,
            group=["word"],
        )
        return self.open(f"newest_{spec.name}", _WINDOW_COUNT_SCHEMA, factory)

    def read(self, spec: CountTable | SummaryTable) -> DataFrame:
        df = self.table(spec).read()
        return spec.finish(df) if isinstance(spec, CountTable) and spec.finish else df

    def restore(self, spec: CountTable, counts: DataFrame) -> None:
        """Initialize a table from externally stored counts. The summary is refreshed on the next change."""
        add_missing_columns = partial(
            self.table(spec).read().limit(0).unionByName, allowMissingColumns=True
        )
        self.revise(
            spec.without_summary(), lambda _: add_missing_columns(counts), afresh=True
        )

    def add(self, spec: CountTable, posts: DataFrame, load_id: LoadId) -> bool:
        """Upsert the counts of ``posts`` and refresh the summary. Return False if the load was already applied.

        Each table tracks its own applied loads, so a retry after a crash performs only the missing writes.
        """
        table = self.table(spec)
        latest_table = self.newest_windows(spec)

        def finalize_load(changed: bool) -> bool:
            self.refresh_summary(spec, load_id)
            return changed

        def update_latest_windows() -> bool:
            # The new counts are already materialized, and ``upsert`` would write them a second time.
            counts = new_counts.select(
                *WINDOW_COUNTERS.keys, *WINDOW_COUNTERS.sums, *WINDOW_COUNTERS.latest
            )
            return finalize_load(
                latest_table.update(
                    counts,
                    lambda stored: newest_windows(stored.unionByName(counts)),
                    load_id,
                )
            )

        with scratch_scope():
            new_counts = (
                materialize(spec.count(posts))
                if spec.is_windowed
                else spec.tally(posts)
            )
            if latest_table is None:
                return finalize_load(table.upsert(new_counts, load_id))
            return any(
                run_concurrently(
                    self.spark,
                    lambda: table.upsert(new_counts, load_id),
                    update_latest_windows,
                )
            )

    def revise(
        self,
        spec: CountTable,
        transform: Transform,
        load_id: LoadId | None = None,
        afresh: bool = False,
    ) -> None:
        """Rewrite a count table with ``transform`` (see ``ResultTable.rewrite``) and refresh its summary."""
        self.table(spec).rewrite(transform, load_id, afresh)
        self._follow(spec, load_id, afresh)

    def backfill(
        self, posts: DataFrame, load_id: LoadId | None = None, is_reduced: bool = False
    ) -> None:
        """Rebuild all eight tables from ``posts``, idempotently if given a ``load_id``. Resets the named-load history.

        Set ``is_reduced`` if the posts come from ``materialize_reduced_posts``, to avoid materializing them again.
        """
        if all(self.table(spec.summary).includes(load_id) for spec in COUNT_TABLES):
            return
        with scratch_scope():
            reduced = posts if is_reduced else _materialize_tags_and_times(posts)

            def rebuild(spec: CountTable) -> None:
                self.revise(spec, lambda _: spec.count(reduced), load_id, afresh=True)

            map_concurrently(self.spark, rebuild, COUNT_TABLES)

    def retract_account(
        self, posts: DataFrame, author: str, is_reduced: bool = False
    ) -> None:
        """Idempotently subtract only this author's share of the already counted ``posts`` from all eight tables.

        See ``backfill`` for ``is_reduced``.
        """
        load_id = LoadId(f"retraction of {author}")
        is_retracted = col("author").eqNullSafe(author).alias("withdrawn")
        with scratch_scope():
            reduced = (
                posts.select("text", "event_time", is_retracted)
                if is_reduced
                else _materialize_tags_and_times(posts, is_retracted)
            )
            author_posts = materialize(reduced.filter("withdrawn"))
            other_posts = reduced.filter("NOT withdrawn")

            def apply_retraction(spec: CountTable) -> None:
                table = self.table(spec)
                retracted = materialize(spec.count(author_posts))
                subtract = partial(
                    take_back, withdrawn=retracted, counters=spec.counters
                )
                if spec.is_windowed:
                    table.update(retracted, partial(subtract, remaining=None), load_id)
                else:
                    table.update(
                        retracted,
                        partial(subtract, remaining=spec.tally(other_posts)),
                        load_id,
                        rereads=True,
                    )
                self._follow(spec, load_id)

            map_concurrently(self.spark, apply_retraction, COUNT_TABLES)

    def settle(self, spec: CountTable) -> None:
        """Compact a large load into the base rows, so that subsequent small batches stay cheap."""
        self._summarised(spec).settle()

    def refresh_summary(
        self, spec: CountTable, load_id: LoadId | None, afresh: bool = False
    ) -> None:
        """Recompute the table's summary, if it has one. No summary is written before the first mention."""
        if spec.summary is None:
            return
        summary = self.table(spec.summary)
        table = self._summarised(spec)

        def compute_summary(_: DataFrame) -> DataFrame:
            summary_df = spec.summary.derive(*table.digest_and_changes())
            if "certain" in summary_df.columns and table.digest_is_behind():
                arrow_table = summary_df.toArrow()
                if not all(arrow_table["certain"].to_pylist()):
                    table.settle()
                    return compute_summary(summary_df)
                summary_df = self.spark.createDataFrame(arrow_table).coalesce(1)
            return summary_df.withColumn("updated_at", current_timestamp())

        if summary.exists() or not table.read().isEmpty():
            summary.rewrite(compute_summary, load_id, afresh)

    def _summarised(self, spec: CountTable) -> KeyedTable:
        return self.newest_windows(spec) or self.table(spec)

    def _follow(
        self, spec: CountTable, load_id: LoadId | None, afresh: bool = False
    ) -> None:
        """Refresh a table's derived tables after a change that may have decreased any count."""
        if latest_table := self.newest_windows(spec):
            latest_table.rewrite(
                lambda _: newest_windows(
                    exclude_rolled_up_windows(self.table(spec).read())
                ),
                load_id,
                afresh,
            )
        self.refresh_summary(spec, load_id, afresh)
