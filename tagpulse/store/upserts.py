"""Tables that support upserts by key without a full table rewrite.

In both, ``combine`` merges existing and new rows into one row per key, and a stored row always holds its key's total.
"""

from __future__ import annotations

from collections.abc import Container, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegerType, StructField, StructType

from tagpulse.functions.clock import HOUR, period_number
from tagpulse.operators.sieve import might_contain
from tagpulse.scratch import materialize
from tagpulse.store.table import (
    LoadId,
    ResultTable,
    Sections,
    Transform,
    TableVersion,
    cast_to_schema,
    create_empty_df,
)

# Number of writes between compactions, which merge a keyed table's changes into its snapshot.
SETTLE_EVERY = 100
# Files below this size are compacted when their hourly partition is rewritten, so small files do not accumulate.
SMALL_FILE_BYTES = 128 * 1024
# No timestamp falls in this hour, so its partition can be used to stage rows during a write.
_SENTINEL_HOUR = 1 << 62


class KeyedTable(ResultTable):
    """A merge-on-read table for keys with no update locality, such as tags.

    The *snapshot*, initially the first load, is unchanged between compactions. Loads write only the *changes*:
    rows retracted from the snapshot (``sign`` -1) and rows inserted since it was written (``sign`` 1).
    ``digest`` precomputes a small table whenever the snapshot is written, so summaries never scan the snapshot.
    Loads are joined to existing rows on ``group``, which defaults to ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Transform,
        digest: Transform | None = None,
        group: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._group = list(group or keys)
        self._combine = combine
        self._digest = digest
        self._changes_schema = StructType(
            [*self._schema, StructField("sign", IntegerType())]
        )

    def upsert(self, df: DataFrame, load: LoadId) -> bool:
        """Merge ``df``, which may contain duplicate keys, into the existing rows."""

        def write_sections(base: TableVersion, part: str) -> Sections:
            updates = cast_to_schema(df, self._schema)
            if base.sections:
                # Materialize so Spark knows the load is small and can join without shuffling the snapshot.
                updates = materialize(self._combine(updates))
            return self._updated(
                base,
                part,
                updates,
                lambda existing: self._combine(existing.unionByName(updates)),
            )

        return self._commit(write_sections, load)

    def update(
        self,
        updates: DataFrame,
        transform: Transform,
        load: LoadId,
        also: Column | None = None,
        rereads: bool = False,
    ) -> bool:
        """Apply ``transform`` to a subset of rows: at least those that match ``updates`` or satisfy ``also``.

        Set ``rereads`` if ``transform`` reads them in its own Spark job, to materialize them and avoid a second lookup.
        """
        return self._commit(
            lambda base, part: self._updated(
                base, part, updates, transform, also, rereads
            ),
            load,
        )

    def settle(self) -> None:
        """Compact the changes into the snapshot immediately. Useful after a large load."""
        self.rewrite(lambda df: df)

    def digest_is_behind(self) -> bool:
        return {"digest", "changes"} <= self._current().sections.keys()

    def digest_and_changes(self) -> tuple[DataFrame, DataFrame]:
        sections = self._current().sections
        return self._scan(sections, ["digest"], self._digest_schema), self._changes(
            sections
        )

    @cached_property
    def _digest_schema(self) -> StructType:
        return self._digest(create_empty_df(self._spark, self._schema)).schema

    def _changes(self, sections: Sections) -> DataFrame:
        return self._scan(sections, ["changes"], self._changes_schema)

    def _untouched(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return snapshot.join(
            changes.filter("sign < 0"), self._keys, "left_anti"
        ).selectExpr(*self._schema.names)

    def _rows(self, sections: Sections) -> DataFrame:
        changes = self._changes(sections)
        return self._untouched(self._scan(sections, ["rows"]), changes).union(
            changes.filter("sign > 0").drop("sign")
        )

    def _signed_rows(self, sections: Sections) -> DataFrame:
        return (
            self._scan(sections, ["rows"])
            .withColumn("sign", lit(1))
            .union(self._changes(sections))
        )

    def _write_all(self, df: DataFrame, part: str) -> Sections:
        sections = super()._write_all(df, part)
        if self._digest:
            sections |= self._write(
                self._digest(self._scan(sections, ["rows"])), part, "digest"
            )
        return sections

    def _updated(
        self,
        base: TableVersion,
        part: str,
        updates: DataFrame,
        transform: Transform,
        also: Column | None = None,
        rereads: bool = False,
    ) -> Sections:
        if not base.sections:
            return self._write_all(
                transform(create_empty_df(self._spark, self._schema)), part
            )
        snapshot = self._scan(base.sections, ["rows"])
        changes = self._changes(base.sections)
        matched = snapshot.join(updates.select(self._group), self._group, "left_semi")
        if also is not None:
            matched = matched.filter(~also.eqNullSafe(True)).unionByName(
                snapshot.filter(also)
            )
        to_retract = self._untouched(matched, changes)
        # All consumers reuse this materialized table or shuffle, so the snapshot is scanned and joined once. Spark
        # would optimize away a plain repartition after a shuffle join and sort the snapshot for each consumer.
        to_retract = (
            materialize(to_retract)
            if rereads
            else to_retract.hint("rebalance", *self._group)
        )
        inserts = cast_to_schema(
            transform(changes.filter("sign > 0").drop("sign").union(to_retract)),
            self._schema,
        )
        retractions = changes.filter("sign < 0").union(to_retract.selectExpr("*", "-1"))
        sections = base.sections | self._write(
            retractions.union(inserts.selectExpr("*", "1")), part, "changes"
        )
        return (
            sections
            if (base.number + 1) % SETTLE_EVERY
            else self._write_all(self._rows(sections), part)
        )


class HourlyTable(ResultTable):
    """A table partitioned by the hour of its ``time`` key, one section each. Loads rewrite only affected hours."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time: str,
        combine: Transform,
        keys: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._hour = period_number(time, HOUR)
        self._combine = combine
        self._keys = keys

    def upsert(self, df: DataFrame, load: LoadId) -> bool:
        """Merge ``df`` into the existing rows. It may contain duplicate keys and is evaluated several times.

        A few late rows can affect every partition. If the table has ``keys``, unaffected rows are
        copied from file to file without being shuffled or merged. The same pass stages the
        affected rows for merging, so each existing file is read once.
        """
        updates = cast_to_schema(df, self._schema)
        in_large_file = col("_metadata.file_size") >= SMALL_FILE_BYTES

        def merge_partitions(
            existing: DataFrame, part: str, update_count: int
        ) -> Sections:
            if (
                not (self._keys and existing.inputFiles())
                or existing.filter(in_large_file).isEmpty()
            ):
                return self._write_all(self._combine(existing.union(updates)), part)
            hour = when(
                might_contain(updates, self._keys, update_count), _SENTINEL_HOUR
            ).otherwise(self._hour)
            copied_sections = self._write_hours(
                existing.filter(in_large_file).withColumn("hour_no", hour), part
            )
            to_merge = existing.filter(~in_large_file).union(
                self._scan(copied_sections, [str(_SENTINEL_HOUR)])
            )
            sections = self._write_all(self._combine(to_merge.union(updates)), part)
            if staging_dir := sections.pop(str(_SENTINEL_HOUR), None):
                self._folder.discard(staging_dir)
            return sections

        return self._rewrite_hours(df, merge_partitions, load)

    def update(
        self,
        updates: DataFrame,
        transform: Transform,
        load: LoadId,
        also: Container[int] = (),
    ) -> bool:
        """Apply ``transform`` to the partitions affected by ``updates`` or listed in ``also`` (as epoch hours)."""
        return self._rewrite_hours(
            updates,
            lambda df, part, _: self._write_all(transform(df), part),
            load,
            also,
        )

    def _rewrite_hours(
        self,
        updates: DataFrame,
        rewrite_fn: Callable[[DataFrame, str, int], Sections],
        load: LoadId,
        also: Container[int] = (),
    ) -> bool:
        """Call ``rewrite_fn`` with the affected partitions' rows, the output part and the ``updates`` row count."""

        def write_sections(base: TableVersion, part: str) -> Sections:
            hourly_counts = dict(updates.groupBy(self._hour).count().collect())
            unchanged = {
                hour: path
                for hour, path in base.sections.items()
                if int(hour) not in hourly_counts and int(hour) not in also
            }
            existing = self._scan(
                base.sections, base.sections.keys() - unchanged.keys()
            )
            return unchanged | rewrite_fn(existing, part, sum(hourly_counts.values()))

        return self._commit(write_sections, load)

    def _write_all(self, df: DataFrame, part: str) -> Sections:
        return self._write_hours(self._by_hour(df), part)

    def _by_hour(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes a small partition to one file and splits a skewed one across several tasks.
        return (
            cast_to_schema(df, self._schema)
            .withColumn("hour_no", self._hour)
            .hint("rebalance", "hour_no")
        )

    def _write_hours(self, df: DataFrame, part: str) -> Sections:
        df.write.mode("append").partitionBy("hour_no").parquet(
            self._folder.path_of(part)
        )
        return {
            name.partition("=")[2]: f"{part}/{name}"
            for name in self._folder.names(f"{part}/hour_no=*")
        }
