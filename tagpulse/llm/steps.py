"""DataFrame helpers for corpus jobs: sizing partitions, freeing disk space, and hashing and unpacking rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize

ROWS_PER_TASK = 250_000


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(
    spark: SparkSession, total_size: int, target_size: int, per_core: int = 1
) -> int:
    """Return the number of groups needed to keep each near or below ``target_size``, at least ``per_core`` per core."""
    return max(
        math.ceil(total_size / target_size),
        per_core * spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class IterationWriter:
    """Materializes a loop's intermediate tables, with the task count sized to their rows rather than the corpus."""

    tasks: int

    @classmethod
    def for_rows(cls, spark: SparkSession, row_count: int) -> IterationWriter:
        return cls(group_count(spark, row_count, ROWS_PER_TASK))

    def write(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.tasks))

    def write_unless_empty(self, df: DataFrame) -> DataFrame | None:
        materialized = self.write(df)
        return None if materialized.isEmpty() else materialized


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find the values of ``key`` that are frequent enough in ``df`` to require a salted join."""
    return HotKeys.among(df.groupBy(key).count(), key, "count")


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoting their names to handle special characters."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def row_hash(df: DataFrame) -> Column:
    """Hash the whole row, for use as a final tie-breaker when sorting."""
    return xxhash64(*(column.cast("string") for column in all_columns(df)))


def unpack_row(df: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of ``struct_col`` followed by ``extra_cols``, which replace fields of the same name."""
    fields = (
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    )
    return df.select(
        *(F.col(struct_col)[name].alias(name) for name in fields),
        *(col.alias(name) for name, col in extra_cols.items()),
    )
