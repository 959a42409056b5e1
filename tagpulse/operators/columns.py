"""Projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain ``withColumn``, every filter on the new column gets its own copy of the expression,
    including the filters that Spark infers for ``explode``. A generator blocks this predicate pushdown.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))
