"""Additive counters.

Each count table is defined by its partial counts (*tallies*), whose keys may repeat, and by how they
are aggregated. They can be aggregated on their own or merged with stored rows, in one shuffle either way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class CounterSpec:
    """Aggregation spec: group by ``keys``, sum the ``sums`` columns and take the max of the ``latest`` columns.

    The aggregates are commutative and associative, so any split of the posts into loads gives the same
    totals, and each task pre-aggregates its rows for a hot key before the shuffle.
    """

    keys: tuple[str, ...]
    sums: tuple[str, ...]
    latest: tuple[str, ...] = ()

    def aggregates(self) -> list[Column]:
        return [
            *(expr(f"sum({name}) AS {name}") for name in self.sums),
            *(expr(f"max({name}) AS {name}") for name in self.latest),
        ]

    def total(self, df: DataFrame, *by: str) -> DataFrame:
        """Aggregate to one row per key, also grouping by any extra columns in ``by``."""
        return df.groupBy(*by, *self.keys).agg(*self.aggregates())

    def add(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Additive upsert: increment existing keys, insert new ones and leave the rest unchanged."""
        columns = [*self.keys, *self.sums, *self.latest]
        return self.total(
            existing.selectExpr(*columns).union(updates.selectExpr(*columns))
        )
