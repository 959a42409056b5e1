"""Salted joins for skewed data, where one key, such as the most popular tag, may have a large share of all rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

HOT_KEY_MIN_ROWS = 500_000
# For any distribution, a key outside the 1,000 most frequent has less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
LANES = 256


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys whose rows are distributed across salt buckets (the ``lane`` column)."""

    values: tuple = ()

    @classmethod
    def among(
        cls, key_counts: DataFrame, key: str, count_col: str, largest: int | None = None
    ) -> HotKeys:
        """Detect hot keys from a table with one row per ``key`` and its row count in ``count_col``.

        Pass the ``largest`` count, if known, to skip the scan when no key can be hot.
        """
        if largest is not None and largest < HOT_KEY_MIN_ROWS:
            return cls()
        hot_keys = (
            key_counts.filter(f"{count_col} >= {HOT_KEY_MIN_ROWS}")
            .orderBy(desc(count_col))
            .limit(MAX_HOT_KEYS)
        )
        return cls(tuple(row[key] for row in hot_keys.select(key).collect()))

    def join_columns(self, key: str) -> list[str]:
        return [key, "lane"] if self.values else [key]

    def scatter(self, facts: DataFrame, key: str, salt: Column | str) -> DataFrame:
        """Assign each hot-key row to a salt bucket by hashing ``salt``, so that retries are deterministic."""
        if not self.values:
            return facts
        return facts.withColumn(
            "lane", when(self.holds(key), pmod(F.hash(salt), LANES)).otherwise(0)
        )

    def replicate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's lookup row across all salt buckets."""
        if not self.values:
            return lookup
        max_bucket = when(self.holds(key), LANES - 1).otherwise(0)
        return lookup.withColumn("lane", explode(sequence(lit(0), max_bucket)))

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        key: str,
        salt: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``facts`` to a ``lookup`` with one row per key. Right and full joins are not supported."""
        joined = self.scatter(facts, key, salt).join(
            self.replicate(lookup, key), self.join_columns(key), how
        )
        return joined.drop("lane")

    def holds(self, key: str) -> Column:
        return col(key).isin(*self.values)
