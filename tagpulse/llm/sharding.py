"""Deterministic shuffling into shards, where each row's position can be computed from its row number."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, struct, xxhash64

from tagpulse.llm.arrays import mix64
from tagpulse.llm.steps import all_columns, row_hash, unpack_row
from tagpulse.llm.workers import prepare_workers
from tagpulse.operators.ranking import with_position
from tagpulse.scratch import materialize


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers in ``[0, size)``.

    A Feistel network permutes integers of an even bit width. A result of ``size`` or more is
    fed through it again ("cycle walking"), which takes at most four passes on average.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Invert ``forward``, returning the indices that map to ``positions``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * self.rounds), "<u8"
        )

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted.")
        half_bits = np.uint64(max((self.size - 1).bit_length() + 1, 2) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def _number_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(row, number)``, numbered from 0 in ``doc_id`` order, and the row count. Only keys are range-sorted."""
    # Hashes are never null, so the join and the window below share one shuffle of the rows.
    join_keys = {"id_hash": xxhash64("doc_id"), "content": row_hash(docs)}
    row = struct(*all_columns(docs)).alias("row")
    keyed = docs.select(
        row, "doc_id", *(column.alias(name) for name, column in join_keys.items())
    )
    positions = with_position(materialize(keyed.drop("row")), ["doc_id", "content"])
    offsets = positions.groupBy(*join_keys).agg((F.min("position") - 1).alias("first"))
    row_number = (
        col("first")
        + F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
        - 1
    )
    return (
        keyed.join(offsets, list(join_keys)).select("row", row_number.alias("number")),
        positions.count(),
    )


def _make_permutation_udf(permutation: FeistelPermutation) -> Callable:
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return arrow_udf(permute, "bigint")


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, ``slot`` and ``row_number`` to ``docs``, replacing any existing columns with those names.

    Rows are numbered from 0 by ``doc_id``, and ``FeistelPermutation(row_count, seed)`` maps row ``n`` to
    position ``slot * shards + shard``. Shard sizes therefore differ by at most one row, slots are contiguous,
    and the result does not depend on how the input is partitioned.

    Null ids sort first, and ties are broken by a hash of the row. Every row gets a unique position,
    including duplicates and rows with null, empty or very long text. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    prepare_workers(docs.sparkSession)
    numbered, row_count = _number_rows(docs)
    permuted = numbered.withColumn(
        "place", _make_permutation_udf(FeistelPermutation(row_count, seed))("number")
    )
    shard = expr(f"int(place % {shards})")
    slot = expr(f"place div {shards}")
    return unpack_row(permuted, "row", shard=shard, slot=slot, row_number=col("number"))


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to one new directory per shard, with file names sorting in slot order.

    Rows are range-partitioned by shard and slot, so even a large shard is written in parallel.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
