"""A single-hash Bloom filter that finds, without a shuffle, the rows of a large table that cannot match a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from tagpulse.scratch import materialize

# The bitmap uses 32 bits per row, up to this many 64-bit words. Beyond that, the false positive rate rises.
MAX_FILTER_WORDS = 1 << 20


def might_contain(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Column:
    """Return a predicate that is true where the ``keys`` columns match a row of ``df`` in type and value.

    False positives are possible but rare. Pass ``row_count``, if known, to avoid an extra scan of ``df``.
    """
    num_words = min(
        (df.count() if row_count is None else row_count) // 2 + 1, MAX_FILTER_WORDS
    )
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * num_words})"
    word_index = expr(f"int({bit_index} DIV 64)")
    mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    masks = (
        df.sparkSession.range(num_words, numPartitions=1)
        .selectExpr("id", "0L AS bits")
        .union(df.select(word_index, mask))
    )
    sorted_words = expr("sort_array(collect_list(struct(id, bits))).bits AS bitmap")
    bitmap = materialize(
        masks.groupBy("id").agg(bit_or("bits").alias("bits")).agg(sorted_words)
    )
    return bitmap.scalar()[word_index].bitwiseAND(mask) != 0
