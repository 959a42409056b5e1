"""Top-k lists and full rankings that never sort a whole table or group in one task.

An *order* is a sequence of SQL expressions sorted ascending, such as ``("-count", "word")``.
It must end with the rows' unique key so that ties are broken deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, row_number

from tagpulse.scratch import materialize

SortOrder = Sequence[str]

MOST_MENTIONED: SortOrder = ("-count", "word")
LEAST_MENTIONED: SortOrder = ("count", "word")

# monotonically_increasing_id() stores the row number in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def _sort_keys(order: SortOrder) -> list[Column]:
    return [expr(key) for key in order]


def top_list(
    df: DataFrame, k: int, order: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return one row with the top ``k`` rows as a sorted ``entries`` array, plus ``aggregates`` over them."""
    entries = expr(
        f"sort_array(collect_list(struct(struct({', '.join(order)}), struct(*) AS entry))).entry"
    )
    agg_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        df.orderBy(*_sort_keys(order)).limit(k).agg(entries.alias("entries"), *agg_cols)
    )


def top(df: DataFrame, k: int, order: SortOrder, **aggregates: Column) -> DataFrame:
    """Return the top ``k`` rows, each with its ``rank`` and the ``aggregates`` computed over those rows."""
    top_rows = top_list(df, k, order, **aggregates).selectExpr(
        "posexplode(entries)", *aggregates
    )
    return top_rows.selectExpr("pos + 1 AS rank", "col.*", *aggregates)


def top_per_group(
    df: DataFrame, by: Sequence[str], k: int, order: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit in each task before the shuffle, so a skewed group is not shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*_sort_keys(order)))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def with_position(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global 1-based row number as ``position``.

    Rows are range-partitioned on all sort keys, which also splits long runs of tied counts. Each
    partition numbers its own rows and is offset by the sizes of the preceding partitions. The partitions
    are materialized first, because their bounds are sampled and would change on re-evaluation.
    """
    keys = _sort_keys(order)
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = materialize(
        partitioned.withColumn("position", monotonically_increasing_id())
    )
    local_position = expr(f"position % {1 << _ROW_BITS} + 1")
    if len(numbered.inputFiles()) == 1:
        return numbered.withColumn("position", local_position)
    partition_id = expr(f"int(shiftright(position, {_ROW_BITS}))")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered.withColumn("position", partition_offset + local_position)


def with_rank(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank``, either globally or within a few large groups such as days."""
    numbered = with_position(df, [*by, *order])
    if not by:
        return numbered.selectExpr("* EXCEPT (position)", "int(position) AS rank")
    starts = materialize(numbered.groupBy(*by).agg(F.min("position").alias("start")))
    return numbered.join(starts, list(by)).selectExpr(
        "* EXCEPT (position, start)", "int(position - start + 1) AS rank"
    )
