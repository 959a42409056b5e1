"""Mixing sources to target weights, exact to the token. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from tagpulse.llm.steps import all_columns, row_hash, shuffle_partitions, unpack_row
from tagpulse.operators.ranking import with_position
from tagpulse.scratch import materialize

# Takes one row per source and adds its ``weight``.
Weights = Callable[[DataFrame], DataFrame]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)).cast(
        "bigint"
    )


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its word number ``count``."""
    return array_join(
        F.slice(
            split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
            1,
            count.cast("int"),
        ),
        "",
    )


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weights by the name of the source; ``None`` names the null source."""

    def weigh(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return weigh


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Deal out ``pattern`` again and again over the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        turn = ((col("position") - 1) % len(pattern)).cast("int")
        placed = with_position(sources, ["source IS NULL", "source"])
        return placed.withColumn(
            "weight", lit([float(weight) for weight in pattern])[turn]
        ).drop("position")

    return weigh


@dataclass(frozen=True)
class Mixture:
    """Sources share ``volume`` times the size of the corpus by ``weights``; none is read over ``max_epochs`` times."""

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def targets(self, sources: DataFrame) -> DataFrame:
        """Add each source's ``target`` to ``(source, source_size)``.

        What a full source cannot take is shared among the others by weight, until none is over its limit.
        """
        weighed = materialize(self.weights(sources))
        size = col("source_size")
        weight = greatest("weight", lit(0.0))
        limit = size * float(self.max_epochs)
        per_weight, full_before = 0.0, -1
        while True:
            full = weight * per_weight > limit
            state = weighed.agg(
                count_if(full).alias("full"),
                (
                    F.sum(size) * float(self.volume)
                    - F.sum(when(full, limit).otherwise(0.0))
                ).alias("to_share"),
                F.sum(when(~full, weight)).alias("open_weight"),
            ).first()
            if state.full <= full_before or not state.open_weight:
                return weighed.select(
                    "source",
                    "source_size",
                    least(weight * per_weight, limit).alias("target"),
                )
            per_weight = state.to_share / state.open_weight
            full_before = state.full


def allocate(rows: DataFrame, mixture: Mixture, size: Column) -> DataFrame:
    """``rows`` with ``size``, ``source_size``, ``target`` and ``taken``, which replace columns of those names.

    ``rows`` need ``doc_id`` and ``source``; ``size`` is their count of tokens. A source's budget is its
    target, rounded. It is met by as many whole epochs as fit, and then by the rows in the order of a
    hashed key until the budget is spent, so one row per source may be taken in part. ``taken`` counts
    a row's tokens in the mix, repeats included, and does not depend on how the input is partitioned.

    Null is a source like any other, and a null or negative size is 0. A source without weight or tokens
    gives nothing. Repeated rows and rows with a null id each count, and no rows give no rows.
    """
    added = {name: col(name) for name in ("size", "source_size", "target", "taken")}
    return unpack_row(_allocate(rows, mixture, size), "row", **added)


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The mix itself by word counts, in the columns of ``docs``: each document once for every epoch that takes it.

    The document at which a source's budget ends is cut after the last word taken, and its ``n_chars``,
    if there is such a column, follows. Documents without words are left out. Otherwise as ``allocate``.
    """
    taken = _allocate(docs, mixture, word_count("text")).filter("taken > 0")
    epochs = taken.select(
        "row", "size", expr("explode(sequence(taken, 1, -size)) AS words_left")
    )
    cut = first_words(col("row.text"), col("words_left"))
    partial = col("row").withField("text", cut)
    if "n_chars" in docs.columns:
        partial = partial.withField(
            "n_chars", length(cut).cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("words_left") < col("size"), partial).otherwise(col("row"))
    return epochs.select(inline(array(row)))


def _allocate(rows: DataFrame, mixture: Mixture, size: Column) -> DataFrame:
    """Two-level prefix sums: each range of keys sums its own rows, and starts where the ranges before it end.

    Keys are uniform, so their leading bits cut every source, however large, into even ranges.
    """
    range_bits = (4 * shuffle_partitions(rows.sparkSession)).bit_length()
    keyed = (
        rows.select(
            struct(*all_columns(rows)).alias("row"),
            # Structs that hold null are equal, so joins keep the null source.
            struct("source").alias("origin"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            row_hash(rows).alias("tie"),
        )
        .withColumn("key", xxhash64(lit(mixture.seed), "row.doc_id", "size"))
        .withColumn("key_range", shiftright("key", 64 - range_bits))
    )
    ranges = materialize(
        keyed.groupBy("origin", "key_range").agg(F.sum("size").alias("range_size"))
    )
    sources = ranges.groupBy("origin.source").agg(
        F.sum("range_size").alias("source_size")
    )
    targets = mixture.targets(sources).selectExpr(
        "struct(source) AS origin", "source_size", "target"
    )

    so_far = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    range_start = F.sum("range_size").over(
        so_far.partitionBy("origin").orderBy("key_range")
    ) - col("range_size")
    in_range = F.sum("size").over(
        so_far.partitionBy("origin", "key_range").orderBy("key", "tie")
    ) - col("size")
    return (
        keyed.withColumn("in_range", in_range)
        .join(
            ranges.withColumn("range_start", range_start).join(targets, "origin"),
            ["origin", "key_range"],
        )
        .selectExpr(
            "*", "bigint(round(target)) AS budget", "greatest(source_size, 1) AS epoch"
        )
        .selectExpr(
            "row",
            "size",
            "source_size",
            "target",
            "budget div epoch * size + least(size, greatest(budget % epoch - range_start - in_range, 0)) AS taken",
        )
    )
