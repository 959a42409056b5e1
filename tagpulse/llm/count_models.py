"""Document scoring with models backed by count tables of any size.

A model maps a text to 64-bit keys, and a text's measures are sums over its keys. The measures of the most
frequent keys are broadcast, so those keys are never shuffled. All other keys are joined to the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, monotonically_increasing_id

from tagpulse.llm.arrays import KeyIndex, find_runs
from tagpulse.llm.words import chunk_bounds
from tagpulse.llm.workers import (
    CHUNK_BYTES,
    arrow_schema,
    prepare_workers,
    make_text_udf,
)
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize, short_lived_shuffles

# Maps texts to a flat array of keys and the offsets at which each text's keys start. Every text has at least one key.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1 << 19
# A task merges its buffered counts once they exceed this many keys, and flushes if over half this many remain.
KEYS_PER_TASK = 1 << 21


class CountModel(Protocol):
    keys_of: KeyExtractor
    counts: DataFrame
    measures: str

    def measure(self, keys: DataFrame) -> DataFrame:
        """Add the ``measures`` schema's columns to distinct ``(key, uses)`` rows, including keys unseen in training."""


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_runs(keys)[0]
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count the keys in all texts of ``docs`` and return a materialized ``(key, count)`` table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_bounds(batch["text"], CHUNK_BYTES)
        ):
            buffer.append(np.unique(extract_keys(texts)[0], return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > KEYS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > KEYS_PER_TASK // 2:
                    yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), ["key", "count"])

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key BIGINT, count BIGINT"
    )
    with short_lived_shuffles(docs.sparkSession):
        # Counts are already combined per task, so repartition first to skip Spark's map-side aggregation.
        return materialize(
            partial_counts.repartition("key")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )


def _most_frequent_keys(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent keys as ``(key, uses)``, using a small histogram for the cutoff."""
    binned = counts.selectExpr(
        "key", "count AS uses", "floor(8 * log2(count)) AS grade"
    )
    histogram = sorted(
        map(tuple, binned.groupBy("grade").count().collect()), reverse=True
    )
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= limit
    ]
    return binned.filter(col("grade").isin(top_bins)).drop("grade")


def _score_common_keys(model: CountModel, limit: int) -> Column:
    """Return a struct of the measures summed over a text's broadcast keys, with its other keys in a ``rare`` array."""
    spark = model.counts.sparkSession
    schema = arrow_schema(model.measures)
    common = (
        model.measure(_most_frequent_keys(model.counts, limit))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    # A lookup miss (position -1) selects the trailing zero, so rare keys contribute nothing at this stage.
    values = {
        field.name: np.append(common[field.name].to_numpy(), 0) for field in schema
    }
    broadcast_lookup = spark.sparkContext.broadcast(
        (KeyIndex(common["key"].to_numpy()), values)
    )
    extract_keys = model.keys_of

    def sum_measures(texts: pa.Array) -> dict:
        (index, measures), (keys, offsets) = broadcast_lookup.value, extract_keys(texts)
        positions = index.find(keys)
        misses = np.flatnonzero(positions < 0)
        sums = {
            name: np.add.reduceat(measure[positions], offsets[:-1])
            for name, measure in measures.items()
        }
        return {
            **sums,
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(misses, offsets).astype(np.int32), keys[misses]
            ),
        }

    return make_text_udf(spark, sum_measures, f"{model.measures}, rare ARRAY<BIGINT>")(
        "text"
    )


def score_documents(
    docs: DataFrame, *models: CountModel, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and every model's measures for each row of ``docs``, in one pass over the texts.

    At most ``broadcast_keys`` keys of each model are broadcast; results do not depend on that number.
    Null text is scored as empty text, and long texts are not truncated. Duplicate rows and rows with null IDs
    are scored independently, extra columns are ignored, and empty input gives an empty result.
    """
    partial_scores = materialize(
        docs.select(
            "doc_id",
            expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
            *(
                _score_common_keys(model, broadcast_keys).alias(f"model{i}")
                for i, model in enumerate(models)
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    scored, total_exprs = partial_scores, []
    for i, model in enumerate(models):
        names = arrow_schema(model.measures).names
        rare_keys = partial_scores.select("row", explode(f"model{i}.rare").alias("key"))
        key_measures = materialize(
            model.measure(rare_keys.groupBy("key").agg(count("*").alias("uses")))
        )
        joined = HotKeys.among(key_measures, "key", "uses").join(
            rare_keys, key_measures.drop("uses"), "key", salt="row"
        )
        scored = scored.join(
            joined.groupBy("row").agg(*(F.sum(name).alias(name) for name in names)),
            "row",
            "left",
        )
        total_exprs += [
            f"model{i}.{name} + coalesce({name}, 0) AS {name}" for name in names
        ]
    return scored.selectExpr("doc_id", "n_bytes", *total_exprs)
