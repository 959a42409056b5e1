"""Benchmark decontamination: detect n-gram overlap between a corpus and evaluation benchmarks."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_union,
    col,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tagpulse.llm.arrays import expand_groups, build_list_array, group_offsets
from tagpulse.llm.steps import all_columns, unpack_row
from tagpulse.llm.words import ALPHANUMERIC_FOLDED, WordBatch, to_utf8_bytes
from tagpulse.llm.workers import make_text_udf
from tagpulse.llm.wu_manber import WuManber
from tagpulse.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text to index and broadcast per pass. Larger benchmarks need multiple passes.
PART_BYTES = 8 << 20

_OVERLAP_SCHEMA = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"


class _WindowSet:
    """Distinct benchmark n-grams of one length, with an inverted index from n-gram to items."""

    def __init__(
        self,
        item_words: WordBatch,
        word_ids: np.ndarray,
        starts: np.ndarray,
        length: int,
    ):
        ngrams = word_ids[starts[:, None] + np.arange(length)]
        _, first_idx, pattern_ids = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        self.matcher = WuManber(item_words, starts[first_idx], length)
        pattern_ids, self._items = np.unique(
            np.stack([pattern_ids.ravel(), item_words.text_no[starts]]), axis=1
        )
        self._item_counts = np.bincount(pattern_ids)
        self._item_offsets = group_offsets(self._item_counts)

    def items_of(self, text_idx: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Map (text, pattern) matches to a two-row array of text indices and benchmark item indices."""
        text_idx, pattern_ids = np.unique(np.stack([text_idx, pattern_ids]), axis=1)
        match_idx, offset = expand_groups(self._item_counts[pattern_ids])
        return np.stack(
            [
                text_idx[match_idx],
                self._items[self._item_offsets[pattern_ids[match_idx]] + offset],
            ]
        )


class BenchmarkIndex:
    """N-gram index of benchmark items. Uses one matcher per length so short items do not limit Wu-Manber shifts."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = WordBatch(to_utf8_bytes(items["text"]), ALPHANUMERIC_FOLDED)
        starts = defaultdict(list, {window: words.window_starts(window)})
        for item_idx in np.flatnonzero((words.counts > 0) & (words.counts < window)):
            starts[int(words.counts[item_idx])].append(words.first[item_idx])
        word_ids = words.strings.dictionary_encode().indices.to_numpy()
        self._sets = [
            _WindowSet(words, word_ids, np.asarray(idx), length)
            for length, idx in starts.items()
            if len(idx)
        ]

    def search(self, texts: pa.Array) -> dict:
        words = WordBatch(to_utf8_bytes(texts), ALPHANUMERIC_FOLDED)
        hit_mask = np.zeros(len(words), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for window_set in self._sets:
            starts, pattern_ids = window_set.matcher.search(words)
            for offset in range(window_set.matcher.length):
                hit_mask[starts + offset] = True
            text_item_pairs.append(
                window_set.items_of(words.text_no[starts], pattern_ids)
            )
        hits = np.flatnonzero(hit_mask)
        hit_texts = words.text_no[hits]
        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs, axis=1), axis=1)
        return {
            "n_words": words.counts,
            "hit_words": build_list_array(
                hit_texts, (hits - words.first[hit_texts]).astype(np.int32), len(texts)
            ),
            "item_ids": build_list_array(
                text_idx, self._item_ids.take(item_idx), len(texts)
            ),
        }


def _search_benchmark(items: DataFrame, window: int, text: Column) -> Column:
    spark = items.sparkSession
    index = spark.sparkContext.broadcast(BenchmarkIndex(items.toArrow(), window))
    return make_text_udf(
        spark, lambda texts: index.value.search(texts), _OVERLAP_SCHEMA
    )(text)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Return ``(row, n_words, hit_words, item_ids)``, scanning ``docs`` once per benchmark partition."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_parts = max(math.ceil((total_bytes or 0) / part_bytes), 1)
    overlaps = docs.select(struct(*all_columns(docs)).alias("row")).selectExpr(
        "row",
        "CAST(array() AS ARRAY<INT>) AS hit_words",
        "CAST(array() AS ARRAY<STRING>) AS item_ids",
    )
    for part in range(num_parts):
        matches = _search_benchmark(
            items.filter(pmod(xxhash64("item_id", "text"), num_parts) == part),
            window,
            col("row.text"),
        )
        overlaps = (materialize(overlaps) if part else overlaps).select(
            "row",
            matches["n_words"].alias("n_words"),
            sort_array(array_union("hit_words", matches["hit_words"])).alias(
                "hit_words"
            ),
            sort_array(
                array_compact(array_union("item_ids", matches["item_ids"]))
            ).alias("item_ids"),
        )
    return overlaps


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to ``docs``, replacing existing columns with those names.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Documents are
    searched for every ``window``-word n-gram of each item in ``benchmark (item_id, text)``; shorter items
    must match in full. ``hit_words`` holds the zero-based positions of the words covered by any match,
    and ``item_ids`` holds the distinct ids of the matched items as sorted strings. Only the benchmark
    is shuffled.

    Null and empty texts in either table have no words, and long texts are not truncated. An item with a
    null id contributes to ``hit_words`` but not to ``item_ids``. Rows are processed independently, including
    duplicates and rows with a null id. An empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    new_columns = {name: col(name) for name in ("n_words", "hit_words", "item_ids")}
    return unpack_row(
        _compute_overlaps(docs, benchmark, window, part_bytes), "row", **new_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_benchmark_overlap`` finds no match."""
    return unpack_row(
        _compute_overlaps(docs, benchmark, window, PART_BYTES).filter(
            "size(hit_words) = 0"
        ),
        "row",
    )
