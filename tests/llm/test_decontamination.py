"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_benchmark_overlap,
)
from tagpulse.llm.words import WHITESPACE_DELIMITED, WordBatch
from tagpulse.llm.wu_manber import WuManber
from tests.llm.corpora import (
    make_edge_case_texts,
    plain_words,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def brute_force(texts, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(words), sorted(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab  A,", max_size=500), min_size=1, max_size=4),
    st.lists(st.text("ab  ", max_size=30), max_size=6),
    st.integers(1, 6),
)
def test_search_matches_brute_force(texts, item_texts, window):
    items = [(str(i), text) for i, text in enumerate(item_texts)]
    benchmark = pa.table(
        {
            "item_id": pa.array([i for i, _ in items], pa.string()),
            "text": pa.array(item_texts, pa.string()),
        }
    )
    actual = pa.table(BenchmarkIndex(benchmark, window).search(pa.array(texts)))
    assert [tuple(row.values()) for row in actual.to_pylist()] == list(
        brute_force(texts, items, window)
    )


def test_wu_manber_skips_most_positions_and_rejects_hash_collisions():
    rng = random.Random(3)
    item = WordBatch([generate_text(rng, 40).encode()], WHITESPACE_DELIMITED)
    text = WordBatch([generate_text(rng, 20_000).encode()], WHITESPACE_DELIMITED)
    matcher = WuManber(item, item.window_starts(10), 10)
    assert sum(1 for _ in matcher._stops(text)) < 25
    colliding_batch = WordBatch([generate_text(rng, 40).encode()], WHITESPACE_DELIMITED)
    colliding_batch.hashes = item.hashes
    assert len(matcher.search(item)[0]) == 31
    assert len(matcher.search(colliding_batch)[0]) == 0


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_handles_edge_case_rows_in_single_or_multiple_passes(spark, part_bytes):
    rows = make_edge_case_texts()
    long_text = dict(rows)[6]
    items = [
        (2, long_text[-150:]),
        (10, long_text[5000:5200]),
        (10, "Start!"),
        (None, "nul 😀"),
        (3, None),
        (4, "?"),
        (5, rows[3][1]),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    overlap_df = find_benchmark_overlap(
        docs, create_df(spark, BENCHMARK_SCHEMA, items * 2), part_bytes=part_bytes
    )
    expected = [
        (row[0], *overlap)
        for row, overlap in zip(
            rows, brute_force([text for _, text in rows], items, 10)
        )
    ]
    assert_same_rows(
        collect_sorted_rows(overlap_df, "doc_id", "n_words", "hit_words", "item_ids"),
        expected,
    )


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    docs = with_conflicting_columns(
        make_texts_df(
            spark, [(1, "What is TWO, plus two?"), (2, "two plus"), (3, None)]
        )
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "two plus two")])
    assert drop_contaminated(docs, benchmark).columns == docs.columns
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (2,),
        (3,),
    ]
    assert drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [])).count() == 3
    assert (
        collect_sorted_rows(drop_contaminated(make_texts_df(spark, []), benchmark))
        == []
    )
