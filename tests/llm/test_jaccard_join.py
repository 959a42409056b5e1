"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tagpulse.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows, length, threshold):
    shingle_sets = []
    for _, text in rows:
        words = words_of(text, fold_case=True)
        shingle_sets.append(
            {
                " ".join(words[i : i + length])
                for i in range(max(len(words) - length + 1, 1) if words else 0)
            }
        )
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if min_size and min_size + 1 > float(threshold) * max_size:
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if overlap and overlap >= Fraction(threshold) * (
                min_size + max_size - overlap
            ):
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        yield doc_id, len(shingles), min(
            {rows[member][0] for member in group} - {None}, default=None
        )


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    ("length", "threshold", "fragments"), [(4, "0.85", 8), (2, "0.6", 3)]
)
def test_matches_brute_force_near_threshold(
    spark, as_if_large, length, threshold, fragments
):
    rng = random.Random(length)
    template = generate_text(rng, 130 if length == 4 else 25)
    footer = generate_text(rng, 60)
    revisions = [generate_text(rng, 90)]
    for _ in range(8):
        revisions.append(apply_random_edits(rng, revisions[-1], 1))
    texts = [
        *(apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(120)),
        *(f"{generate_text(rng, rng.randint(1, 25))} {footer}" for _ in range(60)),
        *revisions * 2,
        *["Two words", "two  WORDS", "two words more", "two", "one two three four"] * 3,
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    join = JaccardJoin(length, float(threshold), fragments, block_bytes=20_000)
    assert_same_rows(
        collect_sorted_rows(join.components(make_texts_df(spark, rows))),
        brute_force(rows, length, threshold),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        numbered_words(0, 100),
        numbered_words(0, 85),
        numbered_words(200, 300),
        numbered_words(200, 284),
    ]
    components_df = JaccardJoin(1, 0.85).components(
        make_texts_df(spark, enumerate(texts))
    )
    assert collect_sorted_rows(components_df) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_links_pair_distinct_sets_and_duplicates_share_a_set_id(spark):
    texts = [
        numbered_words(0, 10),
        numbered_words(0, 10),
        numbered_words(0, 9),
        numbered_words(0, 8),
        "other",
        None,
    ]
    links = JaccardJoin(1, 0.8).links(make_texts_df(spark, enumerate(texts)))
    min_doc_ids = {
        set_id: doc_id
        for doc_id, set_id in reversed(collect_sorted_rows(links.members))
    }
    assert sorted(min_doc_ids.values()) == [0, 2, 3, 4, 5]
    actual = [
        (*sorted((min_doc_ids[a], min_doc_ids[b])), similarity)
        for a, b, similarity in collect_sorted_rows(links.pairs)
    ]
    assert_same_rows(actual, [(0, 2, 0.9), (0, 3, 0.8), (2, 3, 8 / 9)])


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_linked = JaccardJoin._linked

    def linked_spy(self, pairs, profiles):
        pair_counts.append(pairs.count())
        return original_linked(self, pairs, profiles)

    monkeypatch.setattr(JaccardJoin, "_linked", linked_spy)
    template = generate_text(rng, 300)
    components_df = JaccardJoin().components(
        make_texts_df(
            spark,
            [(doc_id, apply_random_edits(rng, template, 1)) for doc_id in range(1500)],
        )
    )
    assert collect_sorted_rows(components_df.select("component_id").distinct()) == [
        (0,)
    ]
    assert sum(pair_counts) < 4 * 1500


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_texts()
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    assert_same_rows(
        collect_sorted_rows(JaccardJoin().components(docs)), brute_force(rows, 5, "0.8")
    )
    assert collect_sorted_rows(JaccardJoin().components(make_texts_df(spark, []))) == []
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (3, "a  b"),
        (3, "a  b"),
        (3, "other"),
        (7, None),
        (8, ""),
        (None, "c"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    deduplicated_df = JaccardJoin().keep_one_per_group(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == rows[3:]
