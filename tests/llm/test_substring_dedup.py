"""Tests for substring deduplication, checked against a brute-force n-gram index."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tagpulse.llm import parcels, phrases
from tagpulse.llm.phrases import WordStream
from tagpulse.llm.substring_dedup import remove_repeated_passages
from tagpulse.llm.words import WHITESPACE_DELIMITED, WordBatch
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force(rows, window):
    def extract_ngrams(text):
        words = words_of(text)
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        words = words_of(text)
        removal_mask = [False] * len(words)
        for start, ngram in enumerate(
            extract_ngrams(text) if doc_id is not None else []
        ):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removal_mask[start : start + window] = [True] * window
        removed_spans = [
            list(run)
            for removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if removed
        ]
        deduplicated_text = " ".join(
            word for word, removed in zip(words, removal_mask) if not removed
        )
        yield doc_id, len(words), sum(removal_mask), [
            (run[0], run[-1] + 1) for run in removed_spans
        ], deduplicated_text


def test_automata_find_every_occurrence_at_word_boundaries(monkeypatch):
    monkeypatch.setattr(phrases, "AUTOMATON_BYTES", 8)
    stream = WordStream(WordBatch(["a  b\ta b ab é a".encode()], WHITESPACE_DELIMITED))
    match_batches = stream.locate([b" a b ", b" b a ", " é a ".encode(), b" a "])
    assert sorted(match for batch in match_batches for match in zip(*batch)) == [
        (0, 0, 2),
        (0, 2, 4),
        (1, 1, 3),
        (2, 5, 7),
        (3, 0, 1),
        (3, 2, 3),
        (3, 6, 7),
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes", "fan_out"),
    [(13, 3000, 8192), (5, 400, 4), (13, 1 << 22, 8192)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, as_if_large, monkeypatch, window, block_bytes, fan_out
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", fan_out)
    rng = random.Random(block_bytes)
    passage = generate_text(rng, 55)
    originals = [generate_text(rng, rng.randint(5, 400)) for _ in range(12)]
    texts = [
        *originals * 2,
        *(apply_random_edits(rng, rng.choice(originals), 3) for _ in range(20)),
        *(
            f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)} {' '.join(passage.split()[20:40])}"
            for _ in range(25)
        ),
        *(" ".join(rng.choices("ab", k=90)) for _ in range(25)),
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        make_texts_df(spark, rows), window, keep_spacing=False, block_bytes=block_bytes
    )
    assert_same_rows(collect_sorted_rows(deduplicated_df), brute_force(rows, window))


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_texts()
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    deduplicated_df = remove_repeated_passages(
        docs, keep_spacing=False, block_bytes=1 << 20
    )
    assert_same_rows(collect_sorted_rows(deduplicated_df), brute_force(rows, 13))
    assert collect_sorted_rows(remove_repeated_passages(make_texts_df(spark, []))) == []


def test_preserves_whitespace_and_does_not_match_across_document_boundaries(spark):
    rows = [(1, "a b c"), (2, "one\ntwo a  b c three\tfour"), (3, "x a b"), (4, "c y")]
    deduplicated_df = remove_repeated_passages(make_texts_df(spark, rows), window=3)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "one\ntwo three\tfour"),
        rows[2],
        rows[3],
    ]
