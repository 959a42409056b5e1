"""Tests for the conditional random field (CRF) and language identification on synthetic languages."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tagpulse.llm.crf import split_into_chains, forward_backward
from tagpulse.llm.language_id import LanguageIdentifier
from tests.llm.corpora import (
    SYLLABLES,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def labelled(session):
    rng = random.Random(5)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in ["aa"] * 150 + ["bb", "cc"] * 20
    ]
    return create_df(
        session,
        LABELLED_SCHEMA,
        [
            *rows,
            *rows[:1] * 100,
            (None, "dd"),
            ("123", "dd"),
            (generate_text(rng, 9), None),
        ],
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(with_conflicting_columns(labelled), sample_rows=60)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 2, (3, 5))
    transitions = rng.normal(0, 2, (3, 3))
    chain_lengths = np.array([3, 1, 5, 2])
    word_ids = rng.integers(0, 5, chain_lengths.sum())
    posteriors = np.zeros((3, len(word_ids)))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(word_ids)), np.cumsum(chain_lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = np.exp(
            scores[paths, word_ids[positions]].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            posteriors[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, word_ids, chain_lengths, transitions)
    np.testing.assert_allclose(actual[0], posteriors)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_chains_cover_every_word():
    assert split_into_chains(np.array([0, 3, 10, 4]), 4).tolist() == [3, 3, 3, 4, 4]


def test_learns_transitions_and_detects_language_switches(identifier):
    assert identifier.languages == tuple(SYLLABLES)
    assert identifier.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    rng = random.Random(6)
    spans = [("aa", 40), ("bb", 200), ("cc", 3), ("aa", 7)]
    predictions = identifier.label(
        pa.array(
            [", ".join(generate_text(rng, length, lang) for lang, length in spans)]
        )
    )
    assert [
        tuple(span.values()) for span in predictions["lang_spans"][0].as_py()
    ] == spans
    assert (predictions["lang_pred"][0].as_py(), predictions["score"][0]) == (
        "bb",
        pytest.approx(0.8, abs=0.01),
    )


def test_model_is_independent_of_partitioning(labelled, identifier):
    retrained = LanguageIdentifier.fit(labelled.repartition(5), sample_rows=60)
    np.testing.assert_array_equal(retrained.crf.weights, identifier.crf.weights)


def test_handles_edge_case_rows(spark, identifier):
    rng = random.Random(7)
    multilingual_text = " ".join(
        generate_text(rng, 30 + (lang == "cc") * 5, lang) for lang in SYLLABLES
    )
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ?! 😀 — \u00a0", "und"),
        (
            4,
            f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 150_000, 'bb')}",
            "bb",
        ),
        (5, generate_text(rng, 3, "cc").upper(), "cc"),
        (6, "kalo" * 100_000, "aa"),
        (7, multilingual_text, "cc"),
        *[(None, "kalo mi", "aa")] * 2,
    ]
    docs = with_conflicting_columns(make_texts_df(spark, [case[:2] for case in cases]))
    predictions = collect_sorted_rows(
        identifier.predict(docs), "doc_id", "lang_pred", "score"
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, lang) for doc_id, _, lang in cases
    ]
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )
    identified_df = identifier.keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert collect_sorted_rows(identified_df, "doc_id") == [
        (4,),
        (5,),
        (6,),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(identifier.predict(make_texts_df(spark, []))) == []


def test_predicts_undetermined_without_training_labels(spark):
    untrained = LanguageIdentifier.fit(
        create_df(spark, LABELLED_SCHEMA, [("kalo", None)])
    )
    assert collect_sorted_rows(
        untrained.predict(make_texts_df(spark, [(1, "kalo")])), "lang_pred", "score"
    ) == [("und", 0.0)]
