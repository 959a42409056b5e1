"""Tests for word tokenization, hash indexes, shuffle routing and connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tagpulse.llm.arrays import KeyIndex
from tagpulse.llm.components import connected_components
from tagpulse.llm.parcels import ShuffleRoute, unpack
from tagpulse.llm.words import (
    ALPHANUMERIC_FOLDED,
    WHITESPACE_DELIMITED,
    WordBatch,
    chunk_bounds,
    sequence_hashes,
    to_utf8_bytes,
)
from tests.llm.corpora import plain_words, words_of
from tests.support import create_df, collect_sorted_rows

TEXTS = st.lists(
    st.none() | st.text("aAbé😀_0 \t\n\x00\x1c\u00a0", max_size=40), max_size=8
)
INTEGERS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(TEXTS)
def test_word_batch_matches_reference_tokenizers_and_hashes_by_content(texts):
    for rule, tokenize in (
        (WHITESPACE_DELIMITED, words_of),
        (ALPHANUMERIC_FOLDED, plain_words),
    ):
        words = WordBatch(to_utf8_bytes(pa.array(texts, pa.string())), rule)
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert words.strings.to_pylist() == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )
        starts, fingerprints = words.windows(3)
        assert len(starts) == sum(max(count - 2, 0) for count in words.counts)
        assert (
            fingerprints.tolist() == sequence_hashes(words.hashes, starts, 3).tolist()
        )


def test_long_word_hash_depends_on_every_byte():
    variants = [b"a" * offset + b"b" + b"a" * (40 - offset) for offset in range(41)] + [
        b"a" * 41,
        b"a" * 41 + b"\0",
    ]
    assert len(set(WordBatch(variants, WHITESPACE_DELIMITED).hashes)) == len(variants)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_each_row_exactly_once(texts, chunk_size):
    assert [
        text
        for chunk in chunk_bounds(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk]
    ] == texts


@settings(deadline=None)
@given(st.lists(INTEGERS, unique=True), st.lists(INTEGERS))
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    positions = KeyIndex(np.array(keys, np.int64)).find(
        np.array([*keys, *probe_keys, 0], np.int64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in [*keys, *probe_keys, 0]
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 300, 2**40]), INTEGERS, INTEGERS)))
def test_shuffle_routes_each_record_to_its_destination(records):
    packed = ShuffleRoute(width=2).send(
        0, *np.array(records, np.int64).reshape(-1, 3).T
    )
    for destination in (0, 1, 300, 2**40):
        unpacked = unpack(packed.filter(pc.field("destination") == destination), 2)
        assert unpacked.T.tolist() == [
            list(values) for target, *values in records if target == destination
        ]


def test_connected_components_of_chain_star_and_clique(spark, as_if_large):
    chain = random.Random(1).sample(range(100), 40)
    groups = [chain, list(range(200, 260)), list(range(300, 306))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 230) for leaf in groups[1]),
        *((a, b) for a in groups[2] for b in groups[2]),
        (400, 400),
        (401, None),
    ]
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [sorted(group) for group in groups]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
