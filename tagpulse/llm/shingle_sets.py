"""Convert documents into shingle sets for the Jaccard join.

Shingles are 64-bit fingerprints. Their numeric order defines a global order, which is range-partitioned into fragments.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.arrays import KeyIndex, hash_bucket, find_runs
from tagpulse.llm.blocks import BlockTable
from tagpulse.llm.parcels import PAYLOAD_SCHEMA, ShuffleRoute, unpack
from tagpulse.llm.steps import group_count
from tagpulse.llm.words import (
    WHITESPACE_DELIMITED_FOLDED,
    WordBatch,
    sequence_hashes,
    to_utf8_bytes,
)
from tagpulse.scratch import materialize

BITMAP_WORDS = 4

_PROFILE_SCHEMA = (
    "doc_id BIGINT, content BIGINT, size BIGINT, digest BINARY, shared BIGINT,"
    " bitmap ARRAY<BIGINT>, prefix ARRAY<BIGINT>, segments ARRAY<ARRAY<BIGINT>>"
)
_UNLINKABLE_PROFILE = dict.fromkeys(
    ("digest", "shared", "bitmap", "prefix", "segments")
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text of 1 to ``shingle_words - 1`` words is a single shingle."""
    words = WordBatch(to_utf8_bytes(texts), WHITESPACE_DELIMITED_FOLDED)
    starts, shingles = words.windows(shingle_words)
    sorted_shingles = (
        np.sort(shingles[low:high])
        for low, high in pairwise(np.searchsorted(starts, words.first))
    )
    sets = [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]
    for n_words in range(1, shingle_words):
        short_idx = np.flatnonzero(words.counts == n_words)
        for text_idx, shingle in zip(
            short_idx,
            sequence_hashes(words.hashes, words.first[short_idx], n_words)[:, None],
        ):
            sets[text_idx] = shingle
    return sets


def _count_shingle_frequencies(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and their document frequencies within the block."""
    return np.unique(np.concatenate(sets), return_counts=True)


def _build_profile(
    shingles: np.ndarray, doc_freq: np.ndarray, threshold: Fraction, num_fragments: int
) -> dict:
    is_shared = doc_freq > 1
    shared = shingles[is_shared]
    overlap_slack = len(shared) - math.ceil(threshold * len(shingles))
    if overlap_slack < 0 or not len(shingles):
        return _UNLINKABLE_PROFILE
    parity = (
        np.bincount(hash_bucket(shared, 64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS)
        % 2
    )
    boundaries = np.searchsorted(
        hash_bucket(shared, num_fragments), np.arange(num_fragments + 1)
    )
    signed = shared.view(np.int64)
    return {
        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
        "shared": len(shared),
        "bitmap": np.packbits(parity).view(np.int64),
        "prefix": signed[
            np.argsort(doc_freq[is_shared], kind="stable")[: overlap_slack + 1]
        ],
        "segments": [signed[low:high] for low, high in pairwise(boundaries)],
    }


def profile_sets(
    blocks: BlockTable,
    length: int,
    threshold: Fraction,
    fragments: int,
    block_bytes: int,
) -> DataFrame:
    """Return one profile per document in ``blocks (doc_id, content, text)``, including its shingle set ``size``.

    Document frequencies are pre-aggregated per block, then summed over the corpus. Shingles unique
    to one document cannot contribute to an overlap and are dropped. If too few remain to reach
    ``threshold`` with any other set, the following columns are null:

    - ``digest`` is a hash of the full set, and ``shared`` counts the retained shingles;
    - ``segments`` holds the retained shingles, split into ``fragments`` ranges of the global order;
    - ``prefix`` lists enough of the rarest ones that any two matching sets share one (prefix filtering);
    - ``bitmap`` has a parity bit per range; Hamming distance is a lower bound on the symmetric difference size.
    """
    num_ranges = group_count(blocks.table.sparkSession, blocks.text_bytes, block_bytes)
    to_range = ShuffleRoute.to(num_ranges, 4)
    to_block = ShuffleRoute.to(blocks.count, 2)

    def count_in_block(block_id: int, documents: pa.Table) -> pa.Table:
        shingles, counts = _count_shingle_frequencies(
            shingle_sets(documents["text"], length)
        )
        # Returned counts identify a shingle by its index in the block, which is far more compact than its fingerprint.
        origin = np.full(len(counts), block_id), np.arange(len(counts))
        return to_range.send(
            block_id, hash_bucket(shingles, num_ranges), shingles, counts, *origin
        )

    def count_in_corpus(payloads: pa.Table) -> pa.Table:
        shingles, counts, block_ids, indices = unpack(payloads, 4)
        order = np.argsort(shingles)
        doc_freq = np.empty_like(counts)
        run_starts, run_lengths = find_runs(shingles[order])
        doc_freq[order] = np.repeat(
            np.add.reduceat(counts[order], run_starts), run_lengths
        )
        shared = doc_freq > 1
        return to_block.send(
            payloads["destination"][0].as_py(),
            block_ids[shared],
            indices[shared],
            doc_freq[shared],
        )

    def profile_block(block_id: int, documents: pa.Table, payloads: pa.Table) -> dict:
        indices, shared_freq = unpack(payloads, 2)
        sets = shingle_sets(documents["text"], length)
        lookup = KeyIndex(_count_shingle_frequencies(sets)[0][indices])
        sizes = [len(shingles) for shingles in sets]
        doc_freq = np.append(shared_freq, 1)[lookup.find(np.concatenate(sets))]
        profiles = [
            _build_profile(*doc, threshold, fragments)
            for doc in zip(sets, np.split(doc_freq, np.cumsum(sizes)))
        ]
        profile_columns = {
            name: [profile[name] for profile in profiles]
            for name in _UNLINKABLE_PROFILE
        }
        return {
            "doc_id": documents["doc_id"],
            "content": documents["content"],
            "size": sizes,
            **profile_columns,
        }

    frequencies = to_range.deliver(
        blocks.map(count_in_block, PAYLOAD_SCHEMA)
    ).applyInArrow(count_in_corpus, PAYLOAD_SCHEMA)
    # Materialize the frequencies so the large shuffle finishes before the blocks are shuffled.
    return blocks.revisit(
        to_block.deliver(materialize(frequencies)), profile_block, _PROFILE_SCHEMA
    )
