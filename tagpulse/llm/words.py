"""Vectorized tokenization and hashing of text batches, without a Python loop over words."""

from __future__ import annotations

import math
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagpulse.llm.arrays import GOLDEN_RATIO_64, expand_groups, mix64, group_offsets

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and optionally lowercases ASCII letters."""
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


WHITESPACE_DELIMITED = make_translation_table(WHITESPACE, fold_case=False)
WHITESPACE_DELIMITED_FOLDED = make_translation_table(WHITESPACE, fold_case=True)
ALPHANUMERIC_FOLDED = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)
ALPHABETIC_FOLDED = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha()), fold_case=True
)


def chunk_bounds(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Split a batch at text boundaries into evenly sized slices of at most ``chunk_bytes`` plus one text."""
    offsets = group_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], math.ceil(offsets[-1] / chunk_bytes) + 1)
    )
    return [
        slice(start, stop) for start, stop in pairwise(np.unique(boundaries).tolist())
    ]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` as a little-endian integer."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Mask each little-endian integer to its first ``num_bytes`` bytes (at most eight)."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words beginning at each index in ``starts``."""
    combined = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[starts + offset]
    return mix64(combined)


class WordBatch:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self.original = b" ".join([b"", *texts, b" " * 8])
        self.data = self.original.translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.first = np.searchsorted(
            self.starts,
            group_offsets(np.array([len(text) + 1 for text in texts], np.int64)),
        )
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(group_offsets(self.lengths)),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.lengths
        hashes = mix64(low_bytes(uint64_view[self.starts], lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_groups(tail_block_counts)
        word_idx = long_words[word_idx]
        byte_offsets = 8 * (block_idx + 1)
        tail_hashes = mix64(
            low_bytes(
                uint64_view[self.starts[word_idx] + byte_offsets],
                lengths[word_idx] - byte_offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            group_offsets(tail_block_counts)[:-1],
        )
        return mix64(hashes)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        num_windows = max(len(self) - length + 1, 0)
        return np.flatnonzero(self.text_no[:num_windows] == self.text_no[length - 1 :])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``window_starts`` and their ``sequence_hashes``, computed in sliding passes."""
        num_windows = max(len(self) - length + 1, 0)
        combined = np.full(num_windows, length, np.uint64)
        for offset in range(length):
            combined *= GOLDEN_RATIO_64
            combined += self.hashes[offset : offset + num_windows]
        starts = self.window_starts(length)
        return starts, mix64(combined[starts])
