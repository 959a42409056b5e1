"""Wu-Manber multi-pattern matching over word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagpulse.llm.arrays import expand_groups, top_bits
from tagpulse.llm.words import WordBatch, sequence_hashes

BLOCK_WORDS = 3
# Number of words per search segment. Each segment has a cursor, and all cursors advance together.
SEGMENT_WORDS = 128


class WuManber:
    """Matcher for distinct patterns of equal ``length``; pattern ``p`` begins at word ``starts[p]`` of ``source``.

    The shift table maps the block of words at a cursor to how far the cursor can advance without
    passing the end of a pattern. On a zero shift, the block's bucket lists the patterns that end in
    that block, sorted by prefix hash, and those with a matching prefix are verified word by word.
    """

    def __init__(self, source: WordBatch, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(BLOCK_WORDS, (length + 1) // 2)
        self._bits = (64 * len(starts)).bit_length()
        self._spellings = source.strings
        self._starts = starts

        max_offset = length - self._block
        self._shifts = np.full(
            1 << self._bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        for offset in range(max_offset + 1):
            self._shifts[self._slots(source, starts + offset)] = max_offset - offset

        keys = self._bucket_keys(source, starts)
        self._patterns = np.argsort(keys)
        self._keys = keys[self._patterns]

    def search(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match that lies within a single text."""
        starts = np.concatenate([np.empty(0, np.int64), *self._stops(words)])
        starts = starts[
            words.text_no[starts] == words.text_no[starts + self.length - 1]
        ]
        keys = self._bucket_keys(words, starts)
        low = np.searchsorted(self._keys, keys)
        high = np.searchsorted(self._keys, keys, "right")
        candidate_idx, offset = expand_groups(high - low)
        starts = starts[candidate_idx]
        patterns = self._patterns[low[candidate_idx] + offset]
        if not len(starts):
            return starts, patterns
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            expected: pa.Array = self._spellings.take(self._starts[patterns] + offset)
            is_match &= pc.equal(
                words.strings.take(starts + offset), expected
            ).to_numpy(zero_copy_only=False)
        return starts[is_match], patterns[is_match]

    def _stops(self, words: WordBatch) -> Iterator[np.ndarray]:
        """Yield the candidate start positions that the shift table cannot rule out."""
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, SEGMENT_WORDS)
        segment_ends = np.minimum(cursors + SEGMENT_WORDS, num_windows)
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            yield cursors[shifts == 0]
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < segment_ends
            cursors = cursors[is_active]
            segment_ends = segment_ends[is_active]

    def _slots(self, words: WordBatch, block_starts: np.ndarray) -> np.ndarray:
        return top_bits(
            sequence_hashes(words.hashes, block_starts, self._block), self._bits
        )

    def _bucket_keys(self, words: WordBatch, starts: np.ndarray) -> np.ndarray:
        prefix_length = self.length - self._block
        return self._slots(words, starts + prefix_length) << 28 | top_bits(
            sequence_hashes(words.hashes, starts, prefix_length), 28
        )
