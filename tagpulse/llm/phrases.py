"""Whole-word phrase matching with Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import ahocorasick
import numpy as np

from tagpulse.llm.arrays import group_offsets, find_runs
from tagpulse.llm.words import SPACE, WordBatch

# Phrase bytes per automaton. An automaton uses about 60 bytes of memory per phrase byte.
AUTOMATON_BYTES = 1 << 20
_MATCH_BATCH_SIZE = 1 << 18


class WordStream:
    """A batch of words delimited by single spaces, so that phrases match only at word boundaries.

    ``gaps[i]`` is the byte offset of the space before word ``i``.
    """

    def __init__(self, words: WordBatch):
        data = np.frombuffer(words.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[0] = keep_mask[words.ends] = True
        self.data = data[keep_mask].tobytes()
        self.gaps = group_offsets(words.lengths + 1)

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)``, including the leading and trailing spaces."""
        return self.data[self.gaps[start] : self.gaps[stop] + 1]

    def locate(
        self, phrases: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (phrase index, start word, stop word). ``phrases`` must be distinct."""
        # Latin-1 maps each byte to one character, so the automaton reports byte offsets.
        text = self.data.decode("latin-1")
        lengths = np.array([len(phrase) for phrase in phrases], np.int64)
        for chunk_start, chunk_size in zip(
            *find_runs(np.cumsum(lengths) // AUTOMATON_BYTES)
        ):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for i in range(chunk_start, chunk_start + chunk_size):
                automaton.add_word(phrases[i].decode("latin-1"), i)
            automaton.make_automaton()
            matches = automaton.iter(text)
            while len(
                batch := np.fromiter(
                    chain.from_iterable(islice(matches, _MATCH_BATCH_SIZE)), np.int64
                )
            ):
                last_byte, phrase_idx = batch[::2], batch[1::2]
                yield phrase_idx, *np.searchsorted(
                    self.gaps, [last_byte - lengths[phrase_idx] + 1, last_byte]
                )
