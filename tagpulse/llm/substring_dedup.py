"""Substring deduplication: remove passages that also occur in an earlier document.

1. Each block of documents emits fingerprints of its distinct word windows.
2. For each duplicate fingerprint, the first occurrence is sent to the blocks holding later documents.
3. Adjacent windows are merged into passages, whose text is extracted from those earliest documents.
4. Each block compiles its candidate phrases into automata and streams its documents through them.

Words are removed only where an automaton matches an earlier document's actual text, so a fingerprint
collision can never cause a false removal. A passage found everywhere costs one record per block.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.arrays import build_list_array, hash_bucket, find_runs
from tagpulse.llm.blocks import BLOCK_BYTES, BlockTable
from tagpulse.llm.parcels import PAYLOAD_SCHEMA, ShuffleRoute, unpack
from tagpulse.llm.phrases import WordStream
from tagpulse.llm.steps import group_count, find_hot_keys
from tagpulse.llm.words import WHITESPACE_DELIMITED, WordBatch, to_utf8_bytes
from tagpulse.llm.workers import arrow_schema
from tagpulse.scratch import materialize, short_lived_shuffles

WINDOW_WORDS = 13
# Longer passages are split into overlapping phrases to keep the automata shallow.
PHRASE_WINDOWS = 128

_PASSAGE_SCHEMA = "block BIGINT, source BIGINT, start BIGINT, stop BIGINT"
_SPAN_SCHEMA = (
    "stretch STRING, first BIGINT, words BINARY, gaps ARRAY<INT>, owners ARRAY<BIGINT>"
)
_RESULT_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, stop: INT>>, text STRING"


def _merge_adjacent_windows(
    pos: np.ndarray, source: np.ndarray, source_pos: np.ndarray, window: int
) -> np.ndarray:
    """Merge windows that are consecutive in both this block and the source. Rows: source, start word, stop word."""
    indices = np.arange(len(pos))
    first, count = find_runs(
        pos - indices, source, source_pos - indices, source_pos // PHRASE_WINDOWS
    )
    return np.unique(
        np.stack(
            [source[first], source_pos[first], source_pos[first] + count + window - 1]
        ),
        axis=1,
    )


class _Block:
    """A block's documents sorted by ``doc_id``, so a window's first occurrence is in its earliest document."""

    def __init__(self, documents: pa.Table, window: int):
        self.documents = documents.sort_by("doc_id")
        self.window = window
        self.words = WordBatch(
            to_utf8_bytes(self.documents["text"]), WHITESPACE_DELIMITED
        )
        doc_ids = self.documents["doc_id"].drop_null().to_numpy()
        # The doc_id of each word. Documents with a null id sort last, and their words have no entry.
        self.owner = np.repeat(doc_ids, self.words.counts[: len(doc_ids)])

    @cached_property
    def stream(self) -> WordStream:
        return WordStream(self.words)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's position, its fingerprint, and that fingerprint's first position in the block."""
        pos, fingerprints = self.words.windows(self.window)
        num_with_id = np.searchsorted(pos, len(self.owner))
        pos = pos[:num_with_id]
        fingerprints = fingerprints[:num_with_id]
        order = np.argsort(fingerprints)
        first_pos = np.empty_like(pos)
        run_starts, run_lengths = find_runs(fingerprints[order])
        first_pos[order] = np.repeat(
            np.minimum.reduceat(pos[order], run_starts), run_lengths
        )
        return pos, fingerprints, first_pos

    def own_phrases(self) -> list[tuple[int, bytes]]:
        """Return the source ``doc_id`` and text of each passage duplicated within this block."""
        pos, _, first_pos = self.windows()
        is_dup = self.owner[first_pos] < self.owner[pos]
        _, starts, stops = _merge_adjacent_windows(
            pos[is_dup], np.zeros_like(pos[is_dup]), first_pos[is_dup], self.window
        )
        return list(
            zip(self.owner[starts].tolist(), map(self.stream.phrase, starts, stops))
        )

    def covered(self, phrases: list[tuple[int, bytes]]) -> np.ndarray:
        """Return a mask of the words covered by a phrase from an earlier document."""
        min_id_by_phrase = {
            phrase: doc_id for doc_id, phrase in sorted(phrases, reverse=True)
        }
        source_ids = np.array(list(min_id_by_phrase.values()), np.int64)
        coverage_deltas = np.zeros(len(self.words) + 1, np.int64)
        for phrase_idx, start, stop in self.stream.locate(list(min_id_by_phrase)):
            is_dup = (start < len(self.owner)) & (
                self.words.text_no[start] == self.words.text_no[stop - 1]
            )
            is_dup[is_dup] = source_ids[phrase_idx[is_dup]] < self.owner[start[is_dup]]
            np.add.at(coverage_deltas, start[is_dup], 1)
            np.add.at(coverage_deltas, stop[is_dup], -1)
        return np.cumsum(coverage_deltas[:-1]) > 0

    def without(self, removal_mask: np.ndarray, keep_spacing: bool) -> dict:
        """Build the result rows, dropping the words flagged in ``removal_mask``."""
        words = self.words
        start, length = find_runs(removal_mask, words.text_no)
        doc_idx = words.text_no[start]
        removed = removal_mask[start]
        stop = start + length
        if keep_spacing:
            data = words.original
            byte_starts = words.starts[start]
            byte_ends = words.ends[stop - 1]
        else:
            data = self.stream.data
            byte_starts = self.stream.gaps[start] + 1
            byte_ends = self.stream.gaps[stop]
        chunks: list[list[bytes]] = [[] for _ in words.counts]
        for i, byte_start, byte_end in zip(
            doc_idx[~removed], byte_starts[~removed], byte_ends[~removed]
        ):
            chunks[i].append(data[byte_start:byte_end])
        bounds = [
            (pos - words.first[doc_idx])[removed].astype(np.int32)
            for pos in (start, stop)
        ]
        return {
            "doc_id": self.documents["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(
                doc_idx[removed], length[removed], len(chunks)
            ).astype(np.int64),
            "removed": build_list_array(
                doc_idx[removed],
                pa.StructArray.from_arrays(bounds, ["start", "stop"]),
                len(chunks),
            ),
            "text": pa.array(
                [b" ".join(doc_chunks) for doc_chunks in chunks], pa.binary()
            ).view(pa.string()),
        }


def _find_candidate_passages(
    blocks: BlockTable, window: int, block_bytes: int
) -> DataFrame:
    """Return ``_PASSAGE_SCHEMA`` rows: words ``[start, stop)`` of block ``source`` match ``block`` by fingerprint."""
    n_ranges = group_count(blocks.table.sparkSession, blocks.text_bytes, block_bytes)
    to_range = ShuffleRoute.to(n_ranges, 4)
    to_block = ShuffleRoute.to(blocks.count, 3)
    schema = arrow_schema(_PASSAGE_SCHEMA)

    def emit_fingerprints(block_id: int, documents: pa.Table) -> pa.Table:
        block = _Block(documents, window)
        pos, fingerprints, first_pos = block.windows()
        in_earliest_doc = block.owner[pos] == block.owner[first_pos]
        pos = pos[in_earliest_doc]
        fingerprints = fingerprints[in_earliest_doc]
        destination = hash_bucket(fingerprints, n_ranges)
        return to_range.send(
            block_id,
            destination,
            fingerprints,
            block.owner[pos],
            np.full(len(pos), block_id),
            pos,
        )

    def find_duplicates(payloads: pa.Table) -> pa.Table:
        records = unpack(payloads, 4)
        order = np.argsort(records[0])
        counts = find_runs(records[0, order])[1]
        records = records[:, order[np.repeat(counts > 1, counts)]]
        fingerprints, doc_ids, block_ids, pos = records[:, np.lexsort(records[::-1])]
        first_idx = np.repeat(*find_runs(fingerprints))
        is_dup = doc_ids > doc_ids[first_idx]
        range_id = payloads["destination"][0].as_py()
        source_idx = first_idx[is_dup]
        return to_block.send(
            range_id,
            block_ids[is_dup],
            pos[is_dup],
            block_ids[source_idx],
            pos[source_idx],
        )

    def merge_windows(payloads: pa.Table) -> pa.Table:
        records = unpack(payloads, 3)
        source, start, stop = _merge_adjacent_windows(
            *records[:, np.argsort(records[0])], window
        )
        return pa.table(
            [
                np.full(len(source), payloads["destination"][0].as_py()),
                source,
                start,
                stop,
            ],
            schema=schema,
        )

    duplicates = to_range.deliver(
        blocks.map(emit_fingerprints, PAYLOAD_SCHEMA)
    ).applyInArrow(find_duplicates, PAYLOAD_SCHEMA)
    return to_block.deliver(duplicates).applyInArrow(merge_windows, _PASSAGE_SCHEMA)


def _extract_phrases_by_block(
    blocks: BlockTable, passages: DataFrame, window: int
) -> DataFrame:
    """Return ``(block, owner, phrase)`` for each candidate passage.

    Passages that start within the same ``PHRASE_WINDOWS`` words of a source block are extracted as one
    span, so each source emits its text roughly once, regardless of how many blocks request parts of it.
    """

    def extract_spans(block_id: int, documents: pa.Table, requests: pa.Table) -> dict:
        block = _Block(documents, window)
        bounds = list(zip(requests["first"].to_numpy(), requests["last"].to_numpy()))
        return {
            "stretch": requests["stretch"],
            "first": requests["first"],
            "words": [block.stream.phrase(start, stop) for start, stop in bounds],
            "gaps": [
                block.stream.gaps[start : stop + 1] - block.stream.gaps[start]
                for start, stop in bounds
            ],
            "owners": [block.owner[start:stop] for start, stop in bounds],
        }

    keyed_passages = passages.selectExpr(
        "*", f"concat_ws(' ', source, start div {PHRASE_WINDOWS}) AS stretch"
    )
    requests = keyed_passages.groupBy("source", "stretch").agg(
        F.min("start").alias("first"), F.max("stop").alias("last")
    )
    spans = materialize(
        blocks.revisit(requests.groupBy("source"), extract_spans, _SPAN_SCHEMA)
    )
    begin = "gaps[int(start - first)]"
    end = "gaps[int(stop - first)]"
    return (
        find_hot_keys(keyed_passages, "stretch")
        .join(keyed_passages, spans, "stretch", salt="block")
        .selectExpr(
            "block",
            "owners[int(start - first)] AS owner",
            f"substring(words, {begin} + 1, {end} - {begin} + 1) AS phrase",
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove duplicate passages, returning ``(doc_id, n_words, n_removed, removed, text)`` for each row of ``docs``.

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``window`` consecutive
    words that also occur in the original text of a document with a smaller ``doc_id``.
    ``removed`` lists the spans by zero-based word position, with ``stop`` exclusive. ``text`` is the
    retained spans joined by a space; whitespace within a span is preserved if ``keep_spacing`` is set,
    and collapsed to a single space otherwise.

    Null and empty texts have no words and are returned empty; long texts are not truncated. Rows with a
    null id neither lose words nor cause removals, and rows with the same id do not affect each other.
    Extra columns are ignored, and empty input returns no rows.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")

    def deduplicate_block(
        block_id: int, documents: pa.Table, candidates: pa.Table
    ) -> dict:
        block = _Block(documents, window)
        phrases = [
            *block.own_phrases(),
            *zip(candidates["owner"].to_pylist(), candidates["phrase"].to_pylist()),
        ]
        return block.without(block.covered(phrases), keep_spacing)

    blocks = BlockTable.of(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), block_bytes
    )
    with short_lived_shuffles(docs.sparkSession):
        passages = materialize(_find_candidate_passages(blocks, window, block_bytes))
        phrases = _extract_phrases_by_block(blocks, passages, window)
    return blocks.revisit(phrases.groupBy("block"), deduplicate_block, _RESULT_SCHEMA)
