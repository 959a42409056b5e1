"""A pretrained byte-level language model: prediction by partial matching (PPM), with escape method D and exclusion.

A *gram* is a symbol and its ``order`` preceding bytes, packed into one integer with the symbol as the most
significant byte. Dropping the least significant byte shortens the context, which moves to the parent trie node.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, shiftright

from tagpulse.llm.arrays import group_offsets
from tagpulse.llm.count_models import count_keys
from tagpulse.llm.steps import group_count
from tagpulse.llm.words import sliding_uint64_view, low_bytes, to_utf8_bytes
from tagpulse.llm.workers import arrow_schema

ORDER = 4
ALPHABET_SIZE = 256
# This byte never occurs in valid UTF-8, so it serves as both initial context padding and the end-of-text symbol.
BOUNDARY = b"\xff"
NGRAMS_PER_SHARD = 200_000


def byte_grams(
    texts: pa.Array, order: int, fold_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per byte and end-of-text symbol, and the start offset of each text's grams."""
    encoded = to_utf8_bytes(texts)
    data = b"".join(
        [*(BOUNDARY * order + text + BOUNDARY for text in encoded), bytes(7)]
    )
    grams_per_text = np.array([len(text) + 1 for text in encoded], np.int64)
    valid_mask = np.ones(len(data) - 7, bool)
    valid_mask[np.cumsum(grams_per_text + order)[:, None] - 1 - np.arange(order)] = (
        False
    )
    grams = low_bytes(
        sliding_uint64_view(data.lower() if fold_case else data), order + 1
    )
    return grams[valid_mask].view(np.int64), group_offsets(grams_per_text)


def _find_key_positions(keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    positions = np.searchsorted(keys, query_keys)
    return np.where(np.append(keys, -1)[positions] == query_keys, positions, len(keys))


class TrieLevel:
    """The trie nodes for contexts of ``depth`` bytes, with their symbol counts.

    Each count array ends with a zero sentinel for unseen grams or nodes.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: TrieLevel | None,
    ):
        self._context_mask = (1 << 8 * depth) - 1
        self._grams, gram_ids = np.unique(grams, return_inverse=True)
        self._counts = np.bincount(gram_ids, counts, len(self._grams) + 1)
        self._contexts, node_ids = np.unique(
            self._grams & self._context_mask, return_inverse=True
        )
        num_nodes = len(self._contexts) + 1
        self.total = np.bincount(node_ids, self._counts[:-1], num_nodes)
        self.symbols = np.bincount(node_ids, minlength=num_nodes)
        # Total count of each node's symbols in its parent, excluded from the parent's total after an escape.
        self.in_parent = (
            np.bincount(node_ids, parent.count_of(self._grams >> 8), num_nodes)
            if parent
            else np.zeros(num_nodes)
        )

    def count_of(self, grams: np.ndarray) -> np.ndarray:
        return self._counts[_find_key_positions(self._grams, grams)]

    def node_of(self, grams: np.ndarray) -> np.ndarray:
        return _find_key_positions(self._contexts, grams & self._context_mask)


def extend_trie(
    top_levels: list[TrieLevel], grams: np.ndarray, counts: np.ndarray, order: int
) -> list[TrieLevel]:
    """Extend ``top_levels`` to contexts of ``order`` bytes, using the counts of grams of that order."""
    levels = list(top_levels)
    for depth in range(len(top_levels), order + 1):
        levels.append(
            TrieLevel(
                grams >> 8 * (order - depth),
                counts,
                depth,
                levels[-1] if levels else None,
            )
        )
    return levels


def log10_probabilities(levels: list[TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Compute the log10 probability of each gram's symbol, backing off from the longest context.

    In a context with ``d`` distinct symbols and a total count of ``n`` after exclusion, a symbol seen ``c``
    times has probability ``(c - 1/2) / n``, and the escape to the next shorter context has ``(d / 2) / n``.
    Escaping the empty context falls back to a uniform distribution over the symbols not yet excluded.
    """
    log_probs = np.zeros(len(grams))
    pending = np.arange(len(grams))
    excluded_total = np.zeros(len(grams))
    excluded_symbols = np.zeros(len(grams))
    for level in reversed(levels):
        node_ids = level.node_of(grams)
        counts = level.count_of(grams)
        total = level.total[node_ids] - excluded_total
        num_symbols = level.symbols[node_ids] - excluded_symbols
        probs = np.where(counts > 0, counts - 0.5, num_symbols / 2) / np.maximum(
            total, 1
        )
        log_probs[pending] += np.log10(np.where(num_symbols > 0, probs, 1))
        escaped = counts == 0
        pending = pending[escaped]
        grams = grams[escaped] >> 8
        node_ids = node_ids[escaped]
        excluded_total = level.in_parent[node_ids]
        excluded_symbols = level.symbols[node_ids]
    log_probs[pending] -= np.log10(ALPHABET_SIZE - excluded_symbols)
    return log_probs


class PpmModel:
    """The unpruned context trie of a corpus, stored as a DataFrame of gram counts.

    The order-0 and order-1 levels have at most 65,792 counts and are broadcast. Below them, the subtree
    for each pair of most recent context bytes is self-contained, so subtrees are hash-partitioned into
    shards that are built and queried independently. The ``score`` measure is a text's log10 probability,
    including the end-of-text symbol; multiply it by ``-log2(10)`` to get the code length in bits.
    """

    measures = "score DOUBLE"

    def __init__(self, counts: DataFrame, order: int = ORDER, fold_case: bool = True):
        self.counts, self.order = counts, order
        self.keys_of = partial(byte_grams, order=order, fold_case=fold_case)
        bigram_stats = (
            counts.groupBy(shiftright("key", 8 * (order - 1)))
            .agg(F.sum("count"), count("*"))
            .toArrow()
        )
        bigrams, bigram_counts, distinct_counts = (
            column.to_numpy() for column in bigram_stats.columns
        )
        self._top = counts.sparkSession.sparkContext.broadcast(
            extend_trie([], bigrams, bigram_counts, 1)
        )
        # Subtree sizes are skewed, so use several shards per core to balance the load.
        self._shards = group_count(
            counts.sparkSession,
            int(distinct_counts.sum()),
            NGRAMS_PER_SHARD,
            per_core=4,
        )

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = ORDER, fold_case: bool = True
    ) -> PpmModel:
        """Count the grams in all rows, treating null text as empty. Empty input yields a uniform model."""
        if not 2 <= order <= 6:
            raise ValueError("Contexts must be 2 to 6 bytes long.")
        return cls(
            count_keys(docs, partial(byte_grams, order=order, fold_case=fold_case)),
            order,
            fold_case,
        )

    def measure(self, keys: DataFrame) -> DataFrame:
        top_levels = self._top
        order = self.order
        schema_ddl = f"key BIGINT, uses BIGINT, {self.measures}"
        schema = arrow_schema(schema_ddl)

        def score_shard(queries: pa.Table, counts: pa.Table) -> pa.Table:
            levels = extend_trie(
                top_levels.value,
                counts["key"].to_numpy(),
                counts["count"].to_numpy(),
                order,
            )
            scores = log10_probabilities(levels, queries["key"].to_numpy())
            return pa.table([queries["key"], queries["uses"], scores], schema=schema)

        shard_expr = f"pmod(hash(shiftright(key, {8 * (order - 2)}) & 65535), {self._shards}) AS shard"
        queries_by_shard = keys.selectExpr("key AS key", "uses", shard_expr).groupBy(
            "shard"
        )
        counts_by_shard = self.counts.selectExpr(
            "key AS key", "count AS count", shard_expr
        ).groupBy("shard")
        return queries_by_shard.cogroup(counts_by_shard).applyInArrow(
            score_shard, schema_ddl
        )
