"""A word unigram model with add-one smoothing, used as a baseline for stronger language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.count_models import count_keys
from tagpulse.llm.words import WHITESPACE_DELIMITED_FOLDED, WordBatch, to_utf8_bytes

_END_TOKEN = 0


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased words, with an end token after each text, and per-text offsets."""
    words = WordBatch(to_utf8_bytes(texts), WHITESPACE_DELIMITED_FOLDED)
    return np.insert(
        words.hashes.view(np.int64), words.first[1:], _END_TOKEN
    ), words.first + np.arange(len(texts) + 1)


class UnigramModel:
    """Assigns probability ``(c + 1) / (N + V + 1)`` to a token seen ``c`` times in ``N`` tokens (``V`` distinct).

    Reports each text's token count, in-vocabulary token count and log10 probability.
    """

    keys_of = staticmethod(token_keys)
    measures = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE"

    def __init__(self, counts: DataFrame):
        self.counts = counts
        self.tokens, self.distinct = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Count the tokens in all rows. Null text is treated as empty and contributes only an end token."""
        return cls(count_keys(docs, token_keys))

    def measure(self, keys: DataFrame) -> DataFrame:
        return keys.join(self.counts, "key", "left").selectExpr(
            "key",
            "uses",
            "1L AS n_tokens",
            "bigint(count IS NOT NULL) AS n_known",
            f"log10((coalesce(count, 0) + 1) / {self.tokens + self.distinct + 1}D) AS base_score",
        )
