"""Tests for token counting and the token count cache."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from tagpulse.llm.token_counts import TokenCountCache, Tokenizer, count_tokens
from tests.llm.corpora import (
    make_edge_case_texts,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def test_counts_match_reference_tokenizers(spark, as_if_large, tmp_path):
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    )
    byte_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTES)
    )
    rows = [
        *(row for row in make_edge_case_texts() if row[0] != 7),
        *((20 + n, "<s> hot <|endoftext|>") for n in range(12)),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    for name, encode in (
        (PIECES, sp_processor.encode),
        (BYTES, lambda text: byte_tokenizer.encode(text, add_special_tokens=False)),
    ):
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        ]
        assert_same_rows(
            collect_sorted_rows(
                count_tokens(docs, Tokenizer.load(name), str(tmp_path))
            ),
            expected,
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = Tokenizer.load(PIECES)
    cache_path = str(tmp_path)
    cache = TokenCountCache(spark, cache_path, tokenizer)
    assert (
        collect_sorted_rows(
            count_tokens(make_texts_df(spark, []), tokenizer, cache_path)
        )
        == []
    )
    # Seed a sentinel count that only a cache hit can return.
    cache.append(
        spark.sql("SELECT unhex(sha2('known', 256)) AS digest, 999L AS n_tokens")
    )
    docs = make_texts_df(spark, enumerate(["Known", "new", "NEW", "new"]))
    for _ in range(2):
        counts_df = count_tokens(docs, tokenizer, cache_path, normalise=lower)
        assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
            (0, 999),
            (1, 1),
            (2, 1),
            (3, 1),
        ]
        assert cache.read().count() == 2
    assert TokenCountCache(spark, cache_path, Tokenizer.load(BYTES)).read().count() == 0


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError):
        Tokenizer.load("vocabulary.txt")
