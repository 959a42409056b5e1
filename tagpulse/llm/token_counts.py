"""Cached token counting, which avoids encoding the same text twice with the same tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib import metadata
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
    xxhash64,
)

from tagpulse.files import HadoopDirectory
from tagpulse.llm.workers import make_text_udf
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize, short_lived_shuffles

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}
_CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file and the library that reads it. Executors do not need a copy of the file."""

    library: str
    vocabulary: bytes

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Read a ``.model`` or ``.json`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"{path} is neither a SentencePiece .model nor a tokenizers .json file."
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the vocabulary and the library's name and version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.vocabulary).hexdigest()

    @cached_property
    def encode(self) -> Callable[[str], list[int]]:
        """A function that encodes text as token ids, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(
                model_proto=self.vocabulary
            ).encode
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self.vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class TokenCountCache:
    """Token counts for one tokenizer version, stored under ``path`` and keyed by the SHA-256 of the content.

    Each run writes its own directory, so no locking is needed. Concurrent runs may store duplicate entries.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self._spark = spark
        self._folder = HadoopDirectory(spark, f"{path.rstrip('/')}/{tokenizer.version}")

    def read(self) -> DataFrame:
        """Return all cached ``(digest, n_tokens)`` rows."""
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(
            *map(self._folder.path_of, self._folder.names())
        )

    def append(self, counts: DataFrame) -> None:
        counts.select("digest", "n_tokens").write.parquet(
            self._folder.path_of(self._folder.reserve("counts"))
        )


def _with_token_counts(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    spark = df.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(
        Tokenizer(tokenizer.library, tokenizer.vocabulary)
    )

    def count_batch(texts: pa.Array) -> dict:
        return {
            "n_tokens": [
                len(broadcast_tokenizer.value.encode(text))
                for text in texts.to_pylist()
            ]
        }

    return df.withColumn(
        "n_tokens",
        make_text_udf(spark, count_batch, "n_tokens BIGINT")("content")["n_tokens"],
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row of ``docs``, computed on its normalised text.

    Text digests are joined against the cache. For each cache miss, one text is encoded and its count
    is appended. No text is shuffled when every digest is cached. The default ``normalise`` only
    repairs invalid UTF-8, because tokenizers are sensitive to case, whitespace and accents.

    Null text is treated as empty and has no tokens; long texts are not truncated. Duplicate rows and rows
    with null ids each get a count, extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(spark, cache_path, tokenizer)
    content = coalesce(normalise(col("text")), lit(""))
    keyed = docs.select(
        "doc_id",
        content.alias("content"),
        unhex(sha2(content, 256)).alias("digest"),
        xxhash64("doc_id").alias("copy"),
    )
    keys = materialize(
        keyed.selectExpr(
            "doc_id", "bigint(octet_length(content)) AS n_bytes", "digest", "copy"
        )
    )
    digests = materialize(
        keys.groupBy("digest").agg(
            F.min("copy").alias("copy"), count("*").alias("copies")
        )
    )

    cache_misses = materialize(
        digests.join(cache.read(), "digest", "left_anti").select("digest", "copy")
    )
    if not cache_misses.isEmpty():
        # Including the doc_id hash ("copy") in the join key avoids skew by spreading duplicate texts across tasks.
        uncached_docs = keyed.join(
            cache_misses, ["digest", "copy"], "left_semi"
        ).dropDuplicates(["digest", "copy"])
        with short_lived_shuffles(spark):
            cache.append(_with_token_counts(uncached_docs, tokenizer))

    cache_entries = cache.read().join(digests, "digest", "left_semi")
    counts = cache_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    doc_counts = HotKeys.among(digests, "digest", "copies").join(
        keys, materialize(counts), "digest", salt="copy"
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")
