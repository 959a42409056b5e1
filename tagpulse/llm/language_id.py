"""Word-level language identification that detects code-switching within a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
)

from tagpulse.llm.arrays import build_list_array, find_runs
from tagpulse.llm.crf import WordCrf, split_into_chains
from tagpulse.llm.words import ALPHABETIC_FOLDED, WordBatch, to_utf8_bytes
from tagpulse.llm.workers import make_text_udf
from tagpulse.operators.ranking import top_per_group

UNDETERMINED = "und"
SAMPLE_ROWS = 3000
EXCERPT_CHARS = 1000
MAX_LANGUAGES = 256
# Mean length, in words, of the monolingual spans used to build synthetic code-switched training text.
SPAN_WORDS = 30
# Maximum words per CRF chain. Splitting texts into chains lets long and short texts be batched together.
CHAIN_WORDS = 128

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, lang_spans ARRAY<STRUCT<lang: STRING, n_words: INT>>"


def _extract_words_with_letters(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, plus the vocabulary id and text index of each word containing a letter."""
    words = WordBatch(to_utf8_bytes(pc.utf8_lower(texts)), ALPHABETIC_FOLDED)
    encoded = words.strings.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    has_letter = pc.match_substring_regex(
        encoded.dictionary.view(pa.large_string()), r"\pL"
    )
    mask = has_letter.to_numpy(zero_copy_only=False)[word_ids]
    return encoded.dictionary.to_pylist(), word_ids[mask], words.text_no[mask]


def _sample_training_data(labelled: DataFrame, sample_rows: int) -> pa.Table:
    """Sample ``(lang, excerpt)`` by hash from up to ``sample_rows`` distinct texts, with equal quotas per language."""
    candidates = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).selectExpr(
        "string(lang) AS lang",
        "text",
        "shiftrightunsigned(xxhash64(text), 11) / pow(2, 53) AS draw",
    )
    stats_df = candidates.groupBy("lang").agg(
        approx_count_distinct("draw"), F.min("draw")
    )
    lang_stats = stats_df.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_stats) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"There may be at most {MAX_LANGUAGES} languages, and no more than sample rows."
        )
    quota = sample_rows // max(len(lang_stats), 1)
    # Prefilter to about twice the quota to avoid shuffling every text of a high-volume language.
    cutoffs = (
        when(col("lang") == lang, min_draw + 2 * quota / max(num_texts, 1))
        for lang, num_texts, min_draw in lang_stats
    )
    start_expr = (
        f"int(pmod(hash(text), greatest(length(text) - {EXCERPT_CHARS}, 0) + 1)) + 1"
    )
    excerpts = candidates.filter(
        col("draw") <= coalesce(*cutoffs, lit(0.0))
    ).selectExpr(
        "lang",
        "draw",
        f"substring(make_valid_utf8(text), {start_expr}, {EXCERPT_CHARS}) AS excerpt",
    )
    sample = top_per_group(excerpts.distinct(), ["lang"], quota, ["draw"]).toArrow()
    return sample.sort_by([("draw", "ascending"), ("lang", "ascending")])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A word-level conditional random field (CRF) and its language labels. Uses 1 MiB per language."""

    languages: tuple[str, ...]
    crf: WordCrf

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang`` from up to ``sample_rows`` rows, using ``EXCERPT_CHARS`` characters of each.

        Labels are per document, so spans from different documents are randomly interleaved to train
        the language transitions. Rows with a null label or no letters are skipped; if no rows remain,
        the model labels every text as undetermined.
        """
        sample = _sample_training_data(labelled, sample_rows)
        vocabulary, word_ids, text_idx = _extract_words_with_letters(sample["excerpt"])
        languages, label_ids = np.unique(
            np.array(sample["lang"].to_pylist(), object), return_inverse=True
        )
        rng = np.random.default_rng(seed)
        span_ids = text_idx + np.cumsum(rng.random(len(word_ids)) < 1 / SPAN_WORDS)
        order = np.argsort(
            rng.permutation(span_ids.max(initial=0) + 1)[span_ids], kind="stable"
        )
        crf = WordCrf.fit(
            vocabulary,
            word_ids[order],
            label_ids[text_idx[order]],
            max(len(languages), 1),
        )
        return cls(tuple(languages), crf)

    def label(self, texts: pa.Array) -> dict:
        """Compute the columns that ``predict`` adds, for a batch of texts."""
        vocabulary, word_ids, text_idx = _extract_words_with_letters(
            texts if self.languages else texts[:0]
        )
        counts = np.bincount(text_idx, minlength=len(texts))
        posteriors = self.crf.posteriors(
            vocabulary, word_ids, split_into_chains(counts, CHAIN_WORDS)
        )
        scores = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in posteriors]
        ) / np.maximum(counts, 1)
        names = pa.array([*self.languages, UNDETERMINED])
        pred_ids = posteriors.argmax(axis=0)
        starts, lengths = find_runs(pred_ids, text_idx)
        spans = pa.StructArray.from_arrays(
            [names.take(pred_ids[starts]), lengths.astype(np.int32)],
            ["lang", "n_words"],
        )
        return {
            "lang_pred": names.take(
                np.where(counts > 0, scores.argmax(axis=0), len(self.languages))
            ),
            "score": np.clip(scores.max(axis=0), 0, 1),
            "lang_spans": build_list_array(text_idx[starts], spans, len(texts)),
        }

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs``, replacing existing columns with those names.

        Reads only ``text`` and requires no shuffle. ``lang_pred`` is the language with the highest expected
        fraction of words (ties go to the first by name), and ``score`` is that fraction.
        ``lang_spans`` lists the text's monolingual spans in order.

        Texts that are null or have no letters get ``und`` with score 0. Long texts are not truncated.
        Rows are processed independently, including duplicates and rows with a null id. Empty input returns no rows.
        """
        prediction = self._labels(docs)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "lang_spans")}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows of ``docs``, unchanged, where a known language scores at least ``min_score``."""
        prediction = self._labels(docs)
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _labels(self, docs: DataFrame) -> Column:
        model = docs.sparkSession.sparkContext.broadcast(self)
        label_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: model.value.label(texts),
            _PREDICTION_SCHEMA,
        )
        return label_udf(make_valid_utf8("text"))
