"""Tag vocabulary reports: counts per grammar, rejected tokens, spelling variants and context words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from tagpulse.functions.tags import (
    ALNUM,
    PREFIX,
    STRICT,
    UNICODE,
    TagGrammar,
    extract_context_terms,
    is_non_ascii,
    extract_distinct_tags,
)
from tagpulse.operators.columns import with_computed_once
from tagpulse.operators.mentions import filter_posts_with_hash_sign
from tagpulse.operators.ranking import top_per_group


def _spellings(posts: DataFrame, grammar: TagGrammar) -> DataFrame:
    """Count occurrences of each raw ``token``, so downstream rules run only once per distinct spelling."""
    return (
        posts.select(explode(grammar.find("text")).alias("token"))
        .groupBy("token")
        .count()
    )


def count_tags_by_grammar(
    posts: DataFrame, grammars: Sequence[TagGrammar] = (STRICT, ALNUM, PREFIX)
) -> DataFrame:
    """Return ``(grammar, word, count)`` for each grammar, scanning the posts once."""
    token = col("token")
    grammar_structs = (
        struct(
            lit(grammar.name).alias("grammar"),
            when(grammar.accepts(token), grammar.normalize(token)).alias("word"),
        )
        for grammar in grammars
    )
    return (
        _spellings(posts, PREFIX)
        .select(inline(array(*grammar_structs)), "count")
        .filter("word IS NOT NULL")
        .groupBy("grammar", "word")
        .agg(F.sum("count").alias("count"))
    )


def count_rejected_tokens(posts: DataFrame) -> DataFrame:
    """Return ``(token, reason, count)`` for tokens that start with ``#`` but fail the strict grammar."""
    token = col("token")
    reason = (
        when(is_non_ascii(token), "non_ascii")
        .when(token.rlike(r"[\t\n\r]"), "white_space")
        .when(token.rlike(r"\A#[A-Za-z0-9_]?\z"), "too_short")
        .otherwise("punctuation")
    )
    return (
        _spellings(posts, PREFIX)
        .filter(~STRICT.accepts(token))
        .select("token", reason.alias("reason"), "count")
    )


def summarize_spellings(posts: DataFrame) -> DataFrame:
    """Return each tag's ``count``, number of ``spellings``, and most frequent spelling with its share."""
    by_tag = (
        _spellings(posts, STRICT)
        .groupBy(STRICT.normalize(col("token")).alias("word"))
        .agg(
            expr("sum(count) AS count"),
            expr("count(*) AS spellings"),
            expr("min(struct(-count AS negated, token)) AS usual"),
        )
    )
    return by_tag.selectExpr(
        "word",
        "count",
        "spellings",
        "usual.token AS spelling",
        "-usual.negated / count AS share",
    )


def count_unicode_tags(posts: DataFrame) -> DataFrame:
    """Return ``(word, count, non_ascii_count)`` for tags in any Unicode script."""
    token = col("token")
    non_ascii_count = when(is_non_ascii(token), col("count")).otherwise(0)
    return (
        _spellings(posts, UNICODE)
        .groupBy(UNICODE.normalize(token).alias("word"))
        .agg(
            F.sum("count").alias("count"),
            F.sum(non_ascii_count).alias("non_ascii_count"),
        )
    )


def get_top_context_words(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(word, rank, term, count)`` for the ``k`` non-tag words that co-occur with each tag in the most posts."""
    cooccurrence_counts = (
        with_computed_once(
            filter_posts_with_hash_sign(posts),
            tags=extract_distinct_tags("text"),
            terms=extract_context_terms("text"),
        )
        .select(explode("tags").alias("word"), "terms")
        .select("word", explode("terms").alias("term"))
        .groupBy("word", "term")
        .count()
    )
    return top_per_group(cooccurrence_counts, ["word"], k, ("-count", "term")).select(
        "word", "rank", "term", "count"
    )
