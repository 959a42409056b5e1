"""Queries that extract tags from archived posts and report on their spelling and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import mentions, vocabulary
from tagpulse.operators.adhoc_sql import DEFAULT_SELECTED_TAGS
from tagpulse.plans.sql_fragments import WITH_POSTS
from tagpulse.sources.dataset import POSTS
from tagpulse.store.results import ResultStore

_WITH_TOKENS = """
WITH tokens AS (
    SELECT *, unnest(parts) AS token, generate_subscripts(parts, 1)::INT AS token_no
    FROM (SELECT *, string_split(text, ' ') AS parts FROM posts))
"""


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of normalized mentions, one row per tag occurrence."""
    schema = "post_id BIGINT, token_no INT, author STRING, word STRING, event_time TIMESTAMP, hour INT"
    table = ResultStore.in_scratch(spark).open("mentions", schema)
    table.replace(mentions.explode_mentions_with_position(POSTS.read(spark, data_dir)))
    return table.read()


EXTRACT_MENTIONS_SQL = f"""{_WITH_TOKENS}
SELECT post_id, token_no, author, lower(token) AS word, event_time, hour(event_time)::INT AS hour
FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9_]{{2,}}')
"""


def tag_grammar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags under the strict, alphanumeric and prefix grammars to compare their effect on the trends."""
    return vocabulary.count_tags_by_grammar(POSTS.read(spark, data_dir))


TAG_GRAMMAR_COUNTS_SQL = f"""{_WITH_TOKENS}
SELECT grammar, word, count(*) AS count FROM (
    SELECT 'strict' AS grammar, lower(token) AS word FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9_]{{2,}}')
    UNION ALL SELECT 'alnum', token FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9]+')
    UNION ALL SELECT 'prefix', token FROM tokens WHERE starts_with(token, '#'))
GROUP BY 1, 2
"""


def rejected_tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the candidate tags that fail validation, with the rejection reason."""
    return vocabulary.count_rejected_tokens(POSTS.read(spark, data_dir))


REJECTED_TAG_TOKENS_SQL = rf"""{_WITH_TOKENS}
SELECT token,
       CASE WHEN regexp_matches(token, '[^\x00-\x7F]') THEN 'non_ascii'
            WHEN regexp_matches(token, '[\t\n\r]') THEN 'white_space'
            WHEN regexp_full_match(token, '#[A-Za-z0-9_]?') THEN 'too_short' ELSE 'punctuation' END AS reason,
       count(*) AS count
FROM tokens WHERE starts_with(token, '#') AND NOT regexp_full_match(token, '#[A-Za-z0-9_]{{2,}}') GROUP BY token
"""


def tag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tag's most frequent spelling, so that a dashboard can show ``#BigData`` for ``#bigdata``."""
    return vocabulary.summarize_spellings(POSTS.read(spark, data_dir))


TAG_SPELLINGS_SQL = f"""{_WITH_TOKENS}
SELECT lower(token) AS word, sum(n)::BIGINT AS count, count(*) AS spellings,
       first(token ORDER BY n DESC, token) AS spelling, max(n) / sum(n) AS share
FROM (SELECT token, count(*) AS n FROM tokens WHERE regexp_full_match(token, '#[A-Za-z0-9_]{{2,}}') GROUP BY 1)
GROUP BY 1
"""


def filter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every mention of ``#AI`` and ``#BigData`` (case-sensitive) with its post."""
    return mentions.find_exact_mentions(
        POSTS.read(spark, data_dir), DEFAULT_SELECTED_TAGS
    ).select("word", "post_id", "author", "event_time")


FILTER_TAGS_SQL = f"""{_WITH_TOKENS}
SELECT token AS word, post_id, author, event_time FROM tokens WHERE token IN ('#AI', '#BigData')
"""


def multi_tag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List posts with more than one mention, along with their tags and number of distinct tag pairs."""
    return mentions.multi_tag_posts(POSTS.read(spark, data_dir)).selectExpr(
        "post_id",
        "size(tags) AS mentions",
        "array_join(tags, ' ') AS tags",
        "array_join(distinct_tags, ' ') AS distinct_tags",
        "size(distinct_tags) * (size(distinct_tags) - 1L) DIV 2 AS pairs",
    )


MULTI_TAG_POSTS_SQL = f"""{WITH_POSTS}
SELECT post_id, len(tags)::INT AS mentions, array_to_string(tags, ' ') AS tags,
       array_to_string(once, ' ') AS distinct_tags, len(once) * (len(once) - 1) // 2 AS pairs
FROM (SELECT *, list_sort(list_distinct(tags)) AS once FROM tagged WHERE len(tags) > 1)
"""


def unicode_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags in any Unicode script, including how many mentions the ASCII grammar misses."""
    return vocabulary.count_unicode_tags(POSTS.read(spark, data_dir))


# DuckDB lowercases each character independently, so final sigma and dotted capital I need explicit handling.
_FINAL_SIGMA_PATTERN = r"([\p{Lu}\p{Ll}]\p{M}*)Σ(\p{M}*(?:[^\p{Lu}\p{Ll}\p{M}]|$))"

UNICODE_TAG_COUNTS_SQL = rf"""{_WITH_TOKENS}
SELECT lower(replace(regexp_replace(token, '{_FINAL_SIGMA_PATTERN}', '\1ς\2', 'g'), 'İ', 'i' || chr(775))) AS word,
       count(*) AS count, count(*) FILTER (regexp_matches(token, '[^\x00-\x7F]')) AS non_ascii_count
FROM tokens WHERE regexp_full_match(token, '#[\p{{L}}\p{{M}}\p{{Nd}}_]{{2,}}') GROUP BY 1
"""


def tag_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five non-tag words that co-occur most often with each tag."""
    return vocabulary.get_top_context_words(POSTS.read(spark, data_dir))


TAG_CONTEXT_WORDS_SQL = f"""{WITH_POSTS},
terms AS (
    SELECT DISTINCT row_no, lower(token) AS term
    FROM (SELECT row_no, unnest(string_split(text, ' ')) AS token FROM tagged)
    WHERE regexp_full_match(token, '[A-Za-z]{{4,}}'))
SELECT word, row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, term)::INT AS rank, term, count(*) AS count
FROM holdings JOIN terms USING (row_no) GROUP BY word, term QUALIFY rank <= 5
"""
