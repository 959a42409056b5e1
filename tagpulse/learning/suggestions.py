"""Tag suggestions based on a post's plain words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, inline

from tagpulse.functions.tags import extract_plain_words, extract_distinct_tags
from tagpulse.learning.holdout import with_holdout_flag
from tagpulse.operators.pairs import posts_per_tag
from tagpulse.operators.ranking import top_list, top_per_group
from tagpulse.operators.skew import HotKeys
from tagpulse.parallel import compute_task_count
from tagpulse.scratch import materialize

# Pseudo-count added to each term's post count, which shrinks the evidence of rare terms towards zero.
SMOOTHING_POSTS = 30
# A term is evidence for a tag if it raises the tag's probability by at least this much; less is treated as noise.
MIN_EVIDENCE = 0.035
# A task holds one counter per pair, so the task count scales with the number of pairs and posts.
COOCCURRENCES_PER_TASK = 2_000_000
POSTS_PER_TASK = 25_000
# Probabilities are fixed-point integers, so identical texts get identical scores regardless of summation order.
_FIXED_POINT_SCALE = 1_000_000


def extract_post_features(posts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(post_id, *passthrough_cols, terms, tags)`` for each distinct post with non-null text."""
    deduplicated = (
        posts.filter("text IS NOT NULL")
        .select("post_id", *passthrough_cols, "text")
        .distinct()
    )
    return deduplicated.withColumns(
        {"terms": extract_plain_words("text"), "tags": extract_distinct_tags("text")}
    ).drop("text")


def _count_cooccurrences(
    term_tags: DataFrame, maybe_hot: Column, num_partitions: int
) -> DataFrame:
    """Count the posts containing each pair of plain word and tag, as ``(term, word, count)``.

    Most pairs are rare, so they are repartitioned before aggregation. The few matching ``maybe_hot``
    are pre-aggregated map-side, since shuffling all rows of a hot pair would overload one task.
    """
    pairs = term_tags.select("term", explode("tags").alias("word"))
    rare_pairs = pairs.filter(~maybe_hot).repartition(num_partitions, "term", "word")
    return (
        rare_pairs.groupBy("term", "word")
        .count()
        .union(pairs.filter(maybe_hot).groupBy("term", "word").count())
    )


@dataclass(frozen=True)
class TagSuggester:
    """Scores a tag as its prior (its share of the tagged posts) plus the evidence from each of the post's terms.

    The model is stored as two DataFrames, so it scales to any number of tags and terms.
    """

    priors: DataFrame
    evidence: DataFrame
    common_terms: HotKeys

    @classmethod
    def fit(cls, features: DataFrame) -> TagSuggester:
        tagged = features.filter("size(tags) > 0")
        priors = materialize(
            posts_per_tag(tagged).selectExpr(
                "*", f"posts / {max(tagged.count(), 1)} AS prior"
            )
        )
        term_tags = tagged.select(explode("terms").alias("term"), "tags")
        by_term = term_tags.groupBy("term")
        term_stats = materialize(
            by_term.agg(
                expr("count(*) AS term_posts"), expr("sum(size(tags)) AS meetings")
            )
        )
        hot_terms = HotKeys.among(term_stats, "term", "term_posts")
        hot_tags = HotKeys.among(priors, "word", "posts")
        num_partitions = compute_task_count(
            term_stats.sparkSession,
            term_stats.agg(F.sum("meetings")).first()[0] or 0,
            COOCCURRENCES_PER_TASK,
        )
        cooccurrences = _count_cooccurrences(
            term_tags, hot_terms.holds("term") & hot_tags.holds("word"), num_partitions
        )
        candidate_pairs = hot_terms.join(
            cooccurrences.filter(f"count >= {MIN_EVIDENCE * SMOOTHING_POSTS}"),
            term_stats,
            "term",
            salt="word",
        ).filter(f"count / (term_posts + {SMOOTHING_POSTS}) >= {MIN_EVIDENCE}")
        evidence = (
            hot_tags.join(candidate_pairs, priors, "word", salt="term")
            .withColumn(
                "raise",
                expr(
                    f"(count - term_posts * prior) / (term_posts + {SMOOTHING_POSTS})"
                ),
            )
            .filter(f"raise >= {MIN_EVIDENCE}")
            .selectExpr(
                "term",
                "word",
                "prior",
                f"bigint(raise * {_FIXED_POINT_SCALE}) AS evidence",
            )
        )
        return cls(priors, materialize(evidence), hot_terms)

    def suggest(self, features: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` of all known tags for each post, as ``(post_id, rank, word)``.

        A tag without evidence scores its prior, so only the ``k`` most frequent tags are needed as fallbacks.
        """
        post_terms = features.select("post_id", explode("terms").alias("term"))
        matched_tags = self.common_terms.join(
            post_terms, self.evidence, "term", salt="post_id"
        ).drop("term")
        top_tags = top_list(
            self.priors.selectExpr("word", "prior", "0L AS evidence"),
            k,
            ("-prior", "word"),
        )
        fallback_tags = features.withColumn("defaults", top_tags.scalar()).select(
            "post_id", inline("defaults")
        )
        scored = (
            matched_tags.unionByName(fallback_tags)
            .repartition(
                compute_task_count(
                    features.sparkSession, features.count(), POSTS_PER_TASK
                ),
                "post_id",
            )
            .groupBy("post_id", "word")
            .agg(expr(f"max(prior) + sum(evidence) / {_FIXED_POINT_SCALE} AS score"))
        )
        return top_per_group(scored, ["post_id"], k, ("-score", "word")).select(
            "post_id", "rank", "word"
        )


def suggest_for_last_day(posts: DataFrame, k: int = 5) -> DataFrame:
    """Train on all but the last day, and suggest ``k`` tags for each of that day's posts."""
    features = materialize(extract_post_features(with_holdout_flag(posts), "held_out"))
    return TagSuggester.fit(features.filter("NOT held_out")).suggest(
        features.filter("held_out"), k
    )
