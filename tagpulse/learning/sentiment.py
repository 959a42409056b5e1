"""Sentiment classifier trained on human ratings, since off-the-shelf lexicons miss community-specific vocabulary."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, posexplode_outer, size

from tagpulse.functions.tags import extract_plain_words, extract_distinct_tags
from tagpulse.learning.holdout import with_holdout_flag
from tagpulse.operators.mentions import filter_posts_with_hash_sign
from tagpulse.operators.skew import HotKeys
from tagpulse.scratch import materialize

SENTIMENTS = ("negative", "neutral", "positive")
_SMOOTHING = 5.0
# Weights are fixed-point integers, so identical texts get identical scores regardless of summation order.
_FIXED_POINT_SCALE = 1_000_000


def majority_labels(ratings: DataFrame) -> DataFrame:
    """Return ``(post_id, label)`` for posts where one sentiment has more than half of the valid ratings."""
    majority = coalesce(
        *(
            expr(f"if(2 * count_if(sentiment = '{s}') > count(*), '{s}', NULL)")
            for s in SENTIMENTS
        )
    )
    valid_ratings = ratings.filter(col("sentiment").isin(*SENTIMENTS))
    return (
        valid_ratings.groupBy("post_id")
        .agg(majority.alias("label"))
        .filter("label IS NOT NULL")
    )


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes classifier on word presence. Only sentiments that have a prior can be predicted.

    ``weights`` is a table with a row per ``term`` and a column per sentiment, so the vocabulary is never truncated.
    """

    priors: dict[str, int]
    weights: DataFrame
    common_terms: HotKeys

    @classmethod
    def fit(cls, posts: DataFrame, labels: DataFrame) -> SentimentModel:
        """Train on the labelled posts, counting duplicate rows once."""
        examples = materialize(extract_labelled_terms(posts, labels))
        class_sizes = examples.groupBy("label").agg(
            F.count("*"), F.sum(size("terms"))
        ).collect() or [("neutral", 1, 0)]
        num_examples = sum(count for _, count, _ in class_sizes)
        term_counts = materialize(
            examples.select("label", explode("terms").alias("term"))
            .groupBy("term")
            .agg(
                F.count("*").alias("uses"),
                *(
                    expr(f"count_if(label = '{label}') AS {label}")
                    for label, _, _ in class_sizes
                ),
            )
        )
        smoothing_mass = _SMOOTHING * term_counts.count()
        weight_exprs = (
            f"bigint({_FIXED_POINT_SCALE} * ln(({label} + {_SMOOTHING}) / {num_terms + smoothing_mass}D)) AS {label}"
            for label, _, num_terms in class_sizes
        )
        estimated_counts = term_counts.withColumn(
            "uses", col("uses") * (posts.count() / num_examples)
        )
        return cls(
            {
                label: round(_FIXED_POINT_SCALE * math.log(count / num_examples))
                for label, count, _ in class_sizes
            },
            term_counts.selectExpr("term", *weight_exprs),
            HotKeys.among(estimated_counts, "term", "uses"),
        )

    def classify(self, posts: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``(post_id, *passthrough_cols, predicted)`` for each distinct post with non-null text.

        The prior is added with the first word of every row, so duplicate rows scale all class scores equally.
        """
        post_terms = posts.filter("text IS NOT NULL").select(
            "post_id",
            *passthrough_cols,
            posexplode_outer(extract_plain_words("text")).alias("place", "term"),
        )
        score_exprs = (
            expr(f"sum(coalesce({label}, 0) + if(place > 0, 0, {prior})) AS {label}")
            for label, prior in self.priors.items()
        )
        score_structs = ", ".join(
            f"struct({label} AS score, '{label}' AS name)" for label in self.priors
        )
        weighted_terms = self.common_terms.join(
            post_terms, self.weights, "term", salt="post_id", how="left"
        )
        scored = weighted_terms.groupBy("post_id", *passthrough_cols).agg(*score_exprs)
        return scored.selectExpr(
            "post_id",
            *passthrough_cols,
            f"array_max(array({score_structs})).name AS predicted",
        )


def extract_labelled_terms(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(label, terms)`` per distinct labelled post. Joins first, so only labelled texts are deduplicated."""
    labelled = (
        posts.filter("text IS NOT NULL")
        .join(labels, "post_id")
        .select("post_id", "text", "label")
    )
    return labelled.distinct().select(
        "label", extract_plain_words("text").alias("terms")
    )


def predict_post_sentiment(posts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``(post_id, label, held_out, predicted)`` per distinct post, holding out the last day from training."""
    labels = materialize(majority_labels(ratings))
    posts = with_holdout_flag(posts)
    model = SentimentModel.fit(posts.filter("NOT held_out"), labels)
    predictions = model.classify(posts, "held_out")
    return predictions.join(labels, "post_id", "left").select(
        "post_id", "label", "held_out", "predicted"
    )


def aggregate_tag_sentiment(posts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each tag's distinct posts by predicted sentiment, and compute net sentiment from predictions and labels."""
    labels = materialize(majority_labels(ratings))
    tagged = filter_posts_with_hash_sign(posts).withColumn(
        "tags", extract_distinct_tags("text")
    )
    predictions = SentimentModel.fit(posts, labels).classify(tagged, "tags")
    return (
        predictions.join(labels, "post_id", "left")
        .select(explode("tags").alias("word"), "predicted", "label")
        .groupBy("word")
        .agg(
            expr("count(*) AS posts"),
            expr("count(label) AS labelled"),
            *(
                expr(f"count_if(predicted = '{sentiment}') AS {sentiment}")
                for sentiment in SENTIMENTS
            ),
            expr(
                "avg(int(predicted = 'positive') - int(predicted = 'negative')) AS score"
            ),
            expr(
                "avg(int(label = 'positive') - int(label = 'negative')) AS label_score"
            ),
        )
    )
