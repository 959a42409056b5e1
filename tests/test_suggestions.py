"""Tests for how tag suggestion is partitioned into Spark tasks. All posts are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from tagpulse.learning import suggestions
from tagpulse.learning.suggestions import TagSuggester, extract_post_features
from tests.support import create_posts_df, collect_sorted_rows


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "POSTS_PER_TASK", 20, raising=False)
    features = extract_post_features(
        create_posts_df(spark, *["kettle #tea", "trumpet #jazz"] * 400)
    )

    top_suggestions = (
        TagSuggester.fit(features)
        .suggest(features, k=1)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )

    assert (
        top_suggestions.sort_values("post_id").word.tolist() == ["#tea", "#jazz"] * 400
    )
    assert top_suggestions.task.value_counts().max() <= 40


def test_frequent_and_rare_term_tag_pairs_are_each_counted_once(spark, as_if_large):
    posts = create_posts_df(
        spark,
        *["kettle #tea"] * 17,
        *["kettle cup #tea"] * 3,
        *["trumpet #jazz"] * 4,
        *["#rain"] * 16,
    )

    evidence = TagSuggester.fit(extract_post_features(posts)).evidence

    assert collect_sorted_rows(evidence, "term", "word", "evidence") == [
        ("cup", "#tea", 45_454),
        ("kettle", "#tea", 200_000),
        ("trumpet", "#jazz", 105_882),
    ]
