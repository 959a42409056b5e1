"""Test model predictions and check that held-out data does not leak into training."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tagpulse.learning.forecast import forecast_next_hour, predict_top_k_entries
from tagpulse.learning.rhythms import cluster_hourly_profiles
from tagpulse.learning.sentiment import (
    SENTIMENTS,
    SentimentModel,
    majority_labels,
    predict_post_sentiment,
)
from tagpulse.learning.suggestions import suggest_for_last_day
from tagpulse.sources.dataset import POSTS, SENTIMENT_LABELS
from tests.support import (
    timestamp_at,
    create_df,
    create_posts_df,
    collect_sorted_rows,
    tags_in,
)

HOUR = pd.Timedelta(hours=1)
DAY = pd.Timedelta(days=1)
ELEVEN_TAGS = " ".join(f"#t{i}" for i in range(11))
# Synthetic topics, each with its own vocabulary and two tags that never co-occur.
THEMES = {
    ("#tea", "#chai"): ["kettle", "leaves", "brew", "cup", "steep", "milk"],
    ("#jazz", "#swing"): ["trumpet", "solo", "band", "chord", "bass", "club"],
    ("#rain", "#drizzle"): ["cloud", "wet", "umbrella", "puddle", "grey", "storm"],
}


@pytest.fixture(scope="module")
def sample(sample_dir) -> pd.DataFrame:
    posts = pd.read_parquet(POSTS.path(sample_dir))
    return posts.assign(
        tags=posts.text.map(tags_in),
        held_out=posts.event_time > posts.event_time.max() - DAY,
    )


@pytest.fixture(scope="module")
def distinct(sample, sample_dir) -> pd.DataFrame:
    """Return deduplicated sample posts with non-null text and their majority labels, indexed by ``post_id``."""
    ratings = pd.read_parquet(SENTIMENT_LABELS.path(sample_dir)).query(
        "sentiment in @SENTIMENTS"
    )
    vote_shares = ratings.groupby("post_id").sentiment.value_counts(normalize=True)
    labels = vote_shares[vote_shares > 0.5].reset_index("sentiment").sentiment
    return (
        sample.dropna(subset="text")
        .drop_duplicates("post_id")
        .set_index("post_id")
        .assign(label=labels)
    )


@pytest.fixture(scope="module")
def hourly(sample) -> Counter:
    timestamped_posts = sample.dropna(subset="event_time")
    return Counter(
        (hour, tag)
        for hour, tags in zip(
            timestamped_posts.event_time.dt.floor("h"), timestamped_posts.tags
        )
        for tag in tags
    )


@pytest.fixture(scope="module")
def cases(sample, hourly) -> set[tuple]:
    """Pair each of the last 24 full hours with every tag seen in the preceding hour."""
    latest_hour = sample.event_time.max().floor("h")
    return {
        (hour + HOUR, tag)
        for hour, tag in hourly
        if latest_hour - DAY <= hour + HOUR < latest_hour
    }


@pytest.fixture
def themed_posts(spark):
    rng = random.Random(10)
    posts = [
        (
            " ".join(["the", *rng.sample(words, 3), rng.choice(tags)]),
            timestamp_at(hours=hour),
        )
        for hour, (tags, words) in enumerate(THEMES.items())
        for _ in range(80)
    ]
    return create_posts_df(spark, *posts, None, "", ("kettle brew", None))


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_forecast_does_not_use_data_from_target_or_later_hours(spark):
    rng = random.Random(11)
    history = [
        (f"#t{rng.randint(10, 15)}", timestamp_at(hours=rng.uniform(0, 60)))
        for _ in range(600)
    ] + [("#t10", None)]
    spike_posts = [("#t10 #t11", timestamp_at(hours=50.5))] * 40

    def get_forecasts_until_spike(posts: list) -> dict:
        forecasts = forecast_next_hour(create_posts_df(spark, *posts)).collect()
        return {
            row[:2]: row.forecast
            for row in forecasts
            if row.hour_start <= timestamp_at(hours=50)
        }

    assert get_forecasts_until_spike(history + spike_posts) == pytest.approx(
        get_forecasts_until_spike(history)
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [("#tea", timestamp_at())],
        [("#tea #jazz", timestamp_at(hours=22)), ("#tea", timestamp_at(hours=23))],
        [(ELEVEN_TAGS, timestamp_at())],
    ],
    ids=["nothing", "one example", "equal features", "one outcome"],
)
def test_predictions_are_finite_with_degenerate_training_data(spark, history):
    posts_df = create_posts_df(
        spark,
        *history,
        (ELEVEN_TAGS, timestamp_at(hours=40)),
        ("the newest post", timestamp_at(hours=48)),
    )

    assert table(forecast_next_hour(posts_df)).forecast.between(0, 10).all()
    assert [
        0 <= row.probability <= 1 for row in predict_top_k_entries(posts_df).collect()
    ] == [True]


def test_label_requires_strict_majority_of_valid_ratings(spark):
    ratings = {
        1: ["positive", None, "unsure"],
        2: ["positive", "negative"],
        3: ["neutral", "neutral", "negative"],
    }
    rows = [
        (post_id, sentiment)
        for post_id, sentiments in ratings.items()
        for sentiment in sentiments
    ]

    assert collect_sorted_rows(
        majority_labels(create_df(spark, SENTIMENT_LABELS.schema, rows))
    ) == [(1, "positive"), (3, "neutral")]


def test_held_out_labels_do_not_leak_into_sentiment_model(spark):
    posts_df = create_posts_df(
        spark, *["lovely", "awful"] * 5, *[("lovely", timestamp_at(days=2))] * 30
    )
    ratings_df = create_df(
        spark,
        SENTIMENT_LABELS.schema,
        enumerate(["positive", "negative"] * 5 + ["negative"] * 30),
    )

    assert set(
        collect_sorted_rows(
            predict_post_sentiment(posts_df, ratings_df).where("held_out"), "predicted"
        )
    ) == {("positive",)}


def test_sentiment_model_retains_rare_words_in_large_vocabulary(spark):
    filler_texts = [
        " ".join(f"w{i}" for i in range(start, start + 3000))
        for start in range(0, 300_000, 3000)
    ]
    posts_df = create_posts_df(
        spark,
        *filler_texts,
        "rarely",
        *filler_texts,
        "seldom",
        "rarely w1",
        "seldom w1",
    )
    labels_df = create_df(
        spark,
        "post_id BIGINT, label STRING",
        enumerate(["positive"] * 101 + ["negative"] * 101),
    )

    predictions_df = SentimentModel.fit(posts_df, labels_df).classify(
        posts_df.where("post_id >= 202")
    )

    assert collect_sorted_rows(predictions_df) == [(202, "positive"), (203, "negative")]


def test_suggestions_ignore_existing_tags_in_post(spark):
    last_day_posts = [
        (text, timestamp_at(days=2)) for text in ("kettle #jazz #unseen", "", "#tea")
    ]
    posts_df = create_posts_df(
        spark,
        *last_day_posts,
        *["kettle #tea"] * 20,
        *["trumpet #jazz"] * 25,
        (None, timestamp_at(days=2)),
    )

    assert collect_sorted_rows(suggest_for_last_day(posts_df)) == [
        *[(0, 1, "#tea"), (0, 2, "#jazz")],
        *[(1, 1, "#jazz"), (1, 2, "#tea")],
        *[(2, 1, "#jazz"), (2, 2, "#tea")],
    ]


def test_clustering_separates_hourly_profiles_with_same_peak_hour(spark):
    rows = [
        row
        for tag in range(8)
        for row in ((22, f"#t{tag}", 20), (tag % 2 * 9, f"#t{tag}", 10))
    ]

    assignments = cluster_hourly_profiles(
        create_df(
            spark, "hour INT, word STRING, count BIGINT", [*rows, (1, "#rare", 23)]
        )
    ).collect()

    assert len(assignments) == 8
    assert (
        len({row.cluster for row in assignments})
        == len({(row.cluster, int(row.word[2]) % 2) for row in assignments})
        == 2
    )
