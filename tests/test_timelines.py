"""Tests for sliding windows, velocity, hourly counts, burst detection and topic health metrics."""

from __future__ import annotations

import random
from math import ceil

import pytest

from tagpulse.operators.hours import hourly_tag_counts, peak_hours
from tagpulse.operators.momentum import (
    detect_bursts,
    clock_hour_counts,
    decayed_scores,
    leader_streaks,
)
from tagpulse.operators.topic_health import delivery_latency, throughput
from tagpulse.operators.velocity import (
    SlidingWindow,
    get_latest_rising,
    get_latest_rising_from_posts,
    compute_velocity,
    compute_velocity_against_second_latest,
    count_tags_by_window,
    with_direction,
)
from tests.support import timestamp_at, create_df, create_posts_df, collect_sorted_rows


@pytest.fixture
def posts(spark):
    """Return six posts around 10:00. The third is on a window boundary and the last follows a gap."""
    texts = [
        "#Tea and #Jazz",
        "more #tea #TEA please",
        "#jazz #rain #tea",
        "no tags #x",
        "#rain again",
        "#Tea #Jazz",
    ]
    return create_posts_df(
        spark,
        *zip(
            texts,
            (timestamp_at(seconds, hours=10) for seconds in (-20, -10, 0, 10, 35, 180)),
        ),
    )


def test_velocity_against_previous_and_second_latest_windows(posts):
    tea_counts_df = count_tags_by_window(posts).filter("word = '#tea'")
    window_starts = [
        timestamp_at(seconds, hours=10) for seconds in (-60, -30, 0, 150, 180)
    ]

    assert collect_sorted_rows(tea_counts_df, "window_start", "window_count") == list(
        zip(window_starts, [3, 4, 1, 1, 1])
    )
    assert collect_sorted_rows(
        compute_velocity(tea_counts_df), "window_start", "pct_change"
    ) == list(zip(window_starts, [100.0, 33.3, -75.0, 0.0, 0.0]))
    assert collect_sorted_rows(
        compute_velocity_against_second_latest(tea_counts_df),
        "window_start",
        "pct_change",
    ) == list(zip(window_starts, [200.0, 300.0, 0.0, 0.0, 0.0]))


def test_latest_rising_uses_latest_closed_window(posts):
    assert collect_sorted_rows(
        with_direction(get_latest_rising(count_tags_by_window(posts)))
    ) == [(1, "#rain", timestamp_at(30, hours=10), 1, 2, -50.0, "down", 100)]


def test_latest_rising_sums_partial_counts(posts):
    window_counts_df = count_tags_by_window(posts)

    rising_df = get_latest_rising(window_counts_df.union(window_counts_df))

    assert collect_sorted_rows(
        rising_df, "word", "current_count", "previous_count"
    ) == [("#rain", 2, 4)]


@pytest.mark.parametrize("k", [1, 3, 40])
@pytest.mark.parametrize("newest", [0, 600, 630, 9000])
def test_latest_rising_from_posts_matches_full_window_aggregation(spark, newest, k):
    rng = random.Random(13)
    background_posts = [
        (f"#t{int(rng.paretovariate(0.4))}", timestamp_at(rng.randrange(600)))
        for _ in range(400)
    ]
    posts_with_gap = [
        ("#comeback #faded #faded #faded", timestamp_at(0)),
        ("#comeback " * 9 + "#faded #faded #debut #debut", timestamp_at(550)),
    ]
    posts_df = create_posts_df(
        spark,
        *background_posts,
        *posts_with_gap,
        ("#newest", timestamp_at(newest)),
        ("no tag", timestamp_at(99_999)),
    )

    assert collect_sorted_rows(
        get_latest_rising_from_posts(posts_df, k)
    ) == collect_sorted_rows(get_latest_rising(count_tags_by_window(posts_df), k))


def test_window_closes_only_when_a_mention_timestamp_reaches_window_end(spark):
    def collect_rising_tags(seconds: float) -> list:
        return collect_sorted_rows(
            get_latest_rising(
                count_tags_by_window(
                    create_posts_df(spark, "#tea", ("#jazz", timestamp_at(seconds)))
                )
            ),
            "word",
        )

    assert collect_rising_tags(29.999) == []
    assert collect_rising_tags(30) == [("#tea",)]


@pytest.mark.parametrize(
    "sliding", [SlidingWindow(60, 60), SlidingWindow(60, 30), SlidingWindow(120, 20)]
)
def test_mentions_are_counted_once_per_overlapping_window(posts, sliding):
    window_rows = count_tags_by_window(posts, sliding).collect()
    latest_closed_start = max(
        row.window_start
        for row in window_rows
        if row.window_end <= timestamp_at(180, hours=10)
    )

    assert sum(row.window_count for row in window_rows) == 10 * sliding.overlap
    assert set(
        collect_sorted_rows(
            get_latest_rising(count_tags_by_window(posts, sliding), sliding=sliding),
            "window_start",
        )
    ) == {(latest_closed_start,)}


def test_peak_hours_zero_fills_missing_hours(posts):
    assert collect_sorted_rows(peak_hours(hourly_tag_counts(posts))) == [
        (10, 6, [0] * 9 + [4, 6] + [0] * 13)
    ]


def test_burst_threshold_is_inclusive(spark):
    baseline_posts = [
        ("#tea #jazz " * 4, timestamp_at(hours=hour)) for hour in range(0, 24, 2)
    ]
    hourly_counts_df = clock_hour_counts(
        create_posts_df(
            spark, *baseline_posts, ("#tea " * 8 + "#jazz " * 7, timestamp_at(hours=24))
        )
    )

    assert collect_sorted_rows(detect_bursts(hourly_counts_df)) == [
        ("#tea", timestamp_at(hours=24), 8, 2.0, 2.0, 3.0)
    ]


def test_streaks_cross_midnight_and_end_at_an_hour_without_mentions(spark):
    hourly_counts_df = clock_hour_counts(
        create_posts_df(
            spark, *(("#tea", timestamp_at(hours=hour)) for hour in (22, 23, 24, 26))
        )
    )

    assert collect_sorted_rows(
        leader_streaks(hourly_counts_df), "first_hour", "hours"
    ) == [(timestamp_at(hours=22), 3), (timestamp_at(hours=26), 1)]


def test_scores_decay_by_half_life_relative_to_latest_post(spark):
    posts_df = create_posts_df(
        spark,
        ("#tea", timestamp_at()),
        ("#tea", timestamp_at(hours=6)),
        ("#old", timestamp_at(days=-90)),
        ("none", timestamp_at(hours=12)),
    )

    assert collect_sorted_rows(decayed_scores(posts_df)) == [
        ("#old", 1, 0.0),
        ("#tea", 2, 0.75),
    ]


def test_throughput_assigns_rate_bands_and_zero_fills_chart_intervals(spark):
    arrival_times = [
        timestamp_at(-100),
        *[timestamp_at(4.999)] * 10,
        *[timestamp_at(10)] * 15,
    ]

    throughput_df = throughput(
        create_df(spark, "received_at TIMESTAMP", zip(arrival_times)),
        chart_ticks=3,
        bands=(2, 3),
    )

    assert collect_sorted_rows(throughput_df) == [
        (timestamp_at(-100), 1, 0.2, "low", False),
        (timestamp_at(0), 10, 2.0, "mid", True),
        (timestamp_at(5), 0, 0.0, "low", True),
        (timestamp_at(10), 15, 3.0, "high", True),
    ]


def test_latency_percentiles_are_exact_over_widely_spread_delays(spark, as_if_large):
    rng = random.Random(5)
    delays_ms = sorted(
        rng.choice([65535, 65536, rng.randint(-(10**6), 10**8)]) for _ in range(2001)
    )
    rows = [(timestamp_at(), timestamp_at(milliseconds=-delay)) for delay in delays_ms]
    messages_df = create_df(spark, "received_at TIMESTAMP, event_time TIMESTAMP", rows)

    assert collect_sorted_rows(
        delivery_latency(messages_df), "p50_ms", "p95_ms", "max_ms"
    ) == [
        (delays_ms[ceil(2001 / 2) - 1], delays_ms[ceil(2001 * 0.95) - 1], delays_ms[-1])
    ]
