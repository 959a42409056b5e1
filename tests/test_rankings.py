"""Test rankings, top-k lists and summary statistics of tag counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from tagpulse.operators.ranking import MOST_MENTIONED, top, with_position, with_rank
from tagpulse.operators.statistics import analytics_summary, count_statistics
from tagpulse.operators.trends import (
    rank_tags,
    compute_tag_shares,
    get_top_and_bottom_tags,
    with_tier,
)
from tagpulse.operators.watchlist import watchlist_counts
from tests.support import create_df, collect_sorted_rows

STATISTIC_COLUMNS = ("avg_count", "std_dev", "median", "p25", "p75")


def create_counts_df(spark, counts):
    rows = [(f"#t{i:02}", count, None) for i, count in enumerate(counts)]
    return create_df(spark, "word STRING, count BIGINT, last_seen TIMESTAMP", rows)


def test_ranks_are_exact_across_range_partitions(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), f"#t{i}", rng.choice([1, 1, 1, 2, 50]))
        for i in range(3000)
    ]
    counts_df = create_df(spark, "day INT, word STRING, count BIGINT", rows)
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))

    assert collect_sorted_rows(with_rank(counts_df, MOST_MENTIONED)) == sorted(
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    )
    assert collect_sorted_rows(
        with_rank(counts_df, MOST_MENTIONED, by=["day"])
    ) == sorted(
        (*row, rank)
        for day in (1, 2, 3)
        for rank, row in enumerate((row for row in sorted_rows if row[0] == day), 1)
    )


def test_tied_counts_are_split_across_partitions(spark, as_if_large):
    tied_df = spark.range(8000).selectExpr(
        "'#same_prefix_' || id AS word", "1 AS count"
    )

    rows_per_file_df = (
        with_position(tied_df, MOST_MENTIONED).groupBy(input_file_name()).count()
    )

    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2000


def test_top_k_totals_include_only_returned_rows(spark):
    top_df = top(
        create_counts_df(spark, [3, 9, 3, 1]), 2, MOST_MENTIONED, total=F.sum("count")
    )

    assert collect_sorted_rows(top_df, "rank", "word", "total") == [
        (1, "#t01", 12),
        (2, "#t00", 12),
    ]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([7], (7.0, 0.0, 7.0, 7, 7)),
        ([1, 4], (2.5, 1.5, 2.5, 1, 1)),
        ([2, 3, 5], (3.33, 1.25, 3.0, 2, 3)),
        ([1, 2, 3, 4], (2.5, 1.12, 2.5, 1, 3)),
        ([1, 1, 1, 1, 1, 1, 1, 2], (1.12, 0.33, 1.0, 1, 1)),
        (range(1, 12), (6.0, 3.16, 6.0, 2, 8)),
        ([10**12, 10**12 + 1], (10**12 + 0.5, 0.5, 10**12 + 0.5, 10**12, 10**12)),
    ],
)
def test_histogram_and_rank_based_statistics_match_expected(spark, counts, expected):
    counts_df = create_counts_df(spark, counts)

    assert collect_sorted_rows(
        count_statistics(counts_df.withColumn("day", lit(1)), ["day"]),
        *STATISTIC_COLUMNS,
    ) == [expected]
    assert collect_sorted_rows(
        analytics_summary(rank_tags(counts_df)), *STATISTIC_COLUMNS
    ) == [expected]


def test_tag_shares_round_half_up(spark):
    assert collect_sorted_rows(
        compute_tag_shares(create_counts_df(spark, [7, 1])), "rank", "share_pct"
    ) == [(1, 88), (2, 13)]


def test_tier_lower_bounds_are_inclusive(spark):
    tiers_df = with_tier(create_counts_df(spark, [100, 66, 65, 33, 32]))

    assert [tier for _, tier in collect_sorted_rows(tiers_df, "word", "tier")] == [
        "HOT",
        "HOT",
        "MID",
        "MID",
        "LOW",
    ]


def test_top_and_bottom_lists_are_each_normalized_by_first_ranked_count(spark):
    assert collect_sorted_rows(
        get_top_and_bottom_tags(create_counts_df(spark, [8, 2, 2, 3]), k=3),
        "side",
        "rank",
        "word",
        "relative_pct",
    ) == [
        ("bottom", 1, "#t01", 100),
        ("bottom", 2, "#t02", 100),
        ("bottom", 3, "#t03", 150),
        ("top", 1, "#t00", 100),
        ("top", 2, "#t03", 38),
        ("top", 3, "#t01", 25),
    ]


def test_watchlist_count_is_zero_for_tags_outside_top_k(spark):
    watchlist_df = watchlist_counts(
        create_counts_df(spark, [5, 4, 3]), ["#t01", "#t02", "#absent"], among=2
    )

    assert collect_sorted_rows(watchlist_df) == [
        ("#absent", 0, None),
        ("#t01", 4, 2),
        ("#t02", 0, None),
    ]
