"""Test the physical plans of queries that do not materialize intermediate tables."""

from __future__ import annotations

import re

import pytest
from tagpulse.operators.velocity import get_latest_rising_from_posts
from tagpulse.plans.catalog import discover_queries
from tagpulse.sources.dataset import POSTS

# Maximum number of shuffles allowed per query.
EXPECTED_SHUFFLE_COUNTS = {
    "filter_tags": 0,
    "multi_tag_posts": 0,
    "decode_messages": 0,
    "top_tags": 1,
    "tag_share": 1,
    "watchlist_counts": 1,
    "rejected_tag_tokens": 1,
    "raw_payload_loss": 1,
    "approx_tag_reach": 1,
    "top_bottom_five": 2,
    "tag_author_concentration": 2,
    "tag_grammar_counts": 2,
    "unicode_tag_counts": 2,
    "tag_context_words": 2,
    "velocity": 2,
    "velocity_second_latest": 2,
    "tag_peak_hours": 2,
    "tag_bursts": 2,
    "decayed_trend_scores": 2,
    "hours_by_clock": 2,
    "sql_csv_report": 2,
    "top_rising": 3,
    "rising_history": 3,
    "hourly_top_tags": 3,
    "top_ten_streaks": 3,
    "count_statistics": 4,
    "watchlist_history": 4,
    "rising_pairs": 4,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_text_is_scanned_and_parsed_once_in_jvm(spark, sample_dir, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    discover_queries()[name](session, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)

    assert len(re.findall(r"ReadSchema: .*\b(text|payload|raw_record):", plan)) == 1
    assert plan.count("#(?<![^ ]#)") <= 1 and plan.count('{"post":') <= 1
    assert operators.count("Exchange") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not [
        operator
        for operator in operators
        if re.search("Python|Cartesian|NestedLoop", operator)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "top_bottom_five",
        "sql_csv_report",
        "hourly_top_tags",
        "rising_history",
        "rising_pairs",
        "related_tags",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, capsys, name):
    discover_queries()[name](spark, sample_dir).explain()

    assert re.search(r"WindowGroupLimit .*, Partial", capsys.readouterr().out)
