"""Edge-case tests for named queries, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tagpulse.plans.catalog import discover_queries
from tagpulse.sources.dataset import (
    CSV_RECORDS,
    POSTS,
    STORED_HOURS,
    STORED_PAIRS,
    STORED_TRENDS,
    TOPIC_MESSAGES,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    payload,
    make_post_rows,
    write_data_dir,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, tables: dict, expected: list[tuple]
    ) -> None:
        assert_same_rows(
            discover_queries()[query_name](
                spark, write_data_dir(tmp_path, tables)
            ).collect(),
            expected,
        )

    return assert_query_result


def posts(*texts) -> dict:
    return {POSTS: make_post_rows(*texts)}


def make_message_data(*messages) -> dict:
    return {
        TOPIC_MESSAGES: [
            (0, offset, *message) for offset, message in enumerate(messages)
        ]
    }


def make_tags_from_letters(letters: str) -> str:
    return " ".join(f"#{letter}{letter}" for letter in letters)


def test_extract_mentions_splits_only_on_spaces_and_counts_empty_tokens_in_positions(
    check,
):
    duplicate_post = (
        1,
        None,
        " #Tea  #tea\n #\N{KELVIN SIGN}m a\t#bb #TEA",
        timestamp_at(hours=23, minutes=59),
    )
    expected_per_post = [
        (1, 2, None, "#tea", duplicate_post[3], 23),
        (1, 7, None, "#tea", duplicate_post[3], 23),
    ]

    check(
        "extract_mentions",
        {POSTS: [duplicate_post, duplicate_post, (2, "", "#ab", None)]},
        [*expected_per_post * 2, (2, 1, "", "#ab", None, None)],
    )


def test_filter_tags_requires_exact_case_sensitive_match(check):
    rows = [
        (1, "ann", "#AI #ai #AI, #AI", timestamp_at()),
        (2, None, "#BigData\n #BigData", None),
        (3, "bo", None, timestamp_at()),
    ]

    check(
        "filter_tags",
        {POSTS: rows},
        [*[("#AI", 1, "ann", timestamp_at())] * 2, ("#BigData", 2, None, None)],
    )


def test_duplicate_tag_counts_as_multi_tag_post_without_pairs(check):
    expected = [
        (1, 2, "#bb #bb", "#bb", 0),
        (2, 4, "#cc #aa #cc #_b", "#_b #aa #cc", 3),
    ]

    check("multi_tag_posts", posts("#aa #b", "#bb #BB", "#cc #aa #cc #_b"), expected)


def test_rejected_tokens_report_first_matching_reason(check):
    expected = [
        ("#é\t", "non_ascii", 1),
        ("#a\n", "white_space", 1),
        ("#", "too_short", 2),
        ("#_", "too_short", 1),
        ("#!", "punctuation", 1),
        ("#Tea!", "punctuation", 1),
    ]

    check("rejected_tag_tokens", posts("#é\t #a\n # # #_ #! #Tea! #tea a#b"), expected)


def test_most_common_spelling_breaks_ties_lexicographically(check):
    check(
        "tag_spellings",
        posts("#tea #Tea #tea #Tea #TEA", "#ai"),
        [("#tea", 5, 3, "#Tea", 0.4), ("#ai", 1, 1, "#ai", 1.0)],
    )


def test_context_words_are_deduplicated_per_post_and_limited_to_top_five(check):
    tables = posts(
        "#tea #tea Zest zest cup milk, eeee dddd cccc bbbb aaaa",
        "ZEST #TEA",
        "#alone cup",
    )
    expected = [
        ("#tea", 1, "zest", 2),
        *(("#tea", rank, letter * 4, 1) for rank, letter in enumerate("abcd", 2)),
    ]

    check("tag_context_words", tables, expected)


def test_unknown_authors_count_toward_mentions_but_are_never_top_author(check):
    rows = [
        (1, None, "#tea #tea #tea #anon", None),
        (2, "", "#tea #tea #tea", None),
        (3, "ann", "#tea", None),
        (4, "Bo", "#tea", None),
    ]

    check(
        "tag_author_concentration",
        {POSTS: rows},
        [("#tea", 8, 2, "Bo", 1, 0.125), ("#anon", 1, 0, None, 0, 0.0)],
    )


def test_watchlist_history_counts_strictly_before_each_tick_and_within_the_top_ten(
    check,
):
    tables = posts(
        ("#spark", timestamp_at(days=-9)),
        ("#ai #ai", timestamp_at(70)),
        (make_tags_from_letters("abcdefghi"), timestamp_at(94)),
        ("last", timestamp_at(100)),
    )
    counts_by_tag = {
        "#bigdata": [0] * 11,
        "#kafka": [0] * 11,
        "#ai": [0] * 4 + [2] * 7,
        "#spark": [1] * 8 + [0] * 3,
    }
    expected = [
        (timestamp_at(55 + 5 * tick), word, count)
        for word, series in counts_by_tag.items()
        for tick, count in enumerate(series)
    ]

    check("watchlist_history", tables, expected)


def test_rising_history_looks_back_over_gaps_and_rounds_half_even(check):
    expected = [
        (timestamp_at(-30), 1, "#tea", 16, 0, 100.0),
        (timestamp_at(0), 1, "#tea", 17, 16, 6.2),
        (timestamp_at(30), 1, "#tea", 1, 17, -94.1),
        (timestamp_at(570), 1, "#tea", 2, 1, 100.0),
        (timestamp_at(570), 2, "#new", 1, 0, 100.0),
        (timestamp_at(600), 1, "#tea", 2, 2, 0.0),
        (timestamp_at(600), 2, "#new", 1, 1, 0.0),
    ]

    check(
        "rising_history",
        posts(
            "#tea " * 16,
            ("#tea", timestamp_at(30)),
            ("#new #tea #tea", timestamp_at(600)),
        ),
        expected,
    )


def test_hourly_shares_use_total_of_all_tags_per_date_and_hour(check):
    tables = posts(
        (make_tags_from_letters("kkabcdefghij"), timestamp_at(3599)),
        ("#aa", timestamp_at(days=1)),
        ("#aa", None),
    )
    tied_rows = [
        (timestamp_at(), rank, make_tags_from_letters(letter), 1, 1 / 12)
        for rank, letter in enumerate("abcdefghi", 2)
    ]

    check(
        "hourly_top_tags",
        tables,
        [
            (timestamp_at(), 1, "#kk", 2, 2 / 12),
            *tied_rows,
            (timestamp_at(days=1), 1, "#aa", 1, 1.0),
        ],
    )


def test_rank_movers_compare_only_with_previous_calendar_day(check):
    tables = posts(
        ("#aa #bb", timestamp_at(86_399)),
        ("#bb #cc #cc #bb #aa", timestamp_at(days=1)),
        ("#aa", timestamp_at(days=3)),
    )
    expected = [
        (date(2024, 1, 1), "#aa", 1, 1, None, None),
        (date(2024, 1, 1), "#bb", 1, 2, None, None),
        (date(2024, 1, 2), "#bb", 2, 1, 2, 1),
        (date(2024, 1, 2), "#cc", 2, 2, None, None),
        (date(2024, 1, 2), "#aa", 1, 3, 1, -2),
        (date(2024, 1, 4), "#aa", 1, 1, None, None),
    ]

    check("daily_rank_movers", tables, expected)


def test_peak_hours_aggregate_across_dates_and_break_ties_by_earliest_hour(check):
    timestamps = [
        timestamp_at(hours=23),
        timestamp_at(days=5, hours=23),
        timestamp_at(hours=7),
        timestamp_at(days=-2, hours=7.9),
        timestamp_at(hours=1),
        None,
    ]

    check(
        "tag_peak_hours",
        posts(*(("#tea", timestamp) for timestamp in timestamps)),
        [("#tea", 5, 3, 7, 2, 0.4)],
    )


def test_confidence_denominator_includes_all_posts_with_the_tag(check):
    expected = [
        ("#aa", 1, "#cc", 2, 0.5),
        ("#aa", 2, "#bb", 1, 0.25),
        ("#bb", 1, "#aa", 1, 1.0),
        ("#cc", 1, "#aa", 2, 1.0),
    ]

    check(
        "related_tags",
        posts("#aa #cc #cc", "#CC #aa", "#aa #bb", "#aa #aa", "#alone"),
        expected,
    )


def test_rising_pairs_compare_only_with_previous_clock_hour(check):
    tables = posts(
        *(("#bb #aa", timestamp_at(hours=hour)) for hour in (0, 1, 1, 1, 2, 2, 2, 4))
    )
    expected_gains = [(0, 1, 0, 1), (1, 3, 1, 2), (4, 1, 0, 1)]

    check(
        "rising_pairs",
        tables,
        [
            (timestamp_at(hours=hour), 1, "#aa", "#bb", *counts)
            for hour, *counts in expected_gains
        ],
    )


def test_sql_report_counts_unnormalized_tokens_and_skips_malformed_records(check):
    records = [
        "user,#header,timestamp",
        'a,"#AI # #AI,",t',
        "b,#AI #ai,t,#surplus",
        'c,"#cut',
        "#short",
    ]
    ranking = [(1, "#AI", 2), (2, "#", 1), (3, "#AI,", 1), (4, "#ai", 1)]
    expected = [
        ("selected", *ranking[0]),
        *((report, *entry) for report in ("top5", "top10") for entry in ranking),
    ]

    check(
        "sql_csv_report",
        {CSV_RECORDS: [(1, *record) for record in enumerate(records)]},
        expected,
    )


def test_raw_payload_counts_miss_boundary_tags_and_include_false_positives(check):
    tables = make_message_data(
        (timestamp_at(), payload("#first #mid #last", user="a #mid b")),
        (timestamp_at(), b"\xff #plain"),
        (timestamp_at(), None),
    )

    check(
        "raw_payload_loss",
        tables,
        [
            ("#first", 1, 0, 1),
            ("#last", 1, 0, 1),
            ("#mid", 1, 2, -1),
            ("#plain", 0, 1, -1),
        ],
    )


def test_mentions_without_event_time_are_counted_only_by_arrival_time(check):
    tables = make_message_data(
        (timestamp_at(days=1), payload("#aa #aa", timestamp_at(-1))),
        (timestamp_at(hours=5), payload("#aa", None)),
        (timestamp_at(), b"#aa"),
    )
    counts_by_hour = {0: (0, 2, 0), 5: (0, 1, 1), 23: (2, 0, 0)}

    check(
        "hours_by_clock",
        tables,
        [(hour, *counts_by_hour.get(hour, (0, 0, 0))) for hour in range(24)],
    )


def test_partition_health_reports_offset_gaps_message_share_and_idle_time(check):
    rows = [
        (0, 10, timestamp_at(1), b"{}"),
        (0, 11, timestamp_at(9), None),
        (0, 15, timestamp_at(5), b"[]"),
        (1, 7, timestamp_at(6.5), b"{}"),
    ]
    expected = [
        (0, 10, 15, 3, 3, 4, 2, timestamp_at(9), 0.75, 0.0),
        (1, 7, 7, 1, 0, 2, 0, timestamp_at(6.5), 0.25, 2.5),
    ]

    check("partition_health", {TOPIC_MESSAGES: rows}, expected)


def test_snapshot_cutoff_is_inclusive(check):
    tables = posts(
        "#aa",
        ("#bb #bb", timestamp_at(1)),
        ("#aa #aa", timestamp_at(days=2, seconds=1)),
        ("newest", timestamp_at(days=3)),
        ("#cc", None),
    )
    intermediate_version_rows = [
        (version, *entry)
        for version in (2, 3)
        for entry in ((1, "#bb", 2), (2, "#aa", 1))
    ]

    check(
        "snapshot_versions",
        tables,
        [
            (1, 1, "#aa", 1),
            *intermediate_version_rows,
            (4, 1, "#aa", 3),
            (4, 2, "#bb", 2),
        ],
    )


def test_totals_audit_matches_tags_case_insensitively(check):
    tables = {
        STORED_TRENDS: [
            ("#ok", 2, None),
            ("#OK", 3, None),
            ("#off", 4, None),
            ("#zero", 0, None),
        ],
        STORED_HOURS: [
            (1, "#ok", 1, timestamp_at()),
            (2, "#Ok", 4, timestamp_at()),
            (1, "#off", 6, timestamp_at()),
            (1, "#lost", 1, timestamp_at()),
        ],
    }
    expected = [
        ("#off", 4, 6, -2, "mismatch"),
        ("#zero", 0, None, 0, "no_hours"),
        ("#lost", None, 1, -1, "no_trend"),
    ]

    check("audit_stored_totals", tables, expected)


def test_pairs_audit_allows_counts_up_to_the_smaller_tag_total(check):
    tables = {
        STORED_TRENDS: [
            ("#aa", 2, None),
            ("#AA", 1, None),
            ("#bb", 9, None),
            ("#cc", 9, None),
        ],
        STORED_PAIRS: [
            ("#aa", "#bb", 3, timestamp_at()),
            ("#aa", "#cc", 4, timestamp_at()),
            ("#bb", "#zz", 1, timestamp_at()),
        ],
    }

    check(
        "audit_stored_pairs",
        tables,
        [
            ("#aa", "#cc", 4, 3, 9, "exceeds_total"),
            ("#bb", "#zz", 1, 9, None, "no_trend"),
        ],
    )


def test_stream_from_latest_starts_by_offset_not_timestamp(check):
    messages = [
        (0, 1, timestamp_at(5), "#skipped"),
        (0, 2, timestamp_at(-0.001), "#skipped"),
        (0, 9, timestamp_at(), "#edge"),
        (1, 0, timestamp_at(days=1), "#whole"),
    ]
    rows = [(*metadata, payload(text)) for *metadata, text in messages]

    check("stream_from_latest", {TOPIC_MESSAGES: rows}, [("#edge", 1), ("#whole", 1)])


def test_mention_is_late_if_received_at_least_one_minute_after_window_end(check):
    tables = make_message_data(
        *(
            (timestamp_at(seconds), payload("#tea", timestamp_at(10)))
            for seconds in (89.999, 90, 120)
        ),
        (timestamp_at(), payload("#tea", None)),
    )

    check(
        "stream_late_data",
        tables,
        [("#tea", timestamp_at(-30), 1, 2), ("#tea", timestamp_at(), 2, 1)],
    )
