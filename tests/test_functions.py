"""Test tag grammars, timestamp functions and rounding."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagpulse.functions.clock import (
    format_time,
    hour_of_day,
    parse_time,
    period_start,
    utc_date,
)
from tagpulse.functions.rounding import percent_change, rounded_ratio
from tagpulse.functions.tags import (
    ALNUM,
    PREFIX,
    STRICT,
    UNICODE,
    extract_plain_words,
    extract_tags,
    extract_distinct_tags,
)
from tests.support import create_df, tags_in

GRAMMAR_CASES = [
    ("#Tea and #TEA", ["#tea", "#tea"], ["#Tea", "#TEA"], ["#Tea", "#TEA"]),
    ("#x #42", ["#42"], ["#x", "#42"], ["#x", "#42"]),
    ("#green_tea", ["#green_tea"], [], ["#green_tea"]),
    ("#tea! (#jazz) a#bc", [], [], ["#tea!"]),
    ("# ##tea #tea#jazz", [], [], ["#", "##tea", "#tea#jazz"]),
    ("#café", [], [], ["#café"]),
    ("#\N{KELVIN SIGN}m", [], [], ["#\N{KELVIN SIGN}m"]),
    ("#tea  #jazz", ["#tea", "#jazz"], ["#tea", "#jazz"], ["#tea", "#jazz"]),
    ("#tea\t#jazz", [], [], ["#tea\t#jazz"]),
    ("#tea\n", [], [], ["#tea\n"]),
    ("", [], [], []),
    (None, None, None, None),
]


@pytest.mark.parametrize(("text", "strict", "alnum", "prefix"), GRAMMAR_CASES)
def test_extracts_tags_for_each_grammar(spark, text, strict, alnum, prefix):
    result_df = create_df(spark, "text STRING", [(text,)]).select(
        *(extract_tags("text", grammar) for grammar in (STRICT, ALNUM, PREFIX))
    )

    assert tuple(result_df.first()) == (strict, alnum, prefix)


def test_unicode_tags_use_default_case_mapping(spark):
    tags = ["#ΟΔΟΣ", "#İz", "#ÉTÉ", "#日本語", "#हिन्दी"]
    texts_df = create_df(spark, "text STRING", [(" ".join([*tags, "#😀😀", "#é"]),)])

    assert texts_df.select(extract_tags("text", UNICODE)).first()[0] == [
        tag.lower() for tag in tags
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text("## aB_1\n\té!", max_size=14), min_size=20, max_size=60))
def test_tag_extraction_matches_split_based_reference(session, texts):
    actual = (
        create_df(session, "text STRING", zip(texts))
        .select(extract_tags("text"), extract_distinct_tags("text"))
        .collect()
    )

    assert [tuple(row) for row in actual] == [
        (tags_in(text), sorted(set(tags_in(text)))) for text in texts
    ]


def test_extract_plain_words_excludes_tokens_containing_hash_sign(spark):
    text = (
        "Tea, TEA! #tag x#y glued\n#tag @handle https://example.com/page naïve\tcafé ☕"
    )

    words = (
        create_df(spark, "text STRING", [(text,)])
        .select(extract_plain_words("text"))
        .first()[0]
    )

    assert words == ["tea", "naïve", "café", "☕"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=20,
        max_size=40,
    )
)
def test_timestamp_functions_use_utc_regardless_of_session_timezone(session, times):
    result_df = create_df(session, "time TIMESTAMP", zip(times)).select(
        hour_of_day("time"),
        utc_date("time"),
        period_start("time", 60),
        parse_time(format_time("time")),
    )

    assert [tuple(row) for row in result_df.collect()] == [
        (
            time.hour,
            time.date(),
            time.replace(second=0, microsecond=0),
            time.replace(microsecond=0),
        )
        for time in times
    ]


def test_parse_time_returns_null_for_invalid_or_malformed_timestamps(spark):
    texts = [
        *(
            "2023-02-29 00:00:00",
            "2024-13-01 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
        ),
        *(
            "0000-01-01 00:00:00",
            "2024-1-01 00:00:00",
            "2024-01-01T00:00:00",
            "2024-01-01 00:00:00\n",
        ),
        *("2024-01-01 00:00:00.5", "2024-01-01", "２０２４-01-01 00:00:00", "", None),
    ]

    assert (
        create_df(spark, "text STRING", zip(texts))
        .filter(parse_time(col("text")).isNotNull())
        .collect()
        == []
    )


def test_rounding_matches_exact_half_even_arithmetic(spark):
    cases = [
        (a, b)
        for b in (1, 3, 8, 16, 40, 200, 2000, 4 * 10**9)
        for a in range(max(b - 150, 0), b + 150)
    ]
    a, b = col("a"), col("b")

    actual = (
        create_df(spark, "a BIGINT, b BIGINT", cases)
        .select(percent_change(a, b), rounded_ratio(a, b, 2))
        .collect()
    )

    expected = [
        (round(Fraction(100 * (a - b), b), 1), round(Fraction(a, b), 2))
        for a, b in cases
    ]
    assert [tuple(map(repr, row)) for row in actual] == [
        tuple(repr(float(value)) for value in row) for row in expected
    ]
