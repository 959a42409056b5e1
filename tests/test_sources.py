"""Tests for message, CSV and topic sources. All posts and corrupt inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from tagpulse.sources.csv_posts import validate_records, parse_record_fields
from tagpulse.sources.dataset import CSV_RECORDS, TOPIC_MESSAGES
from tagpulse.sources.messages import (
    POST_FIELDS,
    POST_FIELDS_SCHEMA,
    decode,
    decode_fields,
    encode,
    posts_by_arrival,
)
from tagpulse.sources.topic import Topic
from tagpulse.store.archive import load_csv_records
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    timestamp_at,
    create_df,
    create_messages_df,
    payload,
    collect_sorted_rows,
)

EDGE_CASE_CHARACTERS = (
    "ab1 ,\"'\\\n\r\t#é😀{[\x00\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}"
)


def generate_random_rows(seed: int, num_rows: int) -> list[tuple[str, ...]]:
    rng = random.Random(seed)

    def generate_field() -> str:
        return "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randint(0, 5)))

    return [
        (generate_field(), generate_field(), generate_field()) for _ in range(num_rows)
    ]


def reference_decode_message(body: bytes) -> tuple:
    try:
        parsed = json.loads(body.decode(), parse_constant=int)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None, None
    return True, *(
        value if isinstance(value := parsed.get(name), str) else None
        for name in POST_FIELDS
    )


def test_decoder_matches_strict_parser_on_corrupt_payloads(spark):
    rng = random.Random(1)
    valid_bodies = [
        payload('#tea "é" \\ 1'),
        b'{"text": 12.5e3, "user": "12", "timestamp": true}',
        b'{"via": {"text": [1, "x"]}, "text": "[a]", "user": {"a": null}}',
        b'{"text": "first", "text": "false", "user": -7}',
    ]
    fuzz_tokens = [bytes([byte]) for byte in b"{}[]\",:\\ \n'0-\xff\x00"]
    fuzz_tokens += [b"NaN", b"null", b"{}", b"/**/", b',"seal":1}']
    bodies = list(valid_bodies)
    for _ in range(6000):
        body = rng.choice(valid_bodies)
        pos = rng.randint(0, len(body))
        bodies.append(
            body[:pos]
            + rng.choice([b"", *fuzz_tokens])
            + body[pos + rng.choice([0, 0, 1, 4, 99]) :]
        )

    decoded = decode_fields(create_messages_df(spark, bodies)).select(
        "payload", "is_object", "author", "text", "time_text"
    )

    assert [
        (body, *fields)
        for body, *fields in decoded.collect()
        if tuple(fields) != reference_decode_message(body)
    ] == []


def test_status_reports_first_validation_failure(spark):
    bodies = [
        None,
        b"",
        b"{bad",
        b"[]",
        b"{}",
        payload(None),
        payload("", None),
        payload(""),
    ]

    statuses = [
        row.status
        for row in decode(create_messages_df(spark, bodies))
        .orderBy("msg_offset")
        .collect()
    ]

    assert statuses == [
        "empty",
        "empty",
        "malformed",
        "malformed",
        "no_text",
        "no_text",
        "no_time",
        "ok",
    ]


def test_arrival_time_replaces_event_time(spark):
    posts = posts_by_arrival(
        create_messages_df(
            spark, [payload("#tea", timestamp_at(days=-9)), payload("#tea", None)]
        )
    )

    assert collect_sorted_rows(posts, "event_time") == [(BASE_TIME,), (BASE_TIME,)]


def test_encode_includes_null_and_empty_fields(spark):
    message = (
        encode(create_df(spark, POST_FIELDS_SCHEMA, [(None, "", None)])).first().value
    )

    assert json.loads(message) == {"user": None, "text": "", "timestamp": None}


def test_published_fields_round_trip(spark, tmp_path):
    rows = [*generate_random_rows(2, 500), (None, None, None)]
    topic = Topic("text", {"path": str(tmp_path)})

    topic.publish(create_df(spark, POST_FIELDS_SCHEMA, rows))

    assert_same_rows(
        decode_fields(topic.read(spark))
        .select("author", "text", "time_text")
        .collect(),
        rows,
    )


def test_publish_rejects_archive_format(spark, tmp_path):
    with pytest.raises(ValueError, match="parquet"):
        Topic("parquet", {"path": str(tmp_path)}).publish(
            create_df(spark, POST_FIELDS_SCHEMA, [])
        )


def test_kafka_records_map_to_messages(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

    messages = Topic("kafka").as_messages(
        create_df(spark, schema, [(None, b"{}", "posts", 2, 40, BASE_TIME)])
    )

    assert messages.dtypes == create_df(spark, TOPIC_MESSAGES.schema, []).dtypes
    assert collect_sorted_rows(messages) == [(2, 40, BASE_TIME, b"{}")]


def test_start_offsets_are_passed_to_kafka_and_rejected_for_text():
    options = Topic("kafka", {"subscribe": "posts"}, {0: 40, 1: -2}).source_options

    assert json.loads(options["startingOffsets"]) == {"posts": {"0": 40, "1": -2}}
    with pytest.raises(ValueError, match="no offsets"):
        Topic("text", start_offsets={0: 1})


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_records_round_trip(spark, quoting):
    def to_csv_record(fields: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    rows = generate_random_rows(3, 2000)
    records = [(1, i, to_csv_record(row)) for i, row in enumerate([POST_FIELDS, *rows])]

    assert_same_rows(
        parse_record_fields(create_df(spark, CSV_RECORDS.schema, records)).collect(),
        rows,
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "quoted" word, ' * 20_000
    record = 'ann,"' + text.replace('"', '""') + '",2024-01-01 00:00:00'

    validated = validate_records(create_df(spark, CSV_RECORDS.schema, [(1, 1, record)]))

    assert collect_sorted_rows(validated, "status", "text") == [("ok", text)]


def test_malformed_records_are_quarantined_with_their_raw_text(spark, tmp_path):
    lines = [
        "user,text,timestamp",
        "ann,#tea,2024-01-01 00:00:00",
        ",#tea,soon",
        "short",
        'bo,"cut',
        "",
    ]
    records = create_df(
        spark, CSV_RECORDS.schema, [(1, i, line) for i, line in enumerate(lines)]
    )

    archive = load_csv_records(records, str(tmp_path / "archive"))

    assert collect_sorted_rows(archive.posts) == [
        (1, 1, "ok", "ann", "#tea", BASE_TIME),
        (1, 2, "no_time", None, "#tea", None),
    ]
    assert collect_sorted_rows(archive.quarantine) == [
        (1, 3, "short", "bad_field_count"),
        (1, 4, 'bo,"cut', "bad_quoting"),
    ]
