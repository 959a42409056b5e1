"""Test CSV file parsing against a sequential reference reader. All test data is synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from pathlib import Path

import pytest

from tagpulse.sources.csv_files import select_post_fields, read_records
from tagpulse.sources.dataset import CSV_RECORDS
from tagpulse.store.archive import load_csv_files
from tests.support import BASE_TIME, assert_same_rows, collect_sorted_rows

FIELD_PATTERN = r'"(?:[^"]|"")*+"|[^",\r\n]*'
RECORD_PATTERN = re.compile(
    rf"((?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*)(?:\r?\n|\Z)"
)


def parse_fields(record: str) -> list[str]:
    return [
        f[1:-1].replace('""', '"') if f.startswith('"') else f
        for f in re.findall(f"({FIELD_PATTERN}),", record + ",")
    ]


def reference_read_csv(file: Path):
    header, _, text = file.read_bytes().decode().partition("\n")
    num_columns = len(parse_fields(header.removesuffix("\r")))
    offset = 0
    line_no = 2
    while offset < len(text):
        end = text.index("\n", offset) + 1
        record_match = RECORD_PATTERN.match(text, offset)
        if record_match and len(parse_fields(record_match[1])) == num_columns:
            yield file.name, line_no, parse_fields(record_match[1]), None
            end = record_match.end()
        elif line := text[offset : end - 1].removesuffix("\r"):
            yield file.name, line_no, None, line
        offset, line_no = end, line_no + text.count("\n", offset, end)


def assert_matches_reference_reader(spark, csv_dir: Path) -> list[tuple]:
    actual = collect_sorted_rows(
        read_records(spark, str(csv_dir)), "file", "line_no", "fields", "raw_line"
    )
    expected = [row for file in csv_dir.iterdir() for row in reference_read_csv(file)]
    assert_same_rows([(Path(file).name, *rest) for file, *rest in actual], expected)
    return expected


def test_parses_quoted_and_multiline_fields_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'user,text,timestamp\nann,"#tea, ""hot""\nand \\ more",2024-01-01 00:00:00\n'
    )
    (tmp_path / "b.csv").write_bytes(
        '\ufeff"timestamp",id,text,user\r\n1,"cut\r\nlater,2,#jazz,bo\r\n\r\n,3,"é\r\n",'.encode()
    )
    (tmp_path / "empty.csv").touch()

    assert collect_sorted_rows(
        select_post_fields(read_records(spark, str(tmp_path)))
    ) == [
        ("", "é\r\n", ""),
        ("ann", '#tea, "hot"\nand \\ more', "2024-01-01 00:00:00"),
        ("bo", "#jazz", "later"),
    ]


def test_malformed_files_match_reference_across_input_splits(spark, tmp_path):
    rng = random.Random(1)
    lines = [
        "a,b,c",
        'a,"b',
        '",c',
        '",b,c',
        '"',
        '","',
        'a,b,"',
        "",
        '""',
        'b"',
        '"a",",","c"',
        'a,b"",c',
        "a\rb,,",
        ",,",
        '",',
    ]
    for name in ("one.csv", "two.csv"):
        body = "".join(
            rng.choice(lines) + rng.choice(["\n", "\n", "\r\n"]) for _ in range(4000)
        )
        (tmp_path / name).write_bytes(f"user,text,timestamp\n{body}".encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)

    expected = assert_matches_reference_reader(session, tmp_path)

    assert sum("\n" in "".join(fields or ()) for _, _, fields, _ in expected) > 100


def test_sample_records_round_trip_through_csv_files(spark, sample_dir, tmp_path):
    records_by_file = defaultdict(list)
    for file_id, _, record in collect_sorted_rows(CSV_RECORDS.read(spark, sample_dir)):
        records_by_file[file_id].append(record)
    for file_id, records in records_by_file.items():
        (tmp_path / f"{file_id}.csv").write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )

    expected = assert_matches_reference_reader(spark, tmp_path)

    source_rows = [
        parse_fields(record)
        for records in records_by_file.values()
        for record in records[1:]
        if RECORD_PATTERN.fullmatch(record)
    ]
    assert sorted(row[2] for row in expected if row[2]) == sorted(
        fields for fields in source_rows if len(fields) == 3
    )


@pytest.mark.parametrize("header", ["user,text", "", 'user,text,timestamp,"cut'])
def test_header_missing_required_columns_raises(spark, tmp_path, header):
    (tmp_path / "bad.csv").write_text(f"{header}\nuser,text,timestamp\n")

    with pytest.raises(ValueError, match="bad.csv lacks .*timestamp"):
        read_records(spark, str(tmp_path))


def test_load_quarantines_malformed_lines_and_creates_typed_view(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "id,user,text,timestamp,score\n7,ann,1,2024-01-01 00:00:00,1\nshort\n"
    )
    (tmp_path / "in" / "b.csv").write_text(
        "user,text,timestamp,score,is.new\n,#tea,,2.5,TRUE\n"
    )

    archive = load_csv_files(
        spark, str(tmp_path / "in"), str(tmp_path / "archive"), view="loaded"
    )

    assert collect_sorted_rows(archive.quarantine, "line_no", "raw_line") == [
        (3, "short")
    ]
    assert spark.table("loaded").columns == [
        "user",
        "text",
        "timestamp",
        "id",
        "is.new",
        "score",
    ]
    assert collect_sorted_rows(spark.table("loaded")) == [
        ("", "#tea", None, None, True, 2.5),
        ("ann", "1", BASE_TIME, 7, None, 1.0),
    ]
