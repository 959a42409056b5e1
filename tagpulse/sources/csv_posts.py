"""RFC 4180 records, and posts as a table of raw records under the header ``user,text,timestamp``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from tagpulse.functions.clock import parse_time
from tagpulse.operators.columns import with_computed_once
from tagpulse.sources.messages import POST_FIELDS, POST_FIELDS_SCHEMA

# A quote inside a quoted field is escaped by doubling it. There is no other escape character.
_DIALECT = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def field_count(record: Column) -> Column:
    """Return the number of fields in a record, or null if its quoting is invalid."""
    separator_count = length(
        regexp_replace(record, f'{_QUOTED_FIELD_PATTERN}|[^",]++', "")
    )
    return when(record.rlike(_RECORD_PATTERN), separator_count + 1)


def split_fields(record: Column) -> Column:
    """Split a validly quoted record into its fields, unquoted but otherwise unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        unquote,
    )


def _parse(records: DataFrame) -> DataFrame:
    """Add ``fields`` and ``field_count`` to the data records; the count is null if the quoting is invalid.

    Spark's CSV parser silently repairs bad quoting and does not distinguish empty from missing fields,
    so the record's structure is validated separately.
    """
    raw_record = col("raw_record")
    return with_computed_once(
        records.filter("record_no != 0 AND raw_record != ''"),
        field_count=field_count(raw_record),
        fields=from_csv(raw_record, POST_FIELDS_SCHEMA, _DIALECT),
    )


def parse_record_fields(records: DataFrame) -> DataFrame:
    """``(user, text, timestamp)`` of every readable record, unchanged and unchecked.

    Empty fields stay empty, missing ones are null and surplus ones are ignored.
    """
    field_exprs = (
        f"if(field_count >= {position}, coalesce(fields.{name}, ''), NULL) AS {name}"
        for position, name in enumerate(POST_FIELDS, start=1)
    )
    return _parse(records).filter("field_count IS NOT NULL").selectExpr(*field_exprs)


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``status`` and the typed post columns to each data record. The post columns are null if it is malformed.

    The status is ``bad_quoting``, ``bad_field_count``, ``no_time`` or ``ok``, whichever applies first.
    """
    typed_df = (
        _parse(records)
        .withColumn(
            "fields", expr(f"if(field_count = {len(POST_FIELDS)}, fields, NULL)")
        )
        .withColumn("event_time", parse_time(col("fields.timestamp")))
    )
    status = (
        "CASE WHEN field_count IS NULL THEN 'bad_quoting' WHEN fields IS NULL THEN 'bad_field_count'"
        " WHEN event_time IS NULL THEN 'no_time' ELSE 'ok' END"
    )
    return typed_df.selectExpr(
        *records.columns,
        f"{status} AS status",
        "fields.user AS author",
        "fields.text AS text",
        "event_time",
    )
