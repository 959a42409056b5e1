"""The wire format for posts: one UTF-8 JSON object with the string fields ``user``, ``text`` and ``timestamp``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, to_json

from tagpulse.functions.clock import format_time, parse_time
from tagpulse.operators.columns import with_computed_once

POST_FIELDS = ("user", "text", "timestamp")
POST_FIELDS_SCHEMA = "user STRING, text STRING, timestamp STRING"

_ENVELOPE_SCHEMA = f"post STRUCT<{POST_FIELDS_SCHEMA}>, seal INT, error STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def fields_to_posts(fields: DataFrame) -> DataFrame:
    """Convert the three string fields to typed ``(author, text, event_time)`` columns."""
    return fields.select(
        fields["user"].alias("author"),
        "text",
        parse_time(col("timestamp")).alias("event_time"),
    )


def posts_to_fields(posts: DataFrame) -> DataFrame:
    """Convert typed posts to the three string fields."""
    return posts.select(
        col("author").alias("user"),
        "text",
        format_time("event_time").alias("timestamp"),
    )


def encode(fields: DataFrame) -> DataFrame:
    """Serialize each row as a JSON message in ``value``. All three fields are written, even when null."""
    return fields.select(
        to_json(struct(*POST_FIELDS), {"ignoreNullFields": "false"}).alias("value")
    )


def _get_string_field(name: str) -> Column:
    """Return a field of the parsed ``post``, or null if it was not a JSON string.

    Spark reads a number, boolean, array or object into a string field as its JSON text. The few
    values that look like one of those are parsed a second time to determine their original JSON type.
    """
    value = f"post.{name}"
    is_ambiguous = (
        f"CASE WHEN contains('[{{', left({value}, 1)) THEN true WHEN contains({value}, ' ') THEN false"
        f" ELSE contains('-0123456789', left({value}, 1)) OR {value} IN ('true', 'false') END"
    )
    json_type = (
        f"schema_of_variant(from_json(string(payload), '{name} VARIANT').{name})"
    )
    return expr(
        f"if({is_ambiguous}, if({json_type} = 'STRING', {value}, NULL), {value})"
    )


def decode_fields(messages: DataFrame) -> DataFrame:
    """Add ``is_object`` and the string fields ``author``, ``text`` and ``time_text`` to each message.

    Spark's parser stops after the first JSON value and ignores trailing content. The payload is
    therefore wrapped in an envelope that ends with the payload's checksum (``seal``): the parser reaches
    that checksum only if the payload was exactly one value.
    """
    wrapped = expr(
        """concat('{"post":', try_validate_utf8(string(payload)), ',"seal":', hash(payload), '}')"""
    )
    parsed_df = with_computed_once(
        messages, envelope=from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_valid = "envelope.error IS NULL AND envelope.seal = hash(payload)"
    validated_df = with_computed_once(
        parsed_df, post=expr(f"if({is_valid}, envelope.post, NULL)")
    )
    return validated_df.withColumns(
        {
            "is_object": expr("post IS NOT NULL"),
            "author": _get_string_field("user"),
            "text": _get_string_field("text"),
            "time_text": _get_string_field("timestamp"),
        }
    ).drop("envelope", "post")


def decode(messages: DataFrame) -> DataFrame:
    """Add ``is_object``, ``status`` and the typed post columns to each message. Never fails on an invalid payload.

    The status is ``empty``, ``malformed``, ``no_text``, ``no_time`` or ``ok``, whichever applies first.
    """
    status = expr(
        "CASE WHEN coalesce(length(payload), 0) = 0 THEN 'empty' WHEN NOT is_object THEN 'malformed'"
        " WHEN text IS NULL THEN 'no_text' WHEN event_time IS NULL THEN 'no_time' ELSE 'ok' END"
    )
    typed_df = decode_fields(messages).withColumn(
        "event_time", parse_time(col("time_text"))
    )
    return typed_df.withColumn("status", status).drop("time_text")


def posts_in(messages: DataFrame) -> DataFrame:
    """Return ``(received_at, author, text, event_time)`` for the messages that are JSON objects."""
    return (
        decode(messages)
        .filter("is_object")
        .select("received_at", "author", "text", "event_time")
    )


def plain_text_posts(messages: DataFrame) -> DataFrame:
    """Convert plain-text messages to posts, using the raw payload as the text and arrival time as event time."""
    return messages.selectExpr(
        "received_at", "string(payload) AS text", "received_at AS event_time"
    )


def posts_by_arrival(messages: DataFrame) -> DataFrame:
    """Like ``posts_in``, but use arrival time as event time, for producers with unreliable timestamps."""
    return posts_in(messages).withColumn("event_time", col("received_at"))
