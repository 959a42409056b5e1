"""Typed archives of raw input, each with a quarantine for unparseable records.

Posts and quarantine are partitions of one output, ``zone=posts`` and ``zone=quarantine``, so the input
is parsed once and each record is committed to exactly one zone in a single write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagpulse.functions.clock import utc_date
from tagpulse.sources.csv_files import RECORDS_SCHEMA, read_records, with_inferred_types
from tagpulse.sources.csv_posts import validate_records
from tagpulse.sources.dataset import CSV_RECORDS, TOPIC_MESSAGES
from tagpulse.sources.messages import decode

_POST_SCHEMA = (
    "status STRING, author STRING, text STRING, event_time TIMESTAMP, zone STRING"
)


@dataclass(frozen=True)
class Archive:
    """The two zones of an archive. Only the quarantine keeps the raw input."""

    posts: DataFrame
    quarantine: DataFrame


def _with_zone(df: DataFrame, is_valid: str, raw_col: str) -> DataFrame:
    return df.withColumns(
        {
            "zone": expr(f"if({is_valid}, 'posts', 'quarantine')"),
            raw_col: expr(f"if({is_valid}, NULL, {raw_col})"),
        }
    )


def _read_archive(spark: SparkSession, path: str, schema: str, raw_col: str) -> Archive:
    df = spark.read.schema(schema).parquet(path)
    return Archive(
        posts=df.filter("zone = 'posts'").drop("zone", raw_col),
        quarantine=df.filter("zone = 'quarantine'").drop(
            "zone", "day", "author", "text", "event_time"
        ),
    )


def load_csv_records(records: DataFrame, path: str) -> Archive:
    """Validate raw CSV records and write them to a new archive at ``path``."""
    zoned_df = _with_zone(
        validate_records(records), "status IN ('ok', 'no_time')", "raw_record"
    )
    zoned_df.write.partitionBy("zone").parquet(path)
    return _read_archive(
        records.sparkSession,
        path,
        f"{CSV_RECORDS.schema}, {_POST_SCHEMA}",
        "raw_record",
    )


def load_csv_files(
    spark: SparkSession, input_dir: str, path: str, view: str = "csv_posts"
) -> Archive:
    """Write CSV records and malformed lines to a new archive, and register the typed records as temp view ``view``."""
    _with_zone(
        read_records(spark, input_dir), "status = 'ok'", "raw_line"
    ).write.partitionBy("zone").parquet(path)
    archive = _read_archive(spark, path, f"{RECORDS_SCHEMA}, zone STRING", "raw_line")
    with_inferred_types(archive.posts).createOrReplaceTempView(view)
    return Archive(archive.posts, archive.quarantine.drop("header", "fields"))


def archived_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add the partition columns ``zone`` and ``day`` (the post's UTC date, or null)."""
    return (
        _with_zone(decode(messages), "is_object", "payload")
        .withColumn("day", utc_date("event_time"))
        .drop("is_object")
    )


def read_message_archive(spark: SparkSession, path: str) -> Archive:
    return _read_archive(
        spark, path, f"{TOPIC_MESSAGES.schema}, {_POST_SCHEMA}, day DATE", "payload"
    )
