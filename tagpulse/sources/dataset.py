"""The input tables of a data directory, each a Parquet file or directory named ``<table>.parquet``.

Timestamps are stored in UTC without a time zone. Declaring them as ``TIMESTAMP`` reads the correct
instants regardless of the session time zone, and avoids a Spark job for schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class InputTable:
    """A table's name, its stored schema, and the columns to rename on read."""

    name: str
    schema: str
    renamed: tuple[tuple[str, str], ...] = ()

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        df = spark.read.schema(self.schema).parquet(self.path(data_dir))
        return df.withColumnsRenamed(dict(self.renamed)) if self.renamed else df


POSTS = InputTable(
    "posts", "post_id BIGINT, author STRING, text STRING, event_time TIMESTAMP"
)
TOPIC_MESSAGES = InputTable(
    "topic_messages",
    "partition_no BIGINT, msg_offset BIGINT, received_at TIMESTAMP, payload BINARY",
)
CSV_RECORDS = InputTable(
    "csv_records", "file_id BIGINT, record_no BIGINT, raw_record STRING"
)
SENTIMENT_LABELS = InputTable("sentiment_labels", "post_id BIGINT, sentiment STRING")

# The topic an archiver consumed to populate ``posts``, and the offsets it committed.
HANDOVER_MESSAGES = InputTable("handover_messages", TOPIC_MESSAGES.schema)
ARCHIVE_OFFSETS = InputTable(
    "archive_offsets", "partition_no BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
)

# Results persisted by an earlier run.
STORED_TRENDS = InputTable(
    "stored_trends",
    "word STRING, mention_count BIGINT, last_seen TIMESTAMP",
    (("mention_count", "count"),),
)
STORED_HOURS = InputTable(
    "stored_hours",
    "hour_of_day INT, word STRING, mention_count BIGINT, last_updated TIMESTAMP",
    (("hour_of_day", "hour"), ("mention_count", "count")),
)
STORED_PAIRS = InputTable(
    "stored_pairs",
    "tag_a STRING, tag_b STRING, post_count BIGINT, last_seen TIMESTAMP",
    (("post_count", "count"),),
)
STORED_WINDOWS = InputTable(
    "stored_windows",
    "word STRING, window_start TIMESTAMP, window_end TIMESTAMP, window_count BIGINT, recorded_at TIMESTAMP",
)
