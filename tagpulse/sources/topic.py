"""A message topic, backed by Kafka or by a directory of files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tagpulse.sources.dataset import TOPIC_MESSAGES
from tagpulse.sources.messages import encode

# Maps each fixed-schema format's columns to (partition_no, msg_offset, received_at, payload).
_MESSAGE_COLUMNS = {
    "kafka": (
        "bigint(partition) AS partition_no",
        "offset AS msg_offset",
        "timestamp AS received_at",
        "value AS payload",
    ),
    "text": (
        "bigint(NULL) AS partition_no",
        "bigint(NULL) AS msg_offset",
        "_metadata.file_modification_time AS received_at",
        "binary(value) AS payload",
    ),
}


@dataclass(frozen=True)
class Topic:
    """A Spark source format and its options.

    ``kafka`` takes the connector's options, such as ``subscribe`` and ``startingOffsets``. ``text``
    is a directory (option ``path``) with one payload per line. Any other file format is a directory of
    archived messages with the ``topic_messages`` schema.

    ``start_offsets`` maps each partition to the first offset to read. Unlisted partitions of an archive are
    read in full; Kafka requires every partition to be listed, with -2 for earliest. Text has no offsets.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    start_offsets: Mapping[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start_offsets and self.format == "text":
            raise ValueError(
                "The messages of a text topic have no offsets to start from."
            )

    @property
    def source_options(self) -> dict[str, str]:
        """The reader options: ``options`` plus, for Kafka, any start offsets for the topic in ``subscribe``."""
        if self.format != "kafka" or not self.start_offsets:
            return dict(self.options)
        return {
            **self.options,
            "startingOffsets": json.dumps(
                {self.options["subscribe"]: dict(self.start_offsets)}
            ),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the messages as an unbounded stream."""
        return self._load(spark.readStream)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        return self._load(spark.read)

    def publish(self, fields: DataFrame) -> None:
        """Add one keyless JSON message per row of ``(user, text, timestamp)`` to a Kafka or text topic."""
        if self.format not in _MESSAGE_COLUMNS:
            raise ValueError(
                f"Messages can be published as {' or '.join(_MESSAGE_COLUMNS)}, not as {self.format}."
            )
        encode(fields).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def as_messages(self, source_df: DataFrame) -> DataFrame:
        """Map this format's source columns to the ``topic_messages`` schema."""
        return source_df.selectExpr(*_MESSAGE_COLUMNS.get(self.format, "*"))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.format not in _MESSAGE_COLUMNS:
            reader = reader.schema(TOPIC_MESSAGES.schema)
        messages = self.as_messages(
            reader.format(self.format).options(**self.source_options).load()
        )
        # Unlike a join, literal predicates are pushed down to the scan, which can then skip row groups.
        predicates = [
            f"(partition_no != {partition:d} OR msg_offset >= {offset:d})"
            for partition, offset in self.start_offsets.items()
        ]
        return messages.filter(" AND ".join(predicates)) if predicates else messages
