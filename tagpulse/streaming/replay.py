"""Replay archived messages as a stream to reprocess historical data with the live jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size, unix_micros

from tagpulse.files import HadoopDirectory
from tagpulse.scratch import new_scratch_path
from tagpulse.sources.topic import Topic

# Minimum number of micro-batches per replay. Large replays use more, to limit the work lost when a batch fails.
REPLAY_BATCHES = 3
MAX_BATCH_FILES = 10_000
MAX_BATCH_ROWS = 5_000_000_000
_MIN_ROWS_PER_FILE = 4000


def create_throttled_topic(
    spark: SparkSession, file_topic: Topic, batches: int = REPLAY_BATCHES
) -> Topic:
    """Rate-limit a file-based topic so its current files are read in at least ``batches`` micro-batches."""
    files_per_trigger = min(
        max(len(file_topic.read(spark).inputFiles()) // batches, 1), MAX_BATCH_FILES
    )
    return replace(
        file_topic,
        options={**file_topic.options, "maxFilesPerTrigger": str(files_per_trigger)},
    )


def compute_rows_per_file(
    spark: SparkSession, row_count: int, batches: int = REPLAY_BATCHES
) -> int:
    """Compute the rows per file that split ``row_count`` rows into ``batches`` batches, each using the whole cluster."""
    rows_per_batch = max(ceil(row_count / batches), 1)
    files_per_batch = min(
        ceil(rows_per_batch / _MIN_ROWS_PER_FILE), spark.sparkContext.defaultParallelism
    )
    return ceil(rows_per_batch / files_per_batch)


def replay(
    spark: SparkSession,
    path: str,
    batches: int = REPLAY_BATCHES,
    start_offsets: Mapping[int, int] | None = None,
) -> Topic:
    """Expose the archived messages at ``path`` as a topic, for jobs that do not depend on arrival order.

    An archive with enough files is streamed in place. Otherwise, the selected messages are first split into more files.
    """
    topic = Topic("parquet", {"path": path}, start_offsets or {})
    messages = topic.read(spark)
    if len(messages.inputFiles()) < batches:
        topic = Topic("parquet", {"path": new_scratch_path(spark, "topic")})
        rows_per_file = compute_rows_per_file(spark, messages.count(), batches)
        messages.write.option("maxRecordsPerFile", rows_per_file).parquet(
            topic.options["path"]
        )
    return create_throttled_topic(spark, topic, batches)


def deliver_in_order(
    messages: DataFrame, batches: int = REPLAY_BATCHES
) -> Iterator[Topic]:
    """Publish messages to a new topic in ``received_at`` slices, oldest first, yielding the topic after each.

    Payloads are read and written once, into hidden staging directories that are then published in order.
    A job that catches up after every yield receives each slice as one micro-batch.
    """
    spark = messages.sparkSession
    received_micros = unix_micros("received_at")
    row_count = messages.count()
    batches = max(batches, ceil(row_count / MAX_BATCH_ROWS))
    percentiles = [batch_number / batches for batch_number in range(1, batches + 1)]
    upper_bounds = (
        messages.agg(percentile_approx(received_micros, percentiles)).first()[0] or []
    )
    slice_id = size(
        F.filter(
            lit(upper_bounds[:-1]).cast("array<bigint>"),
            lambda bound: bound < received_micros,
        )
    )

    topic_dir = HadoopDirectory(spark, new_scratch_path(spark, "topic"))
    staging_dir = topic_dir.reserve("_staged")
    writer = messages.withColumn("slice", slice_id).write.partitionBy("slice")
    writer.option(
        "maxRecordsPerFile", compute_rows_per_file(spark, row_count, batches)
    ).parquet(topic_dir.path_of(staging_dir))
    for batch_number in range(batches):
        if topic_dir.has(staged_slice := f"{staging_dir}/slice={batch_number}"):
            topic_dir.publish(staged_slice, f"slice-{batch_number}")
        yield Topic("parquet", {"path": topic_dir.path, "recursiveFileLookup": "true"})


def get_offsets_at(messages: DataFrame, timestamp: Column) -> dict[int, int]:
    """Return the starting offset at ``timestamp`` for each partition that has an earlier message."""
    earlier_messages = messages.filter(col("received_at") < timestamp)
    return get_committed_offsets(
        earlier_messages.withColumn("next_offset", col("msg_offset") + 1)
    )


def get_committed_offsets(commits: DataFrame) -> dict[int, int]:
    """Return the offset to resume from per partition, given a commit log of ``(partition_no, next_offset)``."""
    return dict(commits.groupBy("partition_no").agg(F.max("next_offset")).collect())
