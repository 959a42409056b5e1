"""Streaming deduplication of payloads and detection of new tags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, sha2, unhex

from tagpulse.functions.tags import ascii_lower, strip_non_tags
from tagpulse.operators.mentions import explode_mentions, filter_posts_with_hash_sign
from tagpulse.scratch import materialize, scratch_scope
from tagpulse.sources.messages import decode, posts_in
from tagpulse.store.log import ResultLog
from tagpulse.store.results import ResultStore
from tagpulse.store.table import LoadId
from tagpulse.store.upserts import KeyedTable
from tagpulse.streaming.runner import StreamJob, TableSink


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task and keep an arbitrary one.
    An aggregation combines duplicates map-side first. ``current_timestamp()`` is fixed per batch, even
    on retry, so a key is new exactly when its min and max batch times match. Requires update output mode.
    """
    seen_keys = (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    return seen_keys.filter("is_new").drop("is_new")


def distinct_posts(messages: DataFrame) -> DataFrame:
    """Return each payload's tags and event time once, dropping byte-identical duplicates however late they arrive.

    The state store holds the hash, tags and event time of each payload containing ``#``, never its full text.
    """
    fingerprints = filter_posts_with_hash_sign(decode(messages)).select(
        unhex(sha2("payload", 256)).alias("digest"),
        strip_non_tags("text").alias("text"),
        "event_time",
    )
    return deduplicate_stream(fingerprints, fingerprints.columns).drop("digest")


def open_new_tags_log(store: ResultStore) -> ResultLog:
    return store.log("new_tags", "word STRING, first_received TIMESTAMP")


def build_new_tags_job(store: ResultStore, known: DataFrame) -> StreamJob:
    """Build a job that logs the first occurrence of each tag not in ``known.word``, ignoring case.

    ``known`` is read once to seed a lookup table, and new tags are added as they are logged. The query
    is stateless, and each batch looks up only its own tags in that table.
    """
    seen_table = store.open(
        "seen_tags",
        "word STRING",
        partial(KeyedTable, keys=("word",), combine=lambda df: df.distinct()),
    )

    def write_new_tags(posts: DataFrame, load: LoadId) -> bool:
        if seen_table.includes(load):
            return False
        seen_table.replace(
            known.select(ascii_lower("word").alias("word")).distinct(),
            LoadId("known tags"),
        )
        with scratch_scope():
            batch_tags = materialize(
                explode_mentions(posts)
                .groupBy("word")
                .agg(F.min("received_at").alias("first_received"))
            )
            new_tags = materialize(
                batch_tags.join(
                    seen_table.read().join(batch_tags, "word", "left_semi"),
                    "word",
                    "left_anti",
                )
            )
            # Commit the lookup table last, so a retry after a partial failure finds the same new tags.
            open_new_tags_log(store).append(new_tags, load)
            return seen_table.upsert(new_tags, load)

    return StreamJob("new_tags", posts_in, TableSink(write_new_tags))
