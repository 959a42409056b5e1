"""Estimate the stream's most frequent tags using a fixed number of counters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagpulse.operators.sketches import FrequentTags
from tagpulse.sources.messages import posts_in
from tagpulse.store.results import ResultStore
from tagpulse.store.table import LoadId, ResultTable
from tagpulse.streaming.runner import StreamJob, TableSink


def open_heavy_hitters_table(store: ResultStore) -> ResultTable:
    return store.open(
        "heavy_hitters", "word STRING, estimate BIGINT, total_mentions BIGINT"
    )


def build_heavy_hitters_job(store: ResultStore, sketch: FrequentTags) -> StreamJob:
    """Build a job that merges each micro-batch into the stored summary, the only state kept between batches."""

    def write_batch(posts: DataFrame, load: LoadId) -> bool:
        return open_heavy_hitters_table(store).rewrite(
            lambda summary: sketch.merge(summary, posts), load
        )

    return StreamJob("heavy_hitters", posts_in, TableSink(write_batch))
