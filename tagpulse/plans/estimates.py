"""Approximate queries backed by fixed-size sketches with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import sketches
from tagpulse.scratch import materialize
from tagpulse.sources.dataset import POSTS, STORED_PAIRS


def approx_unique_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly sketches and use them to estimate distinct tag counts per hour, per day and overall."""
    return sketches.unique_tags_by_period(
        materialize(sketches.hourly_tag_sketches(POSTS.read(spark, data_dir)))
    )


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per tag."""
    return sketches.tag_reach(POSTS.read(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the tag counts, overall and per sliding window, for choosing alert thresholds."""
    return sketches.count_quantiles(POSTS.read(spark, data_dir))


def approx_pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored pair's count in the archive from a sketch, avoiding an exact count of all pairs."""
    sketch = sketches.PairSketch()
    cells = materialize(sketch.build(POSTS.read(spark, data_dir)))
    return sketch.look_up(cells, STORED_PAIRS.read(spark, data_dir))
