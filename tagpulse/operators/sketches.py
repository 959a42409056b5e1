"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tagpulse.functions.clock import HOUR, format_time, period_start
from tagpulse.operators.mentions import (
    explode_mentions,
    tagged_posts,
    filter_timestamped,
)
from tagpulse.operators.pairs import partial_pair_counts
from tagpulse.operators.ranking import MOST_MENTIONED, top
from tagpulse.operators.velocity import TRENDING_WINDOW_SPEC, SlidingWindow
from tagpulse.scratch import materialize

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_BITS = 14
# A quantile's rank error is at most n divided by this value.
QUANTILE_ACCURACY = 10_000


def hourly_tag_sketches(posts: DataFrame) -> DataFrame:
    """Return ``(hour_start, mentions, tags)``, where ``tags`` is a mergeable HLL sketch of the hour's distinct tags."""
    return (
        explode_mentions(filter_timestamped(posts))
        .groupBy(period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("mentions"),
            hll_sketch_agg("word", HLL_BITS).alias("tags"),
        )
    )


def unique_tags_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tags per hour, per day and overall (``all``) by merging ``hourly_tag_sketches``."""
    label = format_time("hour_start")
    periods = array(
        label.substr(1, len("yyyy-MM-dd HH")),
        label.substr(1, len("yyyy-MM-dd")),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("unique_estimate"),
        )
    )


def tag_reach(posts: DataFrame) -> DataFrame:
    """Return ``(word, count, reach_estimate)``: exact mention counts and estimated distinct known authors."""
    author_sketch = hll_sketch_agg(expr("nullif(author, '')"), HLL_BITS)
    return (
        explode_mentions(posts)
        .groupBy("word")
        .agg(
            F.count("*").alias("count"),
            hll_sketch_estimate(author_sketch).alias("reach_estimate"),
        )
    )


def count_quantiles(
    posts: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    sliding: SlidingWindow = TRENDING_WINDOW_SPEC,
) -> DataFrame:
    """Estimate quantiles of the mentions per tag (``tag_count``) and per tag and window (``window_count``)."""
    slide_start = period_start("event_time", sliding.slide).alias("slide_start")
    slide_counts = materialize(
        explode_mentions(posts).groupBy("word", slide_start).count()
    )
    count = F.sum("count").alias("count")
    tag_counts = (
        slide_counts.groupBy("word")
        .agg(count)
        .selectExpr("'tag_count' AS measure", "count")
    )
    window_groups = sliding.assign(slide_counts, "slide_start").groupBy(
        "word", "window_start"
    )
    window_counts = window_groups.agg(count).selectExpr(
        "'window_count' AS measure", "count"
    )
    estimates = percentile_approx(
        "count", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        tag_counts.union(window_counts)
        .groupBy("measure")
        .agg(
            F.count("*").alias("n"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )
        .select("measure", "n", explode("estimates").alias("percent", "estimate"))
        .select("measure", "percent", "n", "estimate")
    )


@dataclass(frozen=True)
class PairSketch:
    """A count-min sketch of pair counts (Cormode and Muthukrishnan, 2005), stored as a table of cells.

    The sketch never underestimates. It overestimates by more than e / width of all pair occurrences
    with a probability of at most exp(-depth).
    """

    width: int = 1 << 15
    depth: int = 5

    def build(self, posts: DataFrame) -> DataFrame:
        """Build the sketch as at most ``width * depth`` rows of ``(cell, total)``, regardless of pair cardinality."""
        cells = array(*(self._cell(layer) for layer in range(self.depth)))
        increments = partial_pair_counts(tagged_posts(posts)).select(
            explode(cells).alias("cell"), "count"
        )
        return increments.groupBy("cell").agg(F.sum("count").alias("total"))

    def look_up(self, cells: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return ``(tag_a, tag_b, estimate, total_pairs)`` for each pair, without shuffling ``pairs``."""
        joined = pairs.select("tag_a", "tag_b")
        for layer in range(self.depth):
            lookup = broadcast(cells.withColumnRenamed("total", f"layer_{layer}"))
            joined = joined.withColumn("cell", self._cell(layer)).join(
                lookup, "cell", "left"
            )
        estimates = array(
            *(expr(f"coalesce(layer_{layer}, 0)") for layer in range(self.depth))
        )
        # Every pair occurrence is counted once in each layer.
        total = cells.selectExpr(f"coalesce(sum(total), 0) DIV {self.depth}").scalar()
        return joined.select(
            "tag_a",
            "tag_b",
            array_min(estimates).alias("estimate"),
            total.alias("total_pairs"),
        )

    def _cell(self, layer: int) -> Column:
        return expr(
            f"{layer * self.width} + pmod(xxhash64({layer}, tag_a, tag_b), {self.width})"
        )


@dataclass(frozen=True)
class FrequentTags:
    """A Misra-Gries summary ``(word, estimate, total_mentions)`` of at most ``counters`` rows.

    After N mentions, merged in any order and grouping, it underestimates by at most N / counters
    and never overestimates (Agarwal et al., "Mergeable Summaries", 2012).
    """

    counters: int = 2000

    def merge(self, summary: DataFrame, posts: DataFrame) -> DataFrame:
        """Return ``summary`` updated with the mentions in ``posts``."""
        # Carry the previous mention total on a single row, so that summing "seen" gives the new total.
        previous_total = (
            summary.orderBy("word")
            .limit(1)
            .selectExpr("word", "0L AS count", "total_mentions AS seen")
        )
        merged = materialize(
            summary.selectExpr("word", "estimate AS count", "0L AS seen")
            .union(previous_total)
            .union(
                explode_mentions(posts).selectExpr("word", "1L AS count", "1L AS seen")
            )
            .groupBy("word")
            .agg(expr("sum(count) AS count"), expr("sum(seen) AS seen"))
        )
        decrement = expr(f"if(count(*) < {self.counters}, 0, min(count))")
        top_tags = top(
            merged.select("word", "count"),
            self.counters,
            MOST_MENTIONED,
            toll=decrement,
        )
        total = merged.selectExpr("sum(seen)").scalar()
        return top_tags.selectExpr("word", "count - toll AS estimate").withColumn(
            "total_mentions", total
        )

    def above(self, summary: DataFrame, share: float) -> DataFrame:
        """Return every tag with at least ``share`` of the mentions, and none below ``share - 1 / counters``."""
        return summary.filter(
            col("estimate") >= col("total_mentions") * (share - 1 / self.counters)
        )
