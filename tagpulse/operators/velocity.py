"""Sliding-window counts and their rate of change.

A tag has at most one row per slide, however often it is mentioned. Its time series therefore grows
with the time span, not with the data volume, and is safe to sort within one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lead,
    lit,
    nth_value,
    timestamp_seconds,
)

from tagpulse.functions.clock import period_number, add_seconds
from tagpulse.functions.rounding import percent_change, whole_percent
from tagpulse.functions.tags import STRICT
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.mentions import explode_mentions, filter_timestamped
from tagpulse.operators.ranking import SortOrder, top, top_per_group
from tagpulse.scratch import materialize

FASTEST_RISING_ORDER: SortOrder = ("-pct_change", "-current_count", "word")
_LATEST_FASTEST_RISING_ORDER: SortOrder = (
    "-unix_micros(window_start)",
    *FASTEST_RISING_ORDER,
)


@dataclass(frozen=True)
class SlidingWindow:
    """Epoch-aligned, end-exclusive windows of ``length`` seconds that start every ``slide`` seconds."""

    length: int = 60
    slide: int = 30

    def __post_init__(self) -> None:
        if self.length % self.slide:
            raise ValueError("A window's length must be a multiple of its slide.")

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length // self.slide

    def assign(self, df: DataFrame, time: str = "event_time") -> DataFrame:
        """Emit each timestamped row once per window containing it, with ``window_start`` and ``window_end``."""
        latest_start = (
            f"unix_seconds({time}) - pmod(unix_seconds({time}), {self.slide})"
        )
        starts = ", ".join(
            f"timestamp_seconds({latest_start} - {offset})"
            for offset in range(0, self.length, self.slide)
        )
        return (
            df.filter(f"{time} IS NOT NULL")
            .selectExpr("*", f"explode(array({starts})) AS window_start")
            .withColumn("window_end", add_seconds("window_start", self.length))
        )


TRENDING_WINDOW_SPEC = SlidingWindow()
WINDOW_COUNTERS = CounterSpec(
    keys=("word", "window_start"), sums=("window_count",), latest=("window_end",)
)


def explode_window_mentions(
    posts: DataFrame, sliding: SlidingWindow = TRENDING_WINDOW_SPEC
) -> DataFrame:
    """Return one row per timestamped mention and window, for aggregation by ``WINDOW_COUNTERS``."""
    return sliding.assign(explode_mentions(posts)).selectExpr(
        "word", "window_start", "1L AS window_count", "window_end"
    )


def count_tags_by_window(
    posts: DataFrame, sliding: SlidingWindow = TRENDING_WINDOW_SPEC
) -> DataFrame:
    """Return ``(word, window_start, window_count, window_end)`` for each tag and window in which it is mentioned."""
    return WINDOW_COUNTERS.total(explode_window_mentions(posts, sliding))


def _compare_with_baseline(windows: DataFrame, baseline: Column) -> DataFrame:
    counts = windows.select(
        "word",
        "window_start",
        "window_end",
        col("window_count").alias("current_count"),
        coalesce(baseline, lit(0)).alias("previous_count"),
    )
    return counts.withColumn(
        "pct_change", percent_change(col("current_count"), col("previous_count"))
    )


def _latest_first_window_spec() -> WindowSpec:
    return Window.partitionBy("word").orderBy(desc("window_start"))


def compute_velocity(windows: DataFrame) -> DataFrame:
    """Compare each window with the same tag's previous non-empty window, regardless of the gap between them."""
    return _compare_with_baseline(
        windows, lead("window_count").over(_latest_first_window_spec())
    )


def compute_velocity_against_second_latest(windows: DataFrame) -> DataFrame:
    """Compare all windows of a tag with one baseline: its second-latest window."""
    unbounded_window = _latest_first_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _compare_with_baseline(
        windows, nth_value("window_count", 2).over(unbounded_window)
    )


def with_alert_rank(changes: DataFrame, k: int = 10) -> DataFrame:
    """Add ``alert_rank`` for the table's top ``k`` rows by percent change; it is null on other rows."""
    join_keys = ["word", "window_start"]
    alerts = top(changes, k, (*FASTEST_RISING_ORDER, "window_start")).selectExpr(
        *join_keys, "rank AS alert_rank"
    )
    return changes.join(broadcast(alerts), join_keys, "left")


def get_top_rising_per_window(windows: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` fastest rising tags per window. Falling tags may be included if fewer than ``k`` rise."""
    return top_per_group(
        compute_velocity(windows), ["window_start"], k, FASTEST_RISING_ORDER
    )


def newest_windows(
    windows: DataFrame, sliding: SlidingWindow = TRENDING_WINDOW_SPEC
) -> DataFrame:
    """Return totals for each tag's latest windows: the unfinished ones, the one before them, and its baseline.

    ``windows`` may contain several partial counts per key. Each task drops older windows before the shuffle.
    """
    recent = windows.withColumn(
        "age", dense_rank().over(_latest_first_window_spec())
    ).filter(f"age <= {sliding.overlap + 2}")
    return WINDOW_COUNTERS.total(recent)


def get_latest_rising(
    windows: DataFrame,
    k: int = 10,
    finished: bool = True,
    sliding: SlidingWindow = TRENDING_WINDOW_SPEC,
) -> DataFrame:
    """Return the ``k`` fastest rising tags in the latest window, by default the latest finished one.

    A window is finished once a mention has been seen at or after its end. ``windows`` may contain
    several partial counts per key. Only each tag's last few windows are shuffled, not its full history.
    """
    # The latest mention falls in `overlap` unfinished windows; the target window is the one before those.
    num_candidates = sliding.overlap + 1 if finished else 1
    rising = compute_velocity(newest_windows(windows, sliding))
    if finished:
        top_per_window = top_per_group(
            rising, ["window_start"], k, FASTEST_RISING_ORDER
        ).drop("rank")
        candidates = top(
            top_per_window,
            k * num_candidates,
            _LATEST_FASTEST_RISING_ORDER,
            reached=F.max("window_start"),
        )
        rising = candidates.filter("window_end <= reached").drop("rank", "reached")
    ranked = top(rising, k, _LATEST_FASTEST_RISING_ORDER, chosen=F.max("window_start"))
    return ranked.filter("window_start = chosen").drop("window_end", "chosen")


def get_latest_rising_from_posts(
    posts: DataFrame, k: int = 10, sliding: SlidingWindow = TRENDING_WINDOW_SPEC
) -> DataFrame:
    """Compute ``get_latest_rising`` from posts. The window is found first, so only its tags' history is counted."""
    slides = (
        filter_timestamped(posts)
        .filter(STRICT.occurs_in("text"))
        .select(period_number("event_time", sliding.slide).alias("n"))
    )
    latest_slides = [
        row.n
        for row in slides.distinct()
        .orderBy(desc("n"))
        .limit(sliding.overlap + 1)
        .collect()
    ]
    finished_starts = (
        n - offset
        for n in latest_slides
        for offset in range(sliding.overlap)
        if n - offset + sliding.overlap <= latest_slides[0]
    )
    start = timestamp_seconds(
        lit(max(finished_starts, default=None)).cast("bigint") * sliding.slide
    )

    posts_before_end = posts.filter(
        col("event_time") < add_seconds(start, sliding.length)
    )
    tags = materialize(
        explode_mentions(posts_before_end.filter(col("event_time") >= start))
        .select("word")
        .distinct()
    )
    history = sliding.assign(
        explode_mentions(posts_before_end).join(tags, "word", "left_semi")
    ).filter(col("window_start") <= start)
    changes = compute_velocity(
        newest_windows(history.withColumn("window_count", lit(1)), sliding)
    )
    return top(
        changes.filter(col("window_start") == start).drop("window_end"),
        k,
        FASTEST_RISING_ORDER,
    )


def with_direction(rising: DataFrame) -> DataFrame:
    """Add ``direction`` and ``magnitude_pct``, the absolute change as a percentage of the largest in its window."""
    direction = expr(
        "CASE WHEN pct_change > 0 THEN 'up' WHEN pct_change < 0 THEN 'down' ELSE 'neu' END"
    )
    max_abs_change = expr(
        "greatest(max(abs(pct_change)) OVER (PARTITION BY window_start), 1)"
    )
    magnitude = whole_percent(F.abs("pct_change"), max_abs_change).cast("int")
    return rising.withColumns({"direction": direction, "magnitude_pct": magnitude})
