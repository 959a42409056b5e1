"""Incremental summaries of a count table, from a small *digest* of its earlier rows and the *changes* since.

Changes are deleted rows (``sign`` -1) and inserted rows (``sign`` 1). A top-k list is computed from a
shortlist in the digest. It is exact (``certain``) unless it would include the first row past the shortlist,
which requires nearly the whole shortlist to drop below that row; the digest must then be rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tagpulse.operators.hours import peak_hours
from tagpulse.operators.pairs import PAIR_COUNT_DESC
from tagpulse.operators.ranking import (
    LEAST_MENTIONED,
    MOST_MENTIONED,
    SortOrder,
    top,
    top_list,
)
from tagpulse.operators.statistics import histogram_statistics
from tagpulse.operators.velocity import (
    TRENDING_WINDOW_SPEC,
    WINDOW_COUNTERS,
    get_latest_rising,
)

SHORTLIST = 1000

_TAG_LISTS = {"top5": MOST_MENTIONED, "bottom5": LEAST_MENTIONED}


def _build_shortlist(df: DataFrame, order: SortOrder) -> DataFrame:
    return top(df, SHORTLIST + 1, order).selectExpr(
        "* EXCEPT (rank)", f"rank <= {SHORTLIST} AS certain"
    )


def _top_k_candidates(
    shortlist: DataFrame, changes: DataFrame, k: int, order: SortOrder, *keys: str
) -> DataFrame:
    """Return the inserted rows and undeleted shortlist rows that could rank in the top ``k``.

    A deletion sorts next to its matching shortlist row. Within the shortlist's range, at most two rows
    are dropped per entry, so a single sort and limit finds every candidate.
    """
    shortlist_rows = shortlist.selectExpr(*keys, "certain", "count", "0 AS sign")
    combined = shortlist_rows.union(
        changes.selectExpr(*keys, "true AS certain", "count", "sign")
    )
    top_rows = combined.orderBy(*map(expr, order), desc("sign")).limit(
        2 * (SHORTLIST + 1) + k
    )
    flagged = top_rows.withColumn(
        "taken_out", F.min("sign").over(Window.partitionBy(*keys, "certain")) < 0
    )
    return flagged.filter("sign > 0 OR NOT taken_out").drop("sign", "taken_out")


def tag_digest(counts: DataFrame) -> DataFrame:
    """Build a histogram of ``tags`` per count, plus shortlists of the most and least mentioned tags."""
    digest = counts.groupBy("count").agg(expr("count(*) AS tags"))
    for name, order in _TAG_LISTS.items():
        shortlist = _build_shortlist(
            counts.selectExpr("word", "count", f"'{name}' AS list"), order
        )
        digest = digest.unionByName(shortlist, allowMissingColumns=True)
    return digest


def tag_summary(digest: DataFrame, changes: DataFrame, listed: int = 5) -> DataFrame:
    """Compute ``analytics_summary`` from a ``tag_digest``. Each change adjusts a histogram bin by one tag."""
    histogram_deltas = digest.selectExpr("count", "tags").union(
        changes.selectExpr("count", "sign")
    )
    histogram = histogram_deltas.groupBy("count").agg(
        expr("sum(tags) AS tags"), expr("sum(tags) > 0 AS occurs")
    )
    rankings = {}
    for name, order in _TAG_LISTS.items():
        candidates = _top_k_candidates(
            digest.filter(f"list = '{name}'"), changes, listed, order, "word"
        )
        rankings[name] = top_list(candidates, listed, order).scalar()
    return (
        histogram_statistics(histogram.filter("occurs"), ["occurs"])
        .withColumns(rankings)
        .selectExpr(
            "* EXCEPT (occurs, min_count, max_count, top5, bottom5)",
            *(
                f"transform({name}, tag -> struct(tag.word, tag.count)) AS {name}"
                for name in rankings
            ),
            "forall(concat(top5, bottom5), tag -> tag.certain) AS certain",
        )
        .selectExpr("*", "top5[0] AS most_popular", "bottom5[0] AS least_popular")
    )


def hour_digest(hourly: DataFrame) -> DataFrame:
    """Sum the counts for each hour of day."""
    return hourly.groupBy("hour").agg(expr("sum(count) AS count"))


def hour_summary(digest: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute ``peak_hours`` from an ``hour_digest``."""
    return peak_hours(digest.union(changes.selectExpr("hour", "sign * count"))).filter(
        "peak_count > 0"
    )


def pair_digest(pairs: DataFrame) -> DataFrame:
    return _build_shortlist(
        pairs.selectExpr("tag_a", "tag_b", "count"), PAIR_COUNT_DESC
    )


def pair_summary(digest: DataFrame, changes: DataFrame, k: int = 10) -> DataFrame:
    """Compute ``top_pairs`` from a ``pair_digest``."""
    return top(
        _top_k_candidates(digest, changes, k, PAIR_COUNT_DESC, "tag_a", "tag_b"),
        k,
        PAIR_COUNT_DESC,
    )


def window_digest(newest: DataFrame) -> DataFrame:
    """Filter ``newest_windows`` to the tags in the open windows or the one before, since time only advances."""
    recent_starts = (
        newest.select("window_start")
        .distinct()
        .orderBy(desc("window_start"))
        .limit(TRENDING_WINDOW_SPEC.overlap + 1)
    )
    tag_windows = newest.filter("word IS NOT NULL").withColumn(
        "reached", expr("max(window_start) OVER (PARTITION BY word)")
    )
    return tag_windows.filter(
        col("reached") >= recent_starts.agg(F.min("window_start")).scalar()
    ).drop("reached")


def window_summary(digest: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to a ``window_digest`` and run ``get_latest_rising`` on the result."""
    unchanged = digest.join(
        changes.filter("sign < 0"), list(WINDOW_COUNTERS.keys), "left_anti"
    )
    return get_latest_rising(
        unchanged.unionByName(changes.filter("sign > 0").drop("sign"))
    )
