"""A temporary view of raw hashtags for ad hoc SQL, and the predefined reports that query it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagpulse.functions.tags import PREFIX
from tagpulse.operators.mentions import explode_mentions

HASHTAGS_VIEW = "hashtags_table"
# Default tags for the "selected" report, matched exactly as written.
DEFAULT_SELECTED_TAGS = ("#AI", "#BigData")

# The constant bound, :longest, lets Spark apply the rank limit in each task before the shuffle.
_REPORT_SQL = f"""
WITH counts AS (
    SELECT word, count(*) AS count FROM {HASHTAGS_VIEW} GROUP BY word
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report ORDER BY count DESC, word) AS rank
    FROM counts LATERAL VIEW stack(3, 'top10', 10, 'top5', 5, 'selected', :longest) AS report, places
    WHERE report != 'selected' OR array_contains(:chosen, word)
)
SELECT report, rank, word, count FROM ranked WHERE rank <= :longest AND rank <= places
"""


def register_hashtags_view(posts: DataFrame) -> None:
    """Register ``hashtags_table(word)`` with every token that starts with ``#``, exactly as written."""
    explode_mentions(posts, PREFIX).select("word").createOrReplaceTempView(
        HASHTAGS_VIEW
    )


def hashtag_report(
    spark: SparkSession, selected_tags: Sequence[str] = DEFAULT_SELECTED_TAGS
) -> DataFrame:
    """Build the ``top10``, ``top5`` and ``selected`` (for ``selected_tags``) reports in one scan of the view."""
    return spark.sql(
        _REPORT_SQL,
        args={"chosen": list(selected_tags), "longest": max(10, len(selected_tags))},
    )
