"""Time-based train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tagpulse.functions.clock import DAY, add_seconds


def with_holdout_flag(posts: DataFrame, holdout_seconds: int = DAY) -> DataFrame:
    """Flag posts less than ``holdout_seconds`` older than the latest post as ``held_out``.

    Posts with a null ``event_time`` are never held out.
    """
    cutoff = add_seconds(posts.agg(F.max("event_time")).scalar(), -holdout_seconds)
    return posts.withColumn(
        "held_out", coalesce(col("event_time") > cutoff, lit(False))
    )
