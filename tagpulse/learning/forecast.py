"""Forecast each tag's next-hour activity from recent counts, using the archive's last full hours as the test set."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, log1p

from tagpulse.functions.clock import HOUR, period_number, add_seconds
from tagpulse.operators.momentum import clock_hour_counts, hourly_leaders
from tagpulse.scratch import materialize

TEST_HOURS = 24
# Lag ranges for the mean-count features, in hours before the target hour: the previous hour;
# the three hours, day and week before that hour; and the same time on the previous day.
LOOKBACKS = ((1, 1), (2, 4), (2, 25), (2, 169), (23, 25))
_RIDGE_PENALTY = 1e-4
_MAX_ITERATIONS = 500


def _hour_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-tag window over hour offsets ``start`` to ``end``, relative to the row's target hour."""
    return (
        Window.partitionBy("word")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(start + 1, end + 1)
    )


def _sum_mentions_between(start: int, end: int) -> Column:
    return coalesce(F.sum("count").over(_hour_range_window(start, end)), lit(0))


def _build_examples(hourly_counts: DataFrame, **label_columns: Column) -> DataFrame:
    """Build one example per tag and hour following a mention. ``features`` uses only earlier hours to avoid leakage."""
    lag_features = (
        log1p(_sum_mentions_between(-max_lag, -min_lag) / (max_lag - min_lag + 1))
        for min_lag, max_lag in LOOKBACKS
    )
    # Most tags that are mentioned once are never mentioned again.
    is_single_mention = (col("count") == 1).cast("double")
    examples = hourly_counts.withColumns(
        {"features": array(*lag_features, is_single_mention), **label_columns}
    )
    return examples.withColumn("hour_start", add_seconds("hour_start", HOUR))


def _train_test_split(
    examples: DataFrame, posts: DataFrame, test_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split examples by time into training and test sets. The archive's last hour is incomplete and excluded from both."""
    age_hours = posts.agg(
        F.max(period_number("event_time", HOUR))
    ).scalar() - period_number("hour_start", HOUR)
    dataset = materialize(examples.withColumn("age", age_hours)).withColumn(
        "features", array_to_vector("features")
    )
    return dataset.filter(f"age > {test_hours}"), dataset.filter(
        f"age BETWEEN 1 AND {test_hours}"
    )


def forecast_next_hour(posts: DataFrame, test_hours: int = TEST_HOURS) -> DataFrame:
    """Return ``(hour_start, word, previous_count, actual_count, forecast)`` for the test hours.

    The model is a ridge regression on log counts. If the training set is empty, the forecast
    falls back to the previous count.
    """
    examples = _build_examples(
        clock_hour_counts(posts), actual_count=_sum_mentions_between(0, 0)
    )
    train_df, test_df = _train_test_split(examples, posts, test_hours)
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", log1p("count"))
    else:
        labelled_df = train_df.withColumn("label", log1p("actual_count"))
        predictions = (
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
            .fit(labelled_df)
            .transform(test_df)
        )
    return predictions.selectExpr(
        "hour_start",
        "word",
        "count AS previous_count",
        "actual_count",
        "greatest(expm1(prediction), 0) AS forecast",
    )


def predict_top_k_entries(
    posts: DataFrame, k: int = 10, test_hours: int = TEST_HOURS
) -> DataFrame:
    """Return ``(hour_start, word, entered, probability)`` for tags outside the top ``k`` just before each test hour.

    The model is a logistic regression. If the training set is empty, every probability is 0.
    """
    hourly_counts = materialize(clock_hour_counts(posts))
    ranked_counts = hourly_counts.join(
        hourly_leaders(hourly_counts, k).drop("count"), ["hour_start", "word"], "left"
    )
    examples = _build_examples(
        ranked_counts, entered=count("rank").over(_hour_range_window(0, 0)) > 0
    ).filter("rank IS NULL")
    train_df, test_df = _train_test_split(examples, posts, test_hours)
    if train_df.isEmpty():
        return test_df.select(
            "hour_start", "word", "entered", lit(0.0).alias("probability")
        )
    classifier = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    model = classifier.fit(train_df.withColumn("label", col("entered").cast("double")))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The entry model has not converged after {_MAX_ITERATIONS} iterations."
        )
    predictions = model.transform(test_df)
    return predictions.select(
        "hour_start",
        "word",
        "entered",
        vector_to_array("probability")[1].alias("probability"),
    )
