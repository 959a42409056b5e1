"""Export the data for the dashboard's six endpoints as JSON Lines directories that any web server can serve."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tagpulse.parallel import map_concurrently
from tagpulse.store.results import (
    ANALYTICS_SUMMARY,
    COOCCURRENCE_SUMMARY,
    PEAK_HOURS,
    TRENDS,
    VELOCITY_ALERTS,
    ResultStore,
)

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def _with_updated_at(summary: DataFrame) -> DataFrame:
    return (
        summary
        if "updated_at" in summary.columns
        else summary.withColumn("updated_at", current_timestamp())
    )


def _to_document(ranked_df: DataFrame, array_name: str, entry_fields: str) -> DataFrame:
    """Aggregate a short ranked list into one document, which holds an empty array when the list is empty."""
    entries = f"sort_array(collect_list(struct(rank, struct({entry_fields}) AS entry))).entry AS {array_name}"
    return _with_updated_at(ranked_df).selectExpr(
        entries, "max(updated_at) AS updated_at"
    )


def build_dashboard_documents(
    trends: DataFrame,
    summary: DataFrame,
    velocity_alerts: DataFrame,
    peak_hours: DataFrame,
    top_pairs: DataFrame,
) -> dict[str, DataFrame]:
    """Build the documents for each endpoint from the ranked trends and the four summaries."""
    velocity_fields = (
        "word, current_count AS current, previous_count AS previous, pct_change"
    )
    return {
        "trends": trends.orderBy("rank").limit(10),
        "all-hashtags": trends.orderBy("rank"),
        "analytics": _with_updated_at(summary),
        "velocity": _to_document(velocity_alerts, "data", velocity_fields),
        "peak-hours": _with_updated_at(peak_hours),
        "cooccurrence": _to_document(top_pairs, "pairs", "tag_a, tag_b, count"),
    }


def build_documents_from_store(store: ResultStore) -> dict[str, DataFrame]:
    """Call ``build_dashboard_documents`` on the current contents of a store."""
    tables = (
        TRENDS,
        ANALYTICS_SUMMARY,
        VELOCITY_ALERTS,
        PEAK_HOURS,
        COOCCURRENCE_SUMMARY,
    )
    return build_dashboard_documents(*map(store.read, tables))


def export_json(
    spark: SparkSession, documents: Mapping[str, DataFrame], path: str
) -> dict[str, DataFrame]:
    """Write each endpoint to a new directory under ``path``, with timestamps as UTC strings, and read it back."""

    def export_endpoint(endpoint: str) -> DataFrame:
        df = documents[endpoint]
        output_dir = f"{path}/{endpoint}"
        df.write.options(**_JSON_OPTIONS).json(output_dir)
        return spark.read.options(**_JSON_OPTIONS).json(output_dir, schema=df.schema)

    return dict(zip(documents, map_concurrently(spark, export_endpoint, documents)))
