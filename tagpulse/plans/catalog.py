"""Catalog for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagpulse.plans import (
    cooccurrence,
    estimates,
    extraction,
    ingestion,
    maintenance,
    models,
    rankings,
    streams,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    extraction,
    rankings,
    timelines,
    cooccurrence,
    ingestion,
    maintenance,
    streams,
    estimates,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
