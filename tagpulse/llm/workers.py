"""Helpers for passing texts to Python workers in Arrow batches of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagpulse.llm.words import chunk_bounds

ARROW_BATCH_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to pass whole texts to this package's Python UDFs.

    Caps the Arrow batch size in bytes unless the session already sets a limit. In local mode, adds the
    package to the workers' ``PYTHONPATH``; on a cluster, install it or ship it with ``--py-files``.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        existing_paths = filter(
            None, sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        )
        project_root = str(Path(__file__).resolve().parents[2])
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*existing_paths, project_root])
        )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to the Arrow schema that tasks use to build their results."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], dict],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF from texts to ``output_ddl`` structs, calling ``kernel`` on about ``chunk_bytes`` at a time."""
    prepare_workers(spark)
    schema = arrow_schema(output_ddl)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = (
            pa.record_batch(kernel(texts[chunk]), schema)
            for chunk in chunk_bounds(texts, chunk_bytes)
        )
        return pa.chunked_array(
            [result.to_struct_array() for result in results], pa.struct(schema)
        ).combine_chunks()

    return arrow_udf(apply_in_chunks, StructType.fromDDL(output_ddl))
