"""Intermediate tables stored in the cluster's shared scratch directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tagpulse.files import HadoopDirectory

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagpulse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused scratch path. It is deleted when the enclosing ``scratch_scope``, if any, exits."""
    scratch_dir = HadoopDirectory(
        spark, f"{get_scratch_root(spark).rstrip('/')}/tagpulse"
    )
    name = scratch_dir.reserve(label)
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(scratch_dir.discard, name)
    return scratch_dir.path_of(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch paths allocated in the block on exit, invalidating any DataFrames that read them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike ``checkpoint()``, writing a table gives the planner accurate size statistics, so downstream joins
    broadcast it only when it is under the broadcast threshold, and read only the columns they need.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "step"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RollingMaterializer:
    """Materializes DataFrames in the scope it was created in, keeping only the last ``max_retained`` on disk."""

    def __init__(self, spark: SparkSession, max_retained: int):
        self._folder = HadoopDirectory(spark, new_scratch_path(spark, "steps"))
        self._kept = max_retained
        self._names: deque[str] = deque()

    def write(self, df: DataFrame) -> DataFrame:
        self._names.append(self._folder.reserve("step"))
        materialized_df = _write_and_read_back(
            df, self._folder.path_of(self._names[-1])
        )
        while len(self._names) > self._kept:
            self._folder.discard(self._names.popleft())
        return materialized_df


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Write the output of ``build_result`` to a scratch path, and delete its intermediate tables and shuffle files."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(), short_lived_shuffles(spark):
        result = build_result()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
