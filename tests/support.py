"""Test data builders, assertion helpers and pure-Python reference implementations."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import combinations
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagpulse.sources import dataset
from tagpulse.sources.dataset import POSTS, TOPIC_MESSAGES, InputTable
from tagpulse.store.results import RESULT_TABLES, ResultStore

INPUT_TABLES = [
    table for table in vars(dataset).values() if isinstance(table, InputTable)
]
BASE_TIME = datetime(2024, 1, 1)


def timestamp_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def make_post_rows(
    *posts: str | None | tuple[str | None, datetime | None]
) -> list[tuple]:
    """Build rows for the ``posts`` table from texts or ``(text, timestamp)`` tuples."""
    timestamped_posts = (
        post if isinstance(post, tuple) else (post, BASE_TIME) for post in posts
    )
    return [
        (post_id, f"author{post_id % 7}", text, time)
        for post_id, (text, time) in enumerate(timestamped_posts)
    ]


def create_posts_df(
    spark: SparkSession, *posts: str | None | tuple[str | None, datetime | None]
) -> DataFrame:
    return create_df(spark, POSTS.schema, make_post_rows(*posts))


def payload(
    text: str | None, time: datetime | None = BASE_TIME, user: str | None = "ann"
) -> bytes:
    formatted_time = time and time.isoformat(" ", "seconds")
    return json.dumps(
        {"user": user, "text": text, "timestamp": formatted_time}
    ).encode()


def create_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | None]
) -> DataFrame:
    return create_df(
        spark,
        TOPIC_MESSAGES.schema,
        [(0, offset, BASE_TIME, body) for offset, body in enumerate(payloads)],
    )


def write_table(path: Path | str, table: InputTable, rows: Iterable[Sequence]) -> None:
    pq.write_table(
        _to_arrow_table(table.schema.replace("TIMESTAMP", "TIMESTAMP_NTZ"), rows), path
    )


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[InputTable, Iterable[Sequence]]
) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_table(table.path(str(data_dir)), table, rows_by_table.get(table, []))
    return str(data_dir)


def read_column(table: InputTable, data_dir: str, column: str) -> list:
    return pq.read_table(table.path(data_dir), columns=[column])[column].to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def collect_result_tables(store: ResultStore) -> dict[str, list[tuple]]:
    """Collect the rows of all eight result tables, excluding write timestamps."""
    return {
        table.name: collect_sorted_rows(
            store.read(table).drop("updated_at", "recorded_at")
        )
        for table in RESULT_TABLES
    }


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` and ``shuffled`` in the block, populated from the Spark event log on exit."""
    row_counts = Counter()
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield row_counts
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                row_counts["read"] += task_metrics["Input Metrics"]["Records Read"]
                row_counts["shuffled"] += task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]


def _row_sort_key(row: Sequence) -> list:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [non_float_keys, [value for value in row if isinstance(value, float)]]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance because summation order can vary."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def tags_in(text: str | None) -> list[str]:
    return [
        token.lower()
        for token in (text or "").split(" ")
        if re.fullmatch("#[A-Za-z0-9_]{2,}", token)
    ]


def count_tag_pairs(texts: Iterable[str | None]) -> Counter:
    return Counter(
        pair for text in texts for pair in combinations(sorted(set(tags_in(text))), 2)
    )
