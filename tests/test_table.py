"""Tests for atomic, exactly-once table writes and the scratch directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, raise_error

from tagpulse.files import HadoopDirectory
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.upkeep import merge_replace
from tagpulse.scratch import materialize, scratch_scope, get_scratch_root
from tagpulse.store import table as table_module
from tagpulse.store import upserts
from tagpulse.store.log import ResultLog
from tagpulse.store.table import ConcurrentWriteError, LoadId
from tagpulse.store.upserts import HourlyTable, KeyedTable
from tests.support import timestamp_at, create_df, collect_sorted_rows

SCHEMA = "word STRING, count BIGINT"
COUNTERS = CounterSpec(keys=("word",), sums=("count",))


@pytest.fixture
def counts(spark):
    return lambda **word_counts: create_df(spark, SCHEMA, word_counts.items())


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path), SCHEMA, COUNTERS.keys, COUNTERS.total
    )


def test_read_before_first_write_returns_empty_df_with_schema(open_table):
    df = open_table().read()

    assert (df.dtypes, df.collect()) == ([("word", "string"), ("count", "bigint")], [])


def test_upsert_sums_matched_keys_inserts_new_keys_and_preserves_others(
    open_table, counts
):
    open_table().upsert(counts(a=2, b=1), LoadId("monday"))
    open_table().upsert(counts(b=3, c=1), LoadId("tuesday"))

    assert collect_sorted_rows(open_table().read()) == [("a", 2), ("b", 4), ("c", 1)]


def test_merge_replace_overwrites_matched_rows(counts):
    merged_df = merge_replace(counts(a=2, b=5), counts(b=3, c=1), ["word"])

    assert collect_sorted_rows(merged_df) == [
        ("a", 2, "kept"),
        ("b", 3, "replaced"),
        ("c", 1, "inserted"),
    ]


def test_loads_are_idempotent_across_table_instances(open_table, counts):
    assert open_table().upsert(counts(a=1), LoadId("stream", 0))
    assert open_table().upsert(counts(a=1), LoadId("stream", 1))
    assert not open_table().upsert(counts(a=1), LoadId("stream", 1))
    assert not open_table().replace(counts(a=9), LoadId("stream", 0))

    assert collect_sorted_rows(open_table().read()) == [("a", 2)]


def test_reader_snapshot_is_isolated_from_replace(open_table, counts):
    table = open_table()
    table.replace(counts(a=1, b=1))
    snapshot_df = table.read()
    table.replace(counts(c=1))

    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(table.read()) == [("c", 1)]


def test_failed_and_uncommitted_writes_are_not_visible(open_table, counts, tmp_path):
    table = open_table()
    table.replace(counts(a=1))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            counts(b=1).withColumn("count", raise_error("disk on fire")), LoadId("next")
        )
    # Simulate the orphan files left by a writer that crashes just before committing.
    counts(c=1).write.parquet(str(tmp_path / "part-orphan"))
    (tmp_path / "_version-000000000002.json.draft").write_text('{"number": 2')

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert table.replace(counts(b=1), LoadId("next"))


def test_conflicting_write_raises_without_modifying_table(open_table, counts):
    def transform_with_concurrent_write(_):
        open_table().replace(counts(winner=1))
        return counts(loser=1)

    with pytest.raises(ConcurrentWriteError):
        open_table().rewrite(transform_with_concurrent_write)

    assert collect_sorted_rows(open_table().read()) == [("winner", 1)]


def test_upsert_writes_only_keys_changed_since_last_compaction(
    spark, open_table, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SETTLE_EVERY", 5)
    table = open_table()
    table.upsert(
        spark.range(20_000).selectExpr("'w' || id AS word", "1 AS count"),
        LoadId("first"),
    )
    rows_written = []

    for batch_id in range(6):
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.upsert(counts(w0=1, **{f"new{batch_id}": 1}), LoadId("stream", batch_id))
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in set(tmp_path.rglob("*.parquet")) - existing_files
            )
        )

    assert rows_written == [3, 4, 5, 6 + 20_004, 3, 4]
    assert collect_sorted_rows(table.read().filter("count > 1")) == [("w0", 7)]
    assert table.read().count() == 20_006


def test_update_can_delete_compacted_and_delta_rows(open_table, counts):
    table = open_table()
    table.replace(counts(a=1, b=5, c=1, d=9))
    table.upsert(counts(c=1, e=1), LoadId("first"))

    table.update(
        counts(a=0),
        lambda df: df.filter("count BETWEEN 2 AND 8"),
        LoadId("second"),
        also=expr("count = 9"),
    )
    table.upsert(counts(a=3), LoadId("third"))

    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 5), ("c", 2)]


def test_hourly_table_rewrites_affected_partitions_and_stores_one_row_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "KEPT_VERSIONS", 0)
    schema = "time TIMESTAMP, count BIGINT"
    table = HourlyTable(
        spark, str(tmp_path), schema, "time", CounterSpec(("time",), ("count",)).total
    )
    table.upsert(
        create_df(
            spark,
            schema,
            [(timestamp_at(hours=hour), 1) for hour in (-500_000, 0, 0.5, 1)],
        ),
        LoadId("first"),
    )
    existing_files = set(table.read().inputFiles())

    table.upsert(
        create_df(spark, schema, [(timestamp_at(), 2), (timestamp_at(), 3)]),
        LoadId("second"),
    )
    table.upsert(create_df(spark, schema, []), LoadId("nothing"))

    assert len(existing_files & set(table.read().inputFiles())) == 2
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 4
    )
    assert collect_sorted_rows(table.read()) == [
        (timestamp_at(hours=-500_000), 1),
        (timestamp_at(), 6),
        (timestamp_at(hours=0.5), 1),
        (timestamp_at(hours=1), 1),
    ]


def test_late_row_does_not_reaggregate_entire_hourly_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SMALL_FILE_BYTES", 0)
    schema = "word STRING, time TIMESTAMP, count BIGINT"
    counters = CounterSpec(("word", "time"), ("count",))
    combined_row_counts = []

    def combine(df):
        combined_row_counts.append(df.count())
        return counters.total(df)

    table = HourlyTable(spark, str(tmp_path), schema, "time", combine, counters.keys)
    totals = {
        (word, timestamp_at(hours=hour)): 1
        for word in (None, *map(str, range(500)))
        for hour in (0, 1)
    }
    table.replace(
        create_df(spark, schema, [(*key, count) for key, count in totals.items()])
    )

    table.upsert(
        create_df(
            spark,
            schema,
            [
                ("7", timestamp_at(), 2),
                (None, timestamp_at(hours=1), 3),
                ("new", timestamp_at(), 5),
            ],
        ),
        LoadId("late"),
    )

    totals |= {
        ("7", timestamp_at()): 3,
        (None, timestamp_at(hours=1)): 4,
        ("new", timestamp_at()): 5,
    }
    stored_rows = table.read().collect()
    assert (
        len(stored_rows) == len(totals)
        and {row[:2]: row[2] for row in stored_rows} == totals
    )
    assert sum(combined_row_counts) < 100


def test_log_append_is_idempotent_and_failed_loads_are_not_visible(
    spark, counts, tmp_path
):
    log = ResultLog(spark, str(tmp_path / "log"), SCHEMA)
    assert collect_sorted_rows(log.read()) == []

    assert log.append(counts(a=1), LoadId("stream", 0))
    assert not log.append(counts(a=9), LoadId("stream", 0))
    with pytest.raises(Exception, match="disk on fire"):
        log.append(
            counts(b=1).withColumn("count", raise_error("disk on fire")),
            LoadId("stream", 1),
        )
    assert log.append(counts(a=2), LoadId("stream", 1))

    assert collect_sorted_rows(log.read()) == [("a", 1), ("a", 2)]


def test_writer_removes_only_its_own_expired_versions(
    open_table, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "KEPT_VERSIONS", 1)
    open_table().replace(counts(earlier_run=1))
    previous_run_paths = set(tmp_path.iterdir())
    table = open_table()

    for count in range(4):
        table.replace(counts(a=count))

    assert previous_run_paths < set(tmp_path.iterdir())
    assert (
        len(list(tmp_path.glob("part-*"))) == len(list(tmp_path.glob("version-*"))) == 3
    )
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_stale_paths_exclude_old_parts_that_are_still_referenced(
    open_table, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "KEPT_VERSIONS", 0)
    open_table().replace(counts(a=1))
    (superseded_part,) = tmp_path.glob("part-*")
    open_table().replace(counts(b=1))
    open_table().upsert(counts(c=1), LoadId("later"))

    stale_paths = [Path(path) for path in open_table().stale_paths()]

    assert stale_paths == [superseded_part, *sorted(tmp_path.glob("version-*"))[:2]]


def test_hadoop_directory_does_not_overwrite_or_delete_preexisting_files(
    spark, tmp_path
):
    (tmp_path / "notes").write_text("kept")
    directory = HadoopDirectory(spark, str(tmp_path))

    with pytest.raises(FileExistsError):
        directory.create_text("notes", "lost")
    directory.discard("notes")

    assert directory.read_text("notes") == "kept"


def test_scratch_tables_are_written_under_scratch_root_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_scratch_root(spark)).path
        )

    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)
