"""Tests for backfills, incremental loads, maintenance and JSON exports of the eight result tables."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from tagpulse.operators import digests
from tagpulse.operators.upkeep import roll_up_windows, filter_unexpired
from tagpulse.parallel import map_concurrently
from tagpulse.store.exports import export_json, build_documents_from_store
from tagpulse.store.results import (
    ANALYTICS_SUMMARY,
    COUNT_TABLES,
    HOURLY_STATS,
    PEAK_HOURS,
    TRENDING_WINDOWS,
    TRENDS,
    VELOCITY_ALERTS,
    ResultStore,
)
from tagpulse.store.table import LoadId
from tests.support import (
    timestamp_at,
    collect_result_tables,
    create_df,
    create_posts_df,
    collect_sorted_rows,
)


def generate_random_posts(seed: int, num_posts: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = (
        " ".join(f"#t{int(rng.paretovariate(0.4))}" for _ in range(3))
        for _ in range(num_posts)
    )
    return [
        (text, timestamp_at(rng.randint(3400, 3800)) if rng.random() < 0.9 else None)
        for text in texts
    ]


def read_exported_records(export_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(export_dir.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("shortlist", [1000, 10])
def test_incremental_loads_after_backfill_match_full_backfill(
    spark, monkeypatch, shortlist
):
    loads = [
        generate_random_posts(1, 2000),
        generate_random_posts(2, 200),
        generate_random_posts(1, 2000),
    ]
    incremental_store = ResultStore.in_scratch(spark)
    expected_store = ResultStore.in_scratch(spark)
    expected_store.backfill(create_posts_df(spark, *loads[0], *loads[1], *loads[2]))
    monkeypatch.setattr(digests, "SHORTLIST", shortlist)

    def add_loads(spec) -> None:
        for i in (1, 1, 2):
            incremental_store.add(
                spec, create_posts_df(spark, *loads[i]), LoadId(f"load {i}")
            )

    incremental_store.backfill(create_posts_df(spark, *loads[0]))
    map_concurrently(spark, add_loads, COUNT_TABLES)

    expected = collect_result_tables(expected_store)
    assert all(expected.values())
    assert collect_result_tables(incremental_store) == expected


def test_summaries_are_refreshed_without_reading_base_rows(spark):
    store = ResultStore.in_scratch(spark)
    store.backfill(create_posts_df(spark, *generate_random_posts(4, 300)))

    for spec in COUNT_TABLES:
        store.add(
            spec,
            create_posts_df(spark, ("#t10 #t11", timestamp_at(3900))),
            LoadId("one post"),
        )
        digest, changes = (
            store.newest_windows(spec) or store.table(spec)
        ).digest_and_changes()

        assert {
            Path(file).parent.name
            for file in [*digest.inputFiles(), *changes.inputFiles()]
        } == {"digest", "changes"}
        assert changes.count() <= 16


def test_backfill_resets_named_load_ids_but_not_stream_batch_ids(spark):
    store, weekly_posts = ResultStore.in_scratch(spark), create_posts_df(spark, "#tea")
    store.add(TRENDS, weekly_posts, LoadId("week-2"))
    store.add(TRENDS, weekly_posts, LoadId.of_stream("query", 0))

    store.backfill(create_posts_df(spark, "#jazz"))

    assert store.add(TRENDS, weekly_posts, LoadId("week-2"))
    assert not store.add(TRENDS, weekly_posts, LoadId.of_stream("query", 0))
    assert collect_sorted_rows(store.read(TRENDS), "word", "count") == [
        ("#jazz", 1),
        ("#tea", 1),
    ]
    assert collect_sorted_rows(store.read(ANALYTICS_SUMMARY), "total_mentions") == [
        (2,)
    ]


def test_retraction_matches_backfill_without_account_and_is_idempotent(
    spark, monkeypatch
):
    monkeypatch.setattr(digests, "SHORTLIST", 10)
    spam_rows = [
        (" ".join(f"#t{i}" for i in range(8, 24)), timestamp_at(5000)),
        ("#only #flood", None),
    ] * 30
    other_posts = create_posts_df(
        spark, *generate_random_posts(5, 400), ("#flood", None)
    ).withColumn("author", expr("nullif(author, 'author1')"))
    posts = other_posts.union(
        create_posts_df(spark, *spam_rows, *generate_random_posts(6, 99)).withColumn(
            "author", lit("bot")
        )
    )
    store = ResultStore.in_scratch(spark)
    expected_store = ResultStore.in_scratch(spark)
    store.backfill(posts)
    expected_store.backfill(other_posts)

    for _ in range(2):
        store.retract_account(posts, "bot")

    assert collect_result_tables(store) == collect_result_tables(expected_store)


def test_backfill_overwrites_existing_data(spark):
    store = ResultStore.in_scratch(spark)
    posts = create_posts_df(spark, *generate_random_posts(3, 50))
    store.backfill(posts)
    initial_tables = collect_result_tables(store)

    store.backfill(posts)
    assert collect_result_tables(store) == initial_tables

    store.backfill(create_posts_df(spark, "no tags"))
    assert not any(collect_result_tables(store).values())


def test_no_summary_is_written_before_the_first_mention(spark):
    store = ResultStore.in_scratch(spark)

    for spec in COUNT_TABLES:
        store.add(spec, create_posts_df(spark, "no tags", None), LoadId("quiet"))

    assert not any(store.table(spec.summary).exists() for spec in COUNT_TABLES)


def test_retry_writes_missing_summary_after_crash(spark):
    store, posts = ResultStore.in_scratch(spark), create_posts_df(spark, "#tea")
    store.add(HOURLY_STATS.without_summary(), posts, LoadId("first"))

    assert not store.add(HOURLY_STATS, posts, LoadId("first"))

    assert collect_sorted_rows(store.read(PEAK_HOURS), "peak_hour", "peak_count") == [
        (0, 1)
    ]


def test_row_expires_at_ttl_boundary(spark):
    df = create_df(
        spark, "last_seen TIMESTAMP", zip([timestamp_at(), timestamp_at(1), None])
    )

    assert collect_sorted_rows(
        filter_unexpired(df, "last_seen", 3600, as_of=lit(timestamp_at(hours=1)))
    ) == [(timestamp_at(1),), (None,)]


def test_rollup_counts_each_mention_once_and_is_idempotent(spark):
    store = ResultStore.in_scratch(spark)
    old_posts = [("#tea", timestamp_at(seconds)) for seconds in (0, 29, 31, 600, 3000)]
    store.add(
        TRENDING_WINDOWS,
        create_posts_df(
            spark,
            *old_posts,
            ("#tea", timestamp_at(7300)),
            ("#end", timestamp_at(7325)),
        ),
        LoadId("all"),
    )

    store.revise(TRENDING_WINDOWS, roll_up_windows)

    rolled_up = store.read(TRENDING_WINDOWS)
    assert collect_sorted_rows(
        rolled_up.filter(col("window_start") < timestamp_at(7200)),
        "window_end",
        "window_count",
    ) == [(timestamp_at(3600), 5)]
    assert collect_sorted_rows(roll_up_windows(rolled_up)) == collect_sorted_rows(
        rolled_up
    )
    # An hourly rollup must not be used as the baseline for a one-minute window.
    assert collect_sorted_rows(
        store.read(VELOCITY_ALERTS), "word", "current_count", "previous_count"
    ) == [("#tea", 1, 0)]


def test_export_writes_documents_for_each_endpoint(spark, tmp_path):
    store = ResultStore.in_scratch(spark)
    store.backfill(
        create_posts_df(
            spark, "#tea #jazz", ("#tea", timestamp_at(30)), ("#zero", None)
        )
    )

    export_json(spark, build_documents_from_store(store), str(tmp_path))

    assert read_exported_records(tmp_path / "trends") == read_exported_records(
        tmp_path / "all-hashtags"
    )
    assert read_exported_records(tmp_path / "trends") == [
        {"word": "#tea", "count": 2, "rank": 1, "last_seen": "2024-01-01 00:00:30"},
        {"word": "#jazz", "count": 1, "rank": 2, "last_seen": "2024-01-01 00:00:00"},
        {"word": "#zero", "count": 1, "rank": 3, "last_seen": None},
    ]
    (analytics,), (velocity,), (peak,), (pairs,) = (
        read_exported_records(tmp_path / endpoint)
        for endpoint in ("analytics", "velocity", "peak-hours", "cooccurrence")
    )
    assert (analytics["std_dev"], analytics["least_popular"]) == (
        0.47,
        {"word": "#jazz", "count": 1},
    )
    assert velocity["data"][0] == {
        "word": "#jazz",
        "current": 1,
        "previous": 0,
        "pct_change": 100.0,
    }
    assert peak["hour_chart"] == [3] + [0] * 23
    assert pairs["pairs"] == [{"tag_a": "#jazz", "tag_b": "#tea", "count": 1}]
    assert all(
        isinstance(document["updated_at"], str)
        for document in (analytics, velocity, peak, pairs)
    )


def test_export_fails_if_path_exists(spark, tmp_path):
    (tmp_path / "trends").mkdir()

    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_json(spark, {"trends": spark.range(1)}, str(tmp_path))
