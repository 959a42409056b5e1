"""Tests for the store's scan and shuffle volumes and its handling of edge-case rows. All rows are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, udf

from tagpulse.operators import digests
from tagpulse.operators.counters import CounterSpec
from tagpulse.operators.upkeep import roll_up_windows
from tagpulse.parallel import map_concurrently
from tagpulse.plans.maintenance import retract_account_posts, totals_by_tag
from tagpulse.scratch import materialize
from tagpulse.sources.dataset import POSTS, TOPIC_MESSAGES, InputTable
from tagpulse.store import upserts
from tagpulse.store.results import COOCCURRENCE, TRENDING_WINDOWS, TRENDS, ResultStore
from tagpulse.store.table import LoadId
from tagpulse.store.upserts import HourlyTable, KeyedTable
from tagpulse.streaming.retention import build_retention_jobs
from tests.support import (
    timestamp_at,
    collect_result_tables,
    counting_rows,
    create_df,
    payload,
    create_posts_df,
    collect_sorted_rows,
)

NUM_ROWS = 50_000
COUNTS_SCHEMA = "word STRING, count BIGINT"
PAIRS_SCHEMA = "tag_a STRING, tag_b STRING, count BIGINT"


@pytest.fixture
def large_table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        ["word"],
        CounterSpec(("word",), ("count",)).total,
    )
    table.replace(spark.range(NUM_ROWS).selectExpr("'w' || id AS word", "id AS count"))
    return table


def test_late_upsert_scans_affected_hours_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "SMALL_FILE_BYTES", 10_000)
    schema = "word STRING, time TIMESTAMP, count BIGINT"
    counters = CounterSpec(("word", "time"), ("count",))
    table = HourlyTable(
        spark, str(tmp_path), schema, "time", counters.total, counters.keys
    )
    totals = {
        (word, timestamp_at()): 1 for word in (None, *map(str, range(NUM_ROWS)))
    } | {("quiet", timestamp_at(hours=1)): 1}
    table.replace(
        create_df(spark, schema, [(*key, count) for key, count in totals.items()])
    )
    late_rows = [
        ("7", timestamp_at(), 2),
        ("7", timestamp_at(), 2),
        (None, timestamp_at(), 3),
        ("quiet", timestamp_at(hours=1), 1),
        ("new", timestamp_at(hours=2), 5),
    ]

    with counting_rows(spark) as row_counts:
        table.upsert(create_df(spark, schema, late_rows), LoadId("late"))

    totals |= {
        ("7", timestamp_at()): 5,
        (None, timestamp_at()): 4,
        ("quiet", timestamp_at(hours=1)): 2,
        ("new", timestamp_at(hours=2)): 5,
    }
    stored_rows = table.read().collect()
    assert (
        len(stored_rows) == len(totals)
        and {row[:2]: row[2] for row in stored_rows} == totals
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 2 * len(totals) - 1
    )
    assert NUM_ROWS < row_counts["read"] < 1.5 * NUM_ROWS


def test_upsert_too_large_to_broadcast_joins_base_rows_once(
    spark, large_table, as_if_large
):
    with counting_rows(spark) as row_counts:
        large_table.upsert(
            create_df(spark, COUNTS_SCHEMA, [("w1", 1), ("w1", 1), (None, 1)]),
            LoadId("next"),
        )

    assert collect_sorted_rows(
        large_table.read().filter("word = 'w1' OR word IS NULL")
    ) == [("w1", 3), (None, 1)]
    assert row_counts["shuffled"] < 1.5 * NUM_ROWS


def test_top_k_scans_changes_once_without_shuffling_them(spark, as_if_large):
    digest = materialize(
        digests.pair_digest(
            create_df(
                spark, PAIRS_SCHEMA, [("a", "b", NUM_ROWS), (None, "b", NUM_ROWS)]
            )
        )
    )
    changes = materialize(
        spark.range(NUM_ROWS, numPartitions=2).selectExpr(
            "'a' AS tag_a", "'b' || id AS tag_b", "id AS count", "1 AS sign"
        )
    )

    with counting_rows(spark) as row_counts:
        top_pairs = collect_sorted_rows(
            digests.pair_summary(digest, changes, k=3), "rank", "tag_a", "count"
        )

    assert top_pairs == [
        (1, None, NUM_ROWS),
        (2, "a", NUM_ROWS),
        (3, "a", NUM_ROWS - 1),
    ]
    assert (
        row_counts["read"] < 1.5 * NUM_ROWS and row_counts["shuffled"] < NUM_ROWS / 10
    )


@pytest.mark.parametrize("taken_out", [0, 2, 3, 5, 6, 40])
@pytest.mark.parametrize("greatest_new", [3, 12])
def test_top_k_is_exact_or_flagged_uncertain(
    spark, monkeypatch, taken_out, greatest_new
):
    monkeypatch.setattr(digests, "SHORTLIST", 5)
    rng = random.Random(taken_out)

    def sort_key(pair: tuple) -> tuple:
        return -pair[2], pair[1]

    base_rows = sorted(
        (("a", f"b{i}", rng.randint(1, 9)) for i in range(40)), key=sort_key
    )
    inserted_rows = [
        ("a", tag, rng.randint(1, greatest_new))
        for tag in ("c", *(pair[1] for pair in base_rows[:taken_out]))
    ]
    changes = [
        *((*pair, -1) for pair in base_rows[:taken_out]),
        *((*pair, 1) for pair in inserted_rows),
    ]
    digest = digests.pair_digest(create_df(spark, PAIRS_SCHEMA, base_rows))

    top_pairs = sorted(
        digests.pair_summary(
            digest, create_df(spark, f"{PAIRS_SCHEMA}, sign INT", changes), k=3
        ).collect()
    )

    expected = sorted(base_rows[taken_out:] + inserted_rows, key=sort_key)[:3]
    if all(row.certain for row in top_pairs):
        assert [(row.tag_a, row.tag_b, row["count"]) for row in top_pairs] == expected
    else:
        assert sort_key(expected[-1]) >= sort_key(base_rows[5])


def test_window_digest_selects_current_tags_in_two_scans(spark):
    old_windows = spark.range(NUM_ROWS).select(
        expr("'w' || id AS word"), lit(timestamp_at()).alias("window_start")
    )
    recent_rows = [
        ("w1", timestamp_at(30)),
        ("w1", timestamp_at(30)),
        ("new", timestamp_at(60)),
        (None, timestamp_at(90)),
        ("untimed", None),
    ]
    latest_windows = materialize(
        old_windows.union(
            create_df(spark, "word STRING, window_start TIMESTAMP", recent_rows)
        )
    )

    with counting_rows(spark) as row_counts:
        digest = collect_sorted_rows(digests.window_digest(latest_windows))

    assert digest == [
        ("new", timestamp_at(60)),
        ("w1", timestamp_at()),
        ("w1", timestamp_at(30)),
        ("w1", timestamp_at(30)),
    ]
    assert row_counts["read"] <= 2 * (NUM_ROWS + len(recent_rows))


def test_totals_by_tag_does_not_shuffle_base_pairs(spark, as_if_large):
    store = ResultStore.in_scratch(spark)
    num_tags = 300
    for batch_id, text in enumerate(
        [" ".join(f"#t{i}" for i in range(num_tags)), "#t0 #t1 #new"]
    ):
        for spec in (TRENDS, COOCCURRENCE):
            store.add(
                spec.without_summary(),
                create_posts_df(spark, text, None),
                LoadId("posts", batch_id),
            )

    with counting_rows(spark) as row_counts:
        totals = collect_sorted_rows(
            totals_by_tag(store), "word", "windows", "partners", "pair_total"
        )

    assert totals[:2] == [("#new", 0, 2, 2), ("#t0", 0, num_tags, num_tags + 1)]
    assert row_counts["shuffled"] < num_tags * (num_tags - 1) / 4


def process_retention_batch(store: ResultStore, batch_id: int, messages) -> list[bool]:
    """Write one micro-batch to the sink of each of the four retention jobs."""
    jobs = build_retention_jobs(store, ttl_seconds=7200)
    return map_concurrently(
        store.spark,
        lambda job: job.sink.write(messages, LoadId.of_stream(job.name, batch_id)),
        jobs,
    )


def test_each_retention_job_scans_its_batch_once(spark):
    store, body = ResultStore.in_scratch(spark), payload("#tea #jazz")
    batch = materialize(
        create_df(
            spark,
            TOPIC_MESSAGES.schema,
            [(0, n, timestamp_at(n / 1000), body) for n in range(NUM_ROWS)],
        )
    )

    with counting_rows(spark) as row_counts:
        job_results = process_retention_batch(store, 0, batch)

    assert collect_sorted_rows(store.read(TRENDS), "word", "count") == [
        ("#jazz", NUM_ROWS),
        ("#tea", NUM_ROWS),
    ]
    assert row_counts["read"] < 1.1 * NUM_ROWS * len(job_results)


@pytest.mark.parametrize(
    "bodies", [[b"{cut", None], [payload(None), payload("no tags")]]
)
def test_batch_without_tags_advances_retention_cutoff_but_empty_batch_does_not(
    spark, bodies
):
    store, first_message = ResultStore.in_scratch(spark), (
        0,
        0,
        timestamp_at(),
        payload("#tea #jazz"),
    )
    assert all(
        process_retention_batch(
            store,
            0,
            create_df(spark, TOPIC_MESSAGES.schema, [first_message, first_message]),
        )
    )
    assert not any(
        process_retention_batch(store, 1, create_df(spark, TOPIC_MESSAGES.schema, []))
    )

    assert all(
        process_retention_batch(
            store,
            2,
            create_df(
                spark,
                TOPIC_MESSAGES.schema,
                [(0, 1, timestamp_at(7200), body) for body in bodies],
            ),
        )
    )

    non_empty_tables = {
        name: rows for name, rows in collect_result_tables(store).items() if rows
    }
    assert non_empty_tables == {
        "trending_windows": [
            ("#jazz", timestamp_at(), timestamp_at(3600), 2),
            ("#tea", timestamp_at(), timestamp_at(3600), 2),
        ]
    }


def test_rollup_with_deferred_aggregation_gives_same_rows(spark):
    spec = TRENDING_WINDOWS
    cutoff = lit(timestamp_at(3600))
    window_keys = [
        (word, start)
        for word in ("#tea", None)
        for start in (-60, 0, 0, 30, 60, 3570, 3600, 3630, 3630)
    ]
    rows = [
        (word, timestamp_at(start), timestamp_at(start + 60), 1, timestamp_at(start))
        for word, start in window_keys
    ]
    windows = create_df(spark, spec.schema, [*rows, ("#untimed", None, None, 1, None)])

    deferred_totals = spec.counters.total(
        roll_up_windows(windows, before=cutoff, summed=False)
    )

    assert collect_sorted_rows(deferred_totals) == collect_sorted_rows(
        roll_up_windows(spec.counters.total(windows), before=cutoff)
    )


def test_retraction_finds_account_posts_in_one_scan(spark):
    # The account has posts in every file, so no files can be pruned.
    post_rows = [(0, "bot", "#tea #jazz", timestamp_at(1))] + [
        (1, "ann", "#tea #jazz", timestamp_at())
    ] * 99
    posts = materialize(create_df(spark, POSTS.schema, post_rows * (NUM_ROWS // 100)))
    store = ResultStore.in_scratch(spark)
    store.backfill(posts)

    with counting_rows(spark) as row_counts:
        store.retract_account(posts, "bot")

    assert collect_sorted_rows(store.read(COOCCURRENCE)) == [
        ("#jazz", "#tea", NUM_ROWS // 100 * 99, timestamp_at())
    ]
    # One scan each for the tags and the account's posts, plus three to recompute the latest remaining timestamps.
    assert row_counts["read"] < 5.5 * NUM_ROWS


def test_retraction_scans_stored_rows_once(spark):
    store = ResultStore.in_scratch(spark)
    num_tags = 300
    long_post = (0, "ann", " ".join(f"#t{i}" for i in range(num_tags)), timestamp_at())
    posts = create_df(
        spark, POSTS.schema, [long_post, (1, "bot", "#t0 #t1", timestamp_at(1))]
    )
    store.backfill(posts)

    with counting_rows(spark) as row_counts:
        store.retract_account(posts, "bot")

    assert collect_sorted_rows(
        store.read(COOCCURRENCE).select("count", "last_seen").distinct()
    ) == [(1, timestamp_at())]
    assert row_counts["read"] < 1.5 * num_tags * (num_tags - 1) / 2


def test_backfill_and_retraction_share_one_scan_of_text_column(spark, monkeypatch):
    # The most active account is determined from all rows, including those without tags.
    bot_rows = [(1, "bot", "#jazz #jazz #tea", timestamp_at(9))] * 2 + [
        (2, "bot", None, None),
        (3, "bot", "no tags", timestamp_at()),
    ]
    other_rows = [(4, "ann", "#tea", timestamp_at())] * 3 + [
        (5, None, "#jazz", None),
        (6, "", "#jazz", None),
    ]
    read_count = spark.sparkContext.accumulator(0)

    def count_read(text):
        read_count.add(1)
        return text

    posts = create_df(spark, POSTS.schema, bot_rows + other_rows).withColumn(
        "text", udf(count_read).asNondeterministic()("text")
    )
    monkeypatch.setattr(InputTable, "read", lambda *_: posts)

    totals = collect_sorted_rows(
        retract_account_posts(spark, "unused"),
        "word",
        "count",
        "rank",
        "previous_rank",
        "last_seen",
    )

    assert totals == [("#jazz", 2, 2, 1, None), ("#tea", 3, 1, 2, timestamp_at())]
    assert read_count.value == len(bot_rows + other_rows)
