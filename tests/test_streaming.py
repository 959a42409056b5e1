"""Tests for streaming jobs across micro-batches, restarts, crashes and failures. All messages are synthetic."""

from __future__ import annotations

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, udf

from tagpulse.plans.streams import stream_top_ten_changes
from tagpulse.sources.dataset import TOPIC_MESSAGES
from tagpulse.sources.messages import posts_in
from tagpulse.sources.topic import Topic
from tagpulse.store.results import COUNT_TABLES, TAG_TOTALS, TRENDS, ResultStore
from tagpulse.streaming.analytics import (
    TriggerIntervals,
    build_analytics_jobs,
    build_counting_job,
    run_analytics,
    backfill_and_stream,
)
from tagpulse.streaming.expiring import expiring_counts_job, read_entries
from tagpulse.streaming.first_seen import (
    open_new_tags_log,
    distinct_posts,
    build_new_tags_job,
)
from tagpulse.streaming.landing import landing_job, read_landed_archive
from tagpulse.streaming.lateness import closed_windows_job, read_closed_windows
from tagpulse.streaming.replay import deliver_in_order, get_offsets_at, replay
from tagpulse.streaming.retention import build_retention_jobs
from tagpulse.streaming.runner import (
    StreamJob,
    TableSink,
    run_jobs,
    run_jobs_over_deliveries,
)
from tagpulse.streaming.top_changes import TopTagsChangeLog
from tests.support import (
    timestamp_at,
    collect_result_tables,
    create_df,
    payload,
    create_posts_df,
    collect_sorted_rows,
    tags_in,
    write_table,
)


class StreamingHarness:
    """A file-backed topic and a result store for the jobs that consume it."""

    def __init__(self, spark, base_dir: Path):
        self.folder = base_dir / "topic"
        self.folder.mkdir()
        self.topic = Topic("parquet", {"path": str(self.folder)})
        self.store = ResultStore(spark, str(base_dir / "results"))
        self.sent = 0

    def send(self, *messages: tuple[datetime, bytes | None]) -> None:
        rows = [
            (0, offset, *message) for offset, message in enumerate(messages, self.sent)
        ]
        write_table(self.folder / "_draft", TOPIC_MESSAGES, rows)
        (self.folder / "_draft").rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(rows)

    def consume(self, job: StreamJob, *messages: tuple[datetime, bytes | None]) -> None:
        """Send the messages, if any, and let the job catch up from its checkpoint."""
        if messages:
            self.send(*messages)
        run_jobs(self.store, self.topic, [job], until_caught_up=True)

    def checkpoint(self, job: StreamJob) -> Path:
        return Path(self.store.path, "checkpoints", job.name)

    def lose_commit(self, job: StreamJob, batch: int) -> None:
        """Delete the batch's commit log entry to simulate a crash right after its output was written."""
        for name in (f"{batch}", f".{batch}.crc"):
            (self.checkpoint(job) / "commits" / name).unlink()


@pytest.fixture
def feed(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def make_on_time_message(text: str, seconds: float = 0) -> tuple[datetime, bytes]:
    """Return a message whose arrival time equals its event time."""
    return timestamp_at(seconds), payload(text, timestamp_at(seconds))


def test_streams_match_backfill_across_restarts_and_crash(spark, feed):
    batches = [
        [make_on_time_message("#tea #jazz", 5), (timestamp_at(6), b"{cut")],
        [
            make_on_time_message("#tea #rain #jazz", 70),
            (timestamp_at(71), payload("#untimed", None)),
        ],
        [
            make_on_time_message("#tea", 400),
            (timestamp_at(days=3), payload("#late #rain", timestamp_at(6))),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        feed.send(*batch)
        run_analytics(spark, feed.topic, feed.store.path, until_caught_up=True)
        for job in build_analytics_jobs(feed.store) if batch_id == 1 else ():
            feed.lose_commit(job, batch=1)

    expected_store = ResultStore.in_scratch(spark)
    expected_store.backfill(posts_in(feed.topic.read(spark)))
    assert collect_sorted_rows(
        feed.store.read(TRENDS).filter("rank = 1"), "word", "count"
    ) == [("#tea", 3)]
    assert all(collect_result_tables(expected_store).values())
    assert collect_result_tables(feed.store) == collect_result_tables(expected_store)


def test_streams_add_to_backfilled_counts(spark, feed):
    feed.store.backfill(create_posts_df(spark, "#tea #jazz", "#jazz"))
    feed.send(make_on_time_message("#tea #tea #tea #jazz", 30))

    store = run_analytics(spark, feed.topic, feed.store.path, until_caught_up=True)

    assert collect_sorted_rows(store.read(TRENDS), "rank", "word", "count") == [
        (1, "#tea", 4),
        (2, "#jazz", 3),
    ]
    assert collect_result_tables(store)["cooccurrence_summary"] == [
        (1, "#jazz", "#tea", 2)
    ]


def test_default_trigger_intervals(feed):
    intervals = {
        job.name: job.cadence_seconds for job in build_analytics_jobs(feed.store)
    }

    assert intervals == {
        "trends": 5,
        "trending_windows": 30,
        "hourly_stats": 60,
        "cooccurrence": 15,
    }


def test_running_streams_consume_new_messages_until_stopped(spark, feed):
    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_analytics,
            spark,
            feed.topic,
            feed.store.path,
            TriggerIntervals(1, 1, 1, 1),
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 4)
            feed.send(make_on_time_message("#tea #jazz"))
            wait_until(
                lambda: all(
                    (feed.checkpoint(spec) / "commits" / "0").exists()
                    for spec in COUNT_TABLES
                )
            )
        finally:
            for query in spark.streams.active:
                query.stop()

    assert collect_sorted_rows(future.result().read(TRENDS), "word") == [
        ("#jazz",),
        ("#tea",),
    ]


def test_one_failing_stream_stops_the_others_and_raises(spark, feed):
    def fail(*_):
        raise OSError("sink is gone")

    feed.send(make_on_time_message("#tea"))
    jobs = [
        build_counting_job(feed.store, TAG_TOTALS),
        StreamJob("broken", posts_in, TableSink(fail)),
    ]

    with pytest.raises(StreamingQueryException, match="sink is gone"):
        run_jobs(feed.store, feed.topic, jobs)

    assert spark.streams.active == []


def test_stream_with_new_checkpoint_is_not_treated_as_retry(feed):
    job = build_counting_job(feed.store, TAG_TOTALS)
    feed.consume(job, make_on_time_message("#tea"))

    feed.consume(replace(job, name="second_subscriber"))

    assert collect_sorted_rows(feed.store.read(TAG_TOTALS), "count") == [(2,)]


def test_deduplicates_within_and_across_batches_and_after_crash(feed):
    job = build_counting_job(feed.store, TAG_TOTALS, distinct_posts)
    first, second = make_on_time_message("#tea #tea"), make_on_time_message("#jazz")
    feed.consume(job, first, first)
    feed.consume(job, first, second, (timestamp_at(), first[1] + b" "))
    feed.lose_commit(job, batch=1)

    feed.consume(job, second, (timestamp_at(days=90), first[1]))

    assert collect_sorted_rows(feed.store.read(TAG_TOTALS), "word", "count") == [
        ("#jazz", 1),
        ("#tea", 4),
    ]


def test_new_tag_is_emitted_once_in_its_first_batch(spark, feed):
    job = build_new_tags_job(
        feed.store, known=create_df(spark, "word STRING", [("#Known",)])
    )

    feed.consume(
        job, make_on_time_message("#tea #known", 9), make_on_time_message("#TEA", 4)
    )
    assert collect_sorted_rows(open_new_tags_log(feed.store).read()) == [
        ("#tea", timestamp_at(4))
    ]

    feed.consume(job, make_on_time_message("#tea #jazz", 20))
    assert collect_sorted_rows(open_new_tags_log(feed.store).read()) == [
        ("#jazz", timestamp_at(20)),
        ("#tea", timestamp_at(4)),
    ]


def test_closed_windows_are_appended_once_and_evicted_from_state(spark, feed):
    job = closed_windows_job(feed.store)
    feed.consume(
        job,
        make_on_time_message("#tea", 5),
        make_on_time_message("#tea", 89),
        (timestamp_at(89), payload("#future", timestamp_at(days=1))),
    )
    assert collect_sorted_rows(read_closed_windows(feed.store)) == []

    feed.consume(job, make_on_time_message("#jazz", 90))
    initial_files = set(read_closed_windows(feed.store).inputFiles())
    assert collect_sorted_rows(
        read_closed_windows(feed.store), "window_start", "window_count"
    ) == [(timestamp_at(-30), 1)]

    feed.consume(
        job,
        (timestamp_at(95), payload("#tea", timestamp_at(35))),
        (timestamp_at(96), payload("#tea", timestamp_at(35))),
        make_on_time_message("#rain", 120),
    )
    assert collect_sorted_rows(
        read_closed_windows(feed.store), "window_start", "window_count"
    ) == [(timestamp_at(-30), 1), (timestamp_at(0), 2)]
    assert initial_files < set(read_closed_windows(feed.store).inputFiles())
    state = spark.read.format("statestore").load(str(feed.checkpoint(job)))
    assert min(collect_sorted_rows(state, "key.window.start")) == (timestamp_at(30),)


def test_entries_persist_across_batches_and_expire_at_ttl_boundary(feed):
    job = expiring_counts_job(feed.store, ttl_seconds=100)
    feed.consume(job, make_on_time_message("#tea #jazz", 0))
    feed.consume(
        job, make_on_time_message("#tea", 99.999), make_on_time_message("#jazz", 100)
    )
    feed.lose_commit(job, batch=1)

    feed.consume(job, make_on_time_message("#rain", 199.999))

    assert collect_sorted_rows(read_entries(feed.store)) == [
        ("#jazz", timestamp_at(0), timestamp_at(0), 1, True),
        ("#jazz", timestamp_at(100), timestamp_at(100), 1, False),
        ("#rain", timestamp_at(199.999), timestamp_at(199.999), 1, False),
        ("#tea", timestamp_at(0), timestamp_at(99.999), 2, True),
    ]


def test_landing_job_is_idempotent_on_batch_retry(feed):
    job = landing_job(feed.store)
    feed.consume(
        job,
        make_on_time_message("#tea"),
        (timestamp_at(), payload("undated", None)),
        (timestamp_at(), b"{cut"),
        (timestamp_at(), None),
    )
    feed.lose_commit(job, batch=0)

    feed.consume(job)

    archive = read_landed_archive(feed.store)
    assert collect_sorted_rows(archive.posts, "text", "day") == [
        ("#tea", timestamp_at().date()),
        ("undated", None),
    ]
    assert collect_sorted_rows(
        archive.quarantine, "partition_no", "msg_offset", "payload"
    ) == [(0, 2, b"{cut"), (0, 3, None)]


@pytest.mark.parametrize("files", [1, 4])
def test_archive_is_fully_replayed_in_multiple_batches(spark, feed, files):
    for _ in range(files):
        feed.send(*(make_on_time_message(f"#t{i}") for i in range(30)))
    batch_sizes = []

    def record_batch_size(batch, _) -> bool:
        batch_sizes.append(batch.count())
        return True

    topic = replay(spark, str(feed.folder))
    run_jobs(
        feed.store,
        topic,
        [StreamJob("sizes", posts_in, TableSink(record_batch_size))],
        until_caught_up=True,
    )

    assert len(batch_sizes) >= 3 and all(batch_sizes) and sum(batch_sizes) == 30 * files
    assert (topic.options["path"] == str(feed.folder)) == (files == 4)


def test_deliver_in_order_preserves_arrival_order(spark, feed):
    feed.send(
        *(make_on_time_message("#tea", seconds * 37 % 90) for seconds in range(90))
    )

    snapshots = [
        collect_sorted_rows(topic.read(spark), "received_at")
        for topic in deliver_in_order(feed.topic.read(spark))
    ]

    expected = [(timestamp_at(seconds),) for seconds in range(90)]
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 90
    assert all(snapshot == expected[: len(snapshot)] for snapshot in snapshots)


def test_deliver_in_order_reads_each_payload_once(spark, feed):
    feed.send(*(make_on_time_message("#tea", seconds) for seconds in range(90)))
    read_count = spark.sparkContext.accumulator(0)

    def count_read(body):
        read_count.add(1)
        return body

    messages = feed.topic.read(spark).withColumn(
        "payload", udf(count_read, "binary")("payload")
    )

    assert len(list(deliver_in_order(messages, batches=6))) == 6
    assert read_count.value == 90


@pytest.mark.parametrize("files", [1, 3])
def test_replay_skips_messages_before_start_offsets(spark, feed, files):
    # Partition 0 has a gap at its start offset, 1 has no messages before the cutoff, and 2 has none after it.
    positions = [
        (0, 5, 1),
        (0, 7, 2),
        (0, 11, 10),
        (0, 12, 11),
        (1, 3, 10),
        (2, 8, 9.999),
    ]
    for i in range(files):
        rows = [
            (partition, offset, timestamp_at(seconds), b"")
            for partition, offset, seconds in positions[i::files]
        ]
        write_table(feed.folder / f"{i}.parquet", TOPIC_MESSAGES, rows)
    start_offsets = get_offsets_at(feed.topic.read(spark), lit(timestamp_at(10)))
    consumed_offsets = []

    def record_offsets(batch, _) -> bool:
        consumed_offsets.extend(
            collect_sorted_rows(batch, "partition_no", "msg_offset")
        )
        return True

    topic = replay(spark, str(feed.folder), start_offsets=start_offsets)
    run_jobs(
        feed.store,
        topic,
        [StreamJob("entered", lambda df: df, TableSink(record_offsets))],
        until_caught_up=True,
    )

    assert start_offsets == {0: 8, 2: 9}
    assert sorted(consumed_offsets) == [(0, 11), (0, 12), (1, 3)]


def test_backfill_and_stream_matches_full_backfill_and_is_idempotent(spark, feed):
    feed.send(
        make_on_time_message("#tea #jazz", 5),
        make_on_time_message("#tea", 70),
        make_on_time_message("#tea #jazz #rain", 20),
        make_on_time_message("#rain", 200),
    )
    archive = posts_in(feed.topic.read(spark).filter("msg_offset < 2"))

    for _ in range(2):
        backfill_and_stream(
            ResultStore(spark, feed.store.path),
            archive,
            replace(feed.topic, start_offsets={0: 2}),
            True,
        )

    expected_store = ResultStore.in_scratch(spark)
    expected_store.backfill(posts_in(feed.topic.read(spark)))
    assert collect_result_tables(feed.store) == collect_result_tables(expected_store)


def test_retention_expires_rows_without_restarting_streams(spark, feed):
    snapshots = []

    def deliver_batches():
        for batch in (
            [
                make_on_time_message("#old #gone", 10),
                make_on_time_message("#tea #jazz", 100),
                make_on_time_message("#back", 100),
            ],
            [
                make_on_time_message("#tea #jazz", 7299.999),
                make_on_time_message("#back", 7300),
                (timestamp_at(7300), payload("#late", timestamp_at(40))),
            ],
            [make_on_time_message("#tea", 7400), (timestamp_at(7300 + 7200), b"{cut")],
        ):
            feed.send(*batch)
            yield feed.topic
            snapshots.append(
                (
                    {query.runId for query in spark.streams.active},
                    collect_result_tables(feed.store),
                )
            )

    jobs = [
        job.with_retry_drill(batch_number=1)
        for job in build_retention_jobs(feed.store, ttl_seconds=7200)
    ]
    run_jobs_over_deliveries(feed.store, deliver_batches(), jobs)

    (initial_run_ids, first), (_, second), (final_run_ids, third) = snapshots
    assert len(initial_run_ids) == 4 and initial_run_ids == final_run_ids
    assert len(first["trends"]) == 5
    assert [row[:2] for row in second["trends"]] == [
        ("#back", 1),
        ("#jazz", 2),
        ("#late", 1),
        ("#tea", 2),
    ]
    assert second["cooccurrence_summary"] == [(1, "#jazz", "#tea", 2)]
    assert second["peak_hours"][0][2][:3] == [1, 0, 3]
    assert [
        row[1:] for row in second["trending_windows"] if row[0] in ("#late", "#tea")
    ] == [
        *[(timestamp_at(), timestamp_at(3600), 1)] * 2,
        (timestamp_at(7260), timestamp_at(7320), 1),
        (timestamp_at(7290), timestamp_at(7350), 1),
    ]
    assert [row[:2] for row in third["trends"]] == [("#tea", 3)]
    assert third["analytics_summary"][0][:2] == (3, 1)
    assert (
        third["cooccurrence"]
        == third["cooccurrence_summary"]
        == third["velocity_alerts"]
        == []
    )
    assert ("#tea", timestamp_at(7200), timestamp_at(10_800), 2) in third[
        "trending_windows"
    ]


def reference_top_changes(posts: list[tuple], k: int) -> list[tuple]:
    counts, top_tags, change_log = Counter(), {}, []
    for tick, tick_posts in groupby(
        sorted(posts, key=lambda post: post[0]),
        lambda post: (post[0] - timestamp_at()).total_seconds() // 5,
    ):
        counts.update(tag for _, text in tick_posts for tag in tags_in(text))
        min_count = (
            min((count for count, _ in top_tags.values()), default=0)
            if len(top_tags) == k
            else 0
        )
        ranked = sorted(
            (-count, word) for word, count in counts.items() if count >= min_count
        )[:k]
        previous_top_tags, top_tags = top_tags, {
            word: (-neg_count, rank) for rank, (neg_count, word) in enumerate(ranked, 1)
        }
        for word in sorted(previous_top_tags.keys() | top_tags.keys()):
            if previous_top_tags.get(word) != top_tags.get(word):
                ranks = (
                    snapshot.get(word, (0, None))[1]
                    for snapshot in (top_tags, previous_top_tags)
                )
                change_log.append(
                    (timestamp_at(5 * tick + 5), word, counts[word], *ranks)
                )
    return change_log


def test_top_changes_are_independent_of_batch_boundaries(spark, feed):
    rng = random.Random(3)
    changes = TopTagsChangeLog(feed.store, k=3)
    arrival_seconds = sorted(
        rng.choice([0, 3590, 9000]) + rng.randint(0, 40) / 2 for _ in range(90)
    )
    messages = [
        make_on_time_message(
            " ".join(f"#t{rng.randint(0, 7)}" for _ in range(rng.randint(0, 3))),
            seconds,
        )
        for seconds in arrival_seconds
    ]

    for start, stop in ((0, 31), (31, 32), (32, 90)):
        feed.consume(
            changes.job().with_retry_drill(batch_number=2), *messages[start:stop]
        )
    for _ in range(2):
        changes.finish()

    posts = collect_sorted_rows(posts_in(feed.topic.read(spark)), "received_at", "text")
    assert collect_sorted_rows(changes.log.read()) == reference_top_changes(posts, 3)


def test_top_ten_changes_match_reference_on_sample_topic(spark, sample_dir):
    posts = collect_sorted_rows(
        posts_in(TOPIC_MESSAGES.read(spark, sample_dir)), "received_at", "text"
    )

    assert collect_sorted_rows(
        stream_top_ten_changes(spark, sample_dir)
    ) == reference_top_changes(posts, 10)
