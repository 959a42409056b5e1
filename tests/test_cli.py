"""End-to-end CLI tests, from CSV input to JSON export. All posts are synthetic."""

from __future__ import annotations

import pytest

from tagpulse.cli import main
from tagpulse.sources.dataset import TOPIC_MESSAGES
from tagpulse.store.results import (
    RAW_TAG_TOTALS,
    TAG_TOTALS,
    TRENDING_WINDOWS,
    TRENDS,
    ResultStore,
)
from tagpulse.streaming.first_seen import open_new_tags_log
from tagpulse.streaming.landing import read_landed_archive
from tests.support import timestamp_at, payload, collect_sorted_rows, write_table

POSTS_CSV = """user,text,timestamp
ann,#Tea and #Jazz,2024-01-01 09:59:40
bo,"more #tea, then #tea",2024-01-09 10:00:10
cy,no tags,2024-01-09 10:00:20
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "posts.csv").write_text(POSTS_CSV)
    return lambda command, *extra_args: main(
        [*(arg.format(dir=tmp_path) for arg in command.split()), *extra_args], spark
    )


def test_publish_stream_and_export(spark, run, tmp_path):
    run(
        "publish --csv {dir}/posts.csv --only-tagged --format text --option path={dir}/topic"
    )
    run(
        "stream --format text --option path={dir}/topic --results {dir}/results --until-caught-up"
    )
    run("export --results {dir}/results --to {dir}/api")

    trends_df = spark.read.json(f"{tmp_path}/api/trends")
    assert spark.read.text(f"{tmp_path}/topic").count() == 2
    assert collect_sorted_rows(trends_df, "rank", "word", "count") == [
        (1, "#tea", 2),
        (2, "#jazz", 1),
    ]


def test_watch_runs_multiple_streaming_jobs(spark, run, tmp_path):
    jobs = "archive closed-windows late-data distinct-posts new-tags expiring heavy-hitters raw-counts top-changes"
    for _ in range(2):
        run("publish --csv {dir}/posts.csv --format text --option path={dir}/topic")

    run(
        "watch "
        + jobs
        + " --format text --option path={dir}/topic --results {dir}/results --until-caught-up"
    )

    store = ResultStore(spark, f"{tmp_path}/results")
    assert read_landed_archive(store).posts.count() == 6
    assert collect_sorted_rows(store.read(TAG_TOTALS), "word", "count") == [
        ("#jazz", 1),
        ("#tea", 2),
    ]
    assert store.table(RAW_TAG_TOTALS).exists()
    assert collect_sorted_rows(open_new_tags_log(store).read(), "word") == [
        ("#jazz",),
        ("#tea",),
    ]


def test_backfill_add_expire_and_compact(spark, run, tmp_path, capsys):
    run("backfill --csv {dir}/posts.csv --results {dir}/results")
    for _ in range(2):
        run("add --csv {dir}/posts.csv --results {dir}/results --load week-2")
    run("expire --results {dir}/results --ttl-days 7")
    run("compact --results {dir}/results")
    run("stale --results {dir}/results")

    store = ResultStore(spark, f"{tmp_path}/results")
    assert capsys.readouterr().out.splitlines() == [
        "Added week-2.",
        "week-2 had been added before.",
    ]
    assert collect_sorted_rows(store.read(TRENDS), "word", "count") == [("#tea", 4)]
    assert collect_sorted_rows(
        store.read(TRENDING_WINDOWS).filter("word = '#jazz'"), "window_count"
    ) == [(2,)]


def test_ingest_quarantines_malformed_lines_and_runs_sql(run, tmp_path, capsys):
    (tmp_path / "posts.csv").write_text(
        'id,text,user,timestamp\n1,"cut off\n20,#tea,ann,\n22,#jazz,bo,\n'
    )

    run(
        "ingest --csv {dir}/posts.csv --to {dir}/archive",
        "SELECT sum(id) FROM csv_posts",
    )

    stdout = capsys.readouterr().out
    assert "Accepted 2 records and quarantined 1 lines." in stdout and "|42 " in stdout


def test_stream_with_retention_drops_idle_tags(spark, run, tmp_path):
    write_table(
        tmp_path / "old.parquet",
        TOPIC_MESSAGES,
        [
            (0, n, timestamp_at(hours=n), payload(f"#t{n}", timestamp_at(hours=n)))
            for n in range(5)
        ],
    )

    run(
        "stream --format parquet --option path={dir}/*.parquet --results {dir}/results --keep-hours 2 --until-caught-up"
    )

    assert collect_sorted_rows(
        ResultStore(spark, f"{tmp_path}/results").read(TRENDS), "word"
    ) == [("#t3",), ("#t4",)]


@pytest.mark.parametrize("command", ["export --to {dir}/api", "expire", "compact"])
def test_missing_results_dir_exits_with_error(run, command):
    with pytest.raises(SystemExit, match="no result tables"):
        run(command + " --results {dir}/typo")


def test_ad_hoc_sql(spark, run, tmp_path):
    run(
        "sql --csv {dir}/posts.csv --output {dir}/out",
        "SELECT word FROM hashtags_table WHERE word LIKE '#t%'",
    )

    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("#tea",),
        ("#tea,",),
    ]


def test_named_query(run, sample_dir, capsys):
    run("query top_tags --data", sample_dir)

    assert "#bigdata" in capsys.readouterr().out


def test_help_lists_named_queries(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")

    assert "top_tags: Find the ten most mentioned tags." in capsys.readouterr().out
