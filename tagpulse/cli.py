"""Run the hashtag jobs from the command line."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tagpulse.functions.clock import DAY, HOUR
from tagpulse.operators.adhoc_sql import hashtag_report, register_hashtags_view
from tagpulse.operators.mentions import filter_posts_with_hash_sign
from tagpulse.operators.sketches import FrequentTags
from tagpulse.operators.upkeep import roll_up_windows, filter_unexpired
from tagpulse.parallel import map_concurrently
from tagpulse.plans.catalog import discover_queries
from tagpulse.scratch import materialize, scratch_scope
from tagpulse.session import build_session
from tagpulse.sources.csv_files import select_post_fields, read_records
from tagpulse.sources.dataset import POSTS
from tagpulse.sources.messages import (
    posts_to_fields,
    fields_to_posts,
    plain_text_posts,
    posts_by_arrival,
    posts_in,
)
from tagpulse.sources.topic import Topic
from tagpulse.store.archive import load_csv_files
from tagpulse.store.exports import export_json, build_documents_from_store
from tagpulse.store.results import (
    COUNT_TABLES,
    RAW_TAG_TOTALS,
    RESULT_TABLES,
    TAG_TOTALS,
    TRENDING_WINDOWS,
    TRENDS,
    ResultStore,
)
from tagpulse.store.table import LoadId
from tagpulse.streaming.analytics import (
    DEFAULT_TRIGGER_INTERVALS,
    TriggerIntervals,
    build_analytics_jobs,
    build_counting_job,
    backfill_and_stream,
)
from tagpulse.streaming.expiring import expiring_counts_job
from tagpulse.streaming.first_seen import distinct_posts, build_new_tags_job
from tagpulse.streaming.heavy_hitters import build_heavy_hitters_job
from tagpulse.streaming.landing import landing_job
from tagpulse.streaming.lateness import WINDOW_PUNCTUALITY, closed_windows_job
from tagpulse.streaming.retention import build_retention_jobs
from tagpulse.streaming.runner import run_jobs
from tagpulse.streaming.top_changes import TopTagsChangeLog

_PAYLOAD_READERS = {
    "json": posts_in,
    "json-by-arrival": posts_by_arrival,
    "plain-text": plain_text_posts,
}
_AUXILIARY_JOBS = {
    "archive": landing_job,
    "closed-windows": closed_windows_job,
    "late-data": lambda store: build_counting_job(store, WINDOW_PUNCTUALITY),
    "distinct-posts": lambda store: build_counting_job(
        store, TAG_TOTALS, distinct_posts
    ),
    "new-tags": lambda store: build_new_tags_job(
        store, known=materialize(store.table(TRENDS).read().select("word"))
    ),
    "expiring": expiring_counts_job,
    "heavy-hitters": lambda store: build_heavy_hitters_job(store, FrequentTags()),
    "raw-counts": lambda store: build_counting_job(
        store, RAW_TAG_TOTALS, plain_text_posts
    ),
    "top-changes": lambda store: TopTagsChangeLog(store).job(),
}
_MAX_DISPLAY_ROWS = 50


def _read_csv_fields(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    records = materialize(read_records(spark, args.csv))
    if malformed_count := records.filter("status != 'ok'").count():
        print(
            f"Skipped {malformed_count} broken CSV lines; the ingest command writes them to a quarantine.",
            file=sys.stderr,
        )
    return select_post_fields(records)


def _read_posts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return fields_to_posts(_read_csv_fields(spark, args))
    return spark.read.schema(POSTS.schema).parquet(args.parquet)


def _build_topic(args: argparse.Namespace) -> Topic:
    return Topic(args.format, dict(args.option), dict(args.start_offset))


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    store = ResultStore(spark, args.results)
    if not any(store.table(table).exists() for table in COUNT_TABLES):
        raise SystemExit(f"There are no result tables in {args.results}.")
    return store


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish posts to the topic as JSON messages."""
    fields = (
        _read_csv_fields(spark, args)
        if args.csv
        else posts_to_fields(_read_posts(spark, args))
    )
    _build_topic(args).publish(
        filter_posts_with_hash_sign(fields) if args.only_tagged else fields
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into an archive by header name, quarantining malformed lines; SQL can query the csv_posts view."""
    archive = load_csv_files(spark, args.csv, args.to)
    print(
        f"Accepted {archive.posts.count()} records and quarantined {archive.quarantine.count()} lines."
    )
    if args.statement:
        _write_or_show(spark.sql(args.statement), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Continuously update the eight result tables from the topic."""
    intervals = TriggerIntervals(
        **{
            name: getattr(args, f"{name}_every")
            for name in asdict(DEFAULT_TRIGGER_INTERVALS)
        }
    )
    store = ResultStore(spark, args.results)
    parse_posts = _PAYLOAD_READERS[args.payload]
    if args.keep_hours is None:
        jobs = build_analytics_jobs(store, intervals, parse_posts)
    else:
        jobs = build_retention_jobs(
            store, args.keep_hours * HOUR, intervals, parse_posts
        )
    run_jobs(store, _build_topic(args), jobs, args.until_caught_up)


def _take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill once from an archive, then stream from its end offsets."""
    backfill_and_stream(
        ResultStore(spark, args.results),
        _read_posts(spark, args),
        _build_topic(args),
        args.until_caught_up,
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected auxiliary streaming jobs, each writing to its own table."""
    store = ResultStore(spark, args.results)
    run_jobs(
        store,
        _build_topic(args),
        [_AUXILIARY_JOBS[name](store) for name in args.jobs],
        args.until_caught_up,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the eight result tables from an archive of posts."""
    ResultStore(spark, args.results).backfill(_read_posts(spark, args))


def _add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add an incremental load of posts to the result tables; idempotent per load name."""
    store = ResultStore(spark, args.results)
    posts = _read_posts(spark, args)
    if any(
        map_concurrently(
            spark,
            lambda table: store.add(table, posts, LoadId(args.load)),
            COUNT_TABLES,
        )
    ):
        map_concurrently(spark, store.settle, COUNT_TABLES)
        print(f"Added {args.load}.")
    else:
        print(f"{args.load} had been added before.")


def _retract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retract one account's posts from the result tables, given the archive they were built from."""
    _open_existing_store(spark, args).retract_account(
        _read_posts(spark, args), args.author
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove tags with no mentions within the TTL from the trends table."""
    ttl_seconds = round(args.ttl_days * DAY)
    _open_existing_store(spark, args).revise(
        TRENDS, lambda trends: filter_unexpired(trends, "last_seen", ttl_seconds)
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up sliding windows before the latest hour into hourly windows."""
    _open_existing_store(spark, args).revise(TRENDING_WINDOWS, roll_up_windows)


def _stale(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the old versions of the result tables that can be deleted."""
    store = _open_existing_store(spark, args)
    for table in (
        *map(store.table, RESULT_TABLES),
        store.newest_windows(TRENDING_WINDOWS),
    ):
        for path in table.stale_paths():
            print(path)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export JSON for the six dashboard endpoints."""
    export_json(
        spark, build_documents_from_store(_open_existing_store(spark, args)), args.to
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the hashtags_table(word) view, or the default report if none is given."""
    register_hashtags_view(_read_posts(spark, args))
    _write_or_show(
        spark.sql(args.statement) if args.statement else hashtag_report(spark),
        args.output,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data directory."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_start_offset(text: str) -> tuple[int, int]:
    partition, offset = _parse_option(text)
    return int(partition), int(offset)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a positive number, not {text}")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    posts_args, topic_args, stop_args, results_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source_group = posts_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--csv", help="CSV files whose headers name user, text and timestamp"
    )
    source_group.add_argument(
        "--parquet", help="Parquet posts with the columns author, text and event_time"
    )
    topic_args.add_argument(
        "--format", default="kafka", help="kafka (default), text or parquet"
    )
    topic_args.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        help="KEY=VALUE for that format",
    )
    topic_args.add_argument(
        "--start-offset",
        type=_parse_start_offset,
        action="append",
        default=[],
        help="PARTITION=OFFSET",
    )
    stop_args.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop after the messages that are waiting",
    )
    results_args.add_argument(
        "--results", required=True, help="the folder of the result tables"
    )
    output_args.add_argument(
        "--output",
        help="a new folder for the rows as Parquet; without it the first are shown",
    )

    parser = argparse.ArgumentParser(prog="tagpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.formatter_class = argparse.RawTextHelpFormatter
        subparser.set_defaults(run=handler)
        return subparser

    publish_parser = add_command("publish", _publish, posts_args, topic_args)
    publish_parser.add_argument(
        "--only-tagged", action="store_true", help="skip posts without a hash sign"
    )
    ingest_parser = add_command("ingest", _ingest, output_args)
    ingest_parser.add_argument(
        "--csv", required=True, help="a CSV file or a folder of them"
    )
    ingest_parser.add_argument(
        "--to", required=True, help="a new folder for the archive"
    )
    ingest_parser.add_argument("statement", nargs="?")
    stream_parser = add_command("stream", _stream, topic_args, results_args, stop_args)
    stream_parser.add_argument(
        "--keep-hours",
        type=_parse_positive_int,
        help="expire rows idle so long, and roll old windows up",
    )
    stream_parser.add_argument(
        "--payload",
        choices=_PAYLOAD_READERS,
        default="json",
        help="how to read the messages",
    )
    for name, seconds in asdict(DEFAULT_TRIGGER_INTERVALS).items():
        stream_parser.add_argument(
            f"--{name}-every",
            type=int,
            default=seconds,
            metavar="SECONDS",
            help=f"default {seconds}",
        )
    add_command("watch", _watch, topic_args, results_args, stop_args).add_argument(
        "jobs", nargs="+", choices=_AUXILIARY_JOBS
    )
    add_command("backfill", _backfill, posts_args, results_args)
    add_command(
        "take-over", _take_over, posts_args, topic_args, results_args, stop_args
    )
    add_command("retract", _retract, posts_args, results_args).add_argument(
        "--author", required=True, help="the account"
    )
    add_command("add", _add, posts_args, results_args).add_argument(
        "--load", required=True, help="a name for this load"
    )
    add_command("expire", _expire, results_args).add_argument(
        "--ttl-days", type=float, default=7, help="default 7"
    )
    add_command("compact", _compact, results_args)
    add_command("stale", _stale, results_args)
    add_command("export", _export, results_args).add_argument(
        "--to", required=True, help="a new folder for the exports"
    )
    add_command("sql", _sql, posts_args, output_args).add_argument(
        "statement", nargs="?"
    )
    query_parser = add_command("query", _query, output_args)
    query_help = "\n".join(
        f"{name}: {query.__doc__}".replace("%", "%%")
        for name, query in discover_queries().items()
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help=query_help
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        args.run(spark or build_session(), args)
