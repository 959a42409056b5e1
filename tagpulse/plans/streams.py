"""Queries that run the streaming jobs over the archived topic until all messages are processed.

Each query replays ``topic_messages`` in several checkpointed micro-batches into its own store in the
shared scratch directory, and returns rows read back from that store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tagpulse.functions.clock import DAY, format_time, add_seconds
from tagpulse.operators.hours import chart_rows
from tagpulse.operators.sketches import FrequentTags
from tagpulse.operators.statistics import flatten_summary
from tagpulse.plans.maintenance import restore_store, totals_by_tag
from tagpulse.plans.sql_fragments import (
    TOTALS_BY_TAG_SELECT,
    WITH_MESSAGES,
    with_messages,
)
from tagpulse.scratch import new_scratch_path
from tagpulse.sources.dataset import (
    ARCHIVE_OFFSETS,
    HANDOVER_MESSAGES,
    POSTS,
    STORED_TRENDS,
    TOPIC_MESSAGES,
)
from tagpulse.sources.messages import plain_text_posts, posts_by_arrival, posts_in
from tagpulse.store.results import (
    ANALYTICS_SUMMARY,
    COOCCURRENCE,
    COOCCURRENCE_SUMMARY,
    COUNT_TABLES,
    HOURLY_STATS,
    PEAK_HOURS,
    RAW_TAG_TOTALS,
    TAG_TOTALS,
    TRENDING_WINDOWS,
    TRENDS,
    VELOCITY_ALERTS,
    CountTable,
    ResultStore,
)
from tagpulse.store.table import Transform
from tagpulse.streaming.analytics import (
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
from tagpulse.streaming.heavy_hitters import (
    build_heavy_hitters_job,
    open_heavy_hitters_table,
)
from tagpulse.streaming.landing import landing_job, read_landed_archive
from tagpulse.streaming.lateness import (
    WINDOW_PUNCTUALITY,
    closed_windows_job,
    read_closed_windows,
)
from tagpulse.streaming.replay import (
    get_committed_offsets,
    deliver_in_order,
    get_offsets_at,
    replay,
)
from tagpulse.streaming.retention import build_retention_jobs
from tagpulse.streaming.runner import StreamJob, run_jobs, run_jobs_over_deliveries
from tagpulse.streaming.top_changes import TopTagsChangeLog

_HEAVY_HITTER_SHARE = 0.005


def _catch_up(store: ResultStore, data_dir: str, job: StreamJob) -> None:
    run_jobs(
        store,
        replay(store.spark, TOPIC_MESSAGES.path(data_dir)),
        [job],
        until_caught_up=True,
    )


def _catch_up_in_order(store: ResultStore, data_dir: str, *jobs: StreamJob) -> None:
    run_jobs_over_deliveries(
        store, deliver_in_order(TOPIC_MESSAGES.read(store.spark, data_dir)), jobs
    )


def _run_counting_job(
    spark: SparkSession,
    data_dir: str,
    table: CountTable,
    to_posts: Transform = posts_in,
) -> ResultStore:
    store = ResultStore.in_scratch(spark)
    _catch_up(store, data_dir, build_counting_job(store, table, to_posts))
    return store


def stream_all_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job (four streams maintaining all eight tables) and return the size of each count table."""
    topic = replay(spark, TOPIC_MESSAGES.path(data_dir))
    store = run_analytics(
        spark, topic, new_scratch_path(spark, "results"), until_caught_up=True
    )
    table_sizes = (
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({table.counters.sums[0]}), 0) AS total",
            f"coalesce(max({table.counters.sums[0]}), 0) AS max_count",
        )
        for table in COUNT_TABLES
    )
    return reduce(DataFrame.union, table_sizes)


_TABLE_SIZE_COLUMNS = "count(*) AS row_count, coalesce(sum(count), 0)::BIGINT AS total, coalesce(max(count), 0) AS max_count"

STREAM_ALL_ANALYTICS_SQL = f"""{WITH_MESSAGES}
SELECT 'trends' AS table_name, {_TABLE_SIZE_COLUMNS} FROM trends
UNION ALL SELECT 'trending_windows', {_TABLE_SIZE_COLUMNS} FROM (SELECT window_count AS count FROM windows)
UNION ALL SELECT 'hourly_stats', {_TABLE_SIZE_COLUMNS} FROM hourly
UNION ALL SELECT 'cooccurrence', {_TABLE_SIZE_COLUMNS} FROM pairs
"""


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the four streams halfway through, retry one batch, and return each tag's totals per table."""
    output_path = new_scratch_path(spark, "results")
    deliveries = deliver_in_order(TOPIC_MESSAGES.read(spark, data_dir), batches=2)
    run_analytics(spark, next(deliveries), output_path, until_caught_up=True)
    resumed_store = ResultStore(spark, output_path)
    jobs = [
        job.with_retry_drill(batch_number=1)
        for job in build_analytics_jobs(resumed_store)
    ]
    for topic in deliveries:
        run_jobs(resumed_store, topic, jobs, until_caught_up=True)
    return totals_by_tag(resumed_store).select(
        "word", "count", "hourly_total", "window_total", "pair_total"
    )


STREAM_RESTART_SQL = f"""{WITH_MESSAGES}
SELECT word, count,
       (SELECT coalesce(sum(count), 0)::BIGINT FROM hourly h WHERE h.word = t.word) AS hourly_total,
       (SELECT coalesce(sum(window_count), 0)::BIGINT FROM windows w WHERE w.word = t.word) AS window_total,
       (SELECT coalesce(sum(count), 0)::BIGINT FROM edges e WHERE e.word = t.word) AS pair_total
FROM trends t
"""


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the eight tables from the archive, then start the streams from the archive's end offsets."""
    offsets = get_committed_offsets(ARCHIVE_OFFSETS.read(spark, data_dir))
    store = ResultStore.in_scratch(spark)
    topic = replay(spark, HANDOVER_MESSAGES.path(data_dir), start_offsets=offsets)
    backfill_and_stream(store, POSTS.read(spark, data_dir), topic, until_caught_up=True)
    return totals_by_tag(store)


_ARCHIVE_AND_STREAM_SQL = """
SELECT text, event_time FROM posts UNION ALL SELECT text, event_time FROM decoded d
WHERE msg_offset >= ALL (SELECT next_offset FROM archive_offsets o WHERE o.partition_no = d.partition_no)
"""

BACKFILL_THEN_STREAM_SQL = f"{with_messages(_ARCHIVE_AND_STREAM_SQL, 'handover_messages')} {TOTALS_BY_TAG_SELECT}"


def stream_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four streams, expiring rows idle for 48 hours and rolling up old windows; return the retained rows."""
    store = ResultStore.in_scratch(spark)
    _catch_up_in_order(store, data_dir, *build_retention_jobs(store))
    columns_by_table = {
        TRENDS: ("word", lit(""), "count"),
        TRENDING_WINDOWS: ("word", format_time("window_start"), "window_count"),
        HOURLY_STATS: ("word", col("hour").cast("string"), "count"),
        COOCCURRENCE: ("tag_a", "tag_b", "count"),
    }
    table_dfs = (
        store.table(table).read().select(lit(table.name), *columns)
        for table, columns in columns_by_table.items()
    )
    return reduce(DataFrame.union, table_dfs).toDF(
        "table_name", "word", "detail", "count"
    )


STREAM_WITH_RETENTION_SQL = f"""{WITH_MESSAGES},
clock AS (SELECT max(received_at) AS now, date_trunc('hour', now) AS this_hour FROM topic_messages),
additions AS (
    SELECT 'trends' AS table_name, word, '' AS detail, received_at FROM mentions
    UNION ALL SELECT 'hourly_stats', word, hour(event_time)::VARCHAR, received_at FROM timed
    UNION ALL SELECT 'cooccurrence', a.word, b.word, received_at
              FROM holdings a JOIN holdings b USING (row_no) JOIN tagged USING (row_no) WHERE a.word < b.word),
paused AS (
    SELECT *, lead(received_at, 1, now) OVER (PARTITION BY table_name, word, detail ORDER BY received_at)
              >= received_at + INTERVAL 48 HOUR AS lapses
    FROM additions, clock),
alive AS (
    SELECT * FROM paused
    QUALIFY NOT bool_or(lapses) OVER (PARTITION BY table_name, word, detail ORDER BY received_at DESC))
SELECT table_name, word, detail, count(*) AS count FROM alive GROUP BY ALL
UNION ALL
SELECT 'trending_windows', word, strftime(window_start, '%Y-%m-%d %H:%M:%S'), count(*)
FROM (SELECT word, window_start FROM windowed, clock WHERE window_start >= this_hour
      UNION ALL SELECT word, date_trunc('hour', event_time) FROM timed, clock WHERE event_time < this_hour)
GROUP BY word, window_start
"""


def stream_top_ten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every change to the running top ten at each five-second refresh, for push-based dashboards."""
    store = ResultStore.in_scratch(spark)
    change_log = TopTagsChangeLog(store)
    _catch_up_in_order(store, data_dir, change_log.job())
    change_log.finish()
    return change_log.log.read()


def stream_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ranked table of running tag counts."""
    return _run_counting_job(spark, data_dir, TRENDS.without_summary()).read(TRENDS)


STREAM_TRENDS_SQL = f"{WITH_MESSAGES} SELECT * FROM trends"


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain summary statistics of the tag counts, including the most and least popular tags."""
    return flatten_summary(
        _run_counting_job(spark, data_dir, TRENDS).read(ANALYTICS_SUMMARY)
    )


STREAM_SUMMARY_SQL = f"{WITH_MESSAGES} SELECT * FROM summary"


def stream_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain tag counts per sliding window, accepting arbitrarily late messages."""
    return (
        _run_counting_job(spark, data_dir, TRENDING_WINDOWS.without_summary())
        .read(TRENDING_WINDOWS)
        .drop("recorded_at")
    )


STREAM_WINDOWS_SQL = f"{WITH_MESSAGES} SELECT * FROM windows"


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten fastest-rising tags in the latest complete window."""
    return (
        _run_counting_job(spark, data_dir, TRENDING_WINDOWS)
        .read(VELOCITY_ALERTS)
        .drop("updated_at")
    )


STREAM_VELOCITY_ALERTS_SQL = f"{WITH_MESSAGES} SELECT * FROM alerts"


def stream_arrival_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten fastest-rising tags by arrival time, so posts do not need an event time."""
    return (
        _run_counting_job(spark, data_dir, TRENDING_WINDOWS, posts_by_arrival)
        .read(VELOCITY_ALERTS)
        .drop("updated_at")
    )


STREAM_ARRIVAL_ALERTS_SQL = f"""{with_messages("SELECT text, received_at AS event_time FROM decoded")}
SELECT * FROM alerts
"""


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain tag counts per hour of day."""
    return (
        _run_counting_job(spark, data_dir, HOURLY_STATS.without_summary())
        .read(HOURLY_STATS)
        .drop("last_updated")
    )


STREAM_HOURLY_STATS_SQL = f"{WITH_MESSAGES} SELECT hour, word, count FROM hourly"


def stream_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 24-hour activity chart and the peak hour, and return one chart row per hour."""
    return chart_rows(_run_counting_job(spark, data_dir, HOURLY_STATS).read(PEAK_HOURS))


STREAM_PEAK_HOURS_SQL = f"{WITH_MESSAGES} SELECT * FROM hour_chart"


def stream_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of tag pairs that co-occur in a post."""
    return _run_counting_job(spark, data_dir, COOCCURRENCE.without_summary()).read(
        COOCCURRENCE
    )


STREAM_PAIRS_SQL = f"{WITH_MESSAGES} SELECT * FROM pairs"


def stream_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most frequent tag pairs."""
    return (
        _run_counting_job(spark, data_dir, COOCCURRENCE)
        .read(COOCCURRENCE_SUMMARY)
        .drop("updated_at")
    )


STREAM_TOP_PAIRS_SQL = f"""{WITH_MESSAGES}
SELECT row_number() OVER (ORDER BY count DESC, tag_a, tag_b)::INT AS rank, tag_a, tag_b, count
FROM pairs QUALIFY rank <= 10
"""


def stream_raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case-sensitive alphanumeric tags in unparsed payloads, for plain-text topics."""
    return (
        _run_counting_job(spark, data_dir, RAW_TAG_TOTALS, plain_text_posts)
        .read(RAW_TAG_TOTALS)
        .select("word", "count")
    )


STREAM_RAW_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(payload::VARCHAR, ' ')) AS word FROM topic_messages)
WHERE regexp_full_match(word, '#[A-Za-z0-9]+') GROUP BY word
"""


def stream_add_to_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add streamed counts to a previous run's tag totals. One batch is retried but counted exactly once."""
    store = restore_store(spark, data_dir, TAG_TOTALS, STORED_TRENDS)
    _catch_up(
        store,
        data_dir,
        build_counting_job(store, TAG_TOTALS).with_retry_drill(batch_number=1),
    )
    return store.read(TAG_TOTALS)


STREAM_ADD_TO_STORED_SQL = f"""{WITH_MESSAGES}
SELECT word, coalesce(mention_count, 0) + coalesce(count, 0) AS count, greatest(s.last_seen, t.last_seen) AS last_seen
FROM stored_trends s FULL JOIN trends t USING (word)
"""


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags for a consumer that starts from the latest offsets as of one day before the last message."""
    messages = TOPIC_MESSAGES.read(spark, data_dir)
    offsets = get_offsets_at(
        messages, add_seconds(messages.agg(F.max("received_at")).scalar(), -DAY)
    )
    store = ResultStore.in_scratch(spark)
    topic = replay(spark, TOPIC_MESSAGES.path(data_dir), start_offsets=offsets)
    run_jobs(
        store, topic, [build_counting_job(store, TAG_TOTALS)], until_caught_up=True
    )
    return store.read(TAG_TOTALS).select("word", "count")


_SINCE_YESTERDAY_SQL = """
SELECT * FROM decoded d WHERE msg_offset > ALL (
    SELECT msg_offset FROM topic_messages m WHERE m.partition_no = d.partition_no
    AND m.received_at < (SELECT max(received_at) FROM topic_messages) - INTERVAL 24 HOUR)
"""

STREAM_FROM_LATEST_SQL = (
    f"{with_messages(_SINCE_YESTERDAY_SQL)} SELECT word, count FROM trends"
)


def stream_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tags in deduplicated messages so that producer replays do not inflate the totals."""
    return _run_counting_job(spark, data_dir, TAG_TOTALS, distinct_posts).read(
        TAG_TOTALS
    )


STREAM_DEDUP_COUNTS_SQL = f"""{with_messages("SELECT DISTINCT payload, text, event_time FROM decoded")}
SELECT word, count, last_seen FROM trends
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain window counts with a one-minute grace period after the window ends; count late data separately."""
    return _run_counting_job(spark, data_dir, WINDOW_PUNCTUALITY).read(
        WINDOW_PUNCTUALITY
    )


STREAM_LATE_DATA_SQL = f"""{WITH_MESSAGES}
SELECT word, window_start, count(*) FILTER (received_at < window_start + INTERVAL 120 SECOND) AS window_count,
       count(*) - window_count AS late_count
FROM windowed GROUP BY 1, 2
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each window's final counts once it closes, so that the stream's state stays bounded."""
    store = ResultStore.in_scratch(spark)
    _catch_up_in_order(store, data_dir, closed_windows_job(store))
    return read_closed_windows(store)


_ON_TIME_POSTS_SQL = "SELECT * FROM decoded WHERE received_at BETWEEN event_time AND event_time + INTERVAL 60 SECOND"

STREAM_CLOSED_WINDOWS_SQL = f"""{with_messages(_ON_TIME_POSTS_SQL)}
SELECT * FROM windows WHERE window_end + INTERVAL 60 SECOND <= (SELECT max(event_time) FROM timed)
"""


def stream_ttl_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain tag counts with a one-hour TTL from the last mention, and return both active and expired entries."""
    store = ResultStore.in_scratch(spark)
    _catch_up_in_order(store, data_dir, expiring_counts_job(store))
    return read_entries(store)


STREAM_TTL_TRENDS_SQL = f"""{WITH_MESSAGES},
openings AS (
    SELECT word, received_at AS first_seen FROM mentions
    QUALIFY coalesce(lag(received_at) OVER (PARTITION BY word ORDER BY received_at), '-infinity')
            <= received_at - INTERVAL 1 HOUR)
SELECT m.word, first_seen, max(received_at) AS last_seen, count(*) AS count,
       max(received_at) + INTERVAL 1 HOUR <= (SELECT max(received_at) FROM mentions) AS expired
FROM mentions m ASOF JOIN openings o ON m.word = o.word AND m.received_at >= o.first_seen GROUP BY 1, 2
"""


def stream_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the first arrival of each tag that is not in the stored totals."""
    store = ResultStore.in_scratch(spark)
    _catch_up_in_order(
        store,
        data_dir,
        build_new_tags_job(store, known=STORED_TRENDS.read(spark, data_dir)),
    )
    return open_new_tags_log(store).read()


STREAM_NEW_TAGS_SQL = f"""{WITH_MESSAGES}
SELECT word, min(received_at) AS first_received FROM mentions
WHERE word NOT IN (SELECT lower(word) FROM stored_trends WHERE strlen(word) = length(word)) GROUP BY word
"""


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the tags with at least 0.5% of all mentions, using a fixed-size sketch."""
    store = ResultStore.in_scratch(spark)
    sketch = FrequentTags()
    _catch_up(store, data_dir, build_heavy_hitters_job(store, sketch))
    return sketch.above(open_heavy_hitters_table(store).read(), _HEAVY_HITTER_SHARE)


def stream_land_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stream in a date-partitioned archive, quarantine malformed messages, and return counts per bucket."""
    store = ResultStore.in_scratch(spark)
    _catch_up(store, data_dir, landing_job(store))
    archive = read_landed_archive(store)
    posts = archive.posts.selectExpr(
        "coalesce(string(day), 'undated') AS bucket", "author", "text"
    )
    return (
        posts.unionByName(
            archive.quarantine.selectExpr("'quarantine' AS bucket"),
            allowMissingColumns=True,
        )
        .groupBy("bucket")
        .agg(
            count("*").alias("messages"),
            count("text").alias("with_text"),
            count_distinct("author").alias("authors"),
        )
    )


STREAM_LAND_POSTS_SQL = f"""{WITH_MESSAGES}
SELECT CASE WHEN is_object THEN coalesce(strftime(event_time, '%Y-%m-%d'), 'undated') ELSE 'quarantine' END AS bucket,
       count(*) AS messages, count(text) AS with_text, count(DISTINCT author) AS authors
FROM decoded GROUP BY 1
"""
