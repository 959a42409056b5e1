"""Queries that load, publish and inspect the raw feeds: CSV records and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import hours, topic_health, trends
from tagpulse.operators.adhoc_sql import hashtag_report, register_hashtags_view
from tagpulse.operators.mentions import filter_posts_with_hash_sign
from tagpulse.plans.sql_fragments import (
    WITH_MESSAGES,
    WITH_RECORDS,
    extract_tags_sql,
    parse_timestamp_sql,
)
from tagpulse.scratch import new_scratch_path
from tagpulse.sources.csv_posts import parse_record_fields
from tagpulse.sources.dataset import CSV_RECORDS, POSTS, TOPIC_MESSAGES
from tagpulse.sources.messages import posts_to_fields, decode, decode_fields, posts_in
from tagpulse.sources.topic import Topic
from tagpulse.store.archive import load_csv_records
from tagpulse.store.exports import export_json
from tagpulse.store.results import TRENDS, ResultStore
from tagpulse.streaming.analytics import build_counting_job
from tagpulse.streaming.replay import create_throttled_topic, compute_rows_per_file
from tagpulse.streaming.runner import run_jobs


def _publish(fields: DataFrame, **options: str) -> Topic:
    topic = Topic(
        "text", {"path": new_scratch_path(fields.sparkSession, "topic"), **options}
    )
    topic.publish(fields)
    return topic


def _publish_and_read_back(fields: DataFrame) -> DataFrame:
    return decode_fields(_publish(fields).read(fields.sparkSession)).select(
        "author", "text", "time_text"
    )


def publish_csv_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each parseable CSV record as a JSON message, then read back and decode the messages."""
    return _publish_and_read_back(
        parse_record_fields(CSV_RECORDS.read(spark, data_dir))
    )


PUBLISH_CSV_POSTS_SQL = f"""{WITH_RECORDS}
SELECT fields[1] AS author, fields[2] AS text, fields[3] AS time_text FROM records WHERE well_quoted
"""


def publish_tagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived posts containing ``#`` as JSON messages, then read back and decode the messages."""
    return _publish_and_read_back(
        posts_to_fields(filter_posts_with_hash_sign(POSTS.read(spark, data_dir)))
    )


PUBLISH_TAGGED_POSTS_SQL = """
SELECT author, text, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text FROM posts WHERE contains(text, '#')
"""


def csv_to_top_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish CSV posts, count tags in a streaming job and export the top ten as JSON."""
    records = CSV_RECORDS.read(spark, data_dir)
    topic = _publish(
        parse_record_fields(records),
        maxRecordsPerFile=str(compute_rows_per_file(spark, records.count())),
    )
    store = ResultStore.in_scratch(spark)
    run_jobs(
        store,
        create_throttled_topic(spark, topic),
        [build_counting_job(store, TRENDS.without_summary())],
        until_caught_up=True,
    )
    exports = export_json(
        spark,
        {"trends": trends.top_tags(store.table(TRENDS).read())},
        f"{store.path}/exports",
    )
    return exports["trends"].select("rank", "word", "count", "last_seen")


CSV_TO_TOP_TRENDS_SQL = (
    f"{WITH_RECORDS} SELECT rank, word, count, last_seen FROM trends WHERE rank <= 10"
)


def sql_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the CSV posts' raw tags as a SQL view and report the top ten, top five and two selected tags."""
    register_hashtags_view(parse_record_fields(CSV_RECORDS.read(spark, data_dir)))
    return hashtag_report(spark)


SQL_CSV_REPORT_SQL = f"""{WITH_RECORDS},
counts AS (
    SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM feed)
    WHERE starts_with(word, '#') GROUP BY word)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY count DESC, word)::INT AS rank, word, count
FROM ((SELECT 'top10' AS report, * FROM counts ORDER BY count DESC, word LIMIT 10)
      UNION ALL (SELECT 'top5', * FROM counts ORDER BY count DESC, word LIMIT 5)
      UNION ALL (SELECT 'selected', * FROM counts WHERE word IN ('#AI', '#BigData')))
"""


def load_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV records into a typed table, quarantine malformed ones, and return every record with its status."""
    archive = load_csv_records(
        CSV_RECORDS.read(spark, data_dir), new_scratch_path(spark, "archive")
    )
    return archive.posts.unionByName(
        archive.quarantine.drop("raw_record"), allowMissingColumns=True
    )


LOAD_CSV_ARCHIVE_SQL = f"""{WITH_RECORDS},
checked AS (SELECT *, CASE WHEN well_quoted AND len(fields) = 3 THEN fields END AS post FROM records)
SELECT file_id, record_no,
       CASE WHEN NOT well_quoted THEN 'bad_quoting' WHEN post IS NULL THEN 'bad_field_count'
            WHEN {parse_timestamp_sql("post[3]")} IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       nullif(post[1], '') AS author, nullif(post[2], '') AS text, {parse_timestamp_sql("post[3]")} AS event_time
FROM checked
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate every topic message without failing on invalid ones."""
    decoded = decode(TOPIC_MESSAGES.read(spark, data_dir))
    return decoded.select(
        "partition_no", "msg_offset", "status", "author", "text", "event_time"
    )


DECODE_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT partition_no, msg_offset,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty' WHEN NOT is_object THEN 'malformed'
            WHEN text IS NULL THEN 'no_text' WHEN event_time IS NULL THEN 'no_time' ELSE 'ok' END AS status,
       author, text, event_time
FROM decoded
"""


def raw_payload_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions lost per tag when raw JSON payloads are tokenized without being parsed."""
    return topic_health.raw_payload_loss(decode(TOPIC_MESSAGES.read(spark, data_dir)))


RAW_PAYLOAD_LOSS_SQL = f"""{WITH_MESSAGES},
raw AS (SELECT word, count(*) AS n FROM (SELECT unnest({extract_tags_sql("payload::VARCHAR")}) AS word FROM feed) GROUP BY 1)
SELECT word, coalesce(count, 0) AS parsed_count, coalesce(n, 0) AS raw_count, parsed_count - raw_count AS lost
FROM trends FULL JOIN raw USING (word)
"""


def hours_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mention counts per hour of day by event time and by arrival time."""
    return hours.hours_by_clock(posts_in(TOPIC_MESSAGES.read(spark, data_dir)))


HOURS_BY_CLOCK_SQL = f"""{WITH_MESSAGES}
SELECT h::INT AS hour,
       (SELECT count(*) FROM mentions WHERE hour(event_time) = h) AS event_total,
       (SELECT count(*) FROM mentions WHERE hour(received_at) = h) AS arrival_total,
       (SELECT count(*) FROM mentions WHERE hour(received_at) = h AND event_time IS NULL) AS untimed
FROM range(24) AS day_hours(h)
"""


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the topic's records per second in five-second ticks and classify each rate as low, mid or high."""
    return topic_health.throughput(TOPIC_MESSAGES.read(spark, data_dir))


THROUGHPUT_SQL = """
WITH busy AS (SELECT floor(epoch(received_at) / 5)::BIGINT AS tick_no, count(*) AS n FROM topic_messages GROUP BY 1),
chart AS (SELECT max(tick_no) - unnest(range(13)) AS tick_no, true AS shown FROM busy HAVING count(*) > 0)
SELECT make_timestamp(tick_no * 5000000) AS tick, coalesce(n, 0) AS records, records / 5 AS rate,
       CASE WHEN rate < 1600 THEN 'low' WHEN rate < 1900 THEN 'mid' ELSE 'high' END AS band,
       shown IS NOT NULL AS on_chart
FROM busy FULL JOIN chart USING (tick_no)
"""


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each topic partition for offset gaps, skew, undecodable messages and inactivity before a replay."""
    return topic_health.partition_health(decode(TOPIC_MESSAGES.read(spark, data_dir)))


PARTITION_HEALTH_SQL = f"""{WITH_MESSAGES}
SELECT partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (NOT is_object) AS undecodable, max(received_at) AS last_received,
       messages / sum(messages) OVER () AS load_share,
       (epoch_us(max(last_received) OVER ()) - epoch_us(last_received)) / 1e6 AS seconds_behind
FROM (SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS gap
      FROM decoded)
GROUP BY 1
"""


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency from event time to topic arrival against the five-second target."""
    return topic_health.delivery_latency(decode(TOPIC_MESSAGES.read(spark, data_dir)))


DELIVERY_LATENCY_SQL = f"""{WITH_MESSAGES},
delays AS (SELECT *, floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT AS delay FROM decoded)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS messages, count(delay) AS timed,
       count(*) FILTER (delay < 5000) AS under_5s,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS p50_ms,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_ms, max(delay) AS max_ms
FROM delays GROUP BY 1
"""
