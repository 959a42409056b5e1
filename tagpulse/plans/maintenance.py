"""Batch jobs on the result tables: backfill, incremental loads, snapshots, expiry, audit and export.

Each job uses its own store in the shared scratch directory and returns rows read back from it. The
``stored_*`` tables in the data directory are copied in first and never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tagpulse.functions.clock import DAY
from tagpulse.operators import trends, upkeep
from tagpulse.operators.hours import peak_hours
from tagpulse.operators.pairs import top_pairs
from tagpulse.operators.statistics import analytics_summary
from tagpulse.operators.velocity import get_latest_rising
from tagpulse.plans.sql_fragments import (
    TOTALS_BY_TAG_SELECT,
    WITH_POSTS,
    ascii_lower_sql,
    percent_change_sql,
    extract_tags_sql,
    with_posts,
)
from tagpulse.scratch import materialize, new_scratch_path
from tagpulse.sources.dataset import (
    POSTS,
    STORED_HOURS,
    STORED_PAIRS,
    STORED_TRENDS,
    STORED_WINDOWS,
    InputTable,
)
from tagpulse.store.exports import build_dashboard_documents, export_json
from tagpulse.store.results import (
    COOCCURRENCE,
    HOURLY_STATS,
    TRENDING_WINDOWS,
    TRENDS,
    CountTable,
    ResultStore,
    materialize_reduced_posts,
)
from tagpulse.store.table import LoadId

_TRENDS_TTL_SECONDS = 7 * DAY
_SNAPSHOT_DAYS = 4


def restore_store(
    spark: SparkSession, data_dir: str, table: CountTable, earlier: InputTable
) -> ResultStore:
    """Create a store with ``table`` restored from a previous run's rows."""
    store = ResultStore.in_scratch(spark)
    store.restore(table, earlier.read(spark, data_dir))
    return store


def _upsert_archive_counts(
    spark: SparkSession, data_dir: str, table: CountTable, earlier: InputTable
) -> DataFrame:
    """Upsert the archive's counts. The archive path is the load ID, which makes the load idempotent."""
    store = restore_store(spark, data_dir, table, earlier)
    store.add(table, POSTS.read(spark, data_dir), LoadId(POSTS.path(data_dir)))
    return store.read(table)


def totals_by_tag(store: ResultStore) -> DataFrame:
    """Join each tag's trends row with its row count and total count in the window, hourly and pair tables."""
    windows, hours, pairs = (
        store.table(spec).read(signed=True)
        for spec in (TRENDING_WINDOWS, HOURLY_STATS, COOCCURRENCE)
    )
    tables_by_output_cols = {
        ("windows", "window_total"): windows.selectExpr(
            "word", "window_count AS count", "sign"
        ),
        ("hours", "hourly_total"): hours,
        ("partners", "pair_total"): pairs.selectExpr(
            "stack(2, tag_a, tag_b) AS word", "count", "sign"
        ),
    }
    totals = store.read(TRENDS)
    for (row_count_col, total_col), table in tables_by_output_cols.items():
        per_tag = table.groupBy("word").agg(
            F.sum("sign").alias(row_count_col),
            expr("sum(sign * count)").alias(total_col),
        )
        totals = totals.join(per_tag, "word", "left")
    return totals.fillna(0).withColumn("hours", col("hours").cast("int"))


def backfill_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight result tables from the archive; return each tag's count, rank and per-table row counts."""
    store = ResultStore.in_scratch(spark)
    store.backfill(POSTS.read(spark, data_dir))
    return totals_by_tag(store).select(
        "word", "count", "rank", "windows", "hours", "partners"
    )


BACKFILL_RESULT_TABLES_SQL = f"""{WITH_POSTS}
SELECT word, count, rank,
       (SELECT count(*) FROM windows w WHERE w.word = t.word) AS windows,
       (SELECT count(*)::INT FROM hourly h WHERE h.word = t.word) AS hours,
       (SELECT count(*) FROM edges e WHERE e.word = t.word) AS partners
FROM trends t
"""


def retract_account_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the most active account's posts from all eight tables and report each tag's rank before and after."""
    store = ResultStore.in_scratch(spark)
    posts = POSTS.read(spark, data_dir)
    reduced_posts = materialize_reduced_posts(posts)
    store.backfill(reduced_posts, is_reduced=True)
    previous_ranks = store.read(TRENDS).selectExpr("word", "rank AS previous_rank")
    if (account := trends.get_most_active_author(posts)) is not None:
        store.retract_account(reduced_posts, account, is_reduced=True)
    totals = totals_by_tag(store).join(previous_ranks, "word")
    return totals.selectExpr(
        "word",
        "count",
        "rank",
        "previous_rank",
        "* EXCEPT (word, count, rank, previous_rank)",
    )


_EXCLUDE_TOP_AUTHOR_SQL = """
SELECT * FROM posts ANTI JOIN (
    SELECT author FROM posts WHERE author <> '' GROUP BY 1 ORDER BY count(*) DESC, author LIMIT 1) USING (author)
"""

RETRACT_ACCOUNT_POSTS_SQL = f"""{with_posts(_EXCLUDE_TOP_AUTHOR_SQL)},
earlier AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS previous_rank
    FROM (SELECT unnest({extract_tags_sql("text")}) AS word FROM posts) GROUP BY word)
SELECT word, count, rank, previous_rank, * EXCLUDE (word, count, rank, previous_rank)
FROM ({TOTALS_BY_TAG_SELECT}) JOIN earlier USING (word)
"""


def merge_add_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the archive's counts to the stored tag totals in a single load and recompute the ranks."""
    return _upsert_archive_counts(
        spark, data_dir, TRENDS.without_summary(), STORED_TRENDS
    )


MERGE_ADD_TRENDS_SQL = f"""{WITH_POSTS},
merged AS (
    SELECT word, coalesce(mention_count, 0) + coalesce(count, 0) AS count,
           greatest(s.last_seen, t.last_seen) AS last_seen
    FROM stored_trends s FULL JOIN trends t USING (word))
SELECT word, count, row_number() OVER (ORDER BY count DESC, word)::INT AS rank, last_seen FROM merged
"""


def merge_add_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the archive's counts to the stored hour-of-day counts in a single load and refresh the peak hours."""
    return _upsert_archive_counts(spark, data_dir, HOURLY_STATS, STORED_HOURS)


MERGE_ADD_HOURS_SQL = f"""{WITH_POSTS}
SELECT hour, word, coalesce(mention_count, 0) + coalesce(count, 0) AS count,
       greatest(s.last_updated, h.last_updated) AS last_updated
FROM (SELECT *, hour_of_day AS hour FROM stored_hours) s FULL JOIN hourly h USING (hour, word)
"""


def merge_add_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the archive's counts to the stored pair counts in a single load and refresh the top ten pairs."""
    return _upsert_archive_counts(spark, data_dir, COOCCURRENCE, STORED_PAIRS)


MERGE_ADD_PAIRS_SQL = f"""{WITH_POSTS}
SELECT tag_a, tag_b, coalesce(post_count, 0) + coalesce(count, 0) AS count,
       greatest(s.last_seen, p.last_seen) AS last_seen
FROM stored_pairs s FULL JOIN pairs p USING (tag_a, tag_b)
"""


def merge_replace_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert window counts recomputed from the archive, replacing matching rows and recording each row's origin."""
    table = ResultStore.in_scratch(spark).open(
        "corrected_windows", f"{TRENDING_WINDOWS.schema}, origin STRING"
    )
    table.replace(
        STORED_WINDOWS.read(spark, data_dir).withColumn("origin", lit("kept"))
    )
    recomputed_counts = TRENDING_WINDOWS.count(POSTS.read(spark, data_dir))
    table.rewrite(
        lambda stored: upkeep.merge_replace(
            stored, recomputed_counts, TRENDING_WINDOWS.counters.keys
        )
    )
    return table.read().drop("recorded_at")


MERGE_REPLACE_WINDOWS_SQL = f"""{WITH_POSTS}
SELECT word, window_start, coalesce(w.window_end, s.window_end) AS window_end,
       coalesce(w.window_count, s.window_count) AS window_count,
       CASE WHEN w.word IS NULL THEN 'kept' WHEN s.word IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM stored_windows s FULL JOIN windows w USING (word, window_start)
"""


def snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a top-ten snapshot as of each of the last four days in order; return every version as read back."""
    counts_by_age = materialize(
        trends.count_tags_by_age(
            POSTS.read(spark, data_dir), DAY, oldest=_SNAPSHOT_DAYS - 1
        )
    )
    snapshot = ResultStore.in_scratch(spark).open(
        "top_ten", "version INT, rank INT, word STRING, count BIGINT"
    )
    # The first read is empty. Each version is committed atomically, and its load ID makes the write idempotent.
    reads = [snapshot.read()]
    for version in range(1, _SNAPSHOT_DAYS + 1):
        counts_to_date = counts_by_age.filter(col("age") >= _SNAPSHOT_DAYS - version)
        top_ten = trends.top_tags(
            counts_to_date.groupBy("word").agg(F.sum("count").alias("count"))
        )
        snapshot.replace(
            top_ten.withColumn("version", lit(version)), LoadId("daily", version)
        )
        reads.append(snapshot.read())
    return reduce(DataFrame.union, reads)


SNAPSHOT_VERSIONS_SQL = f"""{WITH_POSTS},
versions AS (
    SELECT v::INT AS version, (SELECT max(event_time) FROM posts) - to_hours(24 * (4 - v)) AS as_of
    FROM range(1, 5) AS numbers(v))
SELECT version, row_number() OVER (PARTITION BY version ORDER BY count(*) DESC, word)::INT AS rank, word,
       count(*) AS count
FROM versions JOIN timed ON event_time <= as_of GROUP BY version, word QUALIFY rank <= 10
"""


def ttl_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire stored totals not updated within the seven-day TTL and rank the remaining tags."""
    store = restore_store(spark, data_dir, TRENDS, STORED_TRENDS)
    store.revise(
        TRENDS.without_summary(),
        lambda stored: upkeep.filter_unexpired(
            stored, "last_seen", _TRENDS_TTL_SECONDS
        ),
    )
    return store.read(TRENDS).select("word", "count", "last_seen", "rank")


TTL_EXPIRE_SQL = """
SELECT word, mention_count AS count, last_seen, row_number() OVER (ORDER BY mention_count DESC, word)::INT AS rank
FROM stored_trends
WHERE last_seen IS NULL OR last_seen > (SELECT max(last_seen) FROM stored_trends) - INTERVAL 168 HOUR
"""


def compact_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up older windows to hourly granularity to limit the growth of the window table."""
    table = ResultStore.in_scratch(spark).open(
        "compacted_windows", TRENDING_WINDOWS.schema
    )
    table.replace(upkeep.roll_up_windows(STORED_WINDOWS.read(spark, data_dir)))
    return table.read().drop("recorded_at")


COMPACT_WINDOWS_SQL = """
WITH aged AS (SELECT *, window_start >= date_trunc('hour', max(window_start) OVER ()) AS recent FROM stored_windows)
SELECT word, window_start, window_end, window_count FROM aged WHERE recent
UNION ALL
SELECT word, date_trunc('hour', window_start), date_trunc('hour', window_start) + INTERVAL 1 HOUR,
       sum(window_count)::BIGINT
FROM aged WHERE NOT recent AND window_start = date_trunc('minute', window_start) GROUP BY 1, 2, 3
"""


def audit_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags whose stored total does not match their hourly counts after lost or duplicate writes."""
    return upkeep.audit_totals(
        STORED_TRENDS.read(spark, data_dir), STORED_HOURS.read(spark, data_dir)
    )


def _case_insensitive_totals_sql(table: str, total: str) -> str:
    return f"(SELECT {ascii_lower_sql('word')} AS word, sum(mention_count)::BIGINT AS {total} FROM {table} GROUP BY 1)"


AUDIT_STORED_TOTALS_SQL = f"""
SELECT word, trend_total, hourly_total, coalesce(trend_total, 0) - coalesce(hourly_total, 0) AS difference,
       CASE WHEN hourly_total IS NULL THEN 'no_hours' WHEN trend_total IS NULL THEN 'no_trend'
            ELSE 'mismatch' END AS finding
FROM {_case_insensitive_totals_sql("stored_trends", "trend_total")}
FULL JOIN {_case_insensitive_totals_sql("stored_hours", "hourly_total")} USING (word)
WHERE finding <> 'mismatch' OR difference <> 0
"""


def audit_stored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pairs that are inconsistent with the stored tag totals after lost or duplicate writes."""
    return upkeep.audit_pairs(
        STORED_PAIRS.read(spark, data_dir), STORED_TRENDS.read(spark, data_dir)
    )


AUDIT_STORED_PAIRS_SQL = f"""
SELECT tag_a, tag_b, post_count AS count, total_a, total_b,
       CASE WHEN total_a + total_b IS NULL THEN 'no_trend' ELSE 'exceeds_total' END AS finding
FROM stored_pairs
LEFT JOIN {_case_insensitive_totals_sql("stored_trends", "total_a")} a ON a.word = {ascii_lower_sql("tag_a")}
LEFT JOIN {_case_insensitive_totals_sql("stored_trends", "total_b")} b ON b.word = {ascii_lower_sql("tag_b")}
WHERE (post_count <= total_a AND post_count <= total_b) IS NOT TRUE
"""


def api_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export JSON for the six dashboard endpoints from the stored tables, then read it back as flattened rows."""
    ranked_tags = trends.rank_tags(STORED_TRENDS.read(spark, data_dir))
    documents = build_dashboard_documents(
        ranked_tags,
        analytics_summary(ranked_tags),
        get_latest_rising(STORED_WINDOWS.read(spark, data_dir), finished=False),
        peak_hours(STORED_HOURS.read(spark, data_dir)),
        top_pairs(STORED_PAIRS.read(spark, data_dir)),
    )
    flatten_exprs = {
        "trends": "stack(1, word, count)",
        "all-hashtags": "stack(1, word, count)",
        "analytics": "stack(2, 'total_mentions', total_mentions, 'unique_hashtags', unique_hashtags)",
        "velocity": "inline(arrays_zip(data.word, data.pct_change))",
        "peak-hours": "posexplode(hour_chart)",
        "cooccurrence": "inline(transform(pairs, pair -> struct(pair.tag_a || ' ' || pair.tag_b, pair.count)))",
    }
    endpoint_dfs = (
        exported.selectExpr(f"{flatten_exprs[endpoint]} AS (item, amount)").selectExpr(
            f"'{endpoint}' AS endpoint",
            "string(item) AS item",
            "double(amount) AS amount",
        )
        for endpoint, exported in export_json(
            spark, documents, new_scratch_path(spark, "exports")
        ).items()
    )
    return reduce(DataFrame.union, endpoint_dfs)


API_JSON_EXPORT_SQL = f"""
WITH newest AS (
    SELECT word, window_count, lag(window_count) OVER (PARTITION BY word ORDER BY window_start) AS previous
    FROM stored_windows QUALIFY window_start = max(window_start) OVER ())
SELECT 'all-hashtags' AS endpoint, word AS item, mention_count::DOUBLE AS amount FROM stored_trends
UNION ALL (SELECT 'trends', word, mention_count FROM stored_trends ORDER BY mention_count DESC, word LIMIT 10)
UNION ALL SELECT 'analytics', 'total_mentions', sum(mention_count) FROM stored_trends HAVING count(*) > 0
UNION ALL SELECT 'analytics', 'unique_hashtags', count(*) FROM stored_trends HAVING count(*) > 0
UNION ALL SELECT 'peak-hours', h::VARCHAR,
                 (SELECT coalesce(sum(mention_count), 0) FROM stored_hours WHERE hour_of_day = h)
          FROM range(24) AS day_hours(h) WHERE EXISTS (SELECT 1 FROM stored_hours)
UNION ALL (SELECT 'cooccurrence', tag_a || ' ' || tag_b, post_count FROM stored_pairs
           ORDER BY post_count DESC, tag_a, tag_b LIMIT 10)
UNION ALL (SELECT 'velocity', word, {percent_change_sql("window_count", "previous")} AS amount FROM newest
           ORDER BY amount DESC, window_count DESC, word LIMIT 10)
"""
