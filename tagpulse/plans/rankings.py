"""Queries for all-time tag popularity in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import statistics, trends, watchlist
from tagpulse.plans.sql_fragments import WITH_POSTS, statistics_sql
from tagpulse.sources.dataset import POSTS


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.count_tags(POSTS.read(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most mentioned tags."""
    return trends.top_tags(_counts(spark, data_dir))


TOP_TAGS_SQL = (
    f"{WITH_POSTS} SELECT rank, word, count, last_seen FROM trends WHERE rank <= 10"
)


def tag_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tags with their overall rank and their tier relative to the top tag."""
    return trends.with_tier(trends.rank_tags(_counts(spark, data_dir)))


TAG_TIERS_SQL = f"""{WITH_POSTS}
SELECT *, CASE WHEN 100 * count >= 66 * max(count) OVER () THEN 'HOT'
               WHEN 100 * count >= 33 * max(count) OVER () THEN 'MID' ELSE 'LOW' END AS tier
FROM trends
"""


def top_bottom_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five tags, with each count as a percentage of its list's first entry."""
    return trends.get_top_and_bottom_tags(_counts(spark, data_dir))


TOP_BOTTOM_FIVE_SQL = f"""{WITH_POSTS}
SELECT *, round(count / first(count) OVER (PARTITION BY side ORDER BY rank) * 100)::BIGINT AS relative_pct
FROM (SELECT 'top' AS side, rank, word, count FROM trends
      UNION ALL SELECT 'bottom', row_number() OVER (ORDER BY count, word)::INT, word, count FROM trends)
WHERE rank <= 5
"""


def tag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six tags with their share of the top ten's total mentions."""
    return trends.compute_tag_shares(_counts(spark, data_dir))


TAG_SHARE_SQL = f"""{WITH_POSTS}
SELECT rank, word, count, (SELECT sum(count)::BIGINT FROM trends WHERE rank <= 10) AS top_total,
       round(count / (SELECT sum(count) FROM trends WHERE rank <= 10) * 100)::INT AS share_pct
FROM trends WHERE rank <= 6
"""


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard summary for the archive: count statistics and the most and least popular tags."""
    return statistics.flatten_summary(
        statistics.analytics_summary(trends.rank_tags(_counts(spark, data_dir)))
    )


ANALYTICS_SUMMARY_SQL = f"{WITH_POSTS} SELECT * FROM summary"


def count_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics of the tag counts, per day and for the whole archive."""
    return statistics.daily_statistics(POSTS.read(spark, data_dir))


COUNT_STATISTICS_SQL = f"""{WITH_POSTS},
counts AS (
    SELECT 'all' AS period, word, count FROM trends
    UNION ALL SELECT strftime(event_time, '%Y-%m-%d'), word, count(*) FROM timed GROUP BY 1, 2)
SELECT period, {statistics_sql("ordered")}, ordered[1] AS min_count, ordered[-1] AS max_count
FROM (SELECT period, list(count ORDER BY count) AS ordered FROM counts GROUP BY period)
"""


def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four watchlist tags in the current top ten."""
    return watchlist.watchlist_counts(_counts(spark, data_dir))


WATCHLIST_COUNTS_SQL = f"""{WITH_POSTS}
SELECT word, coalesce(count, 0) AS count, rank
FROM (SELECT unnest({list(watchlist.WATCHED_TAGS)}) AS word)
LEFT JOIN (SELECT * FROM trends WHERE rank <= 10) USING (word)
"""


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist tags' running counts at each of the last eleven five-second refreshes."""
    return watchlist.watchlist_history(POSTS.read(spark, data_dir))


WATCHLIST_HISTORY_SQL = f"""{WITH_POSTS},
ticks AS (
    SELECT make_timestamp((floor(epoch(max(event_time)) / 5)::BIGINT + 1 - unnest(range(11))) * 5000000) AS tick
    FROM posts HAVING max(event_time) IS NOT NULL),
leaders AS (
    SELECT tick, word, count(*) AS count FROM ticks JOIN timed ON event_time < tick GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY tick ORDER BY count(*) DESC, word) <= 10)
SELECT tick, word, coalesce(count, 0) AS count
FROM (SELECT tick, unnest({list(watchlist.WATCHED_TAGS)}) AS word FROM ticks) LEFT JOIN leaders USING (tick, word)
"""


def tag_author_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author concentration per tag to distinguish broad trends from those driven by one account."""
    return trends.compute_author_concentration(POSTS.read(spark, data_dir))


TAG_AUTHOR_CONCENTRATION_SQL = f"""{WITH_POSTS},
known AS (
    SELECT word, count(*) AS authors, first(author ORDER BY n DESC, author) AS top_author, max(n) AS most
    FROM (SELECT word, author, count(*) AS n FROM mentions WHERE author <> '' GROUP BY 1, 2) GROUP BY word)
SELECT word, count, coalesce(authors, 0) AS authors, top_author, coalesce(most, 0) AS top_author_count,
       coalesce(most, 0) / count AS top_share
FROM trends LEFT JOIN known USING (word)
"""
