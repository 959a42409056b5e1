"""Time-series queries for tag activity in the archive, by sliding window, hour and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import hours, momentum
from tagpulse.operators import velocity as sliding
from tagpulse.plans.sql_fragments import WITH_POSTS, percent_change_sql
from tagpulse.sources.dataset import POSTS


def _load_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding.count_tags_by_window(POSTS.read(spark, data_dir))


def _load_clock_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return momentum.clock_hour_counts(POSTS.read(spark, data_dir))


def velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's percent change between its successive sliding windows."""
    return sliding.compute_velocity(_load_window_counts(spark, data_dir))


VELOCITY_SQL = f"{WITH_POSTS} SELECT * FROM changes"


def velocity_second_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each of a tag's windows with its second-latest window, and rank the ten largest increases."""
    return sliding.with_alert_rank(
        sliding.compute_velocity_against_second_latest(
            _load_window_counts(spark, data_dir)
        ).drop("window_end")
    )


VELOCITY_SECOND_LATEST_SQL = f"""{WITH_POSTS},
baselines AS (SELECT word, list(window_count ORDER BY window_start DESC)[2] AS previous_count FROM windows GROUP BY 1),
placed AS (
    SELECT word, window_start, window_count AS current_count, previous_count,
           {percent_change_sql("window_count", "previous_count")} AS pct_change,
           row_number() OVER (ORDER BY pct_change DESC, window_count DESC, word, window_start)::INT AS place
    FROM windows JOIN baselines USING (word))
SELECT * EXCLUDE (place), CASE WHEN place <= 10 THEN place END AS alert_rank FROM placed
"""


def top_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising tags in the latest complete window, with direction and relative magnitude."""
    return sliding.with_direction(
        sliding.get_latest_rising_from_posts(POSTS.read(spark, data_dir))
    )


TOP_RISING_SQL = f"""{WITH_POSTS}
SELECT *, ['down', 'neu', 'up'][sign(pct_change) + 2] AS direction,
       round(abs(pct_change) / greatest(max(abs(pct_change)) OVER (), 1) * 100)::INT AS magnitude_pct
FROM alerts
"""


def rising_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest-rising tags for every sliding window."""
    return sliding.get_top_rising_per_window(
        _load_window_counts(spark, data_dir)
    ).select(
        "window_start", "rank", "word", "current_count", "previous_count", "pct_change"
    )


RISING_HISTORY_SQL = (
    f"{WITH_POSTS} SELECT window_start, * EXCLUDE (window_start) FROM risers"
)


def peak_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's mentions by hour of day and identify the peak hour."""
    return hours.chart_rows(
        hours.peak_hours(hours.hour_tallies(POSTS.read(spark, data_dir)))
    )


PEAK_HOURS_SUMMARY_SQL = f"{WITH_POSTS} SELECT * FROM hour_chart"


def tag_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour of day for each tag."""
    return hours.tag_peak_hours(hours.hourly_tag_counts(POSTS.read(spark, data_dir)))


TAG_PEAK_HOURS_SQL = f"""{WITH_POSTS}
SELECT word, sum(count)::BIGINT AS total, count(*)::INT AS active_hours,
       first(hour ORDER BY count DESC, hour) AS peak_hour, max(count) AS peak_count,
       max(count) / sum(count) AS peak_share
FROM hourly GROUP BY word
"""


def hourly_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per clock hour, with their share of that hour's mentions."""
    return momentum.hourly_leader_shares(_load_clock_hour_counts(spark, data_dir))


HOURLY_TOP_TAGS_SQL = f"""{WITH_POSTS}
SELECT hour_start, rank, word, count, count / sum(count) OVER (PARTITION BY hour_start) AS share
FROM clock_hours QUALIFY rank <= 10
"""


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's streaks of consecutive hours in the top ten."""
    return momentum.leader_streaks(_load_clock_hour_counts(spark, data_dir))


TOP_TEN_STREAKS_SQL = f"""{WITH_POSTS},
leaders AS (SELECT * FROM clock_hours WHERE rank <= 10),
openings AS (SELECT word, hour_start FROM leaders EXCEPT SELECT word, hour_start + INTERVAL 1 HOUR FROM leaders)
SELECT l.word, o.hour_start AS first_hour, max(l.hour_start) AS last_hour, count(*)::INT AS hours,
       min(rank) AS best_rank, sum(count)::BIGINT AS mentions
FROM leaders l ASOF JOIN openings o ON l.word = o.word AND l.hour_start >= o.hour_start GROUP BY 1, 2
"""


def daily_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's day-over-day rank change."""
    return momentum.daily_rank_changes(POSTS.read(spark, data_dir))


DAILY_RANK_MOVERS_SQL = f"""{WITH_POSTS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, word)::INT AS rank
    FROM (SELECT event_time::DATE AS day, word, count(*) AS count FROM timed GROUP BY 1, 2))
SELECT today.*, earlier.rank AS previous_rank, earlier.rank - today.rank AS climb
FROM ranked today LEFT JOIN ranked earlier ON earlier.word = today.word AND earlier.day = today.day - 1
"""


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours in which a tag's count spikes above its trailing 24-hour baseline."""
    return momentum.detect_bursts(_load_clock_hour_counts(spark, data_dir))


TAG_BURSTS_SQL = f"""{WITH_POSTS},
history AS (
    SELECT now.word, now.hour_start, now.count, coalesce(sum(past.count), 0) AS total,
           24 * coalesce(sum(past.count * past.count), 0) - total * total AS variation,
           24 * now.count - total AS excess
    FROM clock_hours now LEFT JOIN clock_hours past
      ON past.word = now.word AND date_diff('hour', past.hour_start, now.hour_start) BETWEEN 1 AND 24
    WHERE now.count >= 5 GROUP BY 1, 2, 3)
SELECT word, hour_start, count, total / 24 AS baseline, sqrt(variation) / 24 AS deviation,
       (count - baseline) / greatest(deviation, 1) AS score
FROM history WHERE excess >= 72 AND excess * excess >= 9 * variation
"""


def decayed_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current trend scores, weighting mentions by exponential decay with a six-hour half-life."""
    return momentum.decayed_scores(POSTS.read(spark, data_dir))


DECAYED_TREND_SCORES_SQL = f"""{WITH_POSTS},
weighted AS (
    SELECT word, pow(0.5, ((SELECT epoch_us(max(event_time)) FROM posts) - epoch_us(event_time)) / 3.6e9 / 6) AS weight
    FROM timed)
SELECT word, count(*) AS count, CASE WHEN sum(weight) < 1e-100 THEN 0 ELSE sum(weight) END AS score
FROM weighted GROUP BY word
"""
