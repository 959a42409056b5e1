"""Shared CTEs and SQL expressions used to build the DuckDB versions of the named queries."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def extract_tags_sql(text: str) -> str:
    tokens = f"string_split({text}, ' ')"
    return f"[lower(token) FOR token IN {tokens} IF regexp_full_match(token, '#[A-Za-z0-9_]{{2,}}')]"


def ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001' THEN try_cast({text} AS TIMESTAMP) END"


def percent_change_sql(current: str, previous: str) -> str:
    pct_tenths = f"round_even(1000 * ({current} - {previous}) / {previous}, 0)"
    return f"CASE WHEN {previous} > 0 THEN {pct_tenths} / 10 + 0.0 ELSE 100.0 END"


def statistics_sql(counts: str) -> str:
    """Return the summary statistics columns for ``counts``, a SQL list sorted in ascending order."""
    n, total = f"len({counts})", f"list_sum({counts})"
    scaled_std_dev = (
        f"sqrt({n} * list_sum([c * c FOR c IN {counts}]) - {total} * {total})"
    )
    return f"""
        {total}::BIGINT AS total_mentions, {n} AS unique_hashtags,
        round_even(100 * {total} / {n}, 0) / 100 AS avg_count, round_even(100 * {scaled_std_dev} / {n}, 0) / 100 AS std_dev,
        list_median({counts})::DOUBLE AS median,
        {counts}[greatest(1, {n} // 4)] AS p25, {counts}[greatest(1, 3 * {n} // 4)] AS p75"""


def _json_string_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' THEN json_extract_string(body, '$.{name}') END"


# CTEs derived from a "feed" relation, which must have text and event_time columns.
_DERIVED_CTES = f"""
tagged AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no, {extract_tags_sql("text")} AS tags FROM feed),
mentions AS (SELECT * EXCLUDE (tags), unnest(tags) AS word FROM tagged),
timed AS (SELECT * FROM mentions WHERE event_time IS NOT NULL),
trends AS (
    SELECT word, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank,
           max(event_time) AS last_seen
    FROM mentions GROUP BY word),
summary AS (
    SELECT {statistics_sql("ordered")},
           most[1] AS most_word, ordered[-1] AS most_count, least[1] AS least_word, ordered[1] AS least_count,
           array_to_string([word || ':' || ordered[-place] FOR word, place IN most[:5]], ' ') AS top5,
           array_to_string([word || ':' || ordered[place] FOR word, place IN least[:5]], ' ') AS bottom5
    FROM (SELECT list(count ORDER BY count) AS ordered, list(word ORDER BY rank) AS most,
                 list(word ORDER BY count, word) AS least
          FROM trends HAVING count(*) > 0)),
hourly AS (
    SELECT hour(event_time)::INT AS hour, word, count(*) AS count, max(event_time) AS last_updated
    FROM timed GROUP BY 1, 2),
hour_chart AS (
    SELECT *, first(hour) OVER (ORDER BY total DESC, hour) AS peak_hour, max(total) OVER () AS peak_count
    FROM (SELECT h::INT AS hour, (SELECT count(*) FROM timed WHERE hour(event_time) = h) AS total
          FROM range(24) AS day_hours(h))
    QUALIFY peak_count > 0),
clock_hours AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY count DESC, word)::INT AS rank
    FROM (SELECT date_trunc('hour', event_time) AS hour_start, word, count(*) AS count FROM timed GROUP BY 1, 2)),
windowed AS (
    SELECT *, make_timestamp((floor(epoch(event_time) / 30)::BIGINT - unnest([0, 1])) * 30000000) AS window_start
    FROM timed),
windows AS (
    SELECT word, window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS window_count
    FROM windowed GROUP BY 1, 2),
changes AS (
    SELECT *, {percent_change_sql("current_count", "previous_count")} AS pct_change
    FROM (SELECT word, window_start, window_end, window_count AS current_count,
                 lag(window_count, 1, 0) OVER (PARTITION BY word ORDER BY window_start) AS previous_count
          FROM windows)),
risers AS (
    SELECT row_number() OVER (PARTITION BY window_start ORDER BY pct_change DESC, current_count DESC, word)::INT
           AS rank, * EXCLUDE (window_end)
    FROM changes QUALIFY rank <= 10),
alerts AS (
    SELECT * FROM risers WHERE window_start =
        (SELECT max(window_start) FROM windows WHERE window_end <= (SELECT max(event_time) FROM timed))),
holdings AS (SELECT DISTINCT row_no, event_time, word FROM mentions),
meetings AS (
    SELECT a.word AS tag_a, b.word AS tag_b, a.event_time
    FROM holdings a JOIN holdings b ON a.row_no = b.row_no AND a.word < b.word),
pairs AS (SELECT tag_a, tag_b, count(*) AS count, max(event_time) AS last_seen FROM meetings GROUP BY 1, 2),
edges AS (SELECT tag_a AS word, tag_b AS partner, count FROM pairs UNION ALL SELECT tag_b, tag_a, count FROM pairs)
"""

_DECODED_CTES = f"""
objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(utf8) AND regexp_matches(utf8, '^\\s*\\{{') THEN utf8 END AS body FROM texts),
decoded AS MATERIALIZED (
    SELECT partition_no, msg_offset, received_at, payload, body IS NOT NULL AS is_object,
           {_json_string_field_sql("user")} AS author, {_json_string_field_sql("text")} AS text, {parse_timestamp_sql(_json_string_field_sql("timestamp"))} AS event_time
    FROM objects)
"""

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'

_RECORDS_CTE = f"""
records AS (
    SELECT file_id, record_no, regexp_full_match(raw_record, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') AS well_quoted,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_record || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM csv_records WHERE record_no <> 0 AND raw_record <> '')
"""


def with_messages(
    feed_sql: str = "SELECT * FROM decoded", topic_table: str = "topic_messages"
) -> str:
    texts_cte = f"texts AS MATERIALIZED (SELECT *, try(decode(payload)) AS utf8 FROM {topic_table})"
    return f"WITH {texts_cte}, {_DECODED_CTES}, feed AS ({feed_sql}), {_DERIVED_CTES}"


def with_posts(feed_sql: str = "SELECT * FROM posts") -> str:
    return f"WITH RECURSIVE feed AS ({feed_sql}), {_DERIVED_CTES}"


TOTALS_BY_TAG_SELECT = """
SELECT word, count, rank, last_seen,
       coalesce(w.n, 0) AS windows, coalesce(w.total, 0)::BIGINT AS window_total,
       coalesce(h.n, 0)::INT AS hours, coalesce(h.total, 0)::BIGINT AS hourly_total,
       coalesce(e.n, 0) AS partners, coalesce(e.total, 0)::BIGINT AS pair_total
FROM trends
LEFT JOIN (SELECT word, count(*) AS n, sum(window_count) AS total FROM windows GROUP BY 1) w USING (word)
LEFT JOIN (SELECT word, count(*) AS n, sum(count) AS total FROM hourly GROUP BY 1) h USING (word)
LEFT JOIN (SELECT word, count(*) AS n, sum(count) AS total FROM edges GROUP BY 1) e USING (word)
"""

WITH_POSTS = with_posts()
WITH_MESSAGES = with_messages()
WITH_RECORDS = f"""
WITH {_RECORDS_CTE},
feed AS (SELECT fields[2] AS text, {parse_timestamp_sql("fields[3]")} AS event_time FROM records WHERE well_quoted), {_DERIVED_CTES}"""
