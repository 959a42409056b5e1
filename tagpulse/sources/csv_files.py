"""Read RFC 4180 CSV files with headers so that a malformed record never consumes the valid ones after it.

Files are read as lines, so even one huge file is split across many tasks. A line with an odd number of
quotes can only belong to a record that extends to the next such line. Each of these *spans* is validated
by aggregating per-line statistics, and only spans that form a valid record are reassembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    first,
    get,
    lit,
    lower,
    regexp_replace,
    row_number,
    size,
    when,
)

from tagpulse.functions.clock import parse_time
from tagpulse.operators.columns import with_computed_once
from tagpulse.scratch import materialize
from tagpulse.sources.csv_posts import field_count, split_fields
from tagpulse.sources.messages import POST_FIELDS

RECORDS_SCHEMA = "file STRING, line_no BIGINT, header ARRAY<STRING>, fields ARRAY<STRING>, raw_line STRING, status STRING"
MAX_COLUMNS = 10_000


def _strip_carriage_return(line: Column | str) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, line_no, line, odd, span, header)`` per data line; ``span`` is the running sum of ``odd``."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    lines = materialize(lines)
    splits = lines.groupBy("file", "split").agg(
        expr("min(place) AS first_place"),
        expr("count(*) AS lines"),
        expr("sum(odd) AS odds"),
        expr("min_by(line, place) AS first_line"),
    )
    first_line = _strip_carriage_return("first_line")
    file_window = Window.partitionBy("file").orderBy("split")
    splits = materialize(
        splits.select(
            "file",
            "split",
            (
                F.sum("lines").over(file_window) - col("lines") - col("first_place") + 1
            ).alias("to_line_no"),
            (F.sum("odds").over(file_window) - col("odds")).alias("odds_before"),
            first(when(field_count(first_line) > 0, split_fields(first_line)))
            .over(file_window)
            .alias("header"),
        )
    )
    missing = array_except(lit(list(POST_FIELDS)), coalesce("header", array()))
    if (
        invalid_header := splits.select("file", missing.alias("missing"))
        .filter("size(missing) > 0")
        .first()
    ):
        raise ValueError(
            f"The header of {invalid_header.file} lacks {', '.join(invalid_header.missing)}."
        )
    span = col("odds_before") + F.sum("odd").over(
        Window.partitionBy("file", "split").orderBy("place")
    )
    numbered_lines = lines.join(splits, ["file", "split"]).select(
        "file",
        expr("place + to_line_no AS line_no"),
        "line",
        "odd",
        span.alias("span"),
        "header",
    )
    return materialize(numbered_lines.filter("line_no > 1"))


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return ``(file, first_line, last_line)`` for the spans that a sequential parser would accept."""
    # Adding a quote wherever a field crosses a line boundary makes each line of a record a valid record itself.
    quote = lit('"')
    continued_line = concat(when(col("odd") == 0, quote).otherwise(""), "line", quote)
    leading_lines = lines.filter("span > 0").withColumn("piece", continued_line)
    closing_lines = lines.filter("odd = 1 AND span > 1").withColumns(
        {
            "span": col("span") - 1,
            "piece": concat(quote, _strip_carriage_return("line")),
        }
    )
    valid_spans = materialize(
        with_computed_once(
            leading_lines.union(closing_lines), commas=field_count(col("piece")) - 1
        )
        .groupBy("file", "span")
        .agg(
            expr("min(line_no) AS first_line"),
            expr("max(line_no) AS last_line"),
            expr(
                "sum(odd) = 2 AND count(commas) = count(*) AND sum(commas) + 1 = max(size(header)) AS valid"
            ),
        )
        .filter("valid")
    )
    # Adjacent spans share a line, so drop every second span in a run of valid ones: its first line is already consumed.
    successors = valid_spans.join(
        valid_spans.selectExpr("file", "span + 1 AS span"),
        ["file", "span"],
        "left_semi",
    )
    runs = successors.withColumn(
        "run",
        col("span") - row_number().over(Window.partitionBy("file").orderBy("span")),
    )
    run_position = row_number().over(Window.partitionBy("file", "run").orderBy("span"))
    return valid_spans.join(
        runs.withColumn("turn", run_position).filter("turn % 2 = 1"),
        ["file", "span"],
        "left_anti",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one ``RECORDS_SCHEMA`` row per record (``ok``) or malformed line (``quarantined``).

    In file order, a line that starts a validly quoted record with as many fields as the file's header is
    accepted along with all the lines that record spans. Any other line is quarantined individually, with its
    raw text, and empty lines are skipped. Lines end in LF or CRLF, and the header is line 1. Raises
    ``ValueError`` if a header is missing ``user``, ``text`` or ``timestamp``.
    """
    lines = _read_numbered_lines(spark, path)
    span_lines = _find_multiline_records(lines).selectExpr(
        "file", "first_line", "explode(sequence(first_line, last_line)) AS line_no"
    )
    lines = lines.join(materialize(span_lines), ["file", "line_no"], "left")
    multiline_records = (
        lines.filter("first_line IS NOT NULL")
        .groupBy("file", "first_line", "header")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
            )
        )
    )
    records = (
        lines.filter("first_line IS NULL")
        .select("file", "line_no", "header", "line")
        .union(multiline_records)
    )
    records = with_computed_once(records, raw=_strip_carriage_return("line")).filter(
        "raw != ''"
    )
    return with_computed_once(
        records, ok=field_count(col("raw")).eqNullSafe(size("header"))
    ).select(
        "file",
        "line_no",
        "header",
        when(col("ok"), split_fields(col("raw"))).alias("fields"),
        expr("if(ok, NULL, raw) AS raw_line"),
        expr("if(ok, 'ok', 'quarantined') AS status"),
    )


def get_field(name: str) -> Column:
    """Return a record's first field with the header ``name``, or null if its file has no such column."""
    return get("fields", array_position("header", name).cast("int") - 1)


def select_post_fields(records: DataFrame) -> DataFrame:
    """``(user, text, timestamp)`` of the accepted records. Empty fields stay empty."""
    return records.filter("status = 'ok'").select(
        *(get_field(name).alias(name) for name in POST_FIELDS)
    )


def _candidate_casts(text: Column) -> list[Column]:
    """Cast a field to each inferable type, narrowest first. A cast is null where the value is not of that type."""
    return [
        when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint")),
        when(
            text.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?\z"),
            text.try_cast("double"),
        ),
        when(lower(text).isin("true", "false"), text.try_cast("boolean")),
        parse_time(text),
    ]


def with_inferred_types(records: DataFrame) -> DataFrame:
    """Return the valid records with each CSV column cast to the narrowest type that fits all its non-empty values."""
    valid_records = records.filter("status = 'ok'")
    cells = valid_records.selectExpr(
        "inline(arrays_zip(header, fields)) AS (name, text)"
    ).filter("name != ''")
    checks = (
        bool_and(when(col("text") != "", cast.isNotNull()))
        for cast in _candidate_casts(col("text"))
    )
    type_matches = dict(
        cells.groupBy("name").agg(array(*checks)).limit(MAX_COLUMNS + 1).collect()
    )
    if len(type_matches) > MAX_COLUMNS:
        raise ValueError(f"The files have more than {MAX_COLUMNS} different headings.")

    def cast_column(name: str) -> Column:
        valid_casts = (
            cast
            for cast, fits in zip(
                _candidate_casts(get_field(name)), type_matches.get(name, ())
            )
            if fits
        )
        return next(valid_casts, get_field(name)).alias(name)

    return valid_records.select(
        *map(cast_column, dict.fromkeys([*POST_FIELDS, *sorted(type_matches)]))
    )
