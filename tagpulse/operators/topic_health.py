"""Message topic metrics: throughput, latency, partition health, and raw versus decoded tag counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    shiftright,
    timestamp_seconds,
    when,
)

from tagpulse.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    millis_between,
    period_number,
    period_start,
)
from tagpulse.operators.mentions import explode_mentions
from tagpulse.scratch import materialize

# Minimum records per second for the "mid" and "high" throughput bands.
RATE_BANDS = (1600, 1900)
LATENCY_TARGET_MS = 5000
_DELAY_BAND_BITS = 16


def throughput(
    messages: DataFrame,
    step_seconds: int = 5,
    chart_ticks: int = 13,
    bands: tuple[int, int] = RATE_BANDS,
) -> DataFrame:
    """Return the record count and rate per second for each non-empty tick, and the last ``chart_ticks`` even if empty."""
    tick_no = period_number("received_at", step_seconds)
    chart_spine = messages.agg(F.max(tick_no).alias("last")).selectExpr(
        f"explode(sequence(last - {chart_ticks - 1}, last)) AS tick_no",
        "0 AS records",
        "true AS on_chart",
    )
    received = messages.select(
        tick_no.alias("tick_no"), lit(1).alias("records"), lit(False).alias("on_chart")
    )
    tick_counts = (
        received.unionByName(chart_spine)
        .groupBy("tick_no")
        .agg(F.sum("records").alias("records"), F.max("on_chart").alias("on_chart"))
    )
    rate = col("records") / step_seconds
    band = when(rate < bands[0], "low").when(rate < bands[1], "mid").otherwise("high")
    tick = timestamp_seconds(col("tick_no") * step_seconds)
    return tick_counts.select(
        tick.alias("tick"),
        "records",
        rate.alias("rate"),
        band.alias("band"),
        "on_chart",
    )


def _delay_percentiles(histogram: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute exact nearest-rank percentiles per hour from a histogram ``(hour_start, delay, messages)``.

    A backlog can skew most messages into one hour, so an hour's delays are never sorted together.
    Delays are grouped into buckets of about a minute, and only buckets containing a percentile are sorted.
    """
    ranks = {
        f"p{percent}_ms": f"(timed * {percent} + 99) DIV 100" for percent in percents
    }
    bucketed = histogram.filter("delay IS NOT NULL").withColumn(
        "band", shiftright("delay", _DELAY_BAND_BITS)
    )
    hour_window = Window.partitionBy("hour_start")
    percentile_buckets = (
        bucketed.groupBy("hour_start", "band")
        .agg(F.sum("messages").alias("size"))
        .withColumn("timed", F.sum("size").over(hour_window))
        .withColumn(
            "before", F.sum("size").over(hour_window.orderBy("band")) - col("size")
        )
        .filter(
            " OR ".join(
                f"{rank} - before BETWEEN 1 AND size" for rank in ranks.values()
            )
        )
    )
    bucket_window = Window.partitionBy("hour_start", "band").orderBy("delay")
    return (
        bucketed.join(percentile_buckets, ["hour_start", "band"])
        .withColumn("reached", col("before") + F.sum("messages").over(bucket_window))
        .groupBy("hour_start")
        .agg(
            *(
                expr(f"min(if(reached >= {rank}, delay, NULL)) AS {name}")
                for name, rank in ranks.items()
            )
        )
    )


def delivery_latency(decoded: DataFrame) -> DataFrame:
    """Return exact latency statistics and the number of messages that met the target, per clock hour of arrival."""
    delay = millis_between("event_time", "received_at")
    histogram = materialize(
        decoded.groupBy(
            period_start("received_at", HOUR).alias("hour_start"), delay.alias("delay")
        ).agg(count("*").alias("messages"))
    )
    totals = histogram.groupBy("hour_start").agg(
        expr("sum(messages) AS messages"),
        expr("sum(if(delay IS NULL, 0, messages)) AS timed"),
        expr(f"sum(if(delay < {LATENCY_TARGET_MS}, messages, 0)) AS under_5s"),
        expr("max(delay) AS max_ms"),
    )
    return totals.join(
        _delay_percentiles(histogram, (50, 95)), "hour_start", "left"
    ).select(
        "hour_start", "messages", "timed", "under_5s", "p50_ms", "p95_ms", "max_ms"
    )


def partition_health(decoded: DataFrame) -> DataFrame:
    """Return each partition's offset range, missing offsets, volume, undecodable count and last arrival time.

    ``load_share`` is its fraction of all messages, and ``seconds_behind`` its lag behind the topic's latest message.
    """
    partitions = decoded.groupBy("partition_no").agg(
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) AS last_offset"),
        expr("count(*) AS messages"),
        expr("max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets"),
        expr("coalesce(sum(length(payload)), 0) AS payload_bytes"),
        expr("count_if(NOT is_object) AS undecodable"),
        expr("max(received_at) AS last_received"),
    )
    partitions = materialize(partitions)
    lag_micros = micros_between(
        "last_received", partitions.agg(F.max("last_received")).scalar()
    )
    return partitions.withColumns(
        {
            "load_share": col("messages") / partitions.agg(F.sum("messages")).scalar(),
            "seconds_behind": lag_micros / MICROS_PER_SECOND,
        }
    )


def raw_payload_loss(decoded: DataFrame) -> DataFrame:
    """Return each tag's mention counts in the decoded text and in the raw payloads, and their difference."""
    texts = decoded.selectExpr(
        "stack(2, true, text, false, string(payload)) AS (parsed, text)"
    )
    counts = (
        explode_mentions(texts)
        .groupBy("word")
        .agg(
            expr("count_if(parsed) AS parsed_count"),
            expr("count_if(NOT parsed) AS raw_count"),
        )
    )
    return counts.withColumn("lost", col("parsed_count") - col("raw_count"))
