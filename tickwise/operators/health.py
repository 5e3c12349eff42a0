"""Hourly health of the service, from its topic, its feed and its logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.logs import is_error
from tickwise.operators.ordering import with_previous


def topic_health(messages: DataFrame) -> DataFrame:
    """Messages, the busiest second and the longest wait for the next message, per hour of broker time.

    A wait counts for the hour in which it began. Messages are counted per
    moment first, so that only moments are put in order, hour by hour.
    """
    moments = messages.groupBy("timestamp").agg(F.count(F.lit(1)).alias("_n")).withColumn("_topic", F.lit(0))
    seconds = moments.groupBy(F.date_trunc("second", "timestamp").alias("_second")).agg(F.sum("_n").alias("_n"))
    busy = seconds.groupBy(F.date_trunc("hour", "_second").alias("hour")).agg(F.sum("_n").alias("messages"), F.max("_n").alias("peak_per_second"))
    ordered = with_previous(moments, "_topic", ["timestamp"], {"_before": "timestamp"}, F.date_trunc("hour", "timestamp"))
    gaps = ordered.where("_before is not null").select(F.date_trunc("hour", "_before").alias("hour"), (F.unix_millis("timestamp") - F.unix_millis("_before")).alias("_wait"))
    # Messages of one moment don't wait for each other.
    at_once = moments.where("_n > 1").select(F.date_trunc("hour", "timestamp").alias("hour"), F.lit(0).cast("long").alias("_wait"))
    return busy.join(gaps.unionByName(at_once).groupBy("hour").agg(F.max("_wait").alias("longest_wait_ms")), "hour", "left")


def health_report(messages: DataFrame, frames: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per hour with messages, captured frames or logged errors; ``logs`` are structured lines."""
    feed = frames.groupBy(F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count_distinct("frame_id").alias("frames"), F.count_distinct("conn_id").alias("connections"))
    errors = logs.where(F.col("timestamp").isNotNull() & is_error()).groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("error_lines"))
    whole = topic_health(messages).join(feed, "hour", "full").join(errors, "hour", "full")
    return whole.fillna(0, ["messages", "peak_per_second", "frames", "connections", "error_lines"]).select(
        "hour", "messages", "peak_per_second", "longest_wait_ms", "frames", "connections", "error_lines")
