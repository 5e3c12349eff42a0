"""Serving queries over stored bars and alerts: snapshots, series, top-k and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import direction
from tickwise.operators.ordering import latest_per_key


def ts(text: str) -> Column:
    """A UTC timestamp literal."""
    return F.to_timestamp(F.lit(text))


def for_symbols(df: DataFrame, symbols: str | list[str] | None = None) -> DataFrame:
    """Keep one symbol, a list of symbols, or all rows when ``symbols`` is None (exact match)."""
    if symbols is None:
        return df
    wanted = [symbols] if isinstance(symbols, str) else list(symbols)
    return df.filter(F.col("symbol").isin(*wanted))


def in_range(df: DataFrame, time_col: str, start: str, end: str) -> DataFrame:
    """Rows with ``start <= time_col <= end``, both ends inclusive."""
    return df.filter(F.col(time_col).between(ts(start), ts(end)))


def lookback(df: DataFrame, time_col: str, hours: int, as_of: str) -> DataFrame:
    """Rows strictly after ``as_of`` minus ``hours``, with no upper bound."""
    cut = ts(as_of) - F.make_dt_interval(hours=F.lit(hours))
    return df.filter(F.col(time_col) > cut)


def latest_bars(bars: DataFrame) -> DataFrame:
    """The newest stored bar of each symbol; repeats of a window resolve to the greatest id."""
    return latest_per_key(bars, "symbol", ["window_start", "id"])


def latest_snapshot(bars: DataFrame) -> DataFrame:
    """Latest bar per symbol as ``symbol, timestamp, current_price, ma_5min, total_volume, trend``."""
    return latest_bars(bars).select(
        "symbol", F.col("window_start").alias("timestamp"),
        F.col("avg_price").alias("current_price"), "ma_5min", "total_volume",
        direction(F.col("avg_price"), F.col("ma_5min")).alias("trend"))


def newest_alerts(alerts: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest alerts: time descending, then symbol, then id descending.

    ``orderBy`` followed by ``limit`` plans as a per-task top-k and one merge,
    so only ``limit`` rows per task cross the network.
    """
    return alerts.orderBy(F.col("timestamp").desc(), F.col("symbol").asc(),
                          F.col("id").desc()).limit(limit)


def quote_documents(bars: DataFrame) -> DataFrame:
    """Latest quote per symbol as a JSON document with a lower-case trend and ISO time."""
    snap = latest_bars(bars)
    doc = F.to_json(F.struct(
        F.col("symbol"), F.col("avg_price").alias("price"), F.col("ma_5min"),
        F.col("total_volume").alias("volume"),
        F.lower(direction(F.col("avg_price"), F.col("ma_5min"))).alias("trend"),
        F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp")))
    return snap.select("symbol", doc.alias("doc"))


def history_documents(bars: DataFrame, start: str, end: str) -> DataFrame:
    """Per symbol, the bars of a time range as one array ordered by time, then id.

    The range bounds each array: at most one element per stored row of that
    symbol in the range.
    """
    rows = in_range(bars, "window_start", start, end)
    elem = F.struct(F.col("window_start").alias("timestamp"), F.col("id").alias("_id"),
                    F.col("avg_price").alias("price"), F.col("total_volume").alias("volume"))
    data = F.transform(F.array_sort(F.collect_list(elem)),
                       lambda e: F.struct(e["timestamp"].alias("timestamp"),
                                          e["price"].alias("price"),
                                          e["volume"].alias("volume")))
    return rows.groupBy("symbol").agg(data.alias("data"))


def rollup_bars(bars: DataFrame, width_minutes: int = 60, time_col: str = "window_start",
                bucket_col: str = "bucket") -> DataFrame:
    """Roll bars up to ``width_minutes`` buckets of their start time (epoch-aligned, UTC).

    avg_price is the mean of the bars' averages, max and min of their highs
    and lows, and total_volume the sum as stored: overlapping five-minute bars
    count each tick's volume about five times, which is the documented
    definition of the rollup.
    """
    bucket = F.window(time_col, f"{width_minutes} minutes").start
    return (bars.groupBy("symbol", bucket.alias(bucket_col))
            .agg(F.avg("avg_price").alias("avg_price"), F.max("max_price").alias("max_price"),
                 F.min("min_price").alias("min_price"),
                 F.sum("total_volume").alias("total_volume")))


def dedup_latest_insert(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per ``key``: the greatest created_at (nulls lowest), then the greatest id."""
    marked = df.withColumn("_has_created", F.col("created_at").isNotNull())
    return (latest_per_key(marked, key, ["_has_created", "created_at", "id"])
            .drop("_has_created"))
