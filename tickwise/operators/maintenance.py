"""Upkeep of the stored tables: incremental rollups, idempotent appends, retention, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.serving import rollup_bars


def missing_bars(new_bars: DataFrame, stored: DataFrame, key: tuple[str, ...] = ("symbol", "window_start"),
                 time_col: str = "window_start") -> DataFrame:
    """New bars whose key the stored table does not hold yet: the rows to append.

    The stored side is first cut to the time span of the new bars, which on a
    day-partitioned table prunes to those days, then anti-joined on the key.
    """
    span = new_bars.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    existing = stored
    if span["lo"] is not None:
        lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
        if "dt" in stored.columns:
            existing = existing.filter(F.col("dt").between(F.to_date(lo), F.to_date(hi)))
        existing = existing.filter(F.col(time_col).between(lo, hi))
    existing = existing.select(*key)
    return new_bars.join(existing, list(key), "left_anti")


def touched_days(bars: DataFrame, since: str, created_col: str = "created_at",
                 time_col: str = "window_start") -> DataFrame:
    """UTC days of ``time_col`` holding bars inserted at or after ``since`` (or with no insert time)."""
    fresh = F.col(created_col).isNull() | (F.col(created_col) >= F.to_timestamp(F.lit(since)))
    return bars.filter(fresh).select(F.to_date(time_col).alias("dt")).distinct()


def rollup_days(bars: DataFrame, days: DataFrame, width_minutes: int = 60,
                time_col: str = "window_start", max_broadcast_days: int = 100_000) -> DataFrame:
    """The rollup of every bar that falls on one of ``days``, with its ``dt``.

    A day list is bounded by the calendar, so it is broadcast after its size
    is checked, and the bars are cut to those days by a semi join.
    """
    if days.count() <= max_broadcast_days:
        days = F.broadcast(days)
    dated = bars.withColumn("dt", F.to_date(time_col)).join(days, "dt", "left_semi")
    return rollup_bars(dated, width_minutes).withColumn("dt", F.to_date("bucket"))


def retained(df: DataFrame, keep_days: int, as_of: str, time_col: str = "window_start",
             day_col: str = "dt") -> DataFrame:
    """Rows on or after the cut-off day, ``to_date(as_of) - keep_days``; whole days only."""
    cut = F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), keep_days)
    day = F.col(day_col) if day_col in df.columns else F.to_date(time_col)
    return df.filter(day >= cut)


def rollup_bars_by_day(bars: DataFrame, width_minutes: int = 60) -> DataFrame:
    """The rollup of all bars with the ``dt`` of each bucket, ready for a day-partitioned table."""
    return rollup_bars(bars, width_minutes).withColumn("dt", F.to_date("bucket"))


def refresh_rollup(bars: DataFrame, table: str, since: str, width_minutes: int = 60) -> DataFrame:
    """Bring a day-partitioned rollup table up to date with bars inserted since ``since``.

    Only the days touched by those bars (or by bars with no insert time) are
    recomputed, from all bars of those days, and written with dynamic
    partition overwrite; other days' files are left alone. Returns the days
    that were rewritten.
    """
    from tickwise.operators.storage import write_partitioned

    days = touched_days(bars, since).persist()
    write_partitioned(rollup_days(bars, days, width_minutes), table, "bucket")
    return days
