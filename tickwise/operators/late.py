"""Late ticks: bars kept as sums that can be merged, and their repair.

A tick is late for a window if its message arrived more than a grace period
after the window's end. The stored bars keep the sums of their timely ticks, so
a repair merges only the late ones into them and never reads a window's ticks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import exact_mean, price_sums, summed_again
from tickwise.operators.ordering import with_running_max
from tickwise.session import work_path
from tickwise.sources import versions

SUMS = ("_units", "_decimals", "_doubles", "_high", "_low", "_volume", "_count")
BAR = ("symbol", "window_start", "window_end", "avg_price", "max_price", "min_price", "total_volume", "trade_count", "late_count")
MINUTES = 5


def window_sums(ticks: DataFrame, grace_minutes: int = 1, arrived: str = "arrived_at") -> DataFrame:
    """Sums of the timely and of the late ticks (``late``) of each symbol and five-minute window.

    A tick lies in five windows and may be late for the first few only. Ticks
    are added up per minute and number of such windows before they are spread.
    """
    minute = F.date_trunc("minute", "timestamp")
    delay = F.unix_micros(arrived) - F.unix_micros(minute) - grace_minutes * 60_000_000  # after the minute's start
    # The window that starts k minutes before the tick's minute ends 5 - k minutes after that minute's start.
    late_windows = F.least(F.lit(MINUTES), F.greatest(F.lit(0), F.ceil(delay / 60_000_000) - 1)).cast("int")
    per_minute = ticks.groupBy("symbol", minute.alias("_minute"), late_windows.alias("_late")).agg(
        *[c.alias(name) for name, c in price_sums(F.col("price")).items()], F.max("price").alias("_high"), F.min("price").alias("_low"),
        F.sum("volume").alias("_volume"), F.count(F.lit(1)).alias("_count"))
    spread = (per_minute.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(MINUTES - 1))))
              .withColumn("window_start", F.col("_minute") - F.make_dt_interval(mins=F.col("_back")))
              .withColumn("late", F.col("_back") >= MINUTES - F.col("_late")))
    return spread.groupBy("symbol", "window_start", "late").agg(*_added())


def _added() -> list:
    return [*[c.alias(name) for name, c in summed_again().items()], F.max("_high").alias("_high"), F.min("_low").alias("_low"),
            F.sum("_volume").alias("_volume"), F.sum("_count").alias("_count")]


def merged_bars(sums: DataFrame) -> DataFrame:
    """One bar per symbol and window from its timely and late sums, with the timely ones as ``timely``."""
    return (sums.groupBy("symbol", "window_start")
            .agg(exact_mean(summed_again(), F.sum("_count")).alias("avg_price"), F.max("_high").alias("max_price"), F.min("_low").alias("min_price"),
                 F.sum("_volume").alias("total_volume"), F.sum("_count").alias("trade_count"),
                 F.sum(F.when(F.col("late"), F.col("_count")).otherwise(0)).alias("late_count"),
                 F.first(F.when(~F.col("late"), F.struct(*SUMS)), ignorenulls=True).alias("timely"))
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(MINUTES)))
            .select(*BAR, "timely"))


def repair_bars(spark, table: str, late: DataFrame) -> list[str]:
    """Merge the sums of all late ticks so far into the stored bars; returns the days that were rewritten.

    Only days with a window whose number of late ticks has changed are
    written, all in one step for readers. A repair that is run again finds none.
    """
    late = late.withColumn("dt", F.to_date("window_start"))
    touched = [r["dt"] for r in late.select("dt").distinct().collect()]  # bounded by the calendar
    stored = versions.read_days(spark, table).where(F.col("dt").isin(touched))
    known = stored.select("symbol", "window_start", F.col("late_count").alias("_known"))
    changed = late.join(known, ["symbol", "window_start"], "left").where("_count != coalesce(_known, 0)").drop("_known").persist()
    days = sorted(str(r["dt"]) for r in changed.select("dt").distinct().collect())
    if days:
        key = ["symbol", "window_start"]
        same_days = stored.where(F.col("dt").cast("string").isin(days)).drop("dt")
        timely = same_days.join(changed.select(*key), key, "left_semi").where("timely is not null").select(*key, F.lit(False).alias("late"), "timely.*")
        repaired = merged_bars(timely.unionByName(changed.drop("dt")))
        versions.write_days(same_days.join(changed.select(*key), key, "left_anti").unionByName(repaired), table, "window_start", days=days)
    changed.unpersist()
    return days


def watermark_report(ticks: DataFrame, delays: tuple[int, ...] = (1, 5, 15, 60, 360), arrived: str = "arrived_at") -> DataFrame:
    """Per watermark delay (minutes) and day of arrival: all ticks, those with fast clocks, and those that windows miss.

    A tick meets the greatest time of the ticks that arrived before it, less
    the delay. Ticks timed after their own arrival never raise it. ``late``
    ones are missed by at least one of their five windows, ``lost`` ones by
    all. Ticks are counted per moment of arrival first; the running maximum
    is taken over these moments, hour by hour.

    The counts are stored, since they are read twice. That also shows Spark
    their true size: behind parsed messages it takes them for small and sends
    all of them to every executor.
    """
    counts = ticks.groupBy(F.col(arrived).alias("_at"), F.date_trunc("minute", "timestamp").alias("_minute"), (F.col("timestamp") > F.col(arrived)).alias("_ahead")).agg(
        F.count(F.lit(1)).alias("_ticks"), F.max("timestamp").alias("_newest"))
    path = work_path(ticks.sparkSession, "tick_counts")
    counts.write.parquet(path)
    counts = ticks.sparkSession.read.parquet(path)
    moments = counts.groupBy("_at").agg(F.max(F.when(~F.col("_ahead"), F.col("_newest"))).alias("_newest")).withColumn("_topic", F.lit(0))
    marks = with_running_max(moments, "_topic", ["_at"], "_newest", F.date_trunc("hour", "_at"), "_mark").select("_at", "_mark")
    met = (counts.join(marks.hint("merge"), "_at").withColumn("delay_minutes", F.explode(F.array(*map(F.lit, delays))))
           .withColumn("_mark", F.col("_mark") - F.make_dt_interval(mins=F.col("delay_minutes"))))

    def missed(windows_end: int) -> F.Column:
        return F.sum(F.when(F.col("_minute") + F.make_dt_interval(mins=F.lit(windows_end)) <= F.col("_mark"), F.col("_ticks")).otherwise(0))

    return met.groupBy("delay_minutes", F.to_date("_at").alias("day")).agg(
        F.sum("_ticks").alias("ticks"), F.sum(F.when(F.col("_ahead"), F.col("_ticks")).otherwise(0)).alias("ahead"),
        missed(1).alias("late"), missed(MINUTES).alias("lost"))
