"""Price and volume bars over ticks.

Bars are event-time windows aligned to the epoch, computed with
``F.window`` so the same plan runs in batch and in Structured Streaming.
The average price is exact: prices are summed as whole cents and divided
once, so a flat run averages to exactly its price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import PRICE_SCALE, exact_mean, interval_micros, price_sums, summed_again

BAR_COLUMNS = ("symbol", "window_start", "window_end", "avg_price", "max_price",
               "min_price", "total_volume", "trade_count", "ma_5min")


def bar_measures(price: str = "price", volume: str = "volume", scale: int = PRICE_SCALE) -> list:
    """Aggregates of one bar: exact mean, high, low, volume sum and tick count."""
    count = F.count(price)
    return [
        exact_mean(price_sums(F.col(price), scale), count, scale).alias("avg_price"),
        F.max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        F.sum(volume).alias("total_volume"),
        count.alias("trade_count"),
    ]


def sliding_bars(ticks: DataFrame, size: str = "5 minutes", slide: str = "1 minute",
                 time_col: str = "timestamp", scale: int = PRICE_SCALE) -> DataFrame:
    """One bar per symbol and non-empty sliding window ``[window_start, window_end)``.

    Each tick lands in ``size / slide`` windows. ``ma_5min`` is the bar's own
    average, as the stored table defines it; see :func:`trailing_moving_average`
    for a real trailing average.

    In batch, ticks are first combined per symbol and slide (one row per
    symbol and minute, however busy the symbol), and only those partial bars
    are spread over the windows they belong to and combined again, so each
    tick is hashed once rather than once per window. Streams use
    ``F.window`` directly, which the streaming state store understands. Both
    group by symbol and window, so a busy symbol spreads over many tasks.
    """
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    if (ticks.isStreaming or not size_us or not slide_us or size_us % slide_us
            or slide_us % 1_000_000):
        window = F.window(time_col, size, slide) if slide != size else F.window(time_col, size)
        return (ticks.groupBy(F.col("symbol"), window.alias("window"))
                .agg(*bar_measures(scale=scale))
                .select("symbol",
                        F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"),
                        "avg_price", "max_price", "min_price", "total_volume", "trade_count",
                        F.col("avg_price").alias("ma_5min")))
    per_slide = (ticks.groupBy("symbol", F.window(time_col, slide).start.alias("_slot"))
                 .agg(*[c.alias(name) for name, c in price_sums(F.col("price"), scale).items()],
                      F.count("price").alias("_n"), F.max("price").alias("_hi"),
                      F.min("price").alias("_lo"), F.sum("volume").alias("_v")))
    slide_s = slide_us // 1_000_000
    offsets = F.array(*[F.lit(i * slide_s) for i in range(size_us // slide_us)])
    spread = (per_slide.withColumn("_off", F.explode(offsets))
              .withColumn("window_start", F.col("_slot") - F.make_dt_interval(secs=F.col("_off"))))
    return (spread.groupBy("symbol", "window_start")
            .agg(exact_mean(summed_again(), F.sum("_n"), scale).alias("avg_price"),
                 F.max("_hi").alias("max_price"), F.min("_lo").alias("min_price"),
                 F.sum("_v").alias("total_volume"), F.sum("_n").alias("trade_count"))
            .select("symbol", "window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(size_us // 1_000_000)))
                    .alias("window_end"),
                    "avg_price", "max_price", "min_price", "total_volume", "trade_count",
                    F.col("avg_price").alias("ma_5min")))


def tumbling_bars(ticks: DataFrame, size: str = "1 hour", time_col: str = "timestamp",
                  bucket_col: str = "bucket", scale: int = PRICE_SCALE) -> DataFrame:
    """One bar per symbol and clock bucket, each tick in exactly one bucket (true volume)."""
    return (ticks.groupBy(F.col("symbol"), F.window(time_col, size).alias("window"))
            .agg(*bar_measures(scale=scale))
            .select("symbol", F.col("window.start").alias(bucket_col),
                    "avg_price", "max_price", "min_price", "total_volume", "trade_count"))


def trailing_moving_average(bars: DataFrame, span_minutes: int = 5, slide_minutes: int = 1,
                            avg_col: str = "avg_price", out_col: str = "ma_5min") -> DataFrame:
    """Replace ``ma_5min`` with the mean ``avg_price`` of the symbol's bars starting
    within the last ``span_minutes`` (the bar itself included, missing minutes skipped).

    Windows look at one symbol and hour, so a symbol holding a third of the data
    does not land in one task; bars from the end of an hour are copied to the
    next, where they count as well. The mean is the bar's own average plus the
    mean difference from it, so a flat run gives exactly its price. Of repeated
    bars the greatest stays.
    """
    reach = (span_minutes // slide_minutes - 1) * slide_minutes * 60
    columns = [c for c in bars.columns if c != out_col]
    nearby = (bars.select("symbol", F.unix_seconds("window_start").alias("_at"), F.struct(*columns).alias("_bar"))
              .withColumn("_hour", F.explode_outer(F.sequence(_hour(F.col("_at")), _hour(F.col("_at") + reach)))))
    ordered = Window.partitionBy("symbol", "_hour").orderBy("_at")
    framed = nearby.select(
        "_at", "_hour",
        F.collect_list(F.struct(F.col("_bar")[avg_col].alias("_a"))).over(ordered.rangeBetween(-reach, 0)).alias("_frame"),
        F.max("_bar").over(ordered.rangeBetween(0, 0)).alias("_bar"),
        (F.row_number().over(ordered) == F.rank().over(ordered)).alias("_once"))
    own = F.col("_bar")[avg_col]
    deviation = F.aggregate("_frame", F.lit(0.0), lambda acc, x: acc + (x["_a"] - own))
    return (framed.filter(F.col("_once") & _hour(F.col("_at")).eqNullSafe(F.col("_hour")))
            .select("_bar.*", (own + deviation / F.size("_frame")).alias(out_col)))


def _hour(second: Column) -> Column:
    """The number of the hour that an epoch second lies in."""
    return F.floor(second / 3600)
