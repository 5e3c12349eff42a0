"""Technical indicators over minute bars: exponential averages, RSI, MACD, Bollinger bands
and a next-bar price forecast.

Periods are minutes: a bar's weight decays by ``1 - alpha`` per minute, so a
gap in trading decays an average as the elapsed time says. Exponential
averages are linear recurrences, computed here without a per-symbol task:

1. inside each (symbol, hour) a running sum of decay-weighted values
   (a window over that small partition);
2. per (symbol, hour) one summary row, and a carry from earlier hours
   computed per symbol over those summary rows (one row per hour);
3. a join on (symbol, hour) adds the carry back.

The averages are adjusted (weights normalised, like pandas ``ewm(adjust=True)``),
so the first bar's average is its own value.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MINUTES = 60


def _carry(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per symbol, the decayed sums of all earlier hours at the start of each hour."""
    pdf = pdf.sort_values("_bucket")
    decay = pdf["_d"].iloc[0]
    num = np.zeros(len(pdf))
    den = np.zeros(len(pdf))
    end_num = end_den = 0.0
    prev_end = None
    for i, (b, n, d) in enumerate(zip(pdf["_bucket"], pdf["_num"], pdf["_den"])):
        start = b * BUCKET_MINUTES
        if prev_end is not None:
            gap = decay ** (start - prev_end)
            num[i], den[i] = end_num * gap, end_den * gap
        end_num = num[i] * decay ** BUCKET_MINUTES + n
        end_den = den[i] * decay ** BUCKET_MINUTES + d
        prev_end = start + BUCKET_MINUTES
    return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(), "_bucket": pdf["_bucket"].to_numpy(),
                         "_cnum": num, "_cden": den})


def ema(df: DataFrame, value: str, alpha: float, out: str, time_col: str = "window_start",
        key: str = "symbol", materialize: bool = False, number: str | None = None) -> DataFrame:
    """Add ``out``, the adjusted exponential moving average of ``value`` per ``key``.

    ``df`` must hold at most one row per key and minute of ``time_col``. Weights
    decay per minute, or per row if ``number`` names each key's row numbers. The
    input feeds two branches (running sums and hour summaries); with
    ``materialize`` it is first checkpointed to the session's checkpoint
    folder, so chained averages do not recompute their inputs per branch.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    if materialize:
        df = df.checkpoint()
    d = 1.0 - alpha
    minute = F.col(number) if number else (F.unix_timestamp(time_col) / 60).cast("bigint")
    bucket = F.floor(minute / BUCKET_MINUTES)
    base = df.withColumn("_m", minute).withColumn("_bucket", bucket)
    offset = F.col("_m") - F.col("_bucket") * BUCKET_MINUTES
    inner = (Window.partitionBy(key, "_bucket").orderBy("_m")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lifted = F.col(value) * F.pow(F.lit(d), -offset)
    weight = F.pow(F.lit(d), -offset)
    with_run = (base.withColumn("_rnum", F.sum(lifted).over(inner))
                .withColumn("_rden", F.sum(weight).over(inner)))
    to_end = F.pow(F.lit(d), F.lit(BUCKET_MINUTES) - offset)
    summary = (base.groupBy(key, "_bucket")
               .agg(F.sum(F.col(value) * to_end).alias("_num"), F.sum(to_end).alias("_den"))
               .withColumn("_d", F.lit(d)))
    carry = summary.groupBy(key).applyInPandas(
        _carry, "symbol string, _bucket long, _cnum double, _cden double")
    joined = with_run.join(carry, [key, "_bucket"], "left")
    scale = F.pow(F.lit(d), offset)
    num = (F.col("_cnum") + F.col("_rnum")) * scale
    den = (F.col("_cden") + F.col("_rden")) * scale
    return joined.withColumn(out, num / den).drop("_m", "_bucket", "_rnum", "_rden", "_cnum",
                                                  "_cden")


def number_bars(bars: DataFrame, out: str = "bar_number") -> DataFrame:
    """Add each symbol's running bar number in time order, counted day by day so that no task holds a whole symbol."""
    dated = bars.withColumn("_day", F.to_date("window_start"))
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("symbol", "_day").count().select(
        "symbol", "_day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("symbol", "_day").orderBy("window_start"))
    return (dated.withColumn("_own", own).join(days, ["symbol", "_day"])
            .withColumn(out, F.col("_before") + F.col("_own")).drop("_day", "_own", "_before"))


def rsi(bars: DataFrame, periods: int = 14, price: str = "avg_price") -> DataFrame:
    """Relative strength index: 100 - 100 / (1 + avg gain / avg loss), Wilder's smoothing
    (alpha = 1 / periods) of the bar-to-bar price changes. 100 when there are no losses,
    null before a symbol's second bar or when the price never moved."""
    from tickwise.operators.signals import bars_with_previous

    prev = bars_with_previous(bars.withColumn("ma_5min", F.col(price)))
    change = prev.withColumn("_chg", F.col(price) - F.col("prev_price")).filter(
        F.col("_chg").isNotNull())
    change = (change.withColumn("_gain", F.greatest(F.col("_chg"), F.lit(0.0)))
              .withColumn("_loss", F.greatest(-F.col("_chg"), F.lit(0.0))))
    change = number_bars(change)
    alpha = 1.0 / periods
    out = ema(ema(change, "_gain", alpha, "avg_gain", materialize=True, number="bar_number"), "_loss", alpha,
              "avg_loss", materialize=True, number="bar_number")
    value = (F.when(F.col("avg_loss") > 0,
                    100 - 100 / (1 + F.col("avg_gain") / F.col("avg_loss")))
             .when(F.col("avg_gain") > 0, F.lit(100.0)))
    return out.select("symbol", "window_start", F.col(price).alias("price"), "avg_gain",
                      "avg_loss", value.alias("rsi"))


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9,
         price: str = "avg_price") -> DataFrame:
    """MACD line (fast EMA minus slow EMA), its signal line (EMA of the MACD) and histogram."""
    a = ema(number_bars(bars), price, 2.0 / (fast + 1), "ema_fast", materialize=True, number="bar_number")
    a = ema(a, price, 2.0 / (slow + 1), "ema_slow", materialize=True, number="bar_number")
    a = a.withColumn("macd", F.col("ema_fast") - F.col("ema_slow"))
    a = ema(a, "macd", 2.0 / (signal + 1), "signal", materialize=True, number="bar_number")
    return a.select("symbol", "window_start", F.col(price).alias("price"), "ema_fast", "ema_slow",
                    "macd", "signal", (F.col("macd") - F.col("signal")).alias("histogram"))


def bollinger(bars: DataFrame, periods: int = 20, width: float = 2.0,
              price: str = "avg_price") -> DataFrame:
    """Bollinger bands: the mean of the bars starting in the last ``periods`` minutes,
    plus and minus ``width`` population standard deviations.

    Each bar is sent to the ``periods`` minutes it covers and gathered there
    by (symbol, minute), so no symbol needs a task of its own.
    """
    offsets = F.array(*[F.lit(i * 60) for i in range(periods)])
    spread = (bars.select("symbol", "window_start", F.col(price).alias("_p"))
              .withColumn("_off", F.explode(offsets))
              .select("symbol", (F.col("window_start") + F.make_dt_interval(secs=F.col("_off")))
                      .alias("window_start"), "_off", "_p"))
    stats = (spread.groupBy("symbol", "window_start")
             .agg(F.max(F.when(F.col("_off") == 0, F.col("_p"))).alias("price"),
                  F.avg("_p").alias("middle"), F.stddev_pop("_p").alias("_sd"),
                  F.count("_p").alias("bars"))
             .filter(F.col("price").isNotNull()))
    return stats.select("symbol", "window_start", "price", "middle",
                        (F.col("middle") + width * F.col("_sd")).alias("upper"),
                        (F.col("middle") - width * F.col("_sd")).alias("lower"), "bars")


def forecast_next(bars: DataFrame, lookback_minutes: int = 30, price: str = "avg_price",
                  slide_minutes: int = 1) -> DataFrame:
    """Each symbol's next bar price from a least-squares line through its bars of the last
    ``lookback_minutes`` before its newest bar, evaluated one slide after it.

    One row per symbol: the newest bar time, the forecast time and price, the
    fitted slope per minute and the number of bars used. With one bar, or all
    bars at one time, the forecast is the newest price.
    """
    newest = bars.groupBy("symbol").agg(F.max("window_start").alias("_last"))
    recent = (bars.join(newest, "symbol")
              .filter(F.col("window_start") > F.col("_last")
                      - F.make_dt_interval(mins=F.lit(lookback_minutes))))
    x = (F.unix_timestamp("window_start") - F.unix_timestamp("_last")) / 60.0
    y = F.col(price)
    fit = recent.groupBy("symbol", "_last").agg(
        F.count(y).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
        F.max_by(y, F.col("window_start")).alias("_latest"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    step = float(slide_minutes)
    predicted = F.coalesce(intercept + slope * F.lit(step), F.col("_latest"))
    return fit.select("symbol", F.col("_last").alias("last_bar"),
                      (F.col("_last") + F.make_dt_interval(mins=F.lit(slide_minutes)))
                      .alias("forecast_time"),
                      predicted.alias("forecast_price"), F.coalesce(slope, F.lit(0.0)).alias("slope"),
                      F.col("n").alias("bars_used"))
