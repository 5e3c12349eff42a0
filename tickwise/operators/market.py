"""Reports on prices and alerts: daily prices, volume by price level, and how good breakouts were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import BEARISH, BULLISH, NEUTRAL, PRICE_SCALE, direction, price_units
from tickwise.operators.ordering import latest_per_key, with_previous
from tickwise.operators.signals import pack_order

HORIZONS = (5, 15, 60)


def price_level(price: Column) -> Column:
    """A price cut to its first three significant digits: 41234.56 gives 41200, 60.45 gives 60.4.

    The digits are cut from the price as written, so no rounding gets in.
    """
    text = F.abs(price).cast("string")
    whole = F.regexp_extract(text, r"^(\d{3,})\.", 1)
    small = F.regexp_extract(text, r"^([1-9]\d\.\d|[1-9]\.\d{1,2}|0\.0*[1-9]?\d{0,2})", 1)
    power = F.concat(F.regexp_extract(text, r"^(\d\.\d{1,2})", 1), F.lit("E"), F.substring_index(text, "E", -1))
    cut = F.when(text.contains("E"), power).when(whole != "", F.rpad(F.substring(whole, 1, 3), F.length(whole), F.lit("0"))).otherwise(small)
    return F.when(price < 0, -cut.cast("double")).otherwise(cut.cast("double"))


def volume_profile(ticks: DataFrame) -> DataFrame:
    """Traded volume and number of ticks per symbol, UTC day and price level."""
    return ticks.groupBy("symbol", F.to_date("timestamp").alias("day"), price_level(F.col("price")).alias("price_level")).agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("trade_count"))


def daily_report(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and volume-weighted price per symbol and day, and the change since the last close.

    First and last ticks follow time, partition and offset. As in
    :func:`tickwise.operators.signals.minute_summary`, each partition's are
    found before the shuffle, per hour, with the order packed into one long. Price times
    volume adds up exactly for usual prices, as whole numbers.
    """
    order = pack_order(F.pmod(F.unix_seconds("timestamp"), F.lit(3600)), F.col("offset"), 50)
    units = price_units(F.col("price"))
    exact = (units.cast("decimal(19,0)") * F.col("volume").cast("decimal(19,0)")).cast("decimal(38,0)")
    parts = ticks.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("_hour"), "partition").agg(
        F.min_by("price", order).alias("_open"), F.min(order).alias("_first"), F.max_by("price", order).alias("_close"), F.max(order).alias("_last"),
        F.max("price").alias("_high"), F.min("price").alias("_low"), F.sum("volume").alias("_volume"),
        F.sum(exact).alias("_exact"), F.sum(F.when(units.isNull(), F.col("price") * F.col("volume"))).alias("_rest"))

    def across(packed: str) -> Column:
        return pack_order(F.unix_seconds("_hour") + F.shiftright(packed, 50), F.col("partition").cast("long"), 24)

    value = F.coalesce(F.sum("_exact").cast("double") / F.lit(float(10 ** PRICE_SCALE)), F.lit(0.0)) + F.coalesce(F.sum("_rest"), F.lit(0.0))
    days = parts.groupBy("symbol", F.to_date("_hour").alias("day")).agg(
        F.min_by("_open", across("_first")).alias("open_price"), F.max("_high").alias("high_price"), F.min("_low").alias("low_price"),
        F.max_by("_close", across("_last")).alias("close_price"), F.sum("_volume").alias("total_volume"),
        F.when(F.sum("_volume") != 0, value / F.sum("_volume")).alias("vwap"))
    # One row per symbol and day is left, so a symbol's rows are bounded by the calendar.
    previous = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("day"))
    return (days.withColumn("previous_close", previous)
            .withColumn("change", F.when(F.col("previous_close") != 0, F.col("close_price") / F.col("previous_close") - 1)))


def breakout_outcomes(alerts: DataFrame, bars: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """For each alert and number of minutes, the price so much later and whether it moved as signalled.

    Each alert meets the bar of its symbol that starts exactly that much later;
    without one, price and ``hit`` are null. One row per symbol and time is expected on both sides.
    """
    ahead = (alerts.select("symbol", "timestamp", "signal", "current_price", F.explode(F.array(*map(F.lit, horizons))).alias("minutes"))
             .withColumn("_at", F.col("timestamp") + F.make_dt_interval(mins=F.col("minutes"))))
    later = bars.select("symbol", F.col("window_start").alias("_at"), F.col("avg_price").alias("later_price"))
    hit = F.when(F.col("signal") == BULLISH, F.col("later_price") > F.col("current_price")).otherwise(F.col("later_price") < F.col("current_price"))
    return ahead.join(later, ["symbol", "_at"], "left").select("symbol", "timestamp", "minutes", "signal", "current_price", "later_price", hit.alias("hit"))


def hit_rates(outcomes: DataFrame) -> DataFrame:
    """Share of hits per signal and horizon among the alerts whose later price is known."""
    return outcomes.where("hit is not null").groupBy("signal", "minutes").agg(
        F.count(F.lit(1)).alias("alerts"), F.avg(F.col("hit").cast("int")).alias("hit_rate"))


def market_breadth(bars: DataFrame) -> DataFrame:
    """How many symbols were bullish, bearish and neutral at each time at which any bar starts.

    A symbol keeps the trend of its last bar until its next one. Only changes
    of trend are counted per time; sums over the times, first in each day and
    then over the days, give the state of the market.
    """
    trends = latest_per_key(bars.select("symbol", "window_start", "id", direction(F.col("avg_price"), F.col("ma_5min")).alias("trend")), ["symbol", "window_start"], ["id"])
    turns = with_previous(trends, "symbol", ["window_start"], {"before": "trend"}, F.date_trunc("hour", "window_start"))
    names = {"bullish": BULLISH, "bearish": BEARISH, "neutral": NEUTRAL}

    def change(trend: str) -> Column:
        return F.sum((F.col("trend") == trend).cast("long") - F.coalesce((F.col("before") == trend).cast("long"), F.lit(0)))

    times = turns.groupBy(F.col("window_start").alias("timestamp")).agg(*[change(t).alias(n) for n, t in names.items()]).withColumn("_day", F.to_date("timestamp"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = times.groupBy("_day").agg(*[F.sum(n).alias(n) for n in names]).select("_day", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in names])
    today = Window.partitionBy("_day").orderBy("timestamp")
    return times.join(days, "_day").select("timestamp", *[(F.col(f"_{n}") + F.sum(n).over(today)).alias(n) for n in names])


def market_beta(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """How closely and how strongly each symbol's moves follow the mean move of all others at the same time.

    A move is the relative change since the bar that starts so many minutes
    earlier. The others' mean comes from the sum and number of all moves of that
    time. One row per symbol and time is expected.
    """
    prices = bars.select("symbol", "window_start", "avg_price")
    earlier = prices.select("symbol", (F.col("window_start") + F.make_dt_interval(mins=F.lit(minutes))).alias("window_start"), F.col("avg_price").alias("_before"))
    moves = prices.join(earlier.where("_before != 0"), ["symbol", "window_start"]).select("symbol", "window_start", (F.col("avg_price") / F.col("_before") - 1).alias("_own"))
    totals = moves.groupBy("window_start").agg(F.sum("_own").alias("_all"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    pairs = moves.join(totals, "window_start").withColumn("_market", (F.col("_all") - F.col("_own")) / (F.col("_n") - 1))
    together, market, own = F.covar_pop("_own", "_market"), F.var_pop("_market"), F.var_pop("_own")
    return pairs.groupBy("symbol").agg(F.count(F.lit(1)).alias("moves"), F.when(market != 0, together / market).alias("beta"),
                                       F.when(market * own != 0, together / F.sqrt(market) / F.sqrt(own)).alias("correlation"))
