"""Trading signals: minute breakouts, trend labels, crosses and volume alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import NEUTRAL, PRICE_SCALE, direction, exact_mean, interval_micros, price_sums, summed_again
from tickwise.operators.ordering import with_previous

# Alert type names of the rule alerts.
GOLDEN_CROSS, DEATH_CROSS, HIGH_VOLUME = "golden_cross", "death_cross", "high_volume"

# Default volume above which a bar raises a high-volume alert.
VOLUME_THRESHOLD = 1_000_000


def minute_summary(ticks: DataFrame, size: str = "1 minute", time_col: str = "timestamp",
                   order: tuple[str, ...] = ("timestamp", "partition", "offset"),
                   scale: int = PRICE_SCALE) -> DataFrame:
    """Per symbol and minute: the last tick's price, the exact mean price and the tick count.

    "Last" is the greatest ``order`` tuple (event time, then partition and
    offset), so ticks in the same second are ordered by their position in the
    topic rather than by arrival in a task.

    In batch the ordering is split so both steps are hash aggregates: first
    per (symbol, minute, partition) the tick with the greatest (second,
    offset), packed into one long; then per (symbol, minute) the partition
    with the greatest (second, partition). A symbol's messages share one
    partition, so the first step already leaves about one row per bar before
    the shuffle. A struct ordering key would instead force a sort-based
    aggregate over every tick. Streams keep the single-step form.
    """
    sums = price_sums(F.col("price"), scale)
    count = F.count("price")
    window = F.window(time_col, size)
    window_seconds = (interval_micros(size) or 0) // 1_000_000
    split = (not ticks.isStreaming and tuple(order) == (time_col, "partition", "offset")
             and 0 < window_seconds <= 2 ** 20)
    if not split:
        summary = (ticks.groupBy("symbol", window.alias("window"))
                   .agg(F.max_by("price", F.struct(*order)).alias("current_price"),
                        exact_mean(sums, count, scale).alias("window_avg"),
                        count.alias("tick_count")))
    else:
        sec_bits = max(1, (window_seconds - 1).bit_length())
        # windows are aligned to the epoch, so the second within the window is a modulus
        second = F.pmod(F.unix_seconds(time_col), F.lit(window_seconds))
        in_part = pack_order(second, F.col("offset"), 63 - sec_bits - 1)
        per_part = (ticks.groupBy("symbol", window.alias("window"), "partition")
                    .agg(F.max_by("price", in_part).alias("_last"),
                         F.max(in_part).alias("_key"), *[c.alias(name) for name, c in sums.items()],
                         count.alias("_n")))
        last_second = F.shiftright(F.col("_key"), 63 - sec_bits - 1)
        across = pack_order(last_second, F.col("partition").cast("long") + F.lit(2 ** 31), 32)
        summary = (per_part.groupBy("symbol", "window")
                   .agg(F.max_by("_last", across).alias("current_price"),
                        exact_mean(summed_again(), F.sum("_n"), scale).alias("window_avg"),
                        F.sum("_n").alias("tick_count")))
    return summary.select("symbol", F.col("window.start").alias("timestamp"),
                          "current_price", "window_avg", "tick_count")


def pack_order(high: F.Column, low: F.Column, low_bits: int) -> F.Column:
    """One long ordered like the pair ``(high, low)``, for ``0 <= low < 2**low_bits``.

    A ``low`` outside that range stops the query instead of misordering.
    """
    ok = low.between(0, 2 ** low_bits - 1)
    return F.when(ok, F.shiftleft(high.cast("long"), low_bits) + low.cast("long")).otherwise(
        F.raise_error(F.lit(f"ordering value outside 0 .. 2^{low_bits}-1")).cast("long"))


def breakouts(summary: DataFrame) -> DataFrame:
    """Minutes whose last price is above (BULLISH) or below (BEARISH) the minute's mean.

    Equal minutes, including every one-tick minute, give no row.
    """
    return (summary.withColumn("signal", direction(F.col("current_price"), F.col("window_avg")))
            .filter(F.col("signal") != NEUTRAL)
            .select("symbol", "timestamp", "current_price", "window_avg", "signal"))


def with_trend(bars: DataFrame, price: str = "avg_price", ma: str = "ma_5min",
               out: str = "trend") -> DataFrame:
    """Label each bar BULLISH, BEARISH or NEUTRAL by price against moving average."""
    return bars.withColumn(out, direction(F.col(price), F.col(ma)))


def bars_with_previous(bars: DataFrame, order: tuple[str, ...] = ("window_start", "id"),
                       bucket: str = "1 hour") -> DataFrame:
    """Add ``prev_price`` and ``prev_ma``: the symbol's previous bar in ``order``, however old."""
    hour = F.window(order[0], bucket).start
    return with_previous(bars, "symbol", list(order),
                         {"prev_price": "avg_price", "prev_ma": "ma_5min"}, hour)


def golden_condition() -> F.Column:
    return (F.col("prev_price") <= F.col("prev_ma")) & (F.col("avg_price") > F.col("ma_5min"))


def death_condition() -> F.Column:
    return (F.col("prev_price") >= F.col("prev_ma")) & (F.col("avg_price") < F.col("ma_5min"))


def crosses(bars_prev: DataFrame, kind: str = "golden") -> DataFrame:
    """Cross events from bars carrying ``prev_price`` and ``prev_ma``.

    Golden: the price leaves or stays below-or-at the MA and ends above it.
    Death mirrors it. Reaching equality does not count; leaving it does.
    """
    cond = golden_condition() if kind == "golden" else death_condition()
    return bars_prev.filter(cond).select(
        "symbol", F.col("window_start").alias("cross_time"),
        F.col("avg_price").alias("price_at_cross"), F.col("ma_5min").alias("ma_at_cross"))


def high_volume(bars: DataFrame, threshold: int = VOLUME_THRESHOLD) -> DataFrame:
    """Bars whose total volume is strictly above ``threshold``."""
    return bars.filter(F.col("total_volume") > F.lit(threshold))


def rule_alerts(bars_prev: DataFrame, threshold: int = VOLUME_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Golden, death and high-volume alerts as ``symbol, type, price, timestamp``, after the columns in ``keep``.

    One bar can raise several types. A single pass tags each bar with the
    array of its types and explodes it, instead of a union of three scans.
    """
    types = F.filter(F.array(
        F.when(golden_condition(), F.lit(GOLDEN_CROSS)),
        F.when(death_condition(), F.lit(DEATH_CROSS)),
        F.when(F.col("total_volume") > F.lit(threshold), F.lit(HIGH_VOLUME))),
        lambda t: t.isNotNull())
    return (bars_prev.select(*keep, "symbol", F.explode(types).alias("type"),
                             F.col("avg_price").alias("price"),
                             F.col("window_start").alias("timestamp")))


def alert_message(symbol: str = "symbol", signal: str = "signal",
                  price: str = "current_price") -> F.Column:
    """One-line notification text: symbol, signal word and the price to two decimals."""
    return F.format_string("%s %s breakout at %.2f", F.col(symbol), F.col(signal),
                           F.col(price))


def rule_alert_message(symbol: str = "symbol", kind: str = "type", price: str = "price") -> F.Column:
    """One-line text of a rule alert: golden cross, death cross or high volume, with the price."""
    label = (F.when(F.col(kind) == GOLDEN_CROSS, F.lit("golden cross (price rose above its average)"))
             .when(F.col(kind) == DEATH_CROSS, F.lit("death cross (price fell below its average)"))
             .when(F.col(kind) == HIGH_VOLUME, F.lit("unusual volume"))
             .otherwise(F.col(kind)))
    return F.format_string("%s %s at %.2f", F.col(symbol), label, F.col(price))
