"""Queries over the stored bar and alert tables: dashboards, monitoring and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import serving as Q
from tickwise.operators import signals as S
from tickwise.session import read_table, use_utc

# Default parameters of the dashboard and monitoring queries.
RANGE_START, RANGE_END = "2025-05-26 00:00:00", "2025-06-01 23:59:59"
AS_OF = "2025-06-02 00:00:00"
DEFAULT_SYMBOL = "X:QZVTUSD"

TREND_SQL = ("CASE WHEN avg_price > ma_5min THEN 'BULLISH' "
             "WHEN avg_price < ma_5min THEN 'BEARISH' ELSE 'NEUTRAL' END")

LATEST_BARS_CTE = """latest AS (
  SELECT * FROM stock_aggregates
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, id DESC) = 1
)"""

LATEST_SNAPSHOT_SQL = f"""WITH {LATEST_BARS_CTE}
SELECT symbol, window_start AS "timestamp", avg_price AS current_price, ma_5min, total_volume,
       {TREND_SQL} AS trend FROM latest"""

CURRENT_TREND_SQL = f"""WITH {LATEST_BARS_CTE}
SELECT symbol, {TREND_SQL} AS trend, avg_price AS current_price, ma_5min FROM latest"""

LATEST_BAR_SQL = f"""WITH {LATEST_BARS_CTE}
SELECT id, symbol, window_start, window_end, avg_price, max_price, min_price, total_volume,
       trade_count, ma_5min, created_at FROM latest WHERE symbol = '{DEFAULT_SYMBOL}'"""

BAR_TRENDS_SQL = f"""SELECT id, symbol, window_start, avg_price, ma_5min, {TREND_SQL} AS trend
FROM stock_aggregates"""

BARS_WITH_PREVIOUS_SQL = """SELECT id, symbol, window_start, avg_price, ma_5min,
  lag(avg_price) OVER w AS prev_price, lag(ma_5min) OVER w AS prev_ma
FROM stock_aggregates WINDOW w AS (PARTITION BY symbol ORDER BY window_start, id)"""

GOLDEN_CROSSES_SQL = f"""SELECT symbol, window_start AS cross_time, avg_price AS price_at_cross,
  ma_5min AS ma_at_cross FROM ({BARS_WITH_PREVIOUS_SQL})
WHERE prev_price <= prev_ma AND avg_price > ma_5min"""

DEATH_CROSSES_SQL = f"""SELECT symbol, window_start AS cross_time, avg_price AS price_at_cross,
  ma_5min AS ma_at_cross FROM ({BARS_WITH_PREVIOUS_SQL})
WHERE prev_price >= prev_ma AND avg_price < ma_5min"""

GOLDEN_CROSSES_LOOKBACK_SQL = f"""WITH kept AS (
  SELECT * FROM stock_aggregates
  WHERE window_start > TIMESTAMPTZ '{AS_OF}+00' - INTERVAL 24 HOUR
), prev AS (
  SELECT *, lag(avg_price) OVER w AS prev_price, lag(ma_5min) OVER w AS prev_ma
  FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY window_start, id)
)
SELECT symbol, window_start AS cross_time, avg_price AS price_at_cross, ma_5min AS ma_at_cross
FROM prev WHERE prev_price <= prev_ma AND avg_price > ma_5min"""

HIGH_VOLUME_ALERTS_SQL = """SELECT id, symbol, window_start, total_volume, avg_price
FROM stock_aggregates WHERE total_volume > 1000000"""

PRICE_SERIES_SQL = f"""SELECT window_start AS "time", avg_price AS value, symbol AS metric
FROM stock_aggregates
WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
ORDER BY "time\""""

PRICE_VS_MA_SQL = f"""SELECT window_start AS "time", avg_price AS current_price, ma_5min
FROM stock_aggregates WHERE symbol = '{DEFAULT_SYMBOL}'
  AND window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
ORDER BY "time\""""

VOLUME_SERIES_SQL = f"""SELECT window_start AS "time", total_volume AS value, symbol AS metric
FROM stock_aggregates
WHERE window_start BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
ORDER BY "time\""""

PRICE_HISTORY_SQL = f"""SELECT window_start, avg_price, ma_5min, total_volume FROM stock_aggregates
WHERE symbol = '{DEFAULT_SYMBOL}' AND window_start > TIMESTAMPTZ '{AS_OF}+00' - INTERVAL 24 HOUR
ORDER BY window_start DESC"""

TOP_ALERTS_SQL = f"""SELECT "timestamp", symbol, signal, current_price, window_avg FROM breakout_alerts
WHERE "timestamp" BETWEEN TIMESTAMPTZ '{RANGE_START}+00' AND TIMESTAMPTZ '{RANGE_END}+00'
ORDER BY "timestamp" DESC, symbol, id DESC LIMIT 50"""

RECENT_ALERTS_SQL = """SELECT * FROM breakout_alerts ORDER BY "timestamp" DESC, symbol, id DESC LIMIT 10"""

ALERT_HISTORY_SQL = f"""WITH prev AS ({BARS_WITH_PREVIOUS_SQL.replace('avg_price, ma_5min,', 'avg_price, ma_5min, total_volume,', 1)}),
alerts AS (
  SELECT symbol, 'golden_cross' AS type, avg_price AS price, window_start AS "timestamp"
    FROM prev WHERE prev_price <= prev_ma AND avg_price > ma_5min
  UNION ALL
  SELECT symbol, 'death_cross', avg_price, window_start
    FROM prev WHERE prev_price >= prev_ma AND avg_price < ma_5min
  UNION ALL
  SELECT symbol, 'high_volume', avg_price, window_start FROM prev WHERE total_volume > 1000000
)
SELECT * FROM alerts ORDER BY "timestamp" DESC, symbol, type, price LIMIT 10"""

SYMBOL_FRESHNESS_SQL = """SELECT symbol, count(*) AS records, max(window_start) AS latest
FROM stock_aggregates GROUP BY symbol"""

RECORD_COUNT_SQL = f"""SELECT count(*) AS records,
  count(*) FILTER (WHERE window_start > TIMESTAMPTZ '{AS_OF}+00' - INTERVAL 1 HOUR) AS last_hour_records
FROM stock_aggregates"""

HOURLY_ROLLUP_SQL = """SELECT symbol, time_bucket(INTERVAL 1 HOUR, window_start) AS bucket,
  avg(avg_price) AS avg_price, max(max_price) AS max_price, min(min_price) AS min_price,
  sum(total_volume) AS total_volume FROM stock_aggregates GROUP BY 1, 2"""

RESOLUTION_ROLLUP_SQL = """SELECT symbol, time_bucket(INTERVAL 15 MINUTE, window_start) AS bucket,
  avg(avg_price) AS avg_price, max(max_price) AS max_price, min(min_price) AS min_price,
  sum(total_volume) AS total_volume FROM stock_aggregates GROUP BY 1, 2"""

def bars(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "stock_aggregates")


def alerts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "breakout_alerts")


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Latest stored bar per symbol as a snapshot with its trend."""
    return Q.latest_snapshot(bars(spark, base))


def current_trend(spark: SparkSession, base: str) -> DataFrame:
    """Current trend, latest price and moving average of every symbol."""
    return Q.latest_snapshot(bars(spark, base)).select("symbol", "trend", "current_price", "ma_5min")


def latest_bar(spark: SparkSession, base: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The newest stored bar of one symbol, all columns; none when it has no bars."""
    rows = Q.for_symbols(bars(spark, base), symbol)
    return Q.latest_bars(rows)


def bar_trends(spark: SparkSession, base: str) -> DataFrame:
    """Every stored bar labelled by average price against moving average."""
    b = bars(spark, base)
    return S.with_trend(b).select("id", "symbol", "window_start", "avg_price", "ma_5min", "trend")


def bars_with_previous(spark: SparkSession, base: str) -> DataFrame:
    """Each stored bar with the previous bar's average price and moving average."""
    b = bars(spark, base).select("id", "symbol", "window_start", "avg_price", "ma_5min")
    return S.bars_with_previous(b)


def golden_crosses(spark: SparkSession, base: str) -> DataFrame:
    """Every golden cross in the stored bar history."""
    b = bars(spark, base).select("id", "symbol", "window_start", "avg_price", "ma_5min")
    return S.crosses(S.bars_with_previous(b), "golden")


def death_crosses(spark: SparkSession, base: str) -> DataFrame:
    """Every death cross in the stored bar history."""
    b = bars(spark, base).select("id", "symbol", "window_start", "avg_price", "ma_5min")
    return S.crosses(S.bars_with_previous(b), "death")


def golden_crosses_lookback(spark: SparkSession, base: str, symbol: str | None = None,
                            hours: int = 24, as_of: str = AS_OF) -> DataFrame:
    """Golden crosses within a look-back window, filtering before taking the previous bar.

    The first kept bar of a symbol therefore never crosses, as the stored
    table function defines it.
    """
    b = bars(spark, base).select("id", "symbol", "window_start", "avg_price", "ma_5min")
    kept = Q.lookback(Q.for_symbols(b, symbol), "window_start", hours, as_of)
    return S.crosses(S.bars_with_previous(kept), "golden")


def high_volume_alerts(spark: SparkSession, base: str, threshold: int = S.VOLUME_THRESHOLD
                       ) -> DataFrame:
    """Stored bars whose volume is strictly above the threshold."""
    return S.high_volume(bars(spark, base), threshold).select(
        "id", "symbol", "window_start", "total_volume", "avg_price")


def price_series(spark: SparkSession, base: str, start: str = RANGE_START,
                 end: str = RANGE_END) -> DataFrame:
    """Every symbol's bar average over a range, oldest first."""
    rows = Q.in_range(bars(spark, base), "window_start", start, end)
    return rows.select(F.col("window_start").alias("time"), F.col("avg_price").alias("value"),
                       F.col("symbol").alias("metric")).orderBy("time")


def price_vs_ma(spark: SparkSession, base: str, symbol: str = DEFAULT_SYMBOL,
                start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """One symbol's bar average against its moving average over a range, oldest first."""
    rows = Q.in_range(Q.for_symbols(bars(spark, base), symbol), "window_start", start, end)
    return rows.select(F.col("window_start").alias("time"),
                       F.col("avg_price").alias("current_price"), "ma_5min").orderBy("time")


def volume_series(spark: SparkSession, base: str, start: str = RANGE_START,
                  end: str = RANGE_END) -> DataFrame:
    """Every symbol's bar volume over a range, oldest first."""
    rows = Q.in_range(bars(spark, base), "window_start", start, end)
    return rows.select(F.col("window_start").alias("time"), F.col("total_volume").alias("value"),
                       F.col("symbol").alias("metric")).orderBy("time")


def price_history(spark: SparkSession, base: str, symbol: str = DEFAULT_SYMBOL,
                  hours: int = 24, as_of: str = AS_OF, newest_first: bool = True) -> DataFrame:
    """One symbol's bars over the last ``hours``; newest first with volume, or oldest first without."""
    rows = Q.lookback(Q.for_symbols(bars(spark, base), symbol), "window_start", hours, as_of)
    if newest_first:
        return rows.select("window_start", "avg_price", "ma_5min", "total_volume").orderBy(
            F.col("window_start").desc())
    return rows.select("window_start", "avg_price", "ma_5min").orderBy("window_start")


def top_alerts(spark: SparkSession, base: str, start: str = RANGE_START, end: str = RANGE_END,
               limit: int = 50) -> DataFrame:
    """The newest stored breakouts in a range across all symbols."""
    rows = Q.in_range(alerts(spark, base), "timestamp", start, end)
    return Q.newest_alerts(rows, limit).select("timestamp", "symbol", "signal", "current_price",
                                               "window_avg")


def recent_alerts(spark: SparkSession, base: str, limit: int = 10) -> DataFrame:
    """The newest stored breakouts, all columns, no time filter."""
    a = alerts(spark, base)
    return Q.newest_alerts(a, limit).select(*a.columns)


def alert_history(spark: SparkSession, base: str, symbol: str | None = None,
                  type: str | None = None, limit: int = 10,
                  threshold: int = S.VOLUME_THRESHOLD) -> DataFrame:
    """Newest golden-cross, death-cross and high-volume alerts over the full bar history."""
    b = bars(spark, base).select("id", "symbol", "window_start", "avg_price", "ma_5min",
                                 "total_volume")
    b = Q.for_symbols(b, symbol)
    alerts_df = S.rule_alerts(S.bars_with_previous(b), threshold)
    if type is not None:
        alerts_df = alerts_df.filter(F.col("type") == type)
    return alerts_df.orderBy(F.col("timestamp").desc(), "symbol", "type", "price").limit(limit)


def symbol_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Bar count and newest window start per symbol."""
    return bars(spark, base).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records"), F.max("window_start").alias("latest"))


def record_count(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Total stored bars and bars of the last hour before ``as_of`` (no upper bound)."""
    cut = Q.ts(as_of) - F.make_dt_interval(hours=F.lit(1))
    return bars(spark, base).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("window_start") > cut, F.lit(1))).alias("last_hour_records"))


def hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly bars rolled up from the stored five-minute bars."""
    return Q.rollup_bars(bars(spark, base), 60)


def resolution_rollup(spark: SparkSession, base: str, width: int = 15) -> DataFrame:
    """Stored bars rolled up to 1, 5, 15 or 60 minutes."""
    if width not in (1, 5, 15, 60):
        raise ValueError("width must be 1, 5, 15 or 60 minutes")
    return Q.rollup_bars(bars(spark, base), width)


def quote_documents(spark: SparkSession, base: str) -> DataFrame:
    """Latest quote per symbol as a JSON document."""
    return Q.quote_documents(bars(spark, base))


def history_documents(spark: SparkSession, base: str, start: str = RANGE_START,
                      end: str = RANGE_END) -> DataFrame:
    """Per symbol, the bars of a range as one ordered array."""
    return Q.history_documents(bars(spark, base), start, end)


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each stored breakout with a one-line notification text."""
    return alerts(spark, base).select("id", "symbol", "signal", "current_price",
                                      S.alert_message().alias("message"))


