"""Reports over ticks, feed frames, stored bars and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import usable_number
from tickwise.operators import decode as D
from tickwise.operators import feed as FD
from tickwise.operators import health as H
from tickwise.operators import late as L
from tickwise.operators import market as M
from tickwise.operators import paging
from tickwise.operators import serving as Q
from tickwise.operators import signals as S
from tickwise.operators.logs import log_errors as errors_of
from tickwise.operators.logs import structure_logs
from tickwise.operators.quantiles import exact_quantiles
from tickwise.plans.feed import FEED_CTE, frames
from tickwise.plans.logs import LOG_STRUCTURING_SQL
from tickwise.plans.ticks import TICKS_CTE, ticks
from tickwise.session import read_table, spread, use_utc, work_path


def rule_alert_rows(spark: SparkSession, base: str, symbol: str | None = None, type: str | None = None) -> DataFrame:
    """All golden-cross, death-cross and high-volume alerts of the stored bars, with the id of their bar."""
    use_utc(spark)
    bars = Q.for_symbols(read_table(spark, base, "stock_aggregates").select("id", "symbol", "window_start", "avg_price", "ma_5min", "total_volume"), symbol)
    alerts = S.rule_alerts(S.bars_with_previous(bars), keep=("id",))
    return alerts if type is None else alerts.where(F.col("type") == type)


def alert_history_paged(spark: SparkSession, base: str, symbol: str | None = None, type: str | None = None, limit: int = 10) -> DataFrame:
    """The whole alert history in pages, newest first."""
    return paging.all_pages(rule_alert_rows(spark, base, symbol, type), limit).select("page", "id", "symbol", "type", "price", "timestamp")


ALERT_HISTORY_PAGED_SQL = """WITH p AS (
  SELECT *, lag(avg_price) OVER w AS pp, lag(ma_5min) OVER w AS pm FROM stock_aggregates WINDOW w AS (PARTITION BY symbol ORDER BY window_start, id)
), a AS (
  SELECT id, symbol, 'golden_cross' AS type, avg_price AS price, window_start AS "timestamp" FROM p WHERE pp <= pm AND avg_price > ma_5min
  UNION ALL SELECT id, symbol, 'death_cross', avg_price, window_start FROM p WHERE pp >= pm AND avg_price < ma_5min
  UNION ALL SELECT id, symbol, 'high_volume', avg_price, window_start FROM p WHERE total_volume > 1000000
)
SELECT (row_number() OVER (ORDER BY "timestamp" DESC, symbol, type, price, id) - 1) // 10 + 1 AS page, * FROM a"""


def feed_latency(spark: SparkSession, base: str) -> DataFrame:
    """Delay from event to capture per feed connection and hour: median, 95th percentile and greatest, in milliseconds."""
    events = FD.explode_frames(FD.distinct_frames(frames(spark, base)), ("conn_id", "received_at"))
    at = usable_number(F.col("_e"), "$.t").try_cast("bigint")
    delays = (events.where(FD.is_market_event(F.col("_e")) & at.isNotNull())
              .select("conn_id", F.date_trunc("hour", "received_at").alias("hour"), (F.unix_millis("received_at") - at).alias("delay")))
    path = work_path(spark, "feed_delays")
    delays.write.parquet(path)  # read twice below; parsing the frames again would cost more
    delays = spark.read.parquet(path)
    totals = delays.groupBy("conn_id", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("delay") < 0, 1)).alias("ahead"), F.max("delay").alias("max_ms"))
    return (totals.join(exact_quantiles(delays, ["conn_id", "hour"], "delay", {"median_ms": 50, "p95_ms": 95}), ["conn_id", "hour"])
            .select("conn_id", "hour", "events", "ahead", "median_ms", "p95_ms", "max_ms"))


FEED_LATENCY_SQL = f"""WITH {FEED_CTE},
d AS (
  SELECT conn_id, date_trunc('hour', c.received_at) AS hour, epoch_ms(c.received_at) - CAST(trunc(t) AS BIGINT) AS delay
  FROM usable u JOIN (SELECT DISTINCT ON (frame_id) frame_id, conn_id, received_at FROM feed_frames) c USING (frame_id) WHERE t IS NOT NULL
)
SELECT conn_id, hour, count(*) AS events, count(*) FILTER (WHERE delay < 0) AS ahead, quantile_disc(delay, 0.5) AS median_ms,
       quantile_disc(delay, 0.95) AS p95_ms, max(delay) AS max_ms
FROM d GROUP BY 1, 2"""


def breakout_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether the price had moved as signalled 5, 15 and 60 minutes after each stored breakout."""
    use_utc(spark)
    alerts = Q.dedup_latest_insert(read_table(spark, base, "breakout_alerts"), ["symbol", "timestamp"])
    bars = read_table(spark, base, "stock_aggregates").select("symbol", "window_start", "avg_price", "created_at", "id")
    return M.breakout_outcomes(alerts, Q.dedup_latest_insert(bars, ["symbol", "window_start"]))


BREAKOUT_OUTCOMES_SQL = """WITH a AS (
  SELECT * FROM breakout_alerts QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY created_at DESC NULLS LAST, id DESC) = 1
), b AS (
  SELECT * FROM stock_aggregates QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT a.symbol, a."timestamp", m.minutes::INT AS minutes, signal, current_price, b.avg_price AS later_price,
       CASE WHEN signal = 'BULLISH' THEN b.avg_price > current_price ELSE b.avg_price < current_price END AS hit
FROM a CROSS JOIN (SELECT unnest([5, 15, 60]) AS minutes) m
LEFT JOIN b ON b.symbol = a.symbol AND b.window_start = a."timestamp" + m.minutes * INTERVAL 1 MINUTE"""


def breakout_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of breakouts after which the price moved as signalled, per signal and number of minutes."""
    return M.hit_rates(breakout_outcomes(spark, base))


BREAKOUT_HIT_RATES_SQL = f"""SELECT signal, minutes, count(*) AS alerts, avg(hit::INT) AS hit_rate
FROM ({BREAKOUT_OUTCOMES_SQL}) WHERE hit IS NOT NULL GROUP BY 1, 2"""


def tick_volume_profile(spark: SparkSession, base: str) -> DataFrame:
    """Traded volume by price level per symbol and day."""
    return M.volume_profile(ticks(spark, base))


TICK_VOLUME_PROFILE_SQL = f"""WITH {TICKS_CTE},
e AS (SELECT *, CASE WHEN price = 0 THEN 0 ELSE floor(log10(price::DECIMAL(38, 12)) + 1e-12)::INT - 2 END AS digit FROM ticks)
SELECT symbol, ts::DATE AS day,
       CASE WHEN digit > 0 THEN trunc(price / 10 ** digit) * 10 ** digit ELSE round(trunc(round(price * 10 ** -digit, 6)) / 10 ** -digit, 12) END AS price_level,
       sum(volume) AS total_volume, count(*) AS trade_count
FROM e GROUP BY 1, 2, 3"""


def daily_market_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices, volume and change since the previous close of every symbol."""
    return M.daily_report(ticks(spark, base)).select("symbol", "day", "open_price", "high_price", "low_price", "close_price", "total_volume",
                                                     "vwap", "previous_close", "change")


DAILY_MARKET_REPORT_SQL = f"""WITH {TICKS_CTE},
d AS (
  SELECT symbol, ts::DATE AS day, arg_min(price, (ts, "partition", "offset")) AS open_price, max(price) AS high_price, min(price) AS low_price,
         arg_max(price, (ts, "partition", "offset")) AS close_price, sum(volume) AS total_volume,
         CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
  FROM ticks GROUP BY 1, 2
), p AS (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY day) AS previous_close FROM d)
SELECT *, CASE WHEN previous_close <> 0 THEN close_price / previous_close - 1 END AS change FROM p"""


def tick_topic_dedup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write a copy of the tick topic without producer retries, as a table that every tick job can read in its place."""
    use_utc(spark)
    out = out or work_path(spark, "clean_topic")
    D.without_retries(spread(read_table(spark, base, "tick_messages"))).write.mode("overwrite").parquet(f"{out}/tick_messages.parquet")
    return read_table(spark, out, "tick_messages")


TICK_TOPIC_DEDUP_SQL = f"""WITH {TICKS_CTE}
SELECT m.* FROM tick_messages m JOIN ticks_checked c USING ("partition", "offset")
QUALIFY reason IS NOT NULL OR row_number() OVER (PARTITION BY topic, key, m.value, reason ORDER BY m."timestamp", m."partition", m."offset") = 1"""


def watermark_delay_report(spark: SparkSession, base: str) -> DataFrame:
    """Ticks that the bars would miss under watermark delays from one minute to six hours, per day."""
    use_utc(spark)
    messages = spread(read_table(spark, base, "tick_messages")).withColumnRenamed("timestamp", "arrived_at")
    return L.watermark_report(D.decode_ticks(messages, keep=("arrived_at",)))


WATERMARK_DELAY_REPORT_SQL = f"""WITH {TICKS_CTE},
moments AS (SELECT broker_ts, max(ts) FILTER (WHERE ts <= broker_ts) AS newest FROM ticks GROUP BY 1),
marks AS (SELECT broker_ts, max(newest) OVER (ORDER BY broker_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM moments),
met AS (SELECT t.*, d.delay, mark - d.delay * INTERVAL 1 MINUTE AS w, time_bucket(INTERVAL 1 MINUTE, ts) AS m
        FROM ticks t JOIN marks USING (broker_ts) CROSS JOIN (SELECT unnest([1, 5, 15, 60, 360]) AS delay) d)
SELECT delay::INT AS delay_minutes, broker_ts::DATE AS day, count(*) AS ticks, count(*) FILTER (WHERE ts > broker_ts) AS ahead,
       count(*) FILTER (WHERE m + INTERVAL 1 MINUTE <= w) AS late, count(*) FILTER (WHERE m + INTERVAL 5 MINUTE <= w) AS lost
FROM met GROUP BY 1, 2"""


def market_breadth(spark: SparkSession, base: str) -> DataFrame:
    """Number of bullish, bearish and neutral symbols over the stored history."""
    use_utc(spark)
    return M.market_breadth(read_table(spark, base, "stock_aggregates"))


MARKET_BREADTH_SQL = """WITH b AS (
  SELECT symbol, window_start, CASE WHEN avg_price > ma_5min THEN 1 WHEN avg_price < ma_5min THEN -1 ELSE 0 END AS trend
  FROM stock_aggregates QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY id DESC) = 1
), s AS (SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS until FROM b)
SELECT t.window_start AS "timestamp", count(*) FILTER (WHERE trend = 1) AS bullish, count(*) FILTER (WHERE trend = -1) AS bearish,
       count(*) FILTER (WHERE trend = 0) AS neutral
FROM (SELECT DISTINCT window_start FROM b) t JOIN s ON s.window_start <= t.window_start AND (until IS NULL OR until > t.window_start)
GROUP BY 1"""


def market_beta(spark: SparkSession, base: str) -> DataFrame:
    """Beta and correlation of every symbol against the rest of the market."""
    use_utc(spark)
    bars = read_table(spark, base, "stock_aggregates").select("symbol", "window_start", "avg_price", "created_at", "id")
    return M.market_beta(Q.dedup_latest_insert(bars, ["symbol", "window_start"]))


MARKET_BETA_SQL = """WITH b AS (
  SELECT * FROM stock_aggregates QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY created_at DESC NULLS LAST, id DESC) = 1
), m AS (
  SELECT b.symbol, b.window_start, b.avg_price / e.avg_price - 1 AS move
  FROM b JOIN b e ON e.symbol = b.symbol AND e.window_start = b.window_start - INTERVAL 5 MINUTE WHERE e.avg_price <> 0
), p AS (
  SELECT m.symbol, m.window_start, any_value(m.move) AS own, avg(o.move) AS market
  FROM m JOIN m o ON o.window_start = m.window_start AND o.symbol <> m.symbol GROUP BY 1, 2
)
SELECT symbol, count(*) AS moves, CASE WHEN var_pop(market) <> 0 THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN var_pop(market) * var_pop(own) <> 0 THEN corr(own, market) END AS correlation
FROM p GROUP BY 1"""


def log_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every logged error with its whole stack trace and root cause."""
    use_utc(spark)
    return errors_of(structure_logs(spread(read_table(spark, base, "log_lines"))))


LOG_ERRORS_SQL = rf"""WITH s AS ({LOG_STRUCTURING_SQL}),
f AS (SELECT *, "timestamp" IS NULL AND regexp_matches(message, '^([	 ]|Caused by: |[A-Za-z0-9_$]+(\.[A-Za-z0-9_$]+)+:)') AS follows FROM s),
h AS (SELECT *, max(CASE WHEN NOT follows THEN line_no END) OVER (PARTITION BY path ORDER BY line_no) AS head FROM f),
t AS (SELECT path, head, list(message ORDER BY line_no) AS trace FROM h WHERE follows GROUP BY 1, 2)
SELECT f.path, f.line_no, type, "timestamp", level, message, coalesce(trace, []) AS trace,
       coalesce(substr(list_filter(trace, lambda x: starts_with(x, 'Caused by: '))[-1], 12),
                list_filter(trace, lambda x: regexp_matches(x, '^[A-Za-z0-9_$]+(\.[A-Za-z0-9_$]+)+:'))[1]) AS cause
FROM f LEFT JOIN t ON t.path = f.path AND t.head = f.line_no
WHERE "timestamp" IS NOT NULL AND (trace IS NOT NULL OR upper(level) IN ('ERR', 'ERROR', 'CRIT', 'CRITICAL', 'FATAL', 'SEVERE'))"""


def system_health_report(spark: SparkSession, base: str) -> DataFrame:
    """Hourly topic throughput, waits, feed connections and logged errors."""
    use_utc(spark)
    return H.health_report(read_table(spark, base, "tick_messages"), read_table(spark, base, "feed_frames"),
                           structure_logs(spread(read_table(spark, base, "log_lines"))))


SYSTEM_HEALTH_REPORT_SQL = f"""WITH s AS ({LOG_STRUCTURING_SQL}),
w AS (SELECT "timestamp" AS moment, epoch_ms(lead("timestamp") OVER (ORDER BY "timestamp")) - epoch_ms("timestamp") AS pause FROM tick_messages),
n AS (SELECT date_trunc('second', moment) AS sec, count(*) AS n FROM w GROUP BY 1),
a AS (SELECT date_trunc('hour', sec) AS hour, sum(n) AS messages, max(n) AS peak FROM n GROUP BY 1),
b AS (SELECT date_trunc('hour', moment) AS hour, max(pause) AS pause FROM w GROUP BY 1),
f AS (SELECT date_trunc('hour', received_at) AS hour, count(DISTINCT frame_id) AS frames, count(DISTINCT conn_id) AS connections FROM feed_frames GROUP BY 1),
e AS (SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS errors FROM s
      WHERE upper(level) IN ('ERR', 'ERROR', 'CRIT', 'CRITICAL', 'FATAL', 'SEVERE') GROUP BY 1)
SELECT hour, coalesce(messages, 0)::BIGINT AS messages, coalesce(peak, 0) AS peak_per_second, pause AS longest_wait_ms,
       coalesce(frames, 0) AS frames, coalesce(connections, 0) AS connections, coalesce(errors, 0) AS error_lines
FROM a LEFT JOIN b USING (hour) FULL JOIN f USING (hour) FULL JOIN e USING (hour)"""
