"""Queries over the tick topic: decoding, bars, breakouts and tick-level signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import decode as D
from tickwise.operators import signals as S
from tickwise.session import read_table, shared_dir, spread, use_utc

# Ticks for DuckDB: the same strict typing of the tick topic, as a reusable CTE.
TICKS_CTE = """
ticks_src AS (
  SELECT "partition", "offset", "timestamp" AS broker_ts, value,
         TRY_CAST(TRY(decode(value)) AS JSON) AS j
  FROM tick_messages
),
ticks_checked AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(j, '$.symbol'), 'NULL') <> 'VARCHAR' THEN 'no_symbol'
      WHEN coalesce(json_type(j, '$.price'), 'NULL') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bad_price'
      WHEN coalesce(json_type(j, '$.volume'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_volume'
      WHEN coalesce(json_type(j, '$.timestamp'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_time'
    END AS reason
  FROM ticks_src
),
ticks AS (
  SELECT "partition", "offset", broker_ts,
         json_extract_string(j, '$.symbol') AS symbol,
         CAST(json_extract(j, '$.price') AS DOUBLE) AS price,
         CAST(json_extract(j, '$.volume') AS BIGINT) AS volume,
         to_timestamp((CAST(json_extract(j, '$.timestamp') AS BIGINT) // 1000)::DOUBLE) AS ts
  FROM ticks_checked WHERE reason IS NULL
)"""

TICK_DECODE_SQL = f"""WITH {TICKS_CTE}
SELECT "partition", "offset", symbol, price, volume, ts AS "timestamp" FROM ticks"""

TICK_REJECTS_SQL = f"""WITH {TICKS_CTE}
SELECT "partition", "offset", reason, value FROM ticks_checked WHERE reason IS NOT NULL"""

# Sliding bars: each tick joined to the windows that contain it.
SLIDING_BARS_SQL = f"""WITH {TICKS_CTE},
spread AS (
  SELECT t.*, time_bucket(INTERVAL 1 MINUTE, ts) - o.i * INTERVAL 1 MINUTE AS window_start
  FROM ticks t CROSS JOIN (SELECT range AS i FROM range(5)) o
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS avg_price,
       max(price) AS max_price, min(price) AS min_price,
       sum(volume) AS total_volume, count(price) AS trade_count,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS ma_5min
FROM spread GROUP BY symbol, window_start"""

SLIDING_BARS_10M_2M_SQL = f"""WITH {TICKS_CTE},
spread AS (
  SELECT t.*, time_bucket(INTERVAL 2 MINUTE, ts) - o.i * INTERVAL 2 MINUTE AS window_start
  FROM ticks t CROSS JOIN (SELECT range AS i FROM range(5)) o
)
SELECT symbol, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS avg_price,
       max(price) AS max_price, min(price) AS min_price,
       sum(volume) AS total_volume, count(price) AS trade_count,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS ma_5min
FROM spread GROUP BY symbol, window_start"""

TRUE_HOURLY_BARS_SQL = f"""WITH {TICKS_CTE}
SELECT symbol, time_bucket(INTERVAL 1 HOUR, ts) AS bucket,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS avg_price,
       max(price) AS max_price, min(price) AS min_price,
       sum(volume) AS total_volume, count(price) AS trade_count
FROM ticks GROUP BY 1, 2"""

MINUTE_SUMMARY_SQL = f"""WITH {TICKS_CTE}
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts) AS "timestamp",
       arg_max(price, (ts, "partition", "offset")) AS current_price,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS window_avg,
       count(*) AS tick_count
FROM ticks GROUP BY 1, 2"""

BREAKOUT_DETECTION_SQL = f"""SELECT symbol, "timestamp", current_price, window_avg,
  CASE WHEN current_price > window_avg THEN 'BULLISH' ELSE 'BEARISH' END AS signal
FROM ({MINUTE_SUMMARY_SQL}) WHERE current_price <> window_avg"""

LATEST_TICK_PRICES_SQL = f"""WITH {TICKS_CTE}
SELECT symbol, arg_max(ts, (ts, "partition", "offset")) AS "timestamp",
       arg_max(price, (ts, "partition", "offset")) AS price,
       arg_max(volume, (ts, "partition", "offset")) AS volume
FROM ticks GROUP BY symbol"""

# Trailing MA with the same difference formula, over a RANGE frame.
TRAILING_MA_SQL = f"""WITH bars AS ({SLIDING_BARS_SQL}),
framed AS (
  SELECT symbol, window_start, avg_price,
         list(avg_price) OVER (PARTITION BY symbol ORDER BY window_start
                               RANGE BETWEEN INTERVAL 4 MINUTE PRECEDING AND CURRENT ROW) AS fr
  FROM bars
)
SELECT symbol, window_start, avg_price,
       avg_price + list_reduce(list_prepend(0.0, list_transform(fr, lambda x: x - avg_price)), lambda a, b: a + b) / len(fr) AS ma_5min
FROM framed"""

TICK_CROSSES_SQL = f"""WITH ma AS ({TRAILING_MA_SQL}),
prev AS (
  SELECT *, lag(avg_price) OVER w AS prev_price, lag(ma_5min) OVER w AS prev_ma
  FROM ma WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
)
SELECT symbol, window_start AS cross_time,
       CASE WHEN prev_price <= prev_ma AND avg_price > ma_5min THEN 'golden' ELSE 'death' END AS kind,
       avg_price AS price_at_cross, ma_5min AS ma_at_cross
FROM prev
WHERE (prev_price <= prev_ma AND avg_price > ma_5min) OR (prev_price >= prev_ma AND avg_price < ma_5min)"""


def ticks(spark: SparkSession, base: str) -> DataFrame:
    """Decoded ticks of the stored tick topic."""
    use_utc(spark)
    return D.decode_ticks(spread(read_table(spark, base, "tick_messages")))


def tick_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed ticks with second-resolution event time, keyed by partition and offset."""
    return ticks(spark, base).select("partition", "offset", "symbol", "price", "volume", "timestamp")


def tick_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Tick messages that cannot be decoded, with the first failing check."""
    use_utc(spark)
    return D.tick_rejects(spread(read_table(spark, base, "tick_messages")))


def sliding_bars(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute bars sliding by one minute over every decoded tick."""
    return B.sliding_bars(ticks(spark, base))


def sliding_bars_10m_2m(spark: SparkSession, base: str) -> DataFrame:
    """Ten-minute bars sliding by two minutes."""
    return B.sliding_bars(ticks(spark, base), "10 minutes", "2 minutes")


def true_hourly_bars(spark: SparkSession, base: str) -> DataFrame:
    """Hourly bars straight from ticks: each tick counted once."""
    return B.tumbling_bars(ticks(spark, base), "1 hour")


def trailing_ma(spark: SparkSession, base: str) -> DataFrame:
    """Tick bars with a real trailing five-minute moving average."""
    bars = B.trailing_moving_average(B.sliding_bars(ticks(spark, base)).select("symbol", "window_start", "avg_price"))
    return bars.select("symbol", "window_start", "avg_price", "ma_5min")


def minute_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and minute: last price, exact mean and tick count."""
    return S.minute_summary(ticks(spark, base))


def breakout_detection(spark: SparkSession, base: str) -> DataFrame:
    """Minute breakouts: last price above or below the minute mean."""
    return S.breakouts(S.minute_summary(ticks(spark, base)))


def latest_tick_prices(spark: SparkSession, base: str) -> DataFrame:
    """Latest tick per symbol by event time, then partition and offset.

    Two hash aggregates: per (symbol, partition, hour) the tick with the
    greatest (second, offset) packed into one long, then per symbol the one
    with the greatest (second, partition). Each symbol's messages share a
    partition, so the first step leaves about one row per symbol and hour.
    """
    t = ticks(spark, base)
    hour = F.date_trunc("hour", "timestamp")
    in_hour = F.unix_seconds("timestamp") - F.unix_seconds(hour)
    key = S.pack_order(in_hour, F.col("offset"), 50)
    per_part = (t.groupBy("symbol", "partition", hour.alias("_hour"))
                .agg(F.max_by("price", key).alias("price"), F.max_by("volume", key).alias("volume"),
                     F.max(key).alias("_key")))
    stamp = F.col("_hour") + F.make_dt_interval(secs=F.shiftright("_key", 50))
    across = S.pack_order(F.unix_seconds(stamp), F.col("partition").cast("long"), 24)
    return (per_part.withColumn("timestamp", stamp).groupBy("symbol")
            .agg(F.max_by("timestamp", across).alias("timestamp"),
                 F.max_by("price", across).alias("price"),
                 F.max_by("volume", across).alias("volume")))


def tick_crosses(spark: SparkSession, base: str) -> DataFrame:
    """Golden and death crosses of tick bars against their trailing moving average.

    Sliding bars of one symbol are unique per window start, so the bar order
    is the window start alone; ``id`` is that start for the ordering helper.
    """
    shared_dir(spark)
    # The bars feed two branches of the previous-bar lookup; checkpointing them to
    # the shared folder decodes the topic once instead of once per branch.
    averages = B.sliding_bars(ticks(spark, base)).select("symbol", "window_start", "avg_price")
    bars = B.trailing_moving_average(averages).checkpoint()
    bars = bars.withColumn("id", F.col("window_start"))
    prev = S.bars_with_previous(bars, order=("window_start",))
    golden = S.golden_condition()
    death = S.death_condition()
    return (prev.filter(golden | death)
            .select("symbol", F.col("window_start").alias("cross_time"),
                    F.when(golden, F.lit("golden")).otherwise(F.lit("death")).alias("kind"),
                    F.col("avg_price").alias("price_at_cross"),
                    F.col("ma_5min").alias("ma_at_cross")))


def audit_ids(spark: SparkSession, base: str, as_of: str = "2025-06-09 00:00:00") -> DataFrame:
    """Tick bars with a replay-stable id from (symbol, window_start) and an insert time."""
    from tickwise.operators.storage import with_audit

    bars = B.sliding_bars(ticks(spark, base))
    return with_audit(bars, ["symbol", "window_start"], as_of).select(
        "symbol", "window_start", "id", "created_at")


