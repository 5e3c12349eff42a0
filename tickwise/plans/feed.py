"""Queries over captured feed frames: explode, filter, normalise, quarantine, bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import decode as D
from tickwise.operators import feed as FD
from tickwise.plans.ticks import TICKS_CTE
from tickwise.session import read_table, spread, use_utc, work_path

FEED_CTE = """
frames AS (SELECT DISTINCT ON (frame_id) frame_id, received_at, value FROM feed_frames),
parsed AS (SELECT frame_id, received_at, value, TRY_CAST(value AS JSON) AS j FROM frames),
elems AS (
  SELECT frame_id, received_at, pos, json_extract(j, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(json_array_length(j)::BIGINT)) AS pos
        FROM parsed WHERE json_type(j) = 'ARRAY')
),
events AS (
  SELECT *, json_extract_string(e, '$.ev') AS ev,
         CASE WHEN json_type(e, '$.sym') NOT IN ('NULL') THEN json_extract_string(e, '$.sym') END AS sym
  FROM elems
  WHERE json_type(e, '$.ev') = 'VARCHAR' AND json_extract_string(e, '$.ev') IN ('A', 'T')
),
usable AS (
  SELECT *,
    CASE WHEN json_type(e, '$.c') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN CAST(json_extract_string(e, '$.c') AS DECIMAL(38, 18))
         WHEN json_type(e, '$.c') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.c') AS DECIMAL(38, 18)) END AS c,
    CASE WHEN json_type(e, '$.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN CAST(json_extract_string(e, '$.p') AS DECIMAL(38, 18))
         WHEN json_type(e, '$.p') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.p') AS DECIMAL(38, 18)) END AS p,
    CASE WHEN json_type(e, '$.v') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN CAST(json_extract_string(e, '$.v') AS DECIMAL(38, 18))
         WHEN json_type(e, '$.v') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.v') AS DECIMAL(38, 18)) END AS v,
    CASE WHEN json_type(e, '$.t') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
           THEN CAST(json_extract_string(e, '$.t') AS DECIMAL(38, 18))
         WHEN json_type(e, '$.t') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.t') AS DECIMAL(38, 18)) END AS t
  FROM events
),
checked AS (
  SELECT *, CASE WHEN sym IS NULL THEN 'no_symbol'
                 WHEN coalesce(c, p) IS NULL THEN 'no_price'
                 WHEN t IS NULL THEN 'no_time' END AS reason
  FROM usable
),
normalized AS (
  SELECT frame_id, CAST(pos AS INTEGER) AS pos, sym AS symbol,
         CAST(round(coalesce(c, p), 2) AS DOUBLE) AS price,
         coalesce(CAST(trunc(v) AS BIGINT), 1) AS volume, CAST(trunc(t) AS BIGINT) AS t, e
  FROM checked WHERE reason IS NULL
)"""

FEED_EXPLODE_SQL = f"""WITH {FEED_CTE}
SELECT frame_id, CAST(pos AS INTEGER) AS pos, CAST(e AS VARCHAR) AS element FROM elems"""

FEED_MARKET_EVENTS_SQL = f"""WITH {FEED_CTE}
SELECT frame_id, CAST(pos AS INTEGER) AS pos, ev, sym FROM events"""

FEED_SUBSCRIPTION_FILTER_SQL = f"""WITH {FEED_CTE}
SELECT frame_id, CAST(pos AS INTEGER) AS pos, ev, sym FROM events
WHERE sym IS NOT NULL AND ev || '.' || sym IN (SELECT spec FROM subscriptions)"""

FEED_NORMALIZE_SQL = f"""WITH {FEED_CTE}
SELECT frame_id, pos, symbol, price, volume, t FROM normalized"""

FEED_REJECTS_SQL = f"""WITH {FEED_CTE}
SELECT frame_id, NULL::INTEGER AS pos, 'invalid_json' AS reason, value AS raw FROM parsed WHERE j IS NULL
UNION ALL
SELECT frame_id, CAST(pos AS INTEGER), reason, CAST(e AS VARCHAR) FROM checked WHERE reason IS NOT NULL"""

FEED_TO_BARS_SQL = f"""WITH {FEED_CTE},
spread AS (
  SELECT n.*, time_bucket(INTERVAL 1 MINUTE, to_timestamp((t // 1000)::DOUBLE)) - o.i * INTERVAL 1 MINUTE AS window_start
  FROM normalized n CROSS JOIN (SELECT range AS i FROM range(5)) o
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS avg_price,
       max(price) AS max_price, min(price) AS min_price,
       sum(volume) AS total_volume, count(price) AS trade_count,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS ma_5min
FROM spread GROUP BY symbol, window_start"""


def frames(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, base, "feed_frames"))


def feed_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of each distinct frame's JSON array, as JSON text."""
    return FD.elements(frames(spark, base))


def feed_market_events(spark: SparkSession, base: str) -> DataFrame:
    """Aggregate and trade events only, with their kind and symbol."""
    return (FD.market_events(FD.distinct_frames(frames(spark, base)))
            .select("frame_id", "pos", "ev", "sym"))


def feed_subscription_filter(spark: SparkSession, base: str) -> DataFrame:
    """Market events whose channel and symbol pair is in the subscription list."""
    events = FD.market_events(FD.distinct_frames(frames(spark, base)))
    subs = read_table(spark, base, "subscriptions")
    return FD.subscribed(events, subs).select("frame_id", "pos", "ev", "sym")


def feed_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Feed events as flat ticks of symbol, price, volume and event time."""
    return FD.normalize(frames(spark, base)).select("frame_id", "pos", "symbol", "price",
                                                     "volume", "t")


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid frames and unusable market events, with the reason."""
    return FD.feed_rejects(frames(spark, base)).select("frame_id", "pos", "reason", "raw")


def feed_to_bars(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute sliding bars straight from the feed, without the tick topic."""
    return B.sliding_bars(FD.feed_ticks(frames(spark, base)))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected feed frames, feed events and tick messages per source, reason and hour."""
    feed = FD.feed_rejects(frames(spark, base)).select(
        F.lit("feed").alias("source"), "reason", F.col("received_at").alias("_at"))
    tick = D.tick_rejects(spread(read_table(spark, base, "tick_messages")), keep=("timestamp",)).select(
        F.lit("tick").alias("source"), "reason", F.col("timestamp").alias("_at"))
    return (feed.unionByName(tick)
            .groupBy("source", "reason", F.date_trunc("hour", "_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rejects")))


REJECT_SUMMARY_SQL = f"""WITH {FEED_CTE}, {TICKS_CTE},
rejects AS (
  SELECT 'feed' AS source, 'invalid_json' AS reason, received_at AS seen FROM parsed WHERE j IS NULL
  UNION ALL SELECT 'feed', reason, received_at FROM checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'tick', reason, broker_ts FROM ticks_checked WHERE reason IS NOT NULL
)
SELECT source, reason, date_trunc('hour', seen) AS hour, count(*) AS rejects
FROM rejects GROUP BY 1, 2, 3"""


def feed_to_tick_messages(spark: SparkSession, base: str) -> DataFrame:
    """Feed frames to tick messages keyed by symbol, with unusable frames and events quarantined.

    Frames are read with a declared schema and parsed once. Messages are
    published as a topic that all tick jobs can read; rejects go to a
    quarantine table. Returns the published messages.
    """
    from tickwise.sources.streams import FEED_FRAME_SCHEMA
    from tickwise.sources.topic import publish

    use_utc(spark)
    root = work_path(spark, "feed_to_tick_messages")
    raw = spark.read.schema(FEED_FRAME_SCHEMA).parquet(f"{base.rstrip('/')}/feed_frames.parquet")
    keep = ("frame_id", "received_at")
    checked = FD.checked_events(spread(raw), keep).persist()
    FD.unusable_events(checked).write.parquet(f"{root}/quarantine")
    publish(FD.topic_messages(FD.usable_ticks(checked, keep)), f"{root}/tick_messages", f"{root}/offsets")
    checked.unpersist()
    return FD.read_messages(spark.read.parquet(f"{root}/tick_messages"))
