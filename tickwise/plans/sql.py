"""SQL access for analysts: the stored tables as views, the latest-snapshot view,
a golden-cross table function with defaults and a parameterised latest-bar query.

The DataFrame functions in :mod:`tickwise.plans.stored` compute the same
results with per-symbol work split for busy symbols; the SQL forms use
plain ``OVER (PARTITION BY symbol ...)`` windows and suit interactive use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.stored import AS_OF, DEFAULT_SYMBOL
from tickwise.session import read_table, use_utc

TABLES = ("tick_messages", "feed_frames", "stock_aggregates", "breakout_alerts", "log_lines",
          "subscriptions")

LATEST_STOCK_DATA_VIEW = """CREATE OR REPLACE TEMPORARY VIEW latest_stock_data AS
SELECT symbol, window_start AS timestamp, avg_price AS current_price, ma_5min, total_volume,
       CASE WHEN avg_price > ma_5min THEN 'BULLISH'
            WHEN avg_price < ma_5min THEN 'BEARISH' ELSE 'NEUTRAL' END AS trend
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, id DESC) AS rn
      FROM stock_aggregates)
WHERE rn = 1"""

GET_GOLDEN_CROSSES_FUNCTION = f"""CREATE OR REPLACE TEMPORARY FUNCTION get_golden_crosses(
  p_symbol STRING DEFAULT NULL, p_hours INT DEFAULT 24,
  p_as_of TIMESTAMP DEFAULT TIMESTAMP'{AS_OF}')
RETURNS TABLE (symbol STRING, cross_time TIMESTAMP, price_at_cross DOUBLE, ma_at_cross DOUBLE)
RETURN SELECT symbol, window_start, avg_price, ma_5min FROM (
  SELECT *, lag(avg_price) OVER w AS prev_price, lag(ma_5min) OVER w AS prev_ma
  FROM stock_aggregates
  WHERE window_start > p_as_of - make_dt_interval(0, p_hours)
    AND (p_symbol IS NULL OR symbol = p_symbol)
  WINDOW w AS (PARTITION BY symbol ORDER BY window_start, id))
WHERE prev_price <= prev_ma AND avg_price > ma_5min"""

LATEST_BAR_QUERY = """SELECT * FROM stock_aggregates WHERE symbol = :symbol
ORDER BY window_start DESC, id DESC LIMIT 1"""


def register(spark: SparkSession, base: str) -> None:
    """Register the stored tables of ``base`` as temporary views, plus the
    ``latest_stock_data`` view and the ``get_golden_crosses`` table function."""
    use_utc(spark)
    from tickwise.sources.files import exists

    for name in TABLES:
        if exists(spark, f"{base.rstrip('/')}/{name}.parquet"):
            read_table(spark, base, name).createOrReplaceTempView(name)
    spark.sql(LATEST_STOCK_DATA_VIEW)
    spark.sql(GET_GOLDEN_CROSSES_FUNCTION)


def latest_bar(spark: SparkSession, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The newest bar of ``symbol`` through a parameterised query (needs :func:`register`)."""
    return spark.sql(LATEST_BAR_QUERY, args={"symbol": symbol})


def golden_crosses_sql(spark: SparkSession, base: str) -> DataFrame:
    """Golden crosses of the last 24 hours through the SQL table function."""
    register(spark, base)
    return spark.sql("SELECT * FROM get_golden_crosses()")
