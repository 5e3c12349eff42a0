"""Indicator queries over the stored bars.

Stored bars may hold replayed windows; the newest insert of each symbol and
window is used, so every indicator sees one bar per symbol and minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import indicators as I
from tickwise.operators.serving import dedup_latest_insert
from tickwise.session import read_table, shared_dir, use_utc


def clean_bars(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    shared_dir(spark)
    bars = read_table(spark, base, "stock_aggregates")
    return dedup_latest_insert(bars, ["symbol", "window_start"]).select(
        "id", "symbol", "window_start", "avg_price")


def rsi_indicator(spark: SparkSession, base: str, periods: int = 14) -> DataFrame:
    """14-period relative strength index per symbol and bar."""
    return I.rsi(clean_bars(spark, base), periods)


def macd_indicator(spark: SparkSession, base: str) -> DataFrame:
    """MACD (12, 26, 9) with signal line and histogram per symbol and bar."""
    return I.macd(clean_bars(spark, base))


def bollinger_bands(spark: SparkSession, base: str, periods: int = 20, width: float = 2.0
                    ) -> DataFrame:
    """20-minute Bollinger bands at two standard deviations per symbol and bar."""
    return I.bollinger(clean_bars(spark, base), periods, width)


def price_prediction(spark: SparkSession, base: str, lookback_minutes: int = 30) -> DataFrame:
    """Each symbol's next-minute bar price from a linear trend over its last half hour."""
    return I.forecast_next(clean_bars(spark, base), lookback_minutes)
