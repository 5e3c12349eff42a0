"""Table contract, audit columns and day-partitioned storage of bars and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column limits of the stored tables: symbol up to 20 characters, signal up to 10.
MAX_SYMBOL_CHARS = 20
MAX_SIGNAL_CHARS = 10

# Data columns that may never be null, per stored table.
REQUIRED = {
    "stock_aggregates": ("symbol", "window_start", "window_end", "avg_price", "max_price",
                         "min_price", "total_volume", "trade_count", "ma_5min"),
    "breakout_alerts": ("symbol", "timestamp", "current_price", "window_avg", "signal"),
}


def contract_status(df: DataFrame, table: str = "stock_aggregates") -> DataFrame:
    """Add ``status``: valid, null_field or symbol_too_long (characters, not bytes)."""
    required = REQUIRED[table]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    status = (F.when(any_null, F.lit("null_field"))
              .when(F.char_length("symbol") > MAX_SYMBOL_CHARS, F.lit("symbol_too_long")))
    if "signal" in required:
        status = status.when(F.char_length("signal") > MAX_SIGNAL_CHARS, F.lit("signal_too_long"))
    return df.withColumn("status", status.otherwise(F.lit("valid")))


def enforce_contract(df: DataFrame, table: str = "stock_aggregates") -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(valid, rejects)`` by the stored table's contract."""
    checked = contract_status(df, table)
    return (checked.filter(F.col("status") == "valid").drop("status"),
            checked.filter(F.col("status") != "valid"))


def with_audit(df: DataFrame, key_cols: list[str], as_of: str | None = None) -> DataFrame:
    """Add ``id``, a hash of the natural key that a replay reproduces, and ``created_at``.

    The key is serialised as JSON before hashing, so no two keys share a text.
    ``created_at`` is ``as_of`` when given, else the query's current time.
    """
    key = F.to_json(F.struct(*[F.col(c) for c in key_cols]))
    created = F.to_timestamp(F.lit(as_of)) if as_of else F.current_timestamp()
    return df.withColumn("id", F.sha2(key, 256)).withColumn("created_at", created)


def with_day(df: DataFrame, time_col: str, day_col: str = "dt") -> DataFrame:
    """Add the UTC day of ``time_col`` as the partition column."""
    return df.withColumn(day_col, F.to_date(F.col(time_col)))


def write_partitioned(df: DataFrame, path: str, time_col: str, day_col: str = "dt",
                      cluster: tuple[str, ...] = ("symbol",), order: tuple[str, ...] | None = None,
                      mode: str = "overwrite", compression: str = "zstd") -> None:
    """Write ``df`` as Parquet partitioned by day, rows clustered by symbol and time.

    Rows are range-partitioned on (day, symbol, time) so each task writes few
    day folders, and sorted inside the task so Parquet min/max statistics on
    symbol and time let readers skip row groups. Dynamic partition overwrite
    replaces only the days present in ``df``, which makes reruns idempotent.
    """
    dated = with_day(df, time_col, day_col) if day_col not in df.columns else df
    order = order or (time_col,)
    (dated.repartitionByRange(day_col, *cluster, *order)
     .sortWithinPartitions(day_col, *cluster, *order)
     .write.mode(mode).option("compression", compression).option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))


def read_range(spark: SparkSession, path: str, time_col: str, start: str, end: str,
               day_col: str = "dt") -> DataFrame:
    """Read rows with ``start <= time_col <= end`` from a day-partitioned table.

    The matching day predicate lets Spark prune to the folders of those days.
    """
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    return (spark.read.parquet(path)
            .filter(F.col(day_col).between(F.to_date(lo), F.to_date(hi)))
            .filter(F.col(time_col).between(lo, hi)))
