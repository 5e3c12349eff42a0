"""Relational storage of bars and alerts over JDBC (needs the database's driver on the classpath).

Reads are split on the time column so they run as parallel range queries;
appends skip rows whose natural key the table already holds in the batch's
time span, so a replayed micro-batch adds nothing (assuming one writer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_range(spark: SparkSession, url: str, table: str, time_col: str, lower: str,
                    upper: str, partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``lower <= time_col < upper``, read as ``partitions`` parallel
    range queries on ``time_col`` (default: one per task slot)."""
    partitions = partitions or spark.sparkContext.defaultParallelism
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", time_col).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    lo, hi = F.to_timestamp(F.lit(lower)), F.to_timestamp(F.lit(upper))
    return reader.load().filter((F.col(time_col) >= lo) & (F.col(time_col) < hi))


def append_jdbc_missing(rows: DataFrame, url: str, table: str, key: tuple[str, ...],
                        time_col: str, properties: dict | None = None) -> None:
    """Append ``rows`` whose ``key`` the table lacks, comparing only stored rows in the
    rows' time span; a rerun of the same rows appends nothing."""
    spark = rows.sparkSession
    span = rows.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    if span["lo"] is None:
        return
    stored = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})).load()
              .filter(F.col(time_col).between(F.lit(span["lo"]), F.lit(span["hi"])))
              .select(*key))
    missing = rows.join(stored, list(key), "left_anti")
    (missing.write.format("jdbc").option("url", url).option("dbtable", table)
     .options(**(properties or {})).mode("append").save())
