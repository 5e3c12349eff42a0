"""Pages of a long alert history, newest first, that callers go through by the last alert they have seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.ordering import with_row_numbers
from tickwise.operators.storage import write_partitioned
from tickwise.sources.files import list_dirs

#: What tells alerts of one moment apart, in their order.
TIES = ("symbol", "type", "price", "id")


def write_history(alerts: DataFrame, path: str) -> None:
    """Store alerts by day, sorted by time, for :func:`next_page`."""
    write_partitioned(alerts, path, "timestamp", cluster=("timestamp",), order=TIES)


def all_pages(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Every alert with the number of its page, from 1; no task orders more than its range of the history."""
    numbered = with_row_numbers(alerts, [F.desc("timestamp"), *TIES], "_number")
    return numbered.withColumn("page", F.floor(F.col("_number") / limit) + 1).drop("_number")


def next_page(spark: SparkSession, path: str, after: dict | None = None, limit: int = 10,
              symbol: str | None = None, kind: str | None = None) -> DataFrame:
    """The ``limit`` alerts that follow the alert ``after`` (its row as a dict), or the newest ones.

    Days are read backwards from that alert until the page is full, a few at
    first, so a page costs the same however long the history is.
    """
    day = F.lit(after["timestamp"]).cast("date").cast("string") if after else None
    last = spark.range(1).select(day).first()[0] if after else "9999-12-31"
    days = sorted((d for d in list_dirs(spark, path) if d.startswith("dt=") and d[3:] <= last), reverse=True)
    take = 1
    while True:
        rows = spark.read.parquet(path).where(F.col("dt").cast("string").isin([d[3:] for d in days[:take]]))
        if symbol is not None:
            rows = rows.where(F.col("symbol") == symbol)
        if kind is not None:
            rows = rows.where(F.col("type") == kind)
        if after:
            at = F.lit(after["timestamp"]).cast("timestamp")
            beyond = F.struct(*TIES) > F.struct(*[F.lit(after[c]).cast(rows.schema[c].dataType).alias(c) for c in TIES])
            rows = rows.where((F.col("timestamp") < at) | ((F.col("timestamp") == at) & beyond))
        page = rows.orderBy(F.desc("timestamp"), *TIES).limit(limit).drop("dt")
        if take >= len(days) or page.count() == limit:
            return page
        take *= 4
