"""Exact quantiles per group, found by narrowing a histogram instead of sorting a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import work_path

#: Each step looks at 16 more bits of the value, so a group has at most 65,536 counts to add up in a step.
SHIFTS = (48, 32, 16, 0)
#: Wanted rows, one per group and percentage, up to which they are sent to every executor.
MAX_BROADCAST_ROWS = 100_000


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """Per group, the smallest whole-number ``value`` that at least so many percent of its rows don't exceed.

    ``percents`` maps new columns to percentages. Rows are counted per distinct
    value once. Each step then finds, from the counts of ever smaller ranges of
    values, the range that holds the wanted row. Keys and values must not be null.
    The counts are never broadcast: their file is far smaller than they are in memory.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, "quantiles")
    df.groupBy(*keys, F.col(value).cast("long").alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).write.parquet(path)
    counts = spark.read.parquet(path)
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    sought = (counts.groupBy(*keys).agg(F.sum("_rows").alias("_all")).select(*keys, "_all", wanted.alias("_w"))
              .select(*keys, F.col("_w.name").alias("_name"), F.ceil(F.col("_all") * F.col("_w.percent") / F.lit(100).cast("decimal(3,0)")).cast("long").alias("_rank"),
                      F.lit(None).cast("long").alias("_range")))
    few = counts.select(*keys).distinct().count() * len(percents) <= MAX_BROADCAST_ROWS
    for shift in SHIFTS:
        inside = F.col("_range").isNull() if shift == SHIFTS[0] else F.shiftright("_value", shift + 16) == F.col("_range")
        part = counts.join(sought.hint("broadcast" if few else "merge"), keys).where(inside).groupBy(*keys, "_name", "_rank", F.shiftright("_value", shift).alias("_next")).agg(F.sum("_rows").alias("_rows"))
        until = F.sum("_rows").over(Window.partitionBy(*keys, "_name").orderBy("_next"))
        sought = (part.withColumn("_until", until).where("_until >= _rank and _until - _rows < _rank")
                  .select(*keys, "_name", (F.col("_rank") - F.col("_until") + F.col("_rows")).alias("_rank"), F.col("_next").alias("_range")))
    return sought.groupBy(*keys).agg(*[F.max(F.when(F.col("_name") == name, F.col("_range"))).alias(name) for name in percents])
