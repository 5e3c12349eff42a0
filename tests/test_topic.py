"""The published tick topic: partitions, offsets, restarts, and jobs that read it."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from tickwise.operators.decode import decode_ticks
from tickwise.operators.ordering import with_row_numbers
from tickwise.plans.feed import FEED_TO_BARS_SQL
from tickwise.session import read_table


def test_row_numbers_follow_the_order(spark):
    rows = spark.range(5000).select(F.pmod("id", F.lit(7)).alias("a"), F.xxhash64("id").alias("b"), F.lit("x").alias("_range_"))
    want = rows.withColumn("want", F.row_number().over(Window.orderBy(F.desc("a"), "b")) - 1)
    got = with_row_numbers(rows, [F.desc("a"), F.col("b")])
    assert got.join(want, ["a", "b"]).where("want = row_number").count() == 5000
    assert with_row_numbers(rows.limit(0), ["b"]).count() == 0
    # The rows are read once for a result; the sizes of the ranges are known by then.
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
