"""Stateful streams across micro-batches and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F
from tickwise.session import read_table, work_path
from tickwise.sources import files
from tickwise.streaming import pipeline as P


def test_the_preview_brings_only_the_rows_it_shows_to_the_driver(spark, capfd):
    """Two micro-batches of 4,000 wide rows each, with less room on the driver than one of them takes."""
    root, rows = work_path(spark, "preview"), "id long, at timestamp, note string"
    made = (spark.range(4_000).withColumn("at", F.timestamp_seconds(F.col("id") + 1_700_000_000))
            .withColumn("note", F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(20)), lambda k: F.sha2(F.concat("id", k).cast("string"), 256)))))
    files.make_folder(spark, f"{root}/source")
    counts = (spark.readStream.schema(rows).parquet(f"{root}/source").withWatermark("at", "1 minute")
              .groupBy("note", F.window("at", "1 minute").alias("window")).count())
    limits = spark.sparkContext._jsc.sc().conf()
    limits.set("spark.driver.maxResultSize", "1m")
    try:
        for _ in range(2):
            made.write.mode("append").parquet(f"{root}/source")
            P.run_together(spark, [P.start_console(counts, f"{root}/checkpoint", "preview", {"availableNow": True}, mode="update", rows=3)])
    finally:
        limits.remove("spark.driver.maxResultSize")
    shown = capfd.readouterr().out
    assert "Batch: 0" in shown and "only showing top 3 rows" in shown
