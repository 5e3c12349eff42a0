"""Stored tables whose days are replaced in one step.

A table is a folder with ``data/v=<version>/dt=<day>/`` and one small list per
version that names the folders which make up the table. New files are written
beside the old ones; the table changes when the new list gets its final name,
which is a single rename. A reader takes the newest list, so it sees all rows
of one version, also while a job writes or after a job was lost. Files of older
versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.storage import write_partitioned
from tickwise.sources import files


def _newest(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and contents of the newest list; (0, no days) for a new table."""
    numbers = [int(name.split(".")[0]) for name in files.list_files(spark, f"{table}/versions") if name.endswith(".json") and name[0].isdigit()]
    if not numbers:
        return 0, {"schema": None, "days": {}}
    return max(numbers), json.loads(files.read_text(spark, f"{table}/versions/{max(numbers):09d}.json"))


def days_of(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each day of the table, under its ``data`` folder."""
    return {day: f"{folder}/{day}" for day, folder in _newest(spark, table)[1]["days"].items()}


def write_days(df: DataFrame, table: str, time_col: str, days: Iterable[str] | None = None, clustered: bool = True, compression: str = "zstd") -> int:
    """Put ``df`` in the place of whole days of the table and return the new version's number.

    ``days`` (UTC, like 2025-06-02) are replaced, all of them by default; those
    without new rows are gone afterwards. ``df`` must hold no others. Rows are
    clustered by symbol and time unless ``clustered`` is off. If another job
    has changed the table since the start, the write fails and changes nothing.
    """
    spark = df.sparkSession
    number, before = _newest(spark, table)
    df = df.drop("dt")
    folder = f"v={number + 1:09d}-{uuid.uuid4().hex[:8]}"
    if clustered:
        write_partitioned(df, f"{table}/data/{folder}", time_col, compression=compression)
    else:
        df.withColumn("dt", F.to_date(time_col)).write.option("compression", compression).partitionBy("dt").parquet(f"{table}/data/{folder}")
    gone = set(before["days"]) if days is None else {f"dt={day}" for day in days}
    written = files.list_dirs(spark, f"{table}/data/{folder}")
    found = {day: f for day, f in before["days"].items() if day not in gone} | {day: folder for day in written if day.startswith("dt=")}
    contents = json.dumps({"schema": df.schema.json(), "days": found})
    files.publish_text(spark, f"{table}/versions/{number + 1:09d}.json", contents)
    return number + 1


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the newest version, with their day as ``dt``; filters on ``dt`` skip folders."""
    contents = _newest(spark, table)[1]
    if contents["schema"] is None:
        raise FileNotFoundError(table)
    schema = T.StructType.fromJson(json.loads(contents["schema"]))
    paths = [f"{table}/data/{folder}/{day}" for day, folder in contents["days"].items()]
    if not paths:
        return spark.createDataFrame([], schema).withColumn("dt", F.lit(None).cast("date"))
    return (spark.read.schema(T.StructType([*schema, T.StructField("dt", T.DateType())])).option("basePath", f"{table}/data")
            .parquet(*paths).select(*schema.names, "dt"))
