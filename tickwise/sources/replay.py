"""Replay an archived table through a running stream, one micro-batch per time slice.

The archive is staged as one folder per slice of a time column (for the tick
topic, the broker time). A slice arrives when its folder is moved into the
stream's source folder, files and all in one step, and the next one follows when
the stream has nothing left to do. This rebuilds streaming state and shows what
the watermark keeps or drops on real history.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.sources import files

SLICE_COL = "_slice"
#: Slices after which reports are read; Spark keeps the last hundred.
REPORTED_SLICES = 80
#: Late rows are judged by the newest watermark, not by that of the micro-batch before, so that no micro-batch without data is needed between slices.
REPLAY_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false", "spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def stage_slices(df: DataFrame, folder: str, time_col: str = "timestamp", slice_unit: str = "hour",
                 boundaries: list[str] | None = None) -> list[str]:
    """Write ``df`` to ``folder`` as one folder per slice; returns their names in replay order.

    Slices are ``date_trunc(slice_unit, time_col)``, or, with ``boundaries``,
    the intervals between the given UTC times (rows before the first
    boundary form slice 0). A busy slice is shared by several tasks.
    """
    if boundaries:
        slice_no = F.lit(0)
        for b in boundaries:
            slice_no = slice_no + F.when(F.col(time_col) >= F.to_timestamp(F.lit(b)), 1).otherwise(0)
        sliced = df.withColumn(SLICE_COL, F.format_string("%06d", slice_no))
    else:
        sliced = df.withColumn(SLICE_COL, F.date_format(F.date_trunc(slice_unit, time_col), "yyyyMMddHHmmss"))
    sliced.repartitionByRange(SLICE_COL, time_col).write.mode("overwrite").partitionBy(SLICE_COL).parquet(folder)
    return sorted(name for name in files.list_dirs(df.sparkSession, folder) if name.startswith(SLICE_COL))


@dataclass
class Replayed:
    """What a replayed stream reported: the watermark before each slice, and late rows per micro-batch."""

    watermarks: dict[str, str | None] = field(default_factory=dict)
    late_rows: dict[int, int] = field(default_factory=dict)


@contextmanager
def one_batch_per_slice(spark: SparkSession):
    """Queries for :func:`feed_slices` are started inside this block; each may have one stateful operator."""
    old = {key: spark.conf.get(key) for key in REPLAY_CONF}
    try:
        for key, value in REPLAY_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)


def feed_slices(spark: SparkSession, query: StreamingQuery, staged: str, source: str) -> Replayed:
    """Move the staged slices into the source folder of a running query, one at a time, and stop the query.

    Each slice is one micro-batch and is judged by the watermark of all slices
    before it. A last slice without rows closes the windows that the final
    watermark has passed.
    """
    seen = Replayed()
    slices = sorted(n for n in files.list_dirs(spark, staged) if n.startswith(SLICE_COL))
    closing = f"{SLICE_COL}=closing"
    if slices:
        spark.read.parquet(f"{staged}/{slices[-1]}").limit(0).write.parquet(f"{staged}/{closing}")
    try:
        for number, name in enumerate([*slices, closing] if slices else [], 1):
            files.rename(spark, f"{staged}/{name}", f"{source}/{name}")
            query.processAllAvailable()
            if number <= len(slices):
                seen.watermarks[name] = query.lastProgress.get("eventTime", {}).get("watermark") if number > 1 else None
            if number % REPORTED_SLICES == 0 or number > len(slices):
                for report in query.recentProgress:
                    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in report.get("stateOperators", []))
                    seen.late_rows[report["batchId"]] = max(dropped, seen.late_rows.get(report["batchId"], 0))
    finally:
        query.stop()
    return seen
