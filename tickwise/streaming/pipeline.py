"""The streaming pipeline: tick messages to bars and breakouts, with checkpoints.

Each job is a function of a streaming DataFrame, so the same code runs on
the Kafka source online and on a file stream offline. Every query has its
own fixed checkpoint folder, which holds its offsets, aggregation state and
watermark; restarting from it resumes where the query stopped.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.bars import sliding_bars
from tickwise.operators.decode import split_ticks
from tickwise.operators.signals import breakouts, minute_summary
from tickwise.sources.streams import batch_preview, batch_writer

log = logging.getLogger(__name__)


@dataclass
class StreamSettings:
    """Window, watermark and trigger settings; the defaults are the production ones."""

    bar_size: str = "5 minutes"
    bar_slide: str = "1 minute"
    breakout_size: str = "1 minute"
    watermark: str = "1 minute"
    trigger: dict = field(default_factory=lambda: {"processingTime": "10 seconds"})
    state_partitions: int | None = None


@contextmanager
def state_partitions(spark, n: int | None = None):
    """Start queries inside this block to give their state ``n`` partitions.

    A streaming query fixes its state partition count when it first starts
    and keeps it in the checkpoint, so it should be chosen for the stream,
    not inherited from a batch setting: every micro-batch runs one task per
    state partition. The default is one per task slot of the cluster.
    """
    n = n or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, old)


def decode_stream(messages: DataFrame, settings: StreamSettings) -> tuple[DataFrame, DataFrame]:
    """``(ticks, rejects)`` of a message stream; ticks carry the event-time watermark."""
    ticks, rejects = split_ticks(messages)
    return ticks.withWatermark("timestamp", settings.watermark), rejects


def bar_stream(ticks: DataFrame, settings: StreamSettings) -> DataFrame:
    """Sliding bars of a watermarked tick stream."""
    return sliding_bars(ticks, settings.bar_size, settings.bar_slide)


def breakout_stream(ticks: DataFrame, settings: StreamSettings) -> DataFrame:
    """Non-neutral minute breakouts of a watermarked tick stream."""
    return breakouts(minute_summary(ticks, settings.breakout_size))


def start_batches(stream: DataFrame, sink: str, checkpoint: str, name: str, trigger: dict,
                  mode: str = "append", on_written=None, preview_rows: int = 0,
                  partitions: int | None = None, day_of: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a replay-safe batch sink (see :func:`batch_writer`)."""
    writer = (stream.writeStream.queryName(name).outputMode(mode)
              .foreachBatch(batch_writer(sink, day_of, on_written=on_written, preview_rows=preview_rows))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def start_files(stream: DataFrame, path: str, checkpoint: str, name: str, trigger: dict,
                partition_by: tuple[str, ...] = (), partitions: int | None = None
                ) -> StreamingQuery:
    """Start an append-only stream into the Parquet file sink (exactly once through its log)."""
    writer = (stream.writeStream.queryName(name).format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream.sparkSession, partitions):
        return writer.trigger(**trigger).start()


def start_console(stream: DataFrame, checkpoint: str, name: str, trigger: dict,
                  mode: str = "append", rows: int = 20, partitions: int | None = None
                  ) -> StreamingQuery:
    """Show each micro-batch's first rows on the console, untruncated (see :func:`batch_preview`)."""
    writer = (stream.writeStream.queryName(name).outputMode(mode).foreachBatch(batch_preview(rows))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def run_together(spark, queries: list[StreamingQuery], stop_with_first: bool = False) -> None:
    """Wait until every query ends; when one fails, stop the others and raise its error.

    With ``stop_with_first`` (for continuous triggers) any end stops the others.
    """
    pending = list(queries)
    while pending:
        try:
            spark.streams.awaitAnyTermination(timeout=1)
        except Exception:
            log.warning("a streaming query ended with an error")
        spark.streams.resetTerminated()
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                error = q.exception()
                if error is not None or stop_with_first:
                    for other in pending:
                        other.stop()
                if error is not None:
                    raise RuntimeError(f"streaming query {q.name} failed: {error}")
