"""Continuous rule alerts over arriving stored bars.

Stored bars arrive in insert order (created_at, then id; bars without an
insert time last). Per symbol, a bar is accepted only when it starts after
the newest bar already accepted, which ignores re-inserted and late bars.
Each accepted bar is compared with the symbol's previously accepted bar for
golden and death crosses, and checked for high volume.

A micro-batch is numbered in arrival order and cut into parts of equal size.
Inside a part, windows find what came before a row; from part to part and from
one micro-batch to the next, one small row per symbol is handed on. So neither a
busy symbol nor a backfill that arrives at once lands in one task, and the
result does not depend on where micro-batches end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.ordering import with_previous, with_row_numbers, with_running_max
from tickwise.operators.signals import VOLUME_THRESHOLD, rule_alerts
from tickwise.sources import files
from tickwise.sources.streams import batch_writer

STATE_TYPES = "symbol string, window_start timestamp, avg_price double, ma_5min double"
#: Rows that windows look at together.
PART_ROWS = 50_000


def accepted_bars(bars: DataFrame, state: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The bars of one micro-batch that are newer than all before them, with the price and mean of the last one accepted.

    ``state`` has the last accepted bar of each symbol in earlier micro-batches.
    """
    columns = ["id", "symbol", "window_start", "avg_price", "ma_5min", "total_volume"]
    arrival = ["symbol", F.col("created_at").isNull(), "created_at", "id"]
    rows = with_row_numbers(bars.select(*columns, "created_at"), arrival, "_number")
    part = F.floor(F.col("_number") / part_rows)
    before = state.select("symbol", *[F.col(c).alias(f"_state_{c}") for c in state.columns[1:]])
    seen = with_running_max(rows, "symbol", ["_number"], "window_start", part, "_seen").join(before, "symbol", "left")
    newest = F.greatest("_seen", "_state_window_start")  # ignores nulls
    accepted = seen.where(newest.isNull() | (F.col("window_start") > newest))
    previous = with_previous(accepted, "symbol", ["_number"], {"prev_price": "avg_price", "prev_ma": "ma_5min"}, part)
    return previous.select(*columns, F.coalesce("prev_price", "_state_avg_price").alias("prev_price"),
                           F.coalesce("prev_ma", "_state_ma_5min").alias("prev_ma"))


def rule_alert_writer(sink: str, state: str, threshold: int = VOLUME_THRESHOLD, part_rows: int = PART_ROWS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch's alerts, and the last accepted bars after it.

    A micro-batch that runs again starts from the state before it and replaces what it wrote.
    """
    write_alerts = batch_writer(sink)
    made: list[int] = []

    def write(bars: DataFrame, batch_id: int) -> None:
        spark = bars.sparkSession
        earlier = [n for n in (int(d.split("=")[1]) for d in files.list_dirs(spark, state)) if n < batch_id]
        last = spark.read.parquet(f"{state}/batch_id={max(earlier)}") if earlier else spark.createDataFrame([], STATE_TYPES)
        accepted = accepted_bars(bars, last, part_rows).persist()
        write_alerts(rule_alerts(accepted, threshold), batch_id)
        newest = last.unionByName(accepted.select(*last.columns)).groupBy("symbol").agg(F.max(F.struct(*last.columns[1:])).alias("bar"))
        newest.select("symbol", "bar.*").write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        accepted.unpersist()
        # A restart needs the state before the last micro-batch; older ones that this run made can go.
        made.append(batch_id)
        while len(made) > 3:
            files.remove(spark, f"{state}/batch_id={made.pop(0)}")
    return write


def start_rule_alerts(bars: DataFrame, sink: str, state: str, checkpoint: str, name: str, trigger: dict) -> StreamingQuery:
    """Start golden-cross, death-cross and high-volume alerts on a stream of stored bars."""
    return (bars.writeStream.queryName(name).foreachBatch(rule_alert_writer(sink, state))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
