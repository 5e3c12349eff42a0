"""Per-symbol ordering without per-symbol tasks.

A plain ``lag`` or ``row_number`` over ``Window.partitionBy("symbol")`` sends
every row of a symbol to one task; one busy symbol can hold a third of all
rows. These helpers keep the order semantics but split the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import work_path


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (``DISTINCT ON`` newest first).

    A ``max_by`` aggregate: each task keeps one candidate per key before the
    shuffle, so a hot key costs one row per task, not all its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def with_previous(df: DataFrame, key: str, order: list[str], carry: dict[str, str],
                  bucket: Column, bucket_name: str = "_bucket") -> DataFrame:
    """Add, for each row, columns of the row just before it in its key's order.

    ``carry`` maps new column names to source columns. The previous row may be
    any distance back. Work is split by ``(key, bucket)``, where ``bucket`` is
    a coarse value that never decreases along ``order`` (for example the hour
    of the first order column): ``lag`` runs inside each bucket, and the first
    row of a bucket takes the last row of the key's latest earlier bucket,
    found from one summary row per bucket.
    """
    df = df.withColumn(bucket_name, bucket)
    inner = Window.partitionBy(key, bucket_name).orderBy(*order)
    with_lag = df
    for new, src in carry.items():
        with_lag = with_lag.withColumn(new, F.lag(src).over(inner))
    with_lag = with_lag.withColumn("_first", F.row_number().over(inner) == 1)

    lasts = (df.groupBy(key, bucket_name)
             .agg(F.max_by(F.struct(*[F.col(s).alias(n) for n, s in carry.items()]),
                           F.struct(*order)).alias("_last")))
    per_key = Window.partitionBy(key).orderBy(bucket_name)
    handoff = lasts.select(key, bucket_name, F.lag("_last").over(per_key).alias("_prev"))

    joined = with_lag.join(handoff, [key, bucket_name], "left")
    out = joined
    for new in carry:
        out = out.withColumn(new, F.when(F.col("_first"), F.col("_prev")[new]).otherwise(F.col(new)))
    return out.select(*[c for c in df.columns if c != bucket_name and c not in carry], *carry)


def with_running_max(df: DataFrame, key: str, order: list[str], column: str, bucket: Column, name: str) -> DataFrame:
    """Add the greatest ``column`` among the rows before each row in its key's order; null for the first.

    Work is split by ``(key, bucket)`` as in :func:`with_previous`.
    """
    df = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handoff = df.groupBy(key, "_bucket").agg(F.max(column).alias("_max")).select(key, "_bucket", F.max("_max").over(earlier).alias("_before"))
    return (df.withColumn(name, F.max(column).over(inside)).join(handoff, [key, "_bucket"], "left")
            .withColumn(name, F.greatest(name, "_before")).drop("_bucket", "_before"))


def with_row_numbers(df: DataFrame, order: list[str | Column], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in ``order``, which must tell any two rows apart.

    Rows are dealt to tasks by ranges of the order, and stored with their place
    in their range. A row's number is that place plus the sizes of the ranges
    before it, which are one small row per task. Nothing is ordered in one task
    but these sizes. They are counted once, however often the result is used.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, "row_numbers")
    # The id holds the range in its upper bits and the place in the range in the lower 33.
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    ranges = stored.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = ranges.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before")).checkpoint()
    return (stored.withColumn("_range", F.shiftright("_at", 33)).join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_range", "_at", "_before"))
