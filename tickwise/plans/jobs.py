"""Table jobs: each writes its tables under a fresh folder of the session's shared
work area and returns the rows it stored, read back."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import decode as D
from tickwise.operators import late as L
from tickwise.operators import maintenance as M
from tickwise.operators import signals as S
from tickwise.operators import storage as ST
from tickwise.operators.serving import dedup_latest_insert
from tickwise.plans.ticks import SLIDING_BARS_SQL, TICKS_CTE
from tickwise.sources import files
from tickwise.sources import versions as V
from tickwise.session import read_table, shared_dir, spread, use_utc, work_path

BAR_TABLE_COLUMNS = ("id", "symbol", "window_start", "window_end", "avg_price", "max_price",
                     "min_price", "total_volume", "trade_count", "ma_5min", "created_at")
ALERT_TABLE_COLUMNS = ("id", "symbol", "timestamp", "current_price", "window_avg", "signal",
                       "created_at")

STORED_BAR_DEDUP_SQL = """SELECT * FROM stock_aggregates
QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                           ORDER BY created_at DESC NULLS LAST, id DESC) = 1"""

STORED_ALERT_DEDUP_SQL = """SELECT * FROM breakout_alerts
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp"
                           ORDER BY created_at DESC NULLS LAST, id DESC) = 1"""

BARS_PARTITIONED_WRITE_SQL = """SELECT *, CAST(window_start AS DATE) AS dt FROM stock_aggregates"""

BAR_RETENTION_SQL = """SELECT * FROM stock_aggregates
WHERE CAST(window_start AS DATE) >= DATE '2025-05-03'"""

COLD_BAR_COMPACTION_SQL = """SELECT * FROM stock_aggregates"""

HOURLY_ROLLUP_REFRESH_SQL = """SELECT symbol, time_bucket(INTERVAL 1 HOUR, window_start) AS bucket,
  avg(avg_price) AS avg_price, max(max_price) AS max_price, min(min_price) AS min_price,
  sum(total_volume) AS total_volume FROM stock_aggregates GROUP BY 1, 2"""


TABLE_CONTRACT_SQL = f"""SELECT symbol, window_start,
  CASE WHEN length(symbol) > 20 THEN 'symbol_too_long' ELSE 'valid' END AS status
FROM ({SLIDING_BARS_SQL})"""

BARS_IDEMPOTENT_APPEND_SQL = f"""SELECT b.* FROM ({SLIDING_BARS_SQL}) b
ANTI JOIN stock_aggregates s ON s.symbol = b.symbol AND s.window_start = b.window_start"""

TICK_ARCHIVE_BACKFILL_SQL = SLIDING_BARS_SQL


def _bars(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "stock_aggregates")


def _deduplicated(stored: DataFrame, job: str, key: list[str], time_col: str, table: str | None) -> DataFrame:
    """Replace a versioned table by its newest inserts; without ``table``, one that holds ``stored`` is made first."""
    spark = stored.sparkSession
    if table is None:
        table = work_path(spark, job)
        V.write_days(stored, table, time_col, clustered=False)
    V.write_days(dedup_latest_insert(V.read_days(spark, table), key), table, time_col)
    return V.read_days(spark, table).select(*stored.columns)


def stored_bar_dedup(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Replace the stored bars by one row per symbol and window, the newest insert, in one step for readers."""
    return _deduplicated(_bars(spark, base).select(*BAR_TABLE_COLUMNS), "stock_aggregates", ["symbol", "window_start"], "window_start", table)


def stored_alert_dedup(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Replace the stored alerts by one row per symbol and minute, the newest insert, in one step for readers."""
    use_utc(spark)
    alerts = read_table(spark, base, "breakout_alerts").select(*ALERT_TABLE_COLUMNS)
    return _deduplicated(alerts, "breakout_alerts", ["symbol", "timestamp"], "timestamp", table)


def bars_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Lay the stored bars out by day, clustered by symbol and time, and read them back."""
    out = work_path(spark, "stock_aggregates")
    ST.write_partitioned(_bars(spark, base), out, "window_start")
    return spark.read.parquet(out).select(*BAR_TABLE_COLUMNS, "dt")


def table_contract(spark: SparkSession, base: str) -> DataFrame:
    """Check tick bars against the stored table's contract; write valid rows and rejects apart."""
    use_utc(spark)
    bars = B.sliding_bars(D.decode_ticks(spread(read_table(spark, base, "tick_messages"))))
    checked = ST.contract_status(bars).persist()
    out = work_path(spark, "table_contract")
    ST.write_partitioned(checked.filter(F.col("status") == "valid").drop("status"),
                         f"{out}/valid", "window_start")
    checked.filter(F.col("status") != "valid").write.mode("overwrite").parquet(f"{out}/rejects")
    checked.unpersist()
    valid, rejects = (spark.read.schema("symbol string, window_start timestamp, status string").parquet(f"{out}/{part}")
                      .select("symbol", "window_start", F.coalesce("status", F.lit("valid")).alias("status")) for part in ("valid", "rejects"))
    return valid.unionByName(rejects)


def bars_idempotent_append(spark: SparkSession, base: str) -> DataFrame:
    """Append tick bars the stored table lacks; a second run appends nothing.

    The stored table is laid out by day under the work folder, the missing
    bars are appended, and the append is run again to confirm it adds no row.
    Returns the rows the first append wrote.
    """
    use_utc(spark)
    shared_dir(spark)
    table = work_path(spark, "stock_aggregates")
    ST.write_partitioned(_bars(spark, base), table, "window_start")
    # Checkpointed once: each append pass reads the new bars several times.
    new = B.sliding_bars(D.decode_ticks(spread(read_table(spark, base, "tick_messages")))).checkpoint()
    appended = append_missing(spark, new, table)
    again = append_missing(spark, new, table)
    if again.count():
        raise RuntimeError("a repeated append wrote rows")
    return appended.select(*B.BAR_COLUMNS)


def append_missing(spark: SparkSession, new_bars: DataFrame, table: str) -> DataFrame:
    """Append to the day-partitioned bar table the bars it does not hold; returns them.

    Appended bars get a 64-bit id hashed from symbol and window start, so a
    replay would produce the same id, and the insert time of this run.
    """
    stored = spark.read.parquet(table)
    rows = M.missing_bars(new_bars, stored)
    rows = rows.select(F.xxhash64("symbol", "window_start").alias("id"), *B.BAR_COLUMNS,
                       F.current_timestamp().alias("created_at")).checkpoint()
    if not rows.isEmpty():
        ST.write_partitioned(rows, table, "window_start", mode="append")
    return rows


def tick_archive_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Recompute bars and breakouts from the whole tick archive and write both tables.

    Undecodable messages go to a quarantine table. Both outputs are written
    by day with dynamic partition overwrite, so a rerun replaces the days it
    recomputes instead of appending to them. Returns the stored bars.
    """
    use_utc(spark)
    out = out or work_path(spark, "backfill")
    ticks, rejects = D.split_ticks(spread(read_table(spark, base, "tick_messages")))
    ticks = ticks.persist()
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    ST.write_partitioned(B.sliding_bars(ticks), f"{out}/stock_aggregates", "window_start")
    ST.write_partitioned(S.breakouts(S.minute_summary(ticks)), f"{out}/breakout_alerts", "timestamp")
    ticks.unpersist()
    return spark.read.parquet(f"{out}/stock_aggregates").select(*B.BAR_COLUMNS)


def hourly_rollup_refresh(spark: SparkSession, base: str, since: str = "2025-05-25 00:00:00"
                          ) -> DataFrame:
    """Build the hourly table from bars inserted before ``since``, then refresh it
    by recomputing only the days touched by bars inserted since (or with no
    insert time). Returns the refreshed table, which equals a full rollup."""
    bars = _bars(spark, base)
    table = work_path(spark, "hourly_rollup")
    before = F.col("created_at") < F.to_timestamp(F.lit(since))
    initial = M.rollup_days(bars.filter(before), bars.filter(before)
                            .select(F.to_date("window_start").alias("dt")).distinct())
    ST.write_partitioned(initial, table, "bucket")
    M.refresh_rollup(bars, table, since).unpersist()
    return spark.read.parquet(table).select("symbol", "bucket", "avg_price", "max_price",
                                            "min_price", "total_volume")


def _drop_days_before(spark: SparkSession, table: str, cut_day: str) -> list[str]:
    """Delete the ``dt=`` folders older than ``cut_day`` of a table this run wrote."""
    dropped = []
    for name in files.list_dirs(spark, table):
        if name.startswith("dt=") and name[3:] < cut_day and name[3:] != "__HIVE_DEFAULT_PARTITION__":
            files.remove(spark, f"{table}/{name}")
            dropped.append(name)
    return dropped


def bar_retention(spark: SparkSession, base: str, as_of: str = "2025-06-02 00:00:00",
                  keep_days: int = 30, rollup_keep_days: int = 365) -> DataFrame:
    """Expire bars older than ``keep_days`` and hourly rows older than ``rollup_keep_days``,
    whole days at a time, by dropping day folders. Returns the kept bars."""
    bars = _bars(spark, base)
    table = work_path(spark, "stock_aggregates")
    hourly = work_path(spark, "hourly_rollup")
    ST.write_partitioned(bars, table, "window_start")
    ST.write_partitioned(M.rollup_bars_by_day(bars), hourly, "bucket")
    cut = spark.range(1).select(F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), keep_days)
                                .cast("string")).first()[0]
    rollup_cut = spark.range(1).select(
        F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), rollup_keep_days).cast("string")).first()[0]
    _drop_days_before(spark, table, cut)
    _drop_days_before(spark, hourly, rollup_cut)
    return spark.read.parquet(table).select(*BAR_TABLE_COLUMNS)


def cold_bar_compaction(spark: SparkSession, base: str, as_of: str = "2025-06-02 00:00:00",
                        older_than_days: int = 7, table: str | None = None) -> DataFrame:
    """Rewrite days older than ``older_than_days`` as zstd files clustered by symbol and time.

    Newer days stay as they are and no row changes. All rewritten days take the
    place of the old ones in one step, so a reader always sees every day whole.
    Without ``table``, a versioned table with the stored bars is made first.
    """
    bars = _bars(spark, base).select(*BAR_TABLE_COLUMNS)
    if table is None:
        table = work_path(spark, "stock_aggregates")
        # The hot layout: as a streaming writer leaves it, snappy and unsorted.
        V.write_days(bars, table, "window_start", clustered=False, compression="snappy")
    cut = (datetime.fromisoformat(as_of) - timedelta(days=older_than_days)).date().isoformat()
    cold = sorted(day[3:] for day in V.days_of(spark, table) if day[3:] < cut)
    if cold:
        V.write_days(V.read_days(spark, table).filter(F.col("dt") < F.lit(cut).cast("date")), table, "window_start", days=cold)
    return V.read_days(spark, table).select(*BAR_TABLE_COLUMNS)


def late_tick_repair(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Store the bars of the ticks that came in time, then merge the late ones into the windows they belong to.

    Only days with such windows are rewritten. With a ``table`` that an earlier
    run made, only the repair runs. Returns the bars that hold late ticks.
    """
    use_utc(spark)
    messages = spread(read_table(spark, base, "tick_messages")).withColumnRenamed("timestamp", "arrived_at")
    sums = L.window_sums(D.decode_ticks(messages, keep=("arrived_at",))).persist()
    if table is None:
        table = work_path(spark, "repaired_bars")
        V.write_days(L.merged_bars(sums.where("not late")), table, "window_start")
    L.repair_bars(spark, table, sums.where("late"))
    sums.unpersist()
    return V.read_days(spark, table).where("late_count > 0").select(*L.BAR)


LATE_TICK_REPAIR_SQL = f"""WITH {TICKS_CTE},
spread AS (
  SELECT t.*, time_bucket(INTERVAL 1 MINUTE, ts) - o.i * INTERVAL 1 MINUTE AS window_start
  FROM ticks t CROSS JOIN (SELECT range AS i FROM range(5)) o
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       sum(round(price * 100)::BIGINT) / (100.0 * count(price)) AS avg_price, max(price) AS max_price, min(price) AS min_price,
       sum(volume) AS total_volume, count(*) AS trade_count, count(*) FILTER (WHERE broker_ts > window_start + INTERVAL 6 MINUTE) AS late_count
FROM spread GROUP BY symbol, window_start HAVING late_count > 0"""
