"""Side effects of the table jobs: idempotent reruns, pruned range reads, compaction layout."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickwise.operators.storage import read_range, write_partitioned
from tickwise.plans import jobs
from tickwise.session import read_table, work_path
from tickwise.sources import files, versions


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_backfill_rerun_replaces_days(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = work_path(spark, "backfill_test")
    first = jobs.tick_archive_backfill(spark, base, out).count()
    alerts = spark.read.parquet(f"{out}/breakout_alerts").count()
    second = jobs.tick_archive_backfill(spark, base, out).count()
    assert first == second > 0
    assert spark.read.parquet(f"{out}/breakout_alerts").count() == alerts
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_range_read_prunes_days(spark, data_root):
    bars = read_table(spark, os.path.join(data_root, "sf0.001"), "stock_aggregates")
    path = work_path(spark, "range_test")
    write_partitioned(bars, path, "window_start")
    rows = read_range(spark, path, "window_start", "2025-05-26 00:00:00", "2025-05-27 23:59:59")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    want = bars.filter(F.col("window_start").between("2025-05-26 00:00:00", "2025-05-27 23:59:59"))
    assert rows.count() == want.count()


def test_compaction_rewrites_only_old_days(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    table = work_path(spark, "compaction_test")
    versions.write_days(read_table(spark, base, "stock_aggregates"), table, "window_start", clustered=False, compression="snappy")
    rows = jobs.cold_bar_compaction(spark, base, table=table)
    assert rows.count() == read_table(spark, base, "stock_aggregates").count()
    days = versions.days_of(spark, table)
    assert len(days) > 20
    for day, folder in days.items():
        found = glob.glob(f"{_local(table)}/data/{folder}/*.parquet")
        codecs = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in found}
        old = day[3:] < "2025-05-26"
        assert codecs == ({"ZSTD"} if old else {"SNAPPY"}), day
        if old:
            for f in found:
                t = pq.read_table(f, columns=["symbol", "window_start"]).to_pandas()
                assert t.equals(t.sort_values(["symbol", "window_start"], kind="stable")
                                .reset_index(drop=True))


def test_readers_see_whole_days_at_every_step(spark, data_root, monkeypatch):
    """Read the table before each step of a replacement, also one that is lost before its last step."""
    bars = read_table(spark, os.path.join(data_root, "sf0.001"), "stock_aggregates")
    table = work_path(spark, "versions_test")
    versions.write_days(bars, table, "window_start")
    whole, clean = bars.count(), bars.dropDuplicates(["symbol", "window_start"]).count()
    assert clean < whole
    seen = []

    def watched(step):
        def run(*args, **kwargs):
            seen.append(versions.read_days(spark, table).count())
            return step(*args, **kwargs)
        return run

    class Lost(RuntimeError):
        pass

    def lose(*args):
        raise Lost

    monkeypatch.setattr(versions, "write_partitioned", watched(versions.write_partitioned))
    with monkeypatch.context() as lost:  # a made-up crash just before the switch
        lost.setattr(files, "rename", lose)
        with pytest.raises(Lost):
            jobs.stored_bar_dedup(spark, os.path.join(data_root, "sf0.001"), table)
    assert versions.read_days(spark, table).count() == whole
    monkeypatch.setattr(files, "rename", watched(files.rename))
    old = versions.read_days(spark, table)
    assert jobs.stored_bar_dedup(spark, os.path.join(data_root, "sf0.001"), table).count() == clean
    assert set(seen) == {whole} and len(seen) == 3 and old.count() == whole
    day = min(versions.days_of(spark, table))[3:]
    versions.write_days(bars.limit(0), table, "window_start", days=[day])
    left = versions.read_days(spark, table)
    assert left.where(F.col("dt") == day).count() == 0 < left.count() < clean
    versions.write_days(bars.limit(0), table, "window_start")
    assert versions.read_days(spark, table).count() == 0


def test_a_change_under_a_running_job_is_not_lost(spark):
    table = work_path(spark, "conflict_test")
    files.publish_text(spark, f"{table}/versions/000000001.json", "{}")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{table}/versions/000000001.json", "other")
    assert files.read_text(spark, f"{table}/versions/000000001.json") == "{}"
    assert files.list_files(spark, f"{table}/versions") == ["000000001.json"]


def test_rollup_refresh_rewrites_only_touched_days(spark, data_root):
    from tickwise.operators import maintenance as M

    bars = read_table(spark, os.path.join(data_root, "sf0.01"), "stock_aggregates")
    since = "2025-05-25 00:00:00"
    table = work_path(spark, "rollup_test")
    early = bars.filter(F.col("created_at") < F.lit(since).cast("timestamp"))
    write_partitioned(M.rollup_bars_by_day(early), table, "bucket")
    files_before = {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{_local(table)}/dt=*")}
    touched = {str(r["dt"]) for r in M.refresh_rollup(bars, table, since).collect()}
    files_after = {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{_local(table)}/dt=*")}
    assert touched and set(files_before) - {f"dt={d}" for d in touched}
    for day, names in files_after.items():
        if day[3:] in touched:
            assert names != files_before.get(day)
        else:
            assert names == files_before[day]
    full = M.rollup_bars_by_day(bars)
    assert spark.read.parquet(table).exceptAll(full.select(*spark.read.parquet(table).columns)).count() == 0
    assert spark.read.parquet(table).count() == full.count()
