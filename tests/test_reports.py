"""Reports, quantiles, paging and late repairs against brute force and hand-built rows."""

import datetime as dt
import math
import os
import random
from decimal import ROUND_DOWN, Context, Decimal

from pyspark.sql import functions as F

from compare import same_rows, spark_rows
from tickwise.operators import market as M
from tickwise.operators import paging
from tickwise.operators.quantiles import exact_quantiles
from tickwise.plans import jobs, reports, ticks
from tickwise.session import read_table, work_path
from tickwise.sources import versions


def test_quantiles_equal_a_sort(spark):
    draw = random.Random(1)
    groups = {"busy": [draw.randint(-10**5, 10**6) for _ in range(5000)], "one": [7], "flat": [3] * 50, "wide": [-2**62, 2**62, 0, 5, -1]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "name string, delay long")
    got = {r["name"]: (r["half"], r["most"]) for r in exact_quantiles(rows, ["name"], "delay", {"half": 50, "most": 95}).collect()}
    assert got == {k: tuple(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in (50, 95)) for k, v in groups.items()}


def test_quantiles_broadcast_no_counts(spark, monkeypatch):
    """Of a join's two sides the wanted rows are sent to all executors, or none if they are many."""
    from tickwise.operators import quantiles

    rows = spark.range(2000).select((F.col("id") % 3).alias("name"), F.col("id").alias("delay"))
    for most, joins in ((100, "BuildRight"), (2, "SortMergeJoin")):
        monkeypatch.setattr(quantiles, "MAX_BROADCAST_ROWS", most)
        got = quantiles.exact_quantiles(rows, ["name"], "delay", {"half": 50})
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert joins in plan and "BuildLeft" not in plan and ("Broadcast" in plan) == (most == 100)
        assert {r["name"]: r["half"] for r in got.collect()} == {0: 999, 1: 1000, 2: 998}


def test_price_levels_are_cut_not_rounded(spark):
    known = {41234.56: 41200, 185.99: 185, 60.45: 60.4, 0.05: 0.05, 0.0: 0, 999.99: 999, 1000.0: 1000, 9.999: 9.99, 0.00012399: 0.000123, 12399999.0: 12300000, -60.49: -60.4}
    draw = random.Random(2)
    for _ in range(300):
        price = round(10 ** draw.uniform(-5, 9), draw.randint(0, 6))
        known[price] = float(Context(prec=3, rounding=ROUND_DOWN).create_decimal(Decimal(repr(price))))
    rows = spark.createDataFrame([(p,) for p in known], "price double")
    assert {r[0]: r[1] for r in rows.select("price", M.price_level(F.col("price"))).collect()} == known


def test_levels_add_up_to_the_day(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    levels = reports.tick_volume_profile(spark, base).groupBy("symbol", "day").agg(F.sum("total_volume"), F.sum("trade_count"))
    days = ticks.ticks(spark, base).groupBy("symbol", F.to_date("timestamp")).agg(F.sum("volume"), F.count("*"))
    assert same_rows(spark_rows(levels), spark_rows(days)) == ""


def test_daily_report_over_days_with_gaps(spark):
    day = dt.datetime(2025, 6, 2)
    rows = [("A", 10.0, 3, day + dt.timedelta(hours=23), 1, 5), ("A", 12.0, 1, day + dt.timedelta(hours=23), 2, 4), ("A", 8.0, 0, day, 1, 9),
            ("A", 6.0, 2, day + dt.timedelta(days=5), 0, 2**46), ("Z", 0.0, 0, day, 0, 0), ("Z", 5.0, 1, day + dt.timedelta(days=1), 0, 1)]
    table = spark.createDataFrame(rows, "symbol string, price double, volume long, timestamp timestamp, partition int, offset long")
    got = {(r["symbol"], r["day"].day): tuple(r)[2:] for r in M.daily_report(table).select(
        "symbol", "day", "open_price", "high_price", "low_price", "close_price", "total_volume", "vwap", "previous_close", "change").collect()}
    assert got == {("A", 2): (8.0, 12.0, 8.0, 12.0, 4, 10.5, None, None), ("A", 7): (6.0, 6.0, 6.0, 6.0, 2, 6.0, 12.0, -0.5),
                   ("Z", 2): (0.0, 0.0, 0.0, 0.0, 0, None, None, None), ("Z", 3): (5.0, 5.0, 5.0, 5.0, 1, 5.0, 0.0, None)}


def test_single_pages_hold_each_alert_once(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    alerts = reports.rule_alert_rows(spark, base)
    path = work_path(spark, "alert_pages")
    paging.write_history(alerts, path)
    seen, last = [], None
    while page := paging.next_page(spark, path, last, limit=25).collect():
        last = page[-1].asDict()
        seen += [(r["id"], r["type"]) for r in page]
    pages = reports.alert_history_paged(spark, base, limit=25).orderBy("page", F.desc("timestamp"), *paging.TIES).collect()
    assert len(seen) > 100 and seen == [(r["id"], r["type"]) for r in pages]
    assert [r["page"] for r in pages] == [k // 25 + 1 for k in range(len(pages))]
    plan = paging.next_page(spark, path, pages[0].asDict(), limit=1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "dt" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert all(r["type"] == "high_volume" for r in paging.next_page(spark, path, limit=5, kind="high_volume").collect())


def test_repaired_bars_are_those_of_all_ticks(spark, data_root):
    base, table = os.path.join(data_root, "sf0.01"), work_path(spark, "late_repair")
    from tickwise.operators import late as L
    from tickwise.operators.decode import decode_ticks

    messages = read_table(spark, base, "tick_messages").withColumnRenamed("timestamp", "arrived_at")
    sums = L.window_sums(decode_ticks(messages, keep=("arrived_at",))).cache()
    versions.write_days(L.merged_bars(sums.where("not late")), table, "window_start")
    before = versions.days_of(spark, table)
    rewritten = L.repair_bars(spark, table, sums.where("late"))
    after = versions.days_of(spark, table)
    assert rewritten and {d[3:] for d in after if after[d] != before.get(d)} == set(rewritten)
    bars = versions.read_days(spark, table).select(*L.BAR[:-1])
    assert same_rows(spark_rows(bars), spark_rows(ticks.sliding_bars(spark, base).select(*L.BAR[:-1])), rel=0) == ""
    assert L.repair_bars(spark, table, sums.where("late")) == [] and versions.days_of(spark, table) == after
    assert jobs.late_tick_repair(spark, base, table).count() == versions.read_days(spark, table).where("late_count > 0").count()


def test_laws_of_the_reports(spark, data_root):
    from tickwise.plans import stored

    base, clean = os.path.join(data_root, "sf0.01"), work_path(spark, "clean")
    once = reports.tick_topic_dedup(spark, base, clean)
    assert once.count() < read_table(spark, base, "tick_messages").count()
    assert once.columns == read_table(spark, base, "tick_messages").columns and reports.tick_topic_dedup(spark, clean).count() == once.count()
    lost = sorted(tuple(r) for r in reports.watermark_delay_report(spark, base).groupBy("delay_minutes").agg(F.sum("late"), F.sum("lost")).collect())
    assert lost[0][2] > 0 and all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(lost, lost[1:]))
    breadth = reports.market_breadth(spark, base).orderBy("timestamp").collect()
    sizes = [sum(r[1:]) for r in breadth]
    trends = {r["trend"]: r["count"] for r in stored.latest_snapshot(spark, base).groupBy("trend").count().collect()}
    assert sizes == sorted(sizes) and tuple(breadth[-1])[1:] == tuple(trends.get(t, 0) for t in ("BULLISH", "BEARISH", "NEUTRAL"))


def test_counts_per_moment_are_not_sent_to_every_executor(spark, data_root):
    report = reports.watermark_delay_report(spark, os.path.join(data_root, "sf0.001"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_at#" in plan and "BroadcastHashJoin [_at#" not in plan
