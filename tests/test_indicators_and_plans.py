"""Indicators against brute-force versions, held-out forecast accuracy, and plan shapes."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tickwise.operators import indicators as I
from tickwise.plans import indicators as IP
from tickwise.plans import stored, ticks


def _series(spark):
    rng = np.random.default_rng(7)
    rows = []
    for sym, n in (("AAA", 300), ("X:BUSY", 900), ("CCC", 2)):
        minute = 0
        for _ in range(n):
            minute += int(rng.choice([1, 1, 1, 2, 7, 95]))  # gaps, some across hours
            rows.append((sym, dt.datetime(2024, 1, 11) + dt.timedelta(minutes=minute),
                         float(100 + rng.normal())))
    return spark.createDataFrame(rows, "symbol string, window_start timestamp, avg_price double")


def test_ema_equals_brute_force(spark):
    df = _series(spark)
    got = I.ema(df, "avg_price", 2 / 13, "e").toPandas()
    for sym, g in got.groupby("symbol"):
        g = g.sort_values("window_start")
        mins = (g.window_start - g.window_start.iloc[0]).dt.total_seconds().to_numpy() / 60
        x = g.avg_price.to_numpy()
        ref = [((1 - 2 / 13) ** (mins[i] - mins[:i + 1]) * x[:i + 1]).sum()
               / ((1 - 2 / 13) ** (mins[i] - mins[:i + 1])).sum() for i in range(len(x))]
        assert np.allclose(g.e.to_numpy(), ref, rtol=1e-12)


def test_bollinger_equals_brute_force(spark):
    df = _series(spark)
    got = I.bollinger(df, 20, 2.0).toPandas()
    src = df.toPandas()
    for _, r in got.sample(50, random_state=1).iterrows():
        s = src[(src.symbol == r.symbol) & (src.window_start > r.window_start - dt.timedelta(minutes=20))
                & (src.window_start <= r.window_start)].avg_price
        assert np.isclose(r.middle, s.mean()) and np.isclose(r.upper, s.mean() + 2 * s.std(ddof=0))


def test_rsi_bounds(spark):
    got = I.rsi(_series(spark).withColumn("id", F.lit(1))).toPandas()
    vals = got.rsi.dropna()
    assert len(vals) > 100 and vals.between(0, 100).all()


def test_forecast_beats_last_price_on_a_trend(spark):
    """Held out: on a trending series the linear forecast is closer than the last price."""
    rows = [("T", dt.datetime(2024, 1, 11) + dt.timedelta(minutes=m), 50 + 0.1 * m + 0.01 * (m % 3))
            for m in range(60)]
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, avg_price double")
    train = df.filter(df.window_start < dt.datetime(2024, 1, 11, 0, 59))
    f = I.forecast_next(train).first()
    truth = rows[-1][2]
    assert abs(f["forecast_price"] - truth) < abs(rows[-2][2] - truth)


def test_indicator_queries_run(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for q in (IP.rsi_indicator, IP.macd_indicator, IP.bollinger_bands, IP.price_prediction):
        assert q(spark, base).count() > 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliding_bars_plan_is_hash_only_without_python(spark, data_root):
    """Ticks combine per minute, then per window: two hash-aggregate shuffles, no sort."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ticks.sliding_bars(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan and "Window" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def _rows_shuffled(df):
    """Rows that a collected query wrote to its shuffles by key."""
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.simpleString(100).startswith("Exchange hashpartitioning"):
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_trailing_averages_shuffle_each_bar_about_once(spark, data_root):
    """Bars aren't shuffled once for each average they count in."""
    base = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bars, averages = ticks.sliding_bars(spark, base), ticks.trailing_ma(spark, base)
        found = len(bars.collect())
        assert len(averages.collect()) == found
        by_bars, by_averages = _rows_shuffled(bars), _rows_shuffled(averages)
        crosses = _plan(ticks.tick_crosses(spark, base))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert by_averages - by_bars < 1.2 * found
    # What averages and crosses don't need isn't carried along.
    assert "total_volume" not in crosses and "total_volume" not in _plan(averages)


def test_range_read_prunes_and_pushes_filters(spark, data_root):
    plan = _plan(stored.price_vs_ma(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in plan and "window_start" in plan.split("PushedFilters")[1][:400]
