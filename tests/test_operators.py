"""Operators on small hand-built rows, including edge cases and malformed input."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickwise.operators import bars as B
from tickwise.operators import decode as D
from tickwise.operators import signals as S
from tickwise.operators.logs import structure_logs
from tickwise.operators.serving import rollup_bars

T0 = 1704931200000  # 2024-01-11 00:00:00 UTC in epoch ms


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _messages(spark, values):
    rows = [(None if v is None else v.encode(), i // 3, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint")


def _ticks(spark):
    rows = [  # seq, symbol, price, volume, epoch ms
        (1, "AAA", 10.0, 100, T0), (2, "AAA", 12.0, 200, T0 + 30000),
        (3, "AAA", 14.0, 300, T0 + 59999), (4, "AAA", 18.0, 100, T0 + 60000),
        (5, "AAA", 16.0, 100, T0 + 60500), (6, "BBB", 0.1, 1, T0 + 5000),
        (7, "BBB", 0.1, 1, T0 + 10000), (8, "BBB", 0.1, 1, T0 + 15000)]
    values = [json.dumps({"symbol": s, "price": p, "volume": v, "timestamp": t})
              for _, s, p, v, t in rows]
    return D.decode_ticks(_messages(spark, values))


def test_decode_strict_types(spark):
    values = [
        '{"symbol":"AAA","price":10.5,"volume":3,"timestamp":1704931200999,"raw":{"ev":"A"}}',
        '{"price":1,"volume":1,"timestamp":1704931200000}',
        '{"symbol":"AAA","price":"1.5","volume":1,"timestamp":1704931200000}',
        '{"symbol":"AAA","price":1,"volume":1.5,"timestamp":1704931200000}',
        '{"symbol":"AAA","price":1,"volume":1}',
        "oops", None, '[1,2]', '{"symbol":null,"price":1,"volume":1,"timestamp":1}',
        '{"symbol":"lower case ","price":0,"volume":2,"timestamp":0}']
    msgs = _messages(spark, values)
    ticks = {r["offset"]: r for r in D.decode_ticks(msgs).collect()}
    assert set(ticks) == {0, 9}
    assert ticks[0]["timestamp"] == _ts("2024-01-11 00:00:00") and ticks[0]["price"] == 10.5
    assert ticks[9]["symbol"] == "lower case " and ticks[9]["timestamp"] == _ts("1970-01-01")
    reasons = {r["offset"]: r["reason"] for r in D.tick_rejects(msgs).collect()}
    assert reasons == {1: "no_symbol", 2: "bad_price", 3: "bad_volume", 4: "bad_time",
                       5: "not_json", 6: "not_json", 7: "not_json", 8: "no_symbol"}


def test_sliding_bars_edges(spark):
    bars = {(r["symbol"], r["window_start"].strftime("%H:%M")): r
            for r in B.sliding_bars(_ticks(spark)).collect()}
    assert bars[("AAA", "23:56")]["avg_price"] == 12.0
    assert bars[("AAA", "23:56")]["total_volume"] == 600
    assert bars[("AAA", "00:00")]["trade_count"] == 5 and bars[("AAA", "00:00")]["max_price"] == 18.0
    assert bars[("AAA", "00:01")]["avg_price"] == 17.0
    # three ticks at 0.10 average to exactly 0.1, so the trend is NEUTRAL
    assert all(b["avg_price"] == 0.1 for k, b in bars.items() if k[0] == "BBB")
    assert len([k for k in bars if k[0] == "BBB"]) == 5
    for b in bars.values():
        assert b["min_price"] <= b["avg_price"] <= b["max_price"] and b["ma_5min"] == b["avg_price"]
    assert sum(b["total_volume"] for b in bars.values()) == 5 * 803


def test_breakouts_last_tick_and_flat_minutes(spark):
    got = {(r["symbol"], r["timestamp"].strftime("%H:%M")): (r["current_price"], r["signal"])
           for r in S.breakouts(S.minute_summary(_ticks(spark))).collect()}
    # tick 5 (16.0) and tick 4 (18.0) share a second; the greater offset is last
    assert got == {("AAA", "00:00"): (14.0, "BULLISH"), ("AAA", "00:01"): (16.0, "BEARISH")}


def test_hourly_rollup_sums_overlapping_bars(spark):
    rows = {(r["symbol"], r["bucket"].hour): r for r in rollup_bars(B.sliding_bars(_ticks(spark))).collect()}
    assert rows[("AAA", 23)]["total_volume"] == 3000 and rows[("AAA", 0)]["total_volume"] == 1000
    assert rows[("AAA", 23)]["avg_price"] == 13.5 and rows[("BBB", 0)]["total_volume"] == 3


def _stored(spark):
    rows = [  # symbol, minute, avg_price, ma_5min, total_volume
        ("AAA", 0, 9.0, 10.0, 500), ("AAA", 1, 11.0, 10.0, 1_000_000),
        ("AAA", 2, 12.0, 11.0, 1_000_001), ("AAA", 3, 10.0, 11.0, 500),
        ("AAA", 4, 11.0, 11.0, 500), ("AAA", 9, 12.0, 11.0, 500),
        ("BBB", 0, 21.0, 20.0, 500), ("BBB", 1, 19.0, 20.0, 500), ("CCC", 0, 5.0, 5.0, 500)]
    data = [(i, s, dt.datetime(2024, 1, 11, 10, m), p, ma, v) for i, (s, m, p, ma, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "id long, symbol string, window_start timestamp, avg_price double, ma_5min double, "
              "total_volume long")


def test_crosses_and_volume_alerts(spark):
    prev = S.bars_with_previous(_stored(spark))
    golden = sorted((r["symbol"], r["cross_time"].minute) for r in S.crosses(prev, "golden").collect())
    death = sorted((r["symbol"], r["cross_time"].minute) for r in S.crosses(prev, "death").collect())
    assert golden == [("AAA", 1), ("AAA", 9)]
    assert death == [("AAA", 3), ("BBB", 1)]
    alerts = sorted((r["symbol"], r["type"], r["timestamp"].minute)
                    for r in S.rule_alerts(prev).collect())
    assert ("AAA", "high_volume", 2) in alerts and ("AAA", "high_volume", 1) not in alerts


def test_previous_bar_across_hour_buckets(spark):
    rows = [(1, "AAA", dt.datetime(2024, 1, 11, 9, 59), 1.0, 1.0),
            (2, "AAA", dt.datetime(2024, 1, 12, 3, 0), 2.0, 2.0),
            (3, "AAA", dt.datetime(2024, 1, 12, 3, 0), 3.0, 3.0)]
    df = spark.createDataFrame(rows, "id long, symbol string, window_start timestamp, "
                                     "avg_price double, ma_5min double")
    got = {r["id"]: r["prev_price"] for r in S.bars_with_previous(df).collect()}
    assert got == {1: None, 2: 1.0, 3: 2.0}


def test_trailing_ma_skips_missing_minutes(spark):
    rows = [("AAA", dt.datetime(2024, 1, 11, 10, m), p) for m, p in ((0, 1.0), (1, 3.0), (4, 5.0), (5, 7.0))]
    bars = spark.createDataFrame(rows, "symbol string, window_start timestamp, avg_price double")
    got = {r["window_start"].minute: r["ma_5min"]
           for r in B.trailing_moving_average(bars.withColumn("ma_5min", F.col("avg_price"))).collect()}
    assert got == {0: 1.0, 1: 2.0, 4: 3.0, 5: 5.0}


def test_trailing_ma_of_odd_bars(spark):
    """Bars at the turn of an hour, repeated bars, and bars without a symbol, start or average."""
    at = dt.datetime(2024, 1, 11, 10, 58)
    later = [at + dt.timedelta(minutes=m) for m in range(8)]
    rows = [("AAA", later[0], 1.0), ("AAA", later[3], 4.0), ("AAA", later[6], 10.0),
            ("TWICE", later[1], 2.0), ("TWICE", later[1], 2.0), ("TWICE", later[2], 5.0),
            (None, later[1], 3.0), (None, later[2], 5.0), ("NO START", None, 6.0),
            ("NO PRICE", later[1], 1.0), ("NO PRICE", later[2], None), ("NO PRICE", later[7], 2.0)]
    bars = spark.createDataFrame(rows, "symbol string, window_start timestamp, avg_price double")
    got = {(r["symbol"], r["window_start"]): (r["avg_price"], r["ma_5min"]) for r in B.trailing_moving_average(bars).collect()}
    assert got == {
        ("AAA", later[0]): (1.0, 1.0), ("AAA", later[3]): (4.0, 2.5), ("AAA", later[6]): (10.0, 7.0),
        ("TWICE", later[1]): (2.0, 2.0), ("TWICE", later[2]): (5.0, 3.0),
        (None, later[1]): (3.0, 3.0), (None, later[2]): (5.0, 4.0), ("NO START", None): (6.0, 6.0),
        ("NO PRICE", later[1]): (1.0, 1.0), ("NO PRICE", later[2]): (None, None), ("NO PRICE", later[7]): (2.0, 2.0)}
    assert B.trailing_moving_average(bars.limit(0)).count() == 0


def test_log_lines(spark):
    lines = [("/var/log/market/node-000/spark.log.1", 1, "2024-01-11T00:00:05Z WARN feed closed by peer"),
             ("/var/log/market/node-000/spark.log.1", 2, "\tat com.example.Main(Main.java:1)"),
             ("/var/log/market/node-000/producer.log", 3, "2024-01-11 01:02:03,123456789+0200 warning x"),
             ("/var/log/market/node-000/producer.log", 4, "24/01/11 00:00:05 INFO other format"),
             ("/var/log/market/node-000/producer.log", 5, ""),
             ("/var/log/market/node-000/producer.log", 6, "2024-01-11 23:59 Fatal ünïcode")]
    df = spark.createDataFrame(lines, "path string, line_no long, value string")
    got = {r["line_no"]: r for r in structure_logs(df).collect()}
    assert got[1]["timestamp"] == _ts("2024-01-11 00:00:05") and got[1]["level"] == "WARN"
    assert got[1]["message"] == "feed closed by peer" and got[1]["type"] == "spark"
    assert got[2]["timestamp"] is None and got[2]["message"].startswith("\tat")
    assert got[3]["timestamp"] == _ts("2024-01-10 23:02:03.123456") and got[3]["level"] == "warning"
    assert got[3]["type"] == "producer" and got[3]["dt"] == dt.date(2024, 1, 10)
    assert got[4]["level"] is None and got[5]["message"] == ""
    assert got[6]["level"] == "Fatal" and got[6]["message"] == "ünïcode"


def test_last_tick_orders_by_second_then_partition_then_offset(spark):
    rows = [  # partition, offset, price, epoch ms; all in one minute of one symbol
        (0, 900, 1.0, T0 + 10_000), (2, 5, 2.0, T0 + 10_999), (1, 999, 3.0, T0 + 10_500),
        (0, 7, 4.0, T0 + 3_000), (2, 4, 5.0, T0 + 10_100)]
    values = [(json.dumps({"symbol": "S", "price": p, "volume": 1, "timestamp": t}).encode(), part, off)
              for part, off, p, t in rows]
    msgs = spark.createDataFrame(values, "value binary, partition int, offset bigint")
    ticks = D.decode_ticks(msgs)
    # second 10 holds partitions 0, 1 and 2; partition 2 wins, and within it offset 5
    assert S.minute_summary(ticks).first()["current_price"] == 2.0
    streamed_form = S.minute_summary(ticks, order=("timestamp", "partition", "offset", "price"))
    assert streamed_form.first()["current_price"] == 2.0


def test_pack_order_keeps_pair_order(spark):
    pairs = [(0, 0), (0, 5), (1, 0), (1, 2 ** 20 - 1), (59, 3)]
    df = spark.createDataFrame(pairs, "hi long, lo long")
    got = [r["k"] for r in df.select(S.pack_order(F.col("hi"), F.col("lo"), 20).alias("k")).collect()]
    assert got == sorted(got) and len(set(got)) == len(got)


def test_enforce_contract_splits_rows(spark):
    from tickwise.operators.storage import enforce_contract

    bars = B.sliding_bars(_ticks(spark))
    long_symbol = bars.limit(1).withColumn("symbol", F.lit("S" * 21))
    accented = bars.limit(1).withColumn("symbol", F.lit("É" * 20))  # 20 characters, 40 bytes
    valid, rejects = enforce_contract(bars.unionByName(long_symbol).unionByName(accented))
    assert valid.count() == bars.count() + 1
    assert [r["status"] for r in rejects.collect()] == ["symbol_too_long"]


def test_decoding_is_strict_and_never_fails(spark):
    from tickwise.operators.decode import decode_ticks, tick_rejects
    from tickwise.session import use_utc

    use_utc(spark)
    good = '{"symbol":"A","price":0.0041,"volume":1,"timestamp":1748950000000}'
    values = [good, good + "oops", good + "," + good, good[:-1] + ',"price":0.0043}',
              good.replace("1748950000000", "-9223372036854775808"), good.replace("0.0041", "1e300")]
    rows = spark.createDataFrame([(v.encode(), 0, k) for k, v in enumerate(values)], "value binary, partition int, offset long")
    assert {r["offset"]: r["reason"] for r in tick_rejects(rows).collect()} == {1: "not_json", 2: "not_json", 4: "bad_time"}
    from tickwise.operators.bars import sliding_bars
    ticks = decode_ticks(rows)
    assert {r["offset"]: r["price"] for r in ticks.collect()} == {0: 0.0041, 3: 0.0043, 5: 1e300}
    assert sliding_bars(ticks).count() == 5
    assert {r["avg_price"] for r in sliding_bars(ticks.where("price < 1")).collect()} == {0.0042}


def test_log_messages_keep_unusual_line_breaks(spark):
    from tickwise.operators.logs import structure_logs

    line = "2025-06-02 01:30:05 INFO one\rtwo\u0085three"
    row = structure_logs(spark.createDataFrame([("/v/spark.log", 1, line)], "path string, line_no long, value string")).first()
    assert row["message"] == "one\rtwo\u0085three"


def test_mean_prices_of_any_size_are_exact(spark):
    from fractions import Fraction

    runs = {"penny": [0.00000845], "flat": [0.00000845] * 3, "large": [2e9, 10.0], "mixed": [0.1, 0.0000001, 123456.789, 5e11], "usual": [0.1, 0.2, 0.31],
            "huge": [1e300], "odd": [3.3e-7, 3.5e-7, 3.4e-7]}
    rows = [(symbol, price, 1, _ts("2025-06-03 12:00:00") + dt.timedelta(seconds=k), 0, k) for symbol, prices in runs.items() for k, price in enumerate(prices)]
    ticks = spark.createDataFrame(rows, "symbol string, price double, volume long, timestamp timestamp, partition int, offset long")
    want = {symbol: float(sum(Fraction(str(p)) for p in prices) / len(prices)) for symbol, prices in runs.items()}
    assert {r["symbol"]: r["avg_price"] for r in B.sliding_bars(ticks).collect()} == want
    assert {r["symbol"]: r["avg_price"] for r in B.tumbling_bars(ticks).collect()} == want
    # A minute whose last price is its mean gives no signal, so runs of one price never do.
    assert {r["symbol"] for r in S.breakouts(S.minute_summary(ticks)).collect()} == {"large", "mixed", "usual"}
