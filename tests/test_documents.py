"""Queries without reference SQL: documents, alert texts and audit ids."""

import datetime as dt
import json
import os

from compare import duck_rows
from tickwise.plans import stored, ticks


def test_quote_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    want = {r[0]: r for r in duck_rows(base, stored.LATEST_SNAPSHOT_SQL)}
    got = stored.quote_documents(spark, base).collect()
    assert len(got) == len(want) > 0
    for r in got:
        doc = json.loads(r["doc"])
        snap = want[r["symbol"]]
        assert doc["symbol"] == r["symbol"] and doc["price"] == snap[2] and doc["ma_5min"] == snap[3]
        assert doc["volume"] == snap[4] and doc["trend"] == snap[5].lower()
        assert doc["timestamp"] == snap[1].strftime("%Y-%m-%dT%H:%M:%SZ")


def test_history_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = duck_rows(base, f"""SELECT symbol, window_start, id, avg_price, total_volume
        FROM stock_aggregates WHERE window_start BETWEEN TIMESTAMPTZ '{stored.RANGE_START}+00'
        AND TIMESTAMPTZ '{stored.RANGE_END}+00' ORDER BY symbol, window_start, id""")
    want = {}
    for s, t, _, p, v in rows:
        want.setdefault(s, []).append((t, p, v))
    got = {r["symbol"]: [(e["timestamp"], e["price"], e["volume"]) for e in r["data"]]
           for r in stored.history_documents(spark, base).collect()}
    assert got == want and len(got) > 0


def test_alert_messages(spark, data_root):
    base = os.path.join(data_root, "odd")
    for r in stored.alert_messages(spark, base).collect():
        assert r["symbol"] in r["message"] and r["signal"] in r["message"]
        assert f"{r['current_price']:.2f}" in r["message"] and "\n" not in r["message"]


def test_audit_ids_stable_and_unique(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = {(r["symbol"], r["window_start"]): (r["id"], r["created_at"])
             for r in ticks.audit_ids(spark, base).collect()}
    again = {(r["symbol"], r["window_start"]): r["id"] for r in ticks.audit_ids(spark, base).collect()}
    assert {k: v[0] for k, v in first.items()} == again
    assert len({v[0] for v in first.values()}) == len(first) > 0
    assert all(v[1] == dt.datetime(2025, 6, 9) for v in first.values())
