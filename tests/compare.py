"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import time

import duckdb

TABLES = ("tick_messages", "feed_frames", "stock_aggregates", "breakout_alerts", "log_lines",
          "subscriptions")

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(scale: str) -> str:
    """The folder of one scale factor under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def parse_json_cols(rows: list[tuple], cols: tuple[int, ...]) -> list[tuple]:
    """Replace JSON text in ``cols`` by a canonical dump, so key order and spelling don't matter."""
    out = []
    for r in rows:
        r = list(r)
        for c in cols:
            if r[c] is not None:
                try:
                    parsed = json.loads(r[c], parse_int=float)
                except ValueError:
                    continue
                r[c] = json.dumps(parsed, sort_keys=True)
        out.append(tuple(r))
    return out


def _key(r):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in r)


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9, ordered: bool = False) -> str:
    """Empty string when equal as multisets (or lists), else a short description."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(got, want)):
        if not _close(tuple(a), tuple(b), rel):
            return f"row {i}: {a} != {b}"
    return ""
