"""Tick decoding against a plain-Python reference on generated messages."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators import decode as D

MISSING = object()

field_values = st.one_of(
    st.just(MISSING), st.none(), st.booleans(),
    st.integers(min_value=-10**13, max_value=10**13),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="AZaz :.-0123456789", max_size=8),
    st.sampled_from(["12.50", "7", " X:ABCUSD", "oops"]),
    st.lists(st.integers(0, 3), max_size=2), st.just({"ev": "A"}))

message = st.one_of(
    st.fixed_dictionaries({"symbol": field_values, "price": field_values,
                           "volume": field_values, "timestamp": field_values}),
    st.sampled_from(["oops", "[1,2]", '{"symbol":"A","price":1', "", "null", "\xff"]))


def _encode(m):
    if isinstance(m, str):
        return m.encode("latin-1") if m == "\xff" else m.encode()
    return json.dumps({k: v for k, v in m.items() if v is not MISSING}).encode()


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _reference(raw):
    """The first failing check of one message, or the decoded tick."""
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not isinstance(obj.get("symbol"), str):
        return "no_symbol"
    price = obj.get("price")
    if not (_is_int(price) or isinstance(price, float)):
        return "bad_price"
    if not _is_int(obj.get("volume")):
        return "bad_volume"
    if not _is_int(obj.get("timestamp")):
        return "bad_time"
    second = obj["timestamp"] // 1000
    return (obj["symbol"], float(price), obj["volume"],
            dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=50, max_size=120))
def test_decode_matches_reference(spark, messages):
    raws = [_encode(m) for m in messages]
    df = spark.createDataFrame([(r, 0, i) for i, r in enumerate(raws)],
                               "value binary, partition int, offset bigint")
    ticks, rejects = D.split_ticks(df)
    got = {r["offset"]: (r["symbol"], r["price"], r["volume"], r["timestamp"]) for r in ticks.collect()}
    got.update({r["offset"]: r["reason"] for r in rejects.collect()})
    want = {i: _reference(r) for i, r in enumerate(raws)}
    assert got == want
