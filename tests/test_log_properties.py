"""Log structuring on generated lines, with expectations built by datetime arithmetic."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.operators.logs import LEVELS, structure_logs

stamp = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31))
line = st.fixed_dictionaries({
    "at": stamp, "sep": st.sampled_from(["T", " "]), "seconds": st.booleans(),
    "digits": st.integers(0, 9), "mark": st.sampled_from([".", ","]),
    "zone": st.sampled_from(["", "Z", "+02:00", "-0530", "+0000"]),
    "level": st.sampled_from(LEVELS), "case": st.sampled_from(["upper", "lower", "title"]),
    "message": st.text(alphabet="abc xyz:=ü", max_size=12),
    "style": st.sampled_from(["iso", "iso", "iso", "slash", "plain"])})


def _render(d):
    at = d["at"]
    level = getattr(d["level"], d["case"])()
    if d["style"] == "slash":
        return at.strftime("%y/%m/%d %H:%M:%S") + f" {level} {d['message']}", None
    if d["style"] == "plain":
        return f"plain {d['message']}", None
    text = at.strftime("%Y-%m-%d") + d["sep"] + at.strftime("%H:%M")
    expected = at.replace(second=0, microsecond=0)
    if d["seconds"]:
        text += at.strftime(":%S")
        expected = expected.replace(second=at.second)
        if d["digits"]:
            fraction = f"{at.microsecond:06d}{at.second:03d}"[: d["digits"]]
            text += d["mark"] + fraction
            expected = expected.replace(microsecond=int(fraction[:6].ljust(6, "0")))
    text += d["zone"]
    if d["zone"] not in ("", "Z"):
        sign = 1 if d["zone"][0] == "+" else -1
        hours, minutes = int(d["zone"][1:3]), int(d["zone"][-2:])
        expected -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return f"{text} {level} {d['message']}", (expected, level, d["message"])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=30, max_size=80))
def test_structure_logs_matches_expectations(spark, lines):
    rendered = [_render(d) for d in lines]
    rows = [("/var/log/market/node-000/spark.log", i + 1, text) for i, (text, _) in enumerate(rendered)]
    df = spark.createDataFrame(rows, "path string, line_no long, value string")
    got = {r["line_no"]: r for r in structure_logs(df).collect()}
    for i, (text, want) in enumerate(rendered):
        r = got[i + 1]
        assert r["type"] == "spark"
        if want is None:
            assert (r["timestamp"], r["level"], r["dt"], r["message"]) == (None, None, None, text)
        else:
            assert (r["timestamp"], r["level"], r["message"]) == want, text
            assert r["dt"] == want[0].date()
