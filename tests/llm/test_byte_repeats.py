"""Repeated bytes against a table of all 50-byte windows."""

import random

import pandas as pd
import pytest

from tickwise.llm import byte_repeats


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    first: dict[bytes, int] = {}
    found = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], doc_id) < doc_id:
                cut[k:k + 50] = b"\1" * 50
        edges = [k for k in range(len(data) + 1) if (k > 0 and cut[k - 1]) != (k < len(data) and cut[k])]
        found[doc_id] = list(zip(edges[::2], edges[1::2])), bytes(b for b, c in zip(data, cut) if not c)
    return found


@pytest.fixture
def rows():
    """Invented texts with copies, shared passages cut at odd places, runs of one letter and letters of several bytes."""
    draw = random.Random(3)
    text = lambda n, letters="abcdefgh é": "".join(draw.choices(letters, k=n))
    line, long = text(130), text(4000)
    rows = [text(draw.randint(0, 400)) + line[draw.randint(0, 40):draw.randint(60, 130)] + text(draw.randint(0, 90)) for _ in range(60)]
    rows += [None, "", "x", "a" * 49, "a" * 50, "a" * 700, "ba" * 300, "ab" * 40 + "a" * 80, line, line, long, long[:2000] + "?" + long[2000:], long[1:], "日本" * 60, "本日" * 60]
    rows += [text(90_000, "xyz"), text(600, "xy"), text(600, "xy")]
    draw.shuffle(rows)
    return list(enumerate(rows, -5))


@pytest.mark.parametrize("shard_bytes", [10_000, 1 << 24])
def test_cut_bytes_equal_brute_force(spark, rows, monkeypatch, shard_bytes):
    monkeypatch.setattr(byte_repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(byte_repeats, "BUCKET_BYTES", 3 * shard_bytes)
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as shard").repartition(3)
    got = {r["doc_id"]: (list(zip(r["starts"], r["ends"])), bytes(r["kept"])) for r in byte_repeats.cut_repeated_bytes(table).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_and_no_rows(spark):
    text = "One line that is much longer than fifty bytes, made up for the test."
    table = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"], len(r["kept"])) for r in byte_repeats.cut_repeated_bytes(table).collect()) == [(1, len(text)), (1, len(text)), (2, 0)]
    assert byte_repeats.cut_repeated_bytes(table.limit(0)).count() == 0


def test_runs_are_dealt_evenly_to_the_buckets():
    text = "".join(random.Random(5).choices("abcdefgh ", k=200_000))
    shard = byte_repeats.Shard(pd.DataFrame({"doc_id": [1], "text": [text]}))
    sizes = [len(checks) for *_, checks in byte_repeats._run_records(shard).blocks(0, 1, 20)]
    assert len(sizes) == 20 and max(sizes) < 1.3 * sum(sizes) / 20
