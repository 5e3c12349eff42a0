"""Remove byte strings that documents share with earlier ones, by a radix sort of suffixes that ends at a depth.

Every place of a text starts a suffix. Only its first 50 bytes matter, and two
equal 50-byte windows are all there is to find, so suffixes are ordered no
further. The most significant digit comes first, and suffixes that are alone
with it leave the sort:

1. The digit of a window is the smallest of the 24-byte strings in it, by hash.
   Neighbouring windows mostly have the same one, so a whole run of windows is
   sorted as one record. A run whose digit no other text has is unique. A run
   that an earlier document has as a whole is a repeat.
2. The windows of all other runs are sorted through their 50 bytes. Equal
   groups are exactly the repeated windows.

Texts are sorted in shards first, each for itself. A shard sends every distinct
record once, as packed sorted numbers, to the bucket of its leading bits, and
gets a flag for each. So a passage that a third of all documents have is sent
once a shard. Shards follow the order of ids: an earlier shard has earlier documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.shingles import MIX, SCRAMBLE

DEPTH = 50
DIGIT = 24
#: Text of one shard, which a task sorts at a time, and of all shards for each bucket.
SHARD_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
#: Shards that a task sorts one after the other. More would only take more memory for their texts.
SHARDS_PER_TASK = 3
#: Window starts whose hashes are in memory together.
CHUNK = 1 << 15
#: Id ranges that are found by counting; more shards than that divide them evenly.
MOST_RANGES = 1000
UNIQUE, REPEATED, OPEN = 0, 1, 2
BLOCKS = "bucket int, shard long, pass int, numbers binary, checks binary"
FLAGS = "shard long, bucket int, pass int, flags binary"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = b * SCRAMBLE
    out ^= a
    out *= MIX
    out ^= out >> np.uint64(31)
    return out


def window_digits(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(digit, hash) of each window of ``DEPTH`` bytes."""
    count = len(data) - 7
    eight = np.empty(count, np.uint64)  # the eight bytes from each place on
    for k in range(8):
        eight[k::8] = np.frombuffer(data, "<u8", (count - k + 7) // 8, k)
    digits = _mixed(_mixed(eight[:-16], eight[8:-8]) * MIX, eight[16:])
    windows = len(data) - DEPTH + 1
    hashes = _mixed(_mixed(digits[:windows] * MIX, digits[DIGIT:DIGIT + windows]), eight[DEPTH - 8:])
    least, size = digits, 1
    while 2 * size <= DEPTH - DIGIT + 1:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:windows], least[DEPTH - DIGIT + 1 - size:][:windows]), hashes


class Shard:
    """The texts of a shard in the order of their ids, and the runs of windows with one digit."""

    def __init__(self, rows: pd.DataFrame):
        self.rows = rows.sort_values("doc_id", kind="stable")
        texts = [(t or "").encode() for t in self.rows["text"]]
        self.data = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.sizes = np.diff(self.ends, prepend=0)
        found = [self._runs(at) for at in range(0, max(0, len(self.data) - DEPTH + 1), CHUNK)]
        self.start, self.end, self.digit, self.hash = (np.concatenate(c) for c in zip(*found)) if found else np.zeros((4, 0), np.int64)

    def _runs(self, at: int):
        """(first window, end, digit, hash) of the runs among the windows of one chunk."""
        digits, hashes = window_digits(self.data[at:at + CHUNK + DEPTH - 1])
        inside = np.ones(len(digits) + 1, bool)
        for end in (self.ends[slice(*np.searchsorted(self.ends, (at, at + len(digits) + DEPTH)))] - at).tolist():
            inside[max(0, end - DEPTH + 1):max(0, end)] = False
        inside[-1] = False
        start = np.flatnonzero(np.r_[True, (digits[1:] != digits[:-1]) | (inside[1:-1] != inside[:-2])])
        size = np.diff(start, append=len(digits))
        # The first and the last window of a run must cover it, so that they stand for all of it.
        pieces = -(-size // DEPTH)
        start = np.repeat(start - DEPTH * (np.cumsum(pieces) - pieces), pieces) + DEPTH * np.arange(pieces.sum())
        stop = np.r_[start[1:], len(digits)] - 1
        start, stop = start[inside[start]], stop[inside[start]]
        whole = _mixed(_mixed(hashes[start], hashes[stop]), (stop - start).astype(np.uint64))
        return start + at, stop + at + 1, digits[start], whole

    def ids(self, places: np.ndarray) -> np.ndarray:
        return self.rows["doc_id"].to_numpy()[np.searchsorted(self.ends, places, "right")]

    def windows(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, hash) of all windows of the given runs."""
        start, size = self.start[runs], self.end[runs] - self.start[runs]
        places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        hashes = np.empty(len(places), np.uint64)
        for at in range(0, len(self.data), CHUNK):
            low, high = np.searchsorted(places, (at, at + CHUNK))
            if low < high:
                hashes[low:high] = window_digits(self.data[at:at + CHUNK + DEPTH - 1])[1][places[low:high] - at]
        return places, hashes


class Records:
    """The distinct records of one pass in the order of their numbers, each where its first document has it."""

    def __init__(self, shard: Shard, places: np.ndarray, hashes: np.ndarray, numbers: np.ndarray, checks: np.ndarray):
        _, first, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        ids = shard.ids(places)
        self.later = ids > ids[first][self.which]
        order = np.argsort(numbers[first], kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.numbers, self.checks = numbers[first][order], checks[first][order]

    def blocks(self, shard: int, number: int, buckets: int) -> Iterator[tuple]:
        """One row per bucket. Small differences and equal bytes side by side compress well."""
        cuts = np.searchsorted(self.numbers, [(k << 48) // buckets for k in range(buckets + 1)])
        for bucket, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a < b:
                gaps = np.diff(self.numbers[a:b], prepend=np.int64(0))
                yield bucket, shard, number, gaps.view(np.uint8).reshape(-1, 8).T[:6].tobytes(), self.checks[a:b].tobytes()

    def flags(self, answers: pd.DataFrame, number: int) -> np.ndarray:
        """The flag of each record that was given, documents of this shard included."""
        mine = answers[answers["pass"] == number].sort_values("bucket")["flags"]
        found = np.frombuffer(b"".join(mine), np.uint8)
        return np.where(self.later, REPEATED, found[self.rank][self.which]) if len(found) else np.zeros(0, np.uint8)


def _run_records(shard: Shard) -> Records:
    # Digits are minima, so most are small. The product spreads them evenly over the buckets and keeps different ones apart.
    return Records(shard, shard.start, shard.hash, (shard.digit * MIX >> np.uint64(16)).astype(np.int64), shard.hash)


def _window_records(shard: Shard, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, Records]:
    """(flags of the runs, places, records) of the windows in open runs."""
    flags = _run_records(shard).flags(answers, 1)
    places, hashes = shard.windows(np.flatnonzero(flags == OPEN))
    return flags, places, Records(shard, places, hashes, (hashes >> np.uint64(16)).astype(np.int64), hashes * MIX ^ hashes)


def judge(blocks: pd.DataFrame) -> pd.DataFrame:
    """Flags for the records of one bucket and pass, from all shards.

    ``REPEATED``: an earlier shard has the record. ``OPEN``: other records have the same number. Else ``UNIQUE``.
    """
    blocks = blocks.sort_values("shard")
    sizes = [len(n) // 6 for n in blocks["numbers"]]
    numbers = []
    for packed in blocks["numbers"]:
        gaps = np.zeros((len(packed) // 6, 8), np.uint8)
        gaps[:, :6] = np.frombuffer(packed, np.uint8).reshape(6, -1).T
        numbers.append(np.cumsum(gaps.view(np.int64)[:, 0]))
    numbers, checks = np.concatenate(numbers), np.frombuffer(b"".join(blocks["checks"]), np.uint64)
    order = np.lexsort((checks, numbers))  # stable, so that earlier shards come first
    numbers, checks = numbers[order], checks[order]
    new_number = np.r_[True, numbers[1:] != numbers[:-1]]
    new = new_number | np.r_[True, checks[1:] != checks[:-1]]
    group = np.cumsum(new_number) - 1
    several = np.bincount(group, new) > 1
    flags = np.empty(len(order), np.uint8)
    flags[order] = np.where(~new, REPEATED, np.where(several[group], OPEN, UNIQUE))
    parts = np.split(flags, np.cumsum(sizes)[:-1])
    return pd.DataFrame({"shard": blocks["shard"], "bucket": blocks["bucket"], "pass": blocks["pass"], "flags": [p.tobytes() for p in parts]})


def repeated_spans(shard: Shard, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the longest stretches of repeated bytes, as places in the shard's data."""
    runs, places, records = _window_records(shard, answers)
    again = places[records.flags(answers, 2) == REPEATED]
    start = np.r_[shard.start[runs == REPEATED], again]
    end = np.r_[shard.end[runs == REPEATED], again + 1] + DEPTH - 1
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, (start[1:] > end[:-1]) | np.isin(start[1:], shard.ends)][:len(start)]
    return start[new], end[np.r_[new[1:], True][:len(start)]]


def _shard_number(doc_id: Column, documents: DataFrame, shards: int) -> Column:
    """A shard for each id that never falls as ids rise."""
    ranges = min(shards, MOST_RANGES)
    bounds = documents.agg(F.percentile_approx("doc_id", [k / ranges for k in range(ranges + 1)], 10 * MOST_RANGES)).first()[0] or [0, 0]
    bounds = sorted(set(bounds[:-1])) + [bounds[-1] + 1]
    starts = F.array(*[F.lit(b).cast("long") for b in bounds])
    at = F.size(F.filter(starts, lambda b: b <= doc_id))
    low, high = F.coalesce(F.get(starts, at - 1), doc_id), F.coalesce(F.get(starts, at), doc_id)
    each = -(-shards // ranges)
    part = F.least(F.floor((doc_id - low) / F.greatest(high - low, F.lit(1)) * each), F.lit(each - 1))
    return (at * each + part).cast("long")


def cut_repeated_bytes(documents: DataFrame) -> DataFrame:
    """One row per document with the parts of its UTF-8 text that earlier documents have too.

    A byte is cut if it lies in 50 bytes that also stand in a document with a
    smaller ``doc_id``. Columns: doc_id, n_bytes, ``starts`` and ``ends`` of the
    cut stretches in bytes, and ``kept``, the other bytes. A null text is empty.
    Rows with the same id don't cut each other. Windows of two shards are equal
    if 112 bits of their hashes are.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    # All steps read the same shuffled texts.
    count = 1 + total // SHARD_BYTES
    shards = texts.withColumn("shard", _shard_number(F.col("doc_id"), texts, count)).repartition(-(-count // SHARDS_PER_TASK), "shard")

    def rows(records: Records, number: int, shard: int) -> pd.DataFrame:
        return pd.DataFrame(records.blocks(shard, number, buckets), columns=["bucket", "shard", "pass", "numbers", "checks"])

    def send_runs(texts: pd.DataFrame) -> pd.DataFrame:
        return rows(_run_records(Shard(texts)), 1, texts["shard"].iloc[0])

    def send_windows(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return rows(_window_records(Shard(texts), answers)[2], 2, texts["shard"].iloc[0])

    def cut(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(texts)
        start, end = repeated_spans(shard, answers)
        found = []
        for doc_id, stop, size in zip(shard.rows["doc_id"], shard.ends.tolist(), shard.sizes.tolist()):
            a, b = np.searchsorted(start, (stop - size, stop))
            keep = np.r_[stop - size, end[a:b]], np.r_[start[a:b], stop]
            kept = b"".join(shard.data[i:j] for i, j in zip(*(k.tolist() for k in keep)))
            found.append((doc_id, size, start[a:b] - stop + size, end[a:b] - stop + size, kept))
        return pd.DataFrame(found, columns=["doc_id", "n_bytes", "starts", "ends", "kept"])

    def answered(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("bucket").applyInPandas(judge, FLAGS)

    def with_answers(answers: DataFrame, step: Callable, schema: str) -> DataFrame:
        return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInPandas(step, schema)

    runs = answered(shards.groupBy("shard").applyInPandas(send_runs, BLOCKS))
    windows = answered(with_answers(runs, send_windows, BLOCKS))
    return with_answers(runs.unionByName(windows), cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
