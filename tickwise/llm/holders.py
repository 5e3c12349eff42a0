"""First holders: the smallest doc_id that has each of a huge number of keys, exchanged in packed form.

Texts are read in shards. A shard sends each of its distinct keys once, as
sorted numbers of a few bytes with the first document that has it, to the bucket
of the key's leading bits. The bucket answers which keys other shards have too, and
which document is the first of all. A key that a third of all documents have is
so sent once a shard, and no key needs a row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = "bucket int, shard long, pass int, size long, numbers binary, least long, ids binary"
ANSWERS = "shard long, bucket int, pass int, size long, shared binary, least long, ids binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as planes of equal bytes, which compress well; bytes that no value needs are left out."""
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpack(packed: bytes, size: int) -> np.ndarray:
    values = np.zeros((size, 8), np.uint8)
    if size and packed:
        values[:, :len(packed) // size] = np.frombuffer(packed, np.uint8).reshape(-1, size).T
    return values.view("<i8")[:, 0].astype(np.int64)


class Keys:
    """The distinct keys of one shard by their first ``bits`` bits. ``ids`` are the documents that have them, in rising order."""

    def __init__(self, keys: np.ndarray, ids: np.ndarray, bits: int):
        self.bits = bits
        numbers = (keys >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(numbers, kind="stable")
        numbers = numbers[order]
        new = np.r_[True, numbers[1:] != numbers[:-1]][:len(order)]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(order)][:len(first)] - 1
        self.numbers, self.ids = numbers[first], ids[order[first]]
        self.several = ids[order[last]] != self.ids

    def blocks(self, shard: int, number: int, buckets: int) -> Iterator[tuple]:
        cuts = np.searchsorted(self.numbers, [(k << self.bits) // buckets for k in range(buckets + 1)]).tolist()
        for bucket, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                least = int(self.ids[a:b].min())
                yield bucket, shard, number, b - a, pack(np.diff(self.numbers[a:b], prepend=0)), least, pack(self.ids[a:b] - least)

    def first_holders(self, answers: pd.DataFrame, number: int) -> tuple[np.ndarray, np.ndarray]:
        """(whether several documents have it, the first that has it) for each key that was given, in that order."""
        several, ids, at = self.several.copy(), self.ids.copy(), 0
        for row in answers[answers["pass"] == number].sort_values("bucket").itertuples():
            found = at + np.flatnonzero(np.unpackbits(np.frombuffer(row.shared, np.uint8), count=row.size))
            several[found] = True
            ids[found] = unpack(row.ids, len(found)) + row.least
            at += row.size
        return several[self.which], ids[self.which]


def answer(blocks: pd.DataFrame) -> pd.DataFrame:
    """For one bucket and all shards: the keys that several shards have, and the first document of each."""
    numbers = np.concatenate([np.cumsum(unpack(n, s)) for n, s in zip(blocks["numbers"], blocks["size"])])
    ids = np.concatenate([unpack(i, s) + least for i, s, least in zip(blocks["ids"], blocks["size"], blocks["least"])])
    order = np.argsort(numbers, kind="stable")
    start = np.flatnonzero(np.r_[True, np.diff(numbers[order]) != 0])
    count = np.diff(start, append=len(order))
    shared, first = np.empty(len(order), bool), np.empty(len(order), np.int64)
    shared[order] = np.repeat(count > 1, count)
    first[order] = np.repeat(np.minimum.reduceat(ids[order], start), count)
    rows, at = [], 0
    for shard, bucket, number, size in blocks[["shard", "bucket", "pass", "size"]].itertuples(index=False):
        some = shared[at:at + size]
        found = first[at:at + size][some]
        least = int(found.min(initial=np.iinfo(np.int64).max)) if len(found) else 0
        rows.append((shard, bucket, number, size, np.packbits(some).tobytes(), least, pack(found - least)))
        at += size
    return pd.DataFrame(rows, columns=[c.split()[0] for c in ANSWERS.split(", ")])


def answered(blocks: DataFrame) -> DataFrame:
    """The answers to the blocks (schema ``BLOCKS``) of one pass."""
    return blocks.groupBy("bucket").applyInPandas(answer, ANSWERS)
