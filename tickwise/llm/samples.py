"""Bounded samples of tables, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(df: DataFrame, key: str, most: int, total: int) -> DataFrame:
    """Up to ``most`` rows of ``df``, those with the smallest hashes of ``key``.

    ``total`` is the number of rows that ``df`` is taken from. Only hashes that
    about twice ``most`` of them have are sorted, so all tasks together send
    few rows, however many tasks there are. If ``df`` holds less than half of
    those rows, the sample can be smaller.
    """
    number = F.xxhash64(key)
    if total > 2 * most:
        df = df.where(number < -2**63 + 2**65 * most // total)
    return df.orderBy(number, key).limit(most)
