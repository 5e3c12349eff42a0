"""Connected components of a link table, without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """id and root (smallest id it is connected with) of every id in ``links`` (columns ``a`` and ``b``) but the roots.

    Each pass hooks neighbours onto the smallest id near them, which at least
    halves the longest path, and is stored in the session's checkpoint folder.
    """
    stars = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).where("id != root").distinct().checkpoint()
    before = None
    while before != (before := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()):
        stars = _hook_lower(_hook_higher(stars)).checkpoint()
    return stars


def _hook_higher(stars: DataFrame) -> DataFrame:
    """Give each neighbour above an id the smallest neighbour of that id."""
    both = stars.unionByName(stars.select(F.col("root").alias("id"), F.col("id").alias("root")))
    least = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least"))
    return both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()


def _hook_lower(stars: DataFrame) -> DataFrame:
    """Give an id and its neighbours below it the smallest of them."""
    least = stars.groupBy("id").agg(F.min("root").alias("least"))
    moved = stars.join(least, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()
