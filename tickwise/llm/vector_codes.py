"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of that part's codebook.

The codebooks are found by Lloyd's rounds over parts that stay where they are.
A part lives with its owner, the partition of its (position, entry, salt).
Owners update their entry from the members they hold, and a part only moves,
in the next shuffle, when another entry has become the nearest. Salts split an
entry that holds many parts over several owners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.session import work_path

#: A component is stored as the floor of this many times its value.
STEPS = 256
#: Vectors for each salt: no owner holds many more parts, even if all vectors are equal.
VECTORS_PER_SALT = 1000
OWNER = ("position", "entry", "salt")


def finite_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    return vectors.where((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))


def whole_steps(vector: str):
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS))


def _assigned(parts: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``nearest``, the nearest entry of each part (the first of several), and ``error``, its squared distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            position = batch.column("position").to_numpy(zero_copy_only=False)
            distance = np.zeros((len(values), books.shape[1]), np.int64)
            for k in range(values.shape[1]):
                distance += (values[:, k, None] - books[position, :, k]) ** 2
            nearest = distance.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(distance.min(1))],
                                             [*batch.schema.names, "nearest", "error"])

    return parts.mapInArrow(assign, T.StructType([*parts.schema, T.StructField("nearest", T.IntegerType()), T.StructField("error", T.LongType())]))


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of their members; entries without members stay.

    Each task sends one sum per entry it holds, and the result has one row per entry.
    """
    sums = [F.sum(F.get("values", F.lit(k))) for k in range(books.shape[2])]
    books = books.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count(F.lit(1)), *sums).collect():
        books[position, entry] = [t // count for t in total]
    return books


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks) of all vectors that hold finite numbers only; others are left out.

    The codes have all columns of ``vectors`` but the vector, in a struct
    ``source``, with ``code`` (an entry number per part) and ``error`` (the sum
    of squared distances in whole steps). Repeated rows are coded and counted
    each. The codebooks, of shape (part, entry, component), start as the parts
    of the vectors with the smallest keys; there are fewer entries if there are
    fewer vectors. All vectors must have the same length, a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    kept = finite_vectors(vectors, vector).select(F.struct(*[c for c in vectors.columns if c != vector]).alias("source"), whole_steps(vector).alias("steps"))
    total, shortest, longest = kept.agg(F.count(F.lit(1)), F.min(F.size("steps")), F.max(F.size("steps"))).first()
    if total and (shortest != longest or longest % parts):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {shortest} to {longest}")
    first = [r["steps"] for r in kept.orderBy(f"source.{key}", "steps").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1) if first else np.zeros((parts, 1, 1), np.int64)
    width = books.shape[2]

    # The first part of a vector carries its other columns.
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("steps", p * width + 1, F.lit(width)))
    rows = (kept.withColumn("row", F.monotonically_increasing_id())
            .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(1 + total // VECTORS_PER_SALT)).cast("int"))
            .select("row", "salt", "source", F.posexplode(cut).alias("position", "values"))
            .withColumn("source", F.when(F.col("position") == 0, F.col("source"))))

    folder = work_path(spark, "vector-codes")

    def settle(members: DataFrame, number: int) -> DataFrame:
        members.drop("error").write.parquet(f"{folder}/{number}")
        return spark.read.parquet(f"{folder}/{number}")

    members = settle(_assigned(rows, books).withColumnRenamed("nearest", "entry").repartition(*OWNER), 0)
    for number in range(1, rounds + 1):
        books = _updated(members, books)
        found = _assigned(members, books)
        if number < rounds:
            stay = found.where("nearest = entry").drop("nearest")
            moved = found.where("nearest != entry").drop("entry").withColumnRenamed("nearest", "entry").repartition(*OWNER)
            members = settle(stay.unionByName(moved), number)
    code = F.transform(F.sort_array(F.collect_list(F.struct("position", "nearest"))), lambda p: p["nearest"])
    codes = found.groupBy("row").agg(F.first("source", ignorenulls=True).alias("source"), code.alias("code"), F.sum("error").alias("error"))
    return codes.drop("row"), books
