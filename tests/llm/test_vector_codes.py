"""Vector codes against Lloyd's rounds on all vectors at once."""

import numpy as np
import pytest

from tickwise.llm import vector_codes


def brute_force(steps: np.ndarray, parts: int, entries: int, rounds: int):
    """(codes, errors, codebooks) with every vector in memory; rows in the order of their keys."""
    cut = steps.reshape(len(steps), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for left in range(rounds, -1, -1):
        distance = np.stack([((cut[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        code = distance.argmin(2)
        for p, e in np.ndindex(*books.shape[:2]) if left else ():
            if (code[:, p] == e).any():
                books[p, e] = cut[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return code, distance.min(2).sum(1), books


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (600, 8)).round(3)
    vectors[100:350] = vectors[7]  # a vector that many rows share
    odd = [None, [], [0.1] * 7 + [None], [0.1] * 7 + [float("nan")], [0.1] * 7 + [float("inf")]]
    rows = [(k, v, "x") for k, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, entry string").repartition(5)
    codes, books = vector_codes.compress_vectors(table, parts=4, entries=9, rounds=3)
    want = brute_force(np.floor(vectors * 256).astype(np.int64), 4, 9, 3)
    got = sorted(codes.select("source.vec_id", "code", "error", "source.entry").collect())
    assert [r[0] for r in got] == list(range(600)) and {r[3] for r in got} == {"x"}
    assert np.array_equal([r[1] for r in got], want[0]) and [r[2] for r in got] == want[1].tolist() and np.array_equal(books, want[2])


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    codes, books = vector_codes.compress_vectors(table, parts=2)
    assert sorted(r["error"] for r in codes.collect()) == [0, 0, 0] and books.shape == (2, 3, 1)
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(table, parts=4)
