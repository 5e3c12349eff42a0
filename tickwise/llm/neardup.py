"""Near-duplicate documents: MinHash bands, odd sketches and an exact check of shingle sets.

1. Documents with equal shingle sets form a class; only its first document goes on.
2. Bands of MinHash samples put documents into buckets. Each member is tied to
   the bucket's first document, and tied documents form a family.
3. In a family, samples folded into parity bitmaps (odd sketches) estimate the
   similarity of two documents from the bits in which they differ. Pairs that
   may reach the threshold are compared by their full shingle sets, unless they
   are already linked through others. Large families are compared in blocks, so
   that no task holds a whole one.
4. Links between families' members and classes give the groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.shingles import MIX, min_hashes, sample_factors, shingle_set
from tickwise.session import work_path

#: 32 bands of 5 samples miss a pair of similarity 0.8 with a chance of 3 in a million.
BANDS, ROWS = 32, 5
SKETCH_BITS = 1024
#: Estimates this far below the threshold (about five standard errors) rule a pair out.
MARGIN = 0.18
#: Shingles of one block of a family; a task holds two blocks at most.
BLOCK_SHINGLES = 1 << 20
SIGNATURES = "doc_id long, n_shingles long, set_hash binary, bands array<long>"


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the MinHash samples: each sample flips the bit that it and its place hash to."""
    mixed = (samples ^ np.arange(1, len(samples) + 1, dtype=np.uint64) * MIX) * MIX
    flips = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def estimated_similarity(different_bits: np.ndarray, samples: int) -> np.ndarray:
    """Jaccard similarity for which two sketches are expected to differ in so many bits."""
    differing = -SKETCH_BITS / 2 * np.log(np.maximum(1 - 2 * different_bits / SKETCH_BITS, 1e-3))
    return 1 - differing / (2 * samples)


def link_texts(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(id, smallest id it is linked with) within one block, or between two if ``sides`` has two values.

    Sets are compared exactly: ``100 * intersection >= percent * union``.
    """
    factors = sample_factors(BANDS * ROWS)
    sketches = np.stack([odd_sketch(min_hashes(s, factors)) for s in sets])
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(ids))
    across = sides.min() != sides.max()
    for x in range(1, len(ids)):
        bits = np.bitwise_count(sketches[:x] ^ sketches[x]).sum(axis=1, dtype=np.int64)
        likely = estimated_similarity(bits, len(factors))
        fits = 100 * np.minimum(sizes[:x], sizes[x]) >= percent * np.maximum(sizes[:x], sizes[x])
        open_ = np.flatnonzero((likely >= percent / 100 - MARGIN) & fits & ((sides[:x] != sides[x]) | (not across)))
        open_ = open_[np.argsort(-likely[open_], kind="stable")]
        step = 2
        while len(open_ := open_[label[open_] != label[x]]):
            some, open_, step = open_[:step], open_[step:], step * 4
            joined = np.concatenate([sets[y] for y in some])
            at = np.minimum(np.searchsorted(sets[x], joined), sizes[x] - 1)
            shared = np.add.reduceat(sets[x][at] == joined, np.r_[0, np.cumsum(sizes[some])[:-1]], dtype=np.int64)
            for y in some[100 * shared >= percent * (sizes[some] + sizes[x] - shared)]:
                low, high = sorted((label[x], label[y]))
                label[label == high] = low
    return [(int(ids[k]), int(ids[label[k]])) for k in range(len(ids)) if label[k] != k]


def find_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    doc_id that links lead to. Null texts and texts without words have no
    shingles and are linked with nothing. ``doc_id`` must be unique.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")

    def sign(batches):
        factors = sample_factors(BANDS * ROWS)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    shingles = shingle_set(text, words)
                    bands = None
                    if len(shingles):
                        bands = np.zeros(BANDS, np.uint64)
                        for column in min_hashes(shingles, factors).reshape(BANDS, ROWS).T:
                            bands = (bands ^ column) * MIX
                            bands ^= bands >> np.uint64(31)
                        bands = bands.view(np.int64)
                    rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None, bands))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "bands"])

    stored = work_path(spark, "near-duplicates")
    texts.mapInPandas(sign, SIGNATURES).write.parquet(f"{stored}/signatures")
    signatures = spark.read.parquet(f"{stored}/signatures")
    filled = signatures.where("set_hash is not null")
    classes = filled.groupBy("set_hash").agg(F.min("doc_id").alias("first"))

    firsts = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = firsts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    centres = (buckets.groupBy("band", "value").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("members"))
               .where("members > 1").drop("members"))
    ties = buckets.join(centres, ["band", "value"]).select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
    tied = components(ties)
    families = tied.select(F.col("id").alias("doc_id"), F.col("root").alias("family")).unionByName(
        tied.select(F.col("root").alias("doc_id"), F.col("root").alias("family")).distinct())
    linked = components(_link_families(texts, families.join(signatures.select("doc_id", "n_shingles"), "doc_id"), words, percent))

    # Few classes have links or copies; the join of all documents with them is left to the optimiser.
    roots = classes.join(linked.withColumnRenamed("id", "first"), "first", "left").select("set_hash", F.coalesce("root", "first").alias("root"))
    component = F.coalesce("root", "doc_id")
    return signatures.select("doc_id", "n_shingles", "set_hash").join(roots, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _link_families(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar members of each family."""
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = (families.join(blocks, "family").select("doc_id", "family", own.alias("own"), other.alias("other"))
               .select("doc_id", "family", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        sets = [shingle_set(t, words) for t in rows["text"]]
        links = link_texts(rows["doc_id"].to_numpy(), sets, rows["own"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return texts.join(members, "doc_id").groupBy("family", "low", "high").applyInPandas(link, "a long, b long")
