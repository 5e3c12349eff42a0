"""Document fingerprints from mid-frequency terms (I-Match), with Spark functions only.

Terms that most texts share and terms of hardly any text say little about
whether two texts are alike, so only terms within a band of inverse document
frequency count. They are divided at random into subsets of the lexicon; the
sorted distinct terms of each subset are hashed. A changed term changes the
hash of its own subset only, so the share of equal hashes tells how alike two
texts are. Long texts use random parts of the lexicon (levels, each half the
one before) so that about one term falls into a subset whatever the length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the lexicon: terms share 4,194,304 places by their hash, so its size has a bound.
LEXICON_WORDS = 1 << 16
#: Terms of a text that its first level keeps at most, on average.
TERMS_PER_LEVEL = 64
SUBSET_BITS = 6


def hashed_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _place(term: Column) -> Column:
    return F.shiftrightunsigned(term, 42).cast("int")


def idf_lexicon(documents: DataFrame, text: str = "text", least_documents: int = 2, most_share: float = 0.05) -> DataFrame:
    """One row with the array ``lexicon``: a bit for each place whose terms stand in at least ``least_documents``
    texts and in at most ``most_share`` of all texts. All documents are counted."""
    places = documents.select(F.explode(F.transform(hashed_terms(F.col(text)), _place)).alias("place"))
    counts = places.groupBy("place").count()
    most = documents.agg((F.count(F.lit(1)) * most_share).alias("most")).scalar()
    kept = counts.where((F.col("count") >= least_documents) & (F.col("count") <= F.greatest(most, F.lit(least_documents))))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = kept.groupBy(F.shiftrightunsigned("place", 6).cast("long").alias("id")).agg(F.bit_or(bit).alias("bits"))
    all_words = documents.sparkSession.range(LEXICON_WORDS).join(words, "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return all_words.agg(in_order.alias("words")).select(F.col("words.bits").alias("lexicon"))


def _subset_hashes(terms: Column) -> Column:
    """Subset number (two digits) and hash (eight) of each subset that has terms; ``terms`` are sorted, so the terms
    of a subset, which their highest bits number, stand together."""
    def subset(term: Column) -> Column:
        return F.shiftrightunsigned(term, 64 - SUBSET_BITS)

    marked = F.transform(terms, lambda t, k: F.concat(
        F.when((k == 0) | (subset(t) != subset(F.get(terms, F.greatest(k - 1, F.lit(0))))), "|").otherwise(""), F.lpad(F.hex(t), 16, "0")))
    groups = F.filter(F.split(F.array_join(marked, ""), r"\|"), lambda g: g != "")
    return F.transform(groups, lambda g: F.concat(
        F.lpad(F.hex(F.shiftrightunsigned(F.conv(F.substring(g, 1, 2), 16, 10).cast("int"), 8 - SUBSET_BITS)), 2, "0"),
        F.substring(F.lpad(F.hex(F.xxhash64(g)), 16, "0"), 1, 8)))


def add_fingerprint(df: DataFrame, lexicon: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add the fingerprint ``level;hashes;hashes of the next level`` of a text column; equal texts have equal ones.

    A text without a term in the lexicon is fingerprinted by all of its terms.
    Null and empty texts have the fingerprint ``0;;``. A column that already has
    the name of ``fingerprint`` is replaced.
    """
    # Used in one place only, so that the optimiser puts the one-row subquery there and no row carries the lexicon.
    held = "lexicon of " + fingerprint
    place = F.col(f"`{held}`")
    return (df.withColumn(held, lexicon.scalar()).withColumn(fingerprint, _fingerprint(F.col(text), place)).drop(held))


def _fingerprint(text: Column, lexicon: Column) -> Column:
    def kept(term: Column) -> Column:
        place = _place(term)
        return F.getbit(F.get(lexicon, F.shiftrightunsigned(place, 6)), place.bitwiseAND(F.lit(63))) == 1

    def at_level(terms: Column, level: Column) -> Column:
        mask = F.pow(F.lit(2.0), level).cast("long") - 1
        return _subset_hashes_of(F.filter(terms, lambda t: t.bitwiseAND(mask) == 0))

    def written(terms: Column) -> Column:
        level = F.greatest(F.lit(0), F.ceil(F.log2(F.size(terms) / F.lit(TERMS_PER_LEVEL)))).cast("int")
        return F.when(F.size(terms) == 0, "0;;").otherwise(
            F.concat_ws(";", level.cast("string"), at_level(terms, level), at_level(terms, level + 1)))

    in_band = _bound(hashed_terms(text), lambda terms: _bound(F.filter(terms, kept), lambda some: F.when(F.size(some) > 0, some).otherwise(terms)))
    return _bound(F.sort_array(in_band), written)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _subset_hashes_of(terms: Column) -> Column:
    return _bound(terms, lambda t: F.array_join(_subset_hashes(t), "."))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal subset hashes among the subsets that either text uses, from 0 to 1.

    Texts are compared on a level that both fingerprints hold; if there is
    none, one text has over twice the terms of the other and the likeness is 0.
    """
    def compared(a: Column, b: Column) -> Column:
        same = F.size(F.array_intersect(a, b))
        used = F.size(F.array_union(F.transform(a, lambda h: F.substring(h, 1, 2)), F.transform(b, lambda h: F.substring(h, 1, 2))))
        return F.when(used == 0, 0.0).otherwise(same / used)

    def hashes(parts: Column, number: int) -> Column:
        return F.filter(F.split(F.get(parts, F.lit(number)), r"\."), lambda h: h != "")

    def of_parts(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        ahead = F.get(a, F.lit(0)).cast("int") - F.get(b, F.lit(0)).cast("int")
        return (F.when(ahead == 0, compared(hashes(a, 1), hashes(b, 1))).when(ahead == 1, compared(hashes(a, 1), hashes(b, 2)))
                .when(ahead == -1, compared(hashes(a, 2), hashes(b, 1))).otherwise(0.0))

    parts = F.struct(F.split(one, ";").alias("a"), F.split(other, ";").alias("b"))
    return F.when(one == other, 1.0).otherwise(_bound(parts, of_parts))
