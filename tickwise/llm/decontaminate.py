"""Benchmark passages in training documents: BM25 over an inverted index of the test items.

The test items are indexed, not the documents: each overlapping window of a
document is a query. Terms are pairs of neighbouring words, which ordinary
text seldom shares with an item. Term weights are BM25 weights divided by the
score that an item reaches against itself, so a score is the weighted share of
the item that the window holds. Block-max WAND returns every item above the
threshold, and an exact overlap of question and answer confirms it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
BLOCK = 16
#: Items of one index. Its size is bounded by this; more items make more indexes, and each one sees all documents.
ITEMS_PER_INDEX = 20_000
#: Longest item that is looked up as a whole; longer ones are looked up in parts of this many words.
WORDS_PER_PART = 64
#: An item with fewer words than this is no passage: any text may hold it by chance.
LEAST_WORDS = 5
WORDS = re.compile(r"\w+").findall
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, start_word long, end_word long"


def words_of(text: str | None) -> list[str]:
    return WORDS((text or "").lower())


def pairs_of(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:]))


def overlap(part: list[tuple[str, str]], window: set[tuple[str, str]]) -> float:
    """Share of the part's word pairs that the window has too."""
    return sum(p in window for p in part) / max(1, len(part))


class ItemIndex:
    """Postings of item parts with the highest weight of each block of postings."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        """``items``: (item id, words) of items with at least ``LEAST_WORDS`` words."""
        self.parts = []
        for item_id, words in items:
            count = -(-len(words) // WORDS_PER_PART)
            cuts = [len(words) * k // count for k in range(count + 1)]
            self.parts += [(item_id, words[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.longest = max(len(w) for _, w in self.parts)
        terms = [Counter(pairs_of(w)) for _, w in self.parts]
        found = Counter(t for counts in terms for t in counts)
        mean = sum(c.total() for c in terms) / len(terms)
        postings: dict[tuple[str, str], list[tuple[int, float]]] = {}
        for number, counts in enumerate(terms):
            length = K1 * (1 - B + B * counts.total() / mean)
            weights = {t: math.log(1 + (len(terms) - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1) / (n + length)
                       for t, n in counts.items()}
            total = sum(weights.values())
            for term, weight in weights.items():
                postings.setdefault(term, []).append((number, weight / total))
        self.numbers = {t: [n for n, _ in p] for t, p in postings.items()}
        self.weights = {t: [x for _, x in p] for t, p in postings.items()}
        self.block_most = {t: [max(x[k:k + BLOCK]) for k in range(0, len(x), BLOCK)] for t, x in self.weights.items()}
        self.most = {t: max(x) for t, x in self.weights.items()}
        self.word_numbers = {w: k for k, w in enumerate(sorted({w for t in postings for w in t}), 1)}
        width = len(self.word_numbers) + 1
        self.codes = np.array(sorted(self.word_numbers[a] * width + self.word_numbers[b] for a, b in postings), np.int64)

    def shared_pairs(self, words: list[str]) -> np.ndarray:
        """Places of the word pairs that some item has too."""
        number = self.word_numbers.get
        numbers = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        codes = numbers[:-1] * (len(self.word_numbers) + 1) + numbers[1:]
        both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        at = np.minimum(np.searchsorted(self.codes, codes[both]), len(self.codes) - 1)
        return both[self.codes[at] == codes[both]]

    def find(self, words: list[str], threshold: float, least_overlap: float) -> dict[int, tuple]:
        """Best confirmed match per item id: (score, question overlap, answer overlap, first word, end word)."""
        best: dict[int, tuple] = {}
        places = self.shared_pairs(words)
        step = self.longest
        # Windows of two steps: every passage as long as the longest part lies in one of them as a whole.
        for first in np.unique(np.r_[places // step, np.maximum(places // step - 1, 0)]).tolist() if len(places) else ():
            start, end = first * step, (first + 2) * step
            inside = places[np.searchsorted(places, start):np.searchsorted(places, end - 1)].tolist()
            window = {(words[k], words[k + 1]) for k in inside}
            if sum(map(self.most.__getitem__, window)) < threshold:
                continue
            for number, score in self.above(window, threshold):
                item_id, part = self.parts[number]
                pairs = pairs_of(part)
                cut = len(pairs) - len(pairs) // 3
                asked, answered = overlap(pairs[:cut], window), overlap(pairs[cut:], window)
                if min(asked, answered) >= least_overlap and score > best.get(item_id, (0,))[0]:
                    own = [k for k in inside if (words[k], words[k + 1]) in set(pairs)]
                    best[item_id] = (score, asked, answered, own[0], own[-1] + 2)
        return best

    def above(self, window: set[tuple[str, str]], threshold: float) -> list[tuple[int, float]]:
        """(part, score) of every part that the word pairs of a window score at ``threshold`` or more."""
        terms = [[0, t, self.numbers[t], self.weights[t], self.block_most[t], self.most[t]] for t in window if t in self.numbers]
        result = []
        while terms:
            terms.sort(key=lambda t: t[2][t[0]])
            bound, pivot = 0.0, None
            for k, term in enumerate(terms):
                bound += term[5]
                if bound >= threshold:
                    pivot = k
                    break
            if pivot is None:
                return result
            number = terms[pivot][2][terms[pivot][0]]
            while pivot + 1 < len(terms) and terms[pivot + 1][2][terms[pivot + 1][0]] == number:
                pivot += 1
            near, blocks = 0.0, []
            for term in terms[:pivot + 1]:
                at = bisect_left(term[2], number, term[0])
                if at < len(term[2]):
                    near += term[4][at // BLOCK]
                    blocks.append(term[2][min((at // BLOCK + 1) * BLOCK, len(term[2])) - 1])
            if near >= threshold:
                score = 0.0
                for term in terms[:pivot + 1]:
                    at = bisect_left(term[2], number, term[0])
                    if at < len(term[2]) and term[2][at] == number:
                        score += term[3][at]
                if score >= threshold:
                    result.append((number, score))
                target = number + 1
            else:  # no part up to the end of the nearest block can reach the threshold
                target = max(number, min(blocks, default=number)) + 1
                if pivot + 1 < len(terms):
                    target = max(number + 1, min(target, terms[pivot + 1][2][terms[pivot + 1][0]]))
            for term in terms[:pivot + 1]:
                term[0] = bisect_left(term[2], target, term[0])
            terms = [t for t in terms if t[0] < len(t[2])]
        return result


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.5,
                            least_overlap: float = 0.5) -> DataFrame:
    """One row per document and test item that it holds, with the best score and where it stands.

    The first two thirds of an item count as its question, the rest as its
    answer, as items come without a mark between them; both must overlap.
    Null texts hold nothing; null items and those under ``LEAST_WORDS`` words
    are no passages. Items are indexed in groups of ``ITEMS_PER_INDEX``, so an
    index that is sent to the executors has a bound; each group reads all
    documents. An empty benchmark finds nothing.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    groups = max(1, -(-items.count() // ITEMS_PER_INDEX))
    found = spark.createDataFrame([], SCHEMA)
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        words = sorted((r["item_id"], w) for r in own.toLocalIterator() if len(w := words_of(r["text"])) >= LEAST_WORDS)
        if words:
            found = found.unionByName(_find(documents, ItemIndex(words), threshold, least_overlap))
    if groups > 1:
        best = F.max_by(F.struct(*found.columns[2:]), "score").alias("best")
        found = found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
    return found


def _find(documents: DataFrame, index: ItemIndex, threshold: float, least_overlap: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def find(batches):
        known = shared.value
        for batch in batches:
            rows = [(doc_id, item_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for item_id, match in known.find(words_of(text), threshold, least_overlap).items()]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInPandas(find, SCHEMA)
