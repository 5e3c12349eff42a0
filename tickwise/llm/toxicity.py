"""Severity grades of toxic texts by cumulative-link ordinal regression.

One weight per text feature is shared by all thresholds: the chance that a
text has grade k or more is ``sigmoid(weights . features - threshold_k)``. The
features are words and word beginnings, counted over the distinct words of the
whole text, so that repeating a word doesn't raise its grade.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import first_by_hash

#: Labelled texts that a model is fitted on at most; they are brought to the Spark driver.
TRAINING_TEXTS = 6000
BEGINNINGS = (3, 4, 5, 6)
LETTERS = re.compile(r"[^\W\d_]+").search
CACHED_WORDS = 300_000
SCHEMA = "doc_id long, severity double, grade int, toxic boolean"


def word_features(word: str) -> list[str]:
    """Features of one lower-case word: its first run of letters and how that begins."""
    found = LETTERS(word)
    if not found:
        return []
    letters = found[0]
    return [letters + "$", *(letters[:n] for n in BEGINNINGS if len(letters) > n)]


@dataclass
class LabelledFeatures:
    """Features of each text as numbers into ``names``, which saves repeating their strings."""

    names: list[str]
    texts: list[np.ndarray]

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """In how many of the chosen texts each feature stands."""
        own = [t for t, use in zip(self.texts, chosen) if use]
        return np.bincount(np.concatenate(own) if own else np.zeros(0, np.int32), minlength=len(self.names))


def index_features(texts: list[str | None]) -> LabelledFeatures:
    numbers: dict[str, int] = {}
    rows = [np.fromiter({numbers.setdefault(f, len(numbers)) for word in set((t or "").lower().split()) for f in word_features(word)}, np.int32)
            for t in texts]
    return LabelledFeatures(list(numbers), rows)


@dataclass
class SeverityModel:
    """Feature weights and ascending thresholds; grade 0 means not toxic."""

    weights: dict[str, float]
    thresholds: list[float]
    _words: dict[str, float] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        words = set((text or "").lower().split())
        if len(self._words) > CACHED_WORDS:
            self._words = {}
        weight, known = self.weights.get, self._words
        for word in words.difference(known):
            known[word] = sum(weight(f, 0.0) for f in word_features(word))
        return sum(map(known.__getitem__, words))

    def forget(self) -> None:
        """Drop the remembered words. Spark keeps a worker for later tasks, which may need the memory for other work."""
        self._words = {}

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Chance of each grade from 1 on, or a higher one: one column per threshold."""
        return 1 / (1 + np.exp(-np.clip(scores[:, None] - np.array(self.thresholds), -50, 50)))


def grade_toxic_texts(features: LabelledFeatures, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from labels that only say toxic or not.

    A toxic text is severe (2) if it has more distinct words that stand almost
    only in toxic texts than the median toxic text has, else mild (1).
    """
    inside, outside = features.count(toxic), features.count(~toxic)
    telling = np.array([n[-1] == "$" for n in features.names], bool) & (inside >= 3) & (inside > 10 * outside)
    found = np.array([telling[t].sum() for t in features.texts])
    middle = np.median(found[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (found > middle), 0)


def fit(features: LabelledFeatures, y: np.ndarray, least_texts: int = 8, least_z: float = 8.0,
        decay: float = 2e-5, steps: int = 1000, pace: float = 0.2) -> SeverityModel:
    """Fit weights and thresholds to the grades ``y`` by gradient steps on the penalised log-likelihood.

    Only features that stand in ``least_texts`` texts and whose share of toxic
    texts differs from the overall share by ``least_z`` standard errors are
    kept. Without a toxic text the model calls nothing toxic.
    """
    levels = int(y.max(initial=0))
    if levels == 0:
        return SeverityModel({}, [10.0])
    seen, bad = features.count(y >= 0), features.count(y > 0)
    share = np.clip(np.mean(y > 0), 1e-3, 1 - 1e-3)
    kept = np.flatnonzero((seen >= least_texts) & (np.abs(bad - seen * share) >= least_z * np.sqrt(seen * share * (1 - share))))
    column = np.full(len(features.names), -1)
    column[kept] = np.arange(len(kept))
    rows = np.repeat(np.arange(len(y)), [len(t) for t in features.texts])
    columns = column[np.concatenate(features.texts)]
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    weights = np.zeros(len(kept))
    thresholds = np.array([np.log((1 - p) / p) for p in (np.clip(np.mean(y >= k), 1e-3, 1 - 1e-3) for k in range(1, levels + 1))])
    velocity, size = np.zeros(len(kept) + levels), np.zeros(len(kept) + levels)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], len(y))
        above = np.c_[np.ones(len(y)), 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -50, 50))), np.zeros(len(y))]
        at = np.arange(len(y))
        likely = np.maximum(above[at, y] - above[at, y + 1], 1e-9)
        slope = above * (1 - above)
        pull = (slope[at, y] - slope[at, y + 1]) / likely
        gradient = np.bincount(columns, pull[rows], len(kept)) / len(y) - decay * weights
        cuts = np.array([(np.where(y == k - 1, slope[:, k], 0) - np.where(y == k, slope[:, k], 0)) @ (1 / likely)
                         for k in range(1, levels + 1)]) / len(y)
        gradient = np.r_[gradient, cuts]
        velocity = 0.9 * velocity + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient ** 2
        move = pace * velocity / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
        weights += move[:len(kept)]
        thresholds = np.maximum.accumulate(thresholds + move[len(kept):])
    return SeverityModel({features.names[f]: float(w) for f, w in zip(kept.tolist(), weights)}, thresholds.tolist())


def train(documents: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> SeverityModel:
    """Fit a model on at most ``most_texts`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows without it are left out).
    """
    chosen = first_by_hash(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", most_texts, labels.count())
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["toxic"]))
    features = index_features([r["text"] for r in rows])
    return fit(features, grade_toxic_texts(features, np.array([r["toxic"] == 1 for r in rows], bool)))


def rate_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (expected grade), grade (most likely) and toxic (a grade above 0 is more likely than not).

    Null and empty texts have no features and get the grade of a text without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rate(batches):
        known = shared.value
        for batch in batches:
            chances = known.chances(np.array([known.score(t) for t in batch["text"]], float).reshape(-1))
            each = -np.diff(np.c_[np.ones(len(batch)), chances, np.zeros(len(batch))])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": chances.sum(axis=1), "grade": each.argmax(axis=1),
                                "toxic": chances[:, 0] > 0.5})
        known.forget()

    return documents.select("doc_id", "text").mapInPandas(rate, SCHEMA)
