"""Licence families of paragraphs: a trained n-gram classifier that templates confirm.

A multinomial logistic regression over single words and word pairs tells
licence families from each other and from all other text, the class
``unknown``. It is trained on varied copies of the templates below and on
ordinary paragraphs. A temperature fitted on held-out examples makes its
probabilities honest, and a comparison with the family's templates confirms
each prediction.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.samples import first_by_hash

#: Usual notices of each licence family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "This project is released under the Apache 2.0 license."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "This software is available under the terms of the MIT license."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "Released under the GPL version 2 or later."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "Distributed under the terms of the LGPL version 3."],
    "bsd": ["Licensed under the 3-clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "Licensed under CC BY-NC 4.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright. Released under CC0 1.0."],
}
#: Sentences that use licence words without granting one.
LOOKALIKES = ["The driver lost his license in May.", "All rights reserved.", "The court upheld the terms of the contract.",
              "Version 2.0 was released under a new name.", "The public library is free for any person.", "See the license for details.",
              "A general discussion of public works.", "The software is available for download.", "Use of this source is not advised.",
              "This work is based on an earlier work."]
UNKNOWN = "unknown"
#: Documents whose paragraphs train the class ``unknown``; they are brought to the Spark driver.
TRAINING_DOCUMENTS = 500
PARAGRAPHS_PER_DOCUMENT = 20
WORDS = re.compile(r"[^\W\d_]+|\d+").findall
SCHEMA = "doc_id long, paragraph int, family string, probability double, template_overlap double, confirmed boolean, text string"


def ngrams(paragraph: str) -> set[str]:
    """Distinct words and word pairs of a paragraph; all numbers count as one word."""
    words = ["0" if w.isdigit() else w for w in WORDS(paragraph.lower())]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


TEMPLATE_NGRAMS = {family: [ngrams(t) for t in texts] for family, texts in TEMPLATES.items()}


def template_overlap(grams: set[str], family: str) -> float:
    """Largest share of a template's n-grams that the paragraph holds, or of the paragraph's that a template holds."""
    return max((len(grams & t) / max(1, min(len(grams), len(t))) for t in TEMPLATE_NGRAMS.get(family, ())), default=0.0)


@dataclass
class LicenseModel:
    families: list[str]
    weights: dict[str, np.ndarray]
    bias: np.ndarray
    telling: frozenset[str]

    def predict(self, grams: set[str]) -> tuple[str, float]:
        score = self.bias + sum((self.weights[g] for g in grams if g in self.weights), np.zeros(len(self.bias)))
        chances = np.exp(score - score.max())
        best = int(chances.argmax())
        return self.families[best], float(chances[best] / chances.sum())

    def scan(self, text: str | None, least_overlap: float) -> list[tuple]:
        """(paragraph number, family, probability, overlap, confirmed, paragraph) of each licence paragraph."""
        found = []
        for number, paragraph in enumerate((text or "").split("\n")):
            # Without a word that speaks for some licence the class can only be unknown.
            if self.telling.isdisjoint(paragraph.lower().replace(",", " ").replace(".", " ").replace("-", " ").replace('"', " ").split()):
                continue
            grams = ngrams(paragraph)
            family, chance = self.predict(grams)
            if family != UNKNOWN:
                share = template_overlap(grams, family)
                found.append((number, family, chance, share, share >= least_overlap, paragraph))
        return found


def _varied(rng: np.random.Generator, text: str, ordinary: list[str]) -> str:
    """A template with some words lost and perhaps ordinary text around it."""
    words = text.split()
    kept = [w for w in words if rng.random() > 0.08] or words
    if ordinary and rng.random() < 0.4:
        more = ordinary[rng.integers(len(ordinary))].split()[:int(rng.integers(1, 30))]
        kept = more + kept if rng.random() < 0.5 else kept + more
    return " ".join(kept)


def fit(ordinary: list[str], copies: int = 60, decay: float = 1e-4, steps: int = 300, seed: int = 7) -> LicenseModel:
    """Train on varied templates and on ordinary paragraphs; a fifth of the examples sets the temperature."""
    rng = np.random.default_rng(seed)
    families = [*TEMPLATES, UNKNOWN]
    ordinary = [p for p in ordinary if all(template_overlap(ngrams(p), f) < 0.5 for f in TEMPLATES)]
    examples = [(_varied(rng, t, ordinary), k) for k, f in enumerate(TEMPLATES) for t in TEMPLATES[f] for _ in range(copies)]
    examples += [(p, len(TEMPLATES)) for p in ordinary] + [(_varied(rng, t, ordinary), len(TEMPLATES)) for t in LOOKALIKES for _ in range(copies)]
    grams = [ngrams(t) for t, _ in examples]
    y = np.array([k for _, k in examples])
    frequent = Counter(g for s in grams for g in s)
    number = {g: k for k, g in enumerate(sorted(g for g, n in frequent.items() if n >= 5))}
    rows, columns = (np.array(x) for x in zip(*((r, number[g]) for r, s in enumerate(grams) for g in s if g in number)))
    held_out = rng.random(len(y)) < 0.2
    weights, bias = np.zeros((len(number), len(families))), np.zeros(len(families))
    truth = np.eye(len(families))[y]
    use = ~held_out[rows]
    r, c = rows[use], columns[use]

    def scores() -> np.ndarray:
        return bias + np.stack([np.bincount(rows, weights[columns, k], len(y)) for k in range(len(families))], axis=1)

    def chances(score: np.ndarray) -> np.ndarray:
        e = np.exp(score - score.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    squares = np.full_like(weights, 1e-8)
    for _ in range(steps):
        error = (truth - chances(scores())) * ~held_out[:, None]
        slope = np.stack([np.bincount(c, error[r, k], len(number)) for k in range(len(families))], axis=1) / len(y) - decay * weights
        squares += slope ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        bias += 0.5 * error.mean(axis=0)
    final = scores()[held_out]
    loss = {t: -np.log(np.maximum(chances(final / t)[np.arange(len(final)), y[held_out]], 1e-12)).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
    heat = min(loss, key=loss.get)
    # A single word is telling if it stands in a template; others can only lower a licence's score.
    telling = frozenset(w for texts in TEMPLATES.values() for t in texts for w in WORDS(t.lower())
                        if w in number and weights[number[w], :-1].max() > weights[number[w], -1] and not w.isdigit())
    return LicenseModel(families, {g: weights[k] / heat for g, k in number.items()}, bias / heat, telling)


def train(documents: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> LicenseModel:
    """Fit a model whose class ``unknown`` knows paragraphs of ``most_documents`` documents, chosen by a hash of their id."""
    lines = F.slice(F.split("text", "\n"), 1, PARAGRAPHS_PER_DOCUMENT).alias("lines")
    rows = first_by_hash(documents.where("text is not null").select("doc_id", lines), "doc_id", most_documents, documents.count()).collect()
    return fit([line[:2000] for r in rows for line in r["lines"] if line.strip()])


def scan_licenses(documents: DataFrame, model: LicenseModel, least_overlap: float = 0.6) -> DataFrame:
    """One row per paragraph that the model takes for a licence notice; ``confirmed`` if a template agrees.

    Paragraphs are the lines of a text, counted from 0. Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"], batch["text"]) for found in shared.value.scan(text, least_overlap)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return documents.select("doc_id", "text").mapInPandas(scan, SCHEMA)
