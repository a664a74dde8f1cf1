"""Licence statements in documents, found paragraph by paragraph.

A logistic regression over words and word pairs tells licence families apart. It
is trained here, on variations of the statements below and on ordinary
paragraphs of the collection as the unknown class, and its probabilities are
calibrated on held-out ones. A prediction counts once the paragraph also holds
most of a known statement of that family. Wrapped lines, also those of a comment
in source code, are joined to paragraphs first.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

#: Usual statements of each licence family.
STATEMENTS = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "This project is released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This software is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GPL v2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "Licensed under the LGPL version 2.1",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "This work is licensed under the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the MPL 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
    ],
    "public-domain": [
        "This work is dedicated to the public domain under CC0 1.0 Universal license",
        "This is free and unencumbered software released into the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Copyright 2020. All rights reserved. No part of this publication may be reproduced without written permission",
    ],
}
#: Sentences with the same words that license nothing.
OTHER = [
    "A driving license is needed to rent a car",
    "The museum shows works on copyright and free speech",
    "The right of the public to know was reserved for later",
    "He was permitted to use the source of the river",
    "The terms of the general agreement were released to the public",
    "MIT students met the Apache helicopter crew in the public library",
]
UNKNOWN = "unknown"
FAMILIES = [*STATEMENTS, UNKNOWN]
#: A paragraph with one of these mentions a licence, even if it states none.
CUES = r"(?i)licen[cs]e|rights reserved|public domain|permission is|redistribut|public license"
#: Ordinary paragraphs taken from the collection as examples of the unknown class, at most.
FIT_PARAGRAPHS = 1_000
#: Variations of each statement in training.
VARIATIONS = 25
#: Share of a statement's word pairs that a paragraph needs to confirm a prediction.
CONFIRMED = 0.6
#: Words of a paragraph that are judged at a time; half of them are judged again with the next ones.
STRETCH = 60
_WORD = re.compile(r"[a-z]+(?:\d+(?![\d.]))?")
_COMMENT = re.compile(r"(?i)^\W*(?:(?:dnl|rem)\b\W*)?")
#: "not licensed under", "never been released", "no longer available"
_DENIED = re.compile(r"(?i)(?:\b(?:not|never|no longer)|n't)\s+(?:(?:be|been|being|currently)\s+)?(?:licen[cs]ed|released|available|distributed|covered)\b")
_SENTENCE_END = re.compile(r"[.!?]\W*$")


def paragraphs(text: str) -> Iterator[str]:
    """A text's paragraphs, their lines joined and without comment signs.

    A paragraph ends at a line without words, or where a line ends with a sentence.
    """
    lines: list[str] = []
    for line in text.splitlines():
        words = _COMMENT.sub("", line)
        if words:
            lines.append(words)
        if lines and (not words or _SENTENCE_END.search(words)):
            yield " ".join(lines)
            lines = []
    if lines:
        yield " ".join(lines)


def grams(text: str) -> set[str]:
    """A paragraph's words and pairs of neighbouring words; version numbers play no part."""
    words = _WORD.findall(text.lower())
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def _pairs(text: str) -> set[str]:
    found = grams(text)
    return {g for g in found if " " in g} or found


def telling_words() -> str:
    """An expression for words of which every text that confirms a statement has one.

    A statement's most specific words are taken, until the word pairs without any
    of them are too few to confirm it.
    """
    families: dict[str, set[str]] = {}
    for family, texts in STATEMENTS.items():
        for word in _WORD.findall(" ".join(texts).lower()):
            families.setdefault(word, set()).add(family)
    chosen: set[str] = set()
    for pairs in (_pairs(s) for texts in STATEMENTS.values() for s in texts):
        words = sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (len(families[w]) > 3, -len(w), w))
        for word in words:
            if sum(chosen.isdisjoint(pair.split()) for pair in pairs) < ceil(CONFIRMED * len(pairs)):
                break
            chosen.add(word)
    return rf"(?i)(?:^|[^a-z])(?:{'|'.join(sorted(chosen))})(?:[^a-z]|$)"


TELLING = telling_words()


class LicenseModel:
    """Softmax regression over the statements' word n-grams, with its temperature."""

    def __init__(self, vocabulary: dict[str, int], weights: np.ndarray, temperature: float):
        self.vocabulary, self.weights, self.temperature = vocabulary, weights, temperature
        self.templates = {family: [_pairs(s) for s in texts] for family, texts in STATEMENTS.items()}

    def probabilities(self, texts: list[str]) -> np.ndarray:
        scores = np.tile(self.weights[-1], (len(texts), 1))
        for i, text in enumerate(texts):
            known = [self.vocabulary[g] for g in grams(text) if g in self.vocabulary]
            scores[i] += self.weights[known].sum(axis=0) / np.sqrt(max(len(known), 1))
        return softmax(scores / self.temperature)

    def classify(self, text: str) -> tuple[str, float]:
        """The paragraph's licence family and probability, or ``unknown``."""
        p = self.probabilities([text])[0]
        own = grams(text)
        # of the families likelier than none, the one that a statement confirms best
        likely = [k for k, family in enumerate(FAMILIES) if family != UNKNOWN and p[k] >= p[-1]]
        match = {k: max(len(t & own) / len(t) for t in self.templates[FAMILIES[k]]) for k in likely}
        best = max(likely, key=lambda k: (match[k], p[k]), default=None)
        if best is None or match[best] < CONFIRMED or _DENIED.search(text):
            return UNKNOWN, float(p[-1])
        return FAMILIES[best], float(p[best])

    def families(self, paragraph: str) -> list[tuple[str, float]]:
        """The licence families that a paragraph of any length states, with their probabilities."""
        words = paragraph.split()
        starts = range(0, max(len(words) - STRETCH // 2, 1), STRETCH // 2)
        parts = (" ".join(words[k : k + STRETCH]) for k in starts)
        found = (self.classify(part) for part in parts if re.search(TELLING, part))
        return [(family, p) for family, p in found if family != UNKNOWN]


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(ordinary: list[str], seed: int = 11) -> LicenseModel:
    """Fit and calibrate a model; ``ordinary`` holds paragraphs of the unknown class."""
    rng = random.Random(seed)
    filler = [w for t in [*ordinary, *OTHER] for w in t.split()[:30]]
    texts, labels = [], []
    for k, family in enumerate(STATEMENTS):
        for statement in STATEMENTS[family]:
            for _ in range(VARIATIONS):
                words = [w for w in statement.split() if rng.random() > 0.08]
                around = [[rng.choice(filler) for _ in range(rng.choice((0, 0, 4, 12)))] for _ in range(2)]
                texts.append(" ".join([*around[0], *words, *around[1]]))
                labels.append(k)
    negative = [*ordinary, *(OTHER * VARIATIONS)]
    texts += negative
    labels += [len(STATEMENTS)] * len(negative)
    vocabulary = {g: i for i, g in enumerate(sorted({g for t in STATEMENTS.values() for s in t for g in grams(s)}))}
    x = np.zeros((len(texts), len(vocabulary) + 1))
    for i, text in enumerate(texts):
        known = [vocabulary[g] for g in grams(text) if g in vocabulary]
        x[i, known] = 1 / np.sqrt(max(len(known), 1))
    x[:, -1] = 1
    y = np.eye(len(FAMILIES))[labels]
    held = np.arange(len(texts)) % 4 == 0
    weights = np.zeros((x.shape[1], len(FAMILIES)))
    speed = np.zeros_like(weights)
    for _ in range(200):
        slope = x[~held].T @ (softmax(x[~held] @ weights) - y[~held]) / (~held).sum() + 1e-4 * weights
        speed = 0.9 * speed - 2.0 * slope
        weights += speed
    scores = x[held] @ weights

    def loss(temperature: float) -> float:
        return -np.log(np.maximum((softmax(scores / temperature) * y[held]).sum(axis=1), 1e-12)).mean()

    return LicenseModel(vocabulary, weights, min(np.geomspace(0.25, 8, 26), key=loss))


def fit(documents: DataFrame, at_most: int = FIT_PARAGRAPHS) -> LicenseModel:
    """Train with the first paragraphs, without any licence cue, of at most so many documents.

    A threshold on the hashed id leaves about four times as many documents before
    any text is read, so what reaches the driver doesn't grow with the table.
    """
    share = min(1.0, 4 * at_most / max(documents.count(), 1))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [next(paragraphs(text or ""), "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=["place", "first"])

    chosen = documents.select(F.xxhash64("doc_id").alias("place"), "text").where(
        F.pmod("place", F.lit(1 << 30)) < int(share * (1 << 30))
    )
    rows = chosen.mapInArrow(first, "place long, first string").where((F.length("first") > 0) & ~F.col("first").rlike(CUES))
    return train(sorted(r["first"] for r in rows.orderBy("place", "first").limit(at_most).collect()))


def scan(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """The licence statements of every document's whole text.

    Returns doc_id, licenses (the families found, sorted and joined by commas;
    ``unknown`` for paragraphs that mention a licence but match no family; empty
    if nothing does), n_paragraphs with a licence family, and probability, that of
    the surest. NULL and empty texts have none; repeated rows get a row each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cued = pc.fill_null(pc.match_substring_regex(batch.column(1).cast(pa.string()), f"{CUES}|{TELLING}"), False)
            families, counts, best = [""] * batch.num_rows, [0] * batch.num_rows, [0.0] * batch.num_rows
            known: list[set[str]] = [set() for _ in families]
            for i in np.flatnonzero(cued.to_numpy(zero_copy_only=False)).tolist():
                mentioned = False
                for paragraph in paragraphs(batch.column(1)[i].as_py()):
                    found = shared.value.families(paragraph)
                    mentioned = mentioned or re.search(CUES, paragraph) is not None
                    known[i].update(family for family, _ in found)
                    counts[i] += bool(found)
                    best[i] = max([best[i], *(p for _, p in found)])
                if len(known[i]) > 1:
                    known[i].discard("proprietary")  # "All rights reserved" also stands above free licences
                families[i] = ",".join(sorted(known[i])) or UNKNOWN * mentioned
            yield pa.record_batch(
                [batch.column(0), pa.array(families), pa.array(counts, pa.int64()), pa.array(best, pa.float64())],
                names=["doc_id", "licenses", "n_paragraphs", "probability"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, licenses string, n_paragraphs long, probability double"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licence families every document states.

    Columns: doc_id, licenses, n_paragraphs, probability.
    """
    documents = read_table(spark, root, "documents")
    return scan(documents, fit(documents))
