"""Licence notices found by a trained classifier.

A multinomial logistic regression over word one- to three-grams assigns a
passage a licence family, ``unknown`` for a licence of no family here, or
background. Its threshold is calibrated on background held out from training: a
passage that looks like a licence, but like no family with that probability, is
unknown too.

Texts are split into paragraphs at blank lines, and these into lines and
sentences. Neighbouring ones are joined where the classifier is surer of the
whole than of its parts, so a notice wrapped over several lines counts once.

A family is confirmed by comparing the passage with its templates: it must hold one
of the family's names, or share half of its three-word sequences with one of the
family's texts. A passage that does neither is a licence of an unknown family.

Training uses the names and texts below, and a bounded sample of documents as
background. A null or empty text has no licence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.texts import map_texts

UNKNOWN = "unknown"
#: Names of each family's licences, and of others that are none of them. Some of the last are invented.
NAMES: dict[str, tuple[str, ...]] = {
    "mit": ("MIT License", "MIT", "MIT license", "Expat License", "MIT/X11 License"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License", "Apache License v2.0", "Apache License, Version 2"),
    "gpl-3.0": (
        *("GNU General Public License, version 3", "GNU General Public License v3", "GNU General Public License v3.0", "GPL-3.0-or-later"),
        *("GPL-3.0", "GPL-3.0-only", "GPLv3", "GPL v3", "GNU GPL v3", "GNU GPLv3", "GNU GPL version 3"),
    ),
    "cc-by-nc-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons BY-NC 4.0"),
    "cc-by-4.0": ("CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons BY 4.0"),
    "bsd": ("BSD 3-Clause License", "BSD-3-Clause", "BSD 2-Clause License", "BSD-2-Clause", "BSD License", "New BSD License", "Simplified BSD License"),
    UNKNOWN: (
        *("Mozilla Public License 2.0", "MPL-2.0", "Mozilla Public License, version 2.0", "ISC License", "ISC", "Eclipse Public License 2.0", "EPL-2.0"),
        *("GNU Lesser General Public License v3", "GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3", "GNU LGPL v3", "LGPL-2.1"),
        *("GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPL-3.0", "AGPLv3", "GNU AGPL v3"),
        *("GNU General Public License, version 2", "GNU General Public License v2", "GPL-2.0", "GPL-2.0-only", "GPLv2", "GPL v2", "GNU GPL v2"),
        *("Apache License, Version 1.1", "Apache-1.1", "CC BY-SA 4.0", "CC-BY-SA-4.0", "CC BY-ND 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
        *("Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
        *("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC0 1.0", "CC BY 3.0", "CC BY-NC 3.0", "Unlicense"),
        *("Boost Software License 1.0", "BSL-1.0", "zlib License", "Zlib", "Artistic License 2.0", "Open Software License 3.0", "WTFPL"),
        *("Example Public License", "Acme License", "Sample Software License 1.0", "Community License Agreement", "License", "Public License 1.0"),
    ),
}
WORDINGS = (
    *("Licensed under the {}.", "Released under the {}.", "Licensed under {}.", "This project is licensed under the terms of the {}.", "{}"),
    *("This work is licensed under the {}.", "This work is licensed under a {}.", "SPDX-License-Identifier: {}", "License: {}"),
    *("This software is distributed under the terms of the {}.", "The code is available under the {}; see the file LICENSE."),
)
#: Texts of licences and their standard headers.
TEXTS: dict[str, tuple[str, ...]] = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense",
    ),
    "apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    UNKNOWN: (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
}
#: Sentences with words of licences that grant none.
PLAIN = (
    *("a driving license", "She has a license.", "The license plate of the car", "a licensed driver", "the version 3 of the text", "version 2.0"),
    *("He got his fishing license in May.", "This work is a copy of the first version.", "students at MIT", "The software is distributed on disks."),
    *("Er kommt mit dem Zug.", "mit", "The general public is free to use the park.", "a public project of the foundation", "The terms of the contract"),
    *("The software is provided as is, without warranty of any kind.", "All rights reserved.", "Copyright (c) 2020 by the authors", "4.0", "The Apache are a people."),
    *("This program is distributed in the hope that it will be useful, but without any warranty", "See the License for the specific language governing permissions"),
    *("You should have received a copy of the license along with this program", "The above copyright notice shall be included in all copies", "under the terms"),
)
FAMILIES = [*NAMES, "background"]
WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"(?<=[.!?;])\s+")
#: Longest piece in words, most pieces joined, and what each further notice must add to the log probability.
PIECE, JOINED, NOTICE_COST = 40, 8, 0.5
#: A piece speaks against a family that has, with background, no more than this probability.
CONTRARY = 0.15


def grams(words: list[str], sizes: tuple[int, ...] = (1, 2, 3)) -> set[str]:
    """The word n-grams of these sizes."""
    return {" ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def paragraphs(text: str) -> list[list[list[str]]]:
    """The words of each sentence or line, by paragraph; a line without words ends one."""
    found: list[list[list[str]]] = [[]]
    for line in text.split("\n"):
        pieces = [words for part in SENTENCE.split(line) if (words := words_of(part))]
        if pieces:
            found[-1] += [words[i : i + PIECE] for words in pieces for i in range(0, len(words), PIECE)]
        elif found[-1]:
            found.append([])
    return found


NAME_WORDS = {family: tuple(f" {' '.join(words_of(n))} " for n in names) for family, names in NAMES.items()}
TEXT_GRAMS = {family: tuple(grams(words_of(t), (3,)) for t in texts) for family, texts in TEXTS.items()}


def confirmed(family: str, words: list[str]) -> bool:
    """Whether a passage holds a name of the family or much of one of its texts."""
    if any(name in f" {' '.join(words)} " for name in NAME_WORDS[family]):
        return True
    own = grams(words, (3,))
    return any(2 * len(own & text) >= min(len(own), len(text)) > 0 for text in TEXT_GRAMS.get(family, ()))


@dataclass(frozen=True)
class LicenseModel:
    """Weights per n-gram, bias per family and the least probability that counts."""

    weights: dict[str, np.ndarray]
    bias: np.ndarray
    threshold: float

    def probabilities(self, words: list[str]) -> np.ndarray:
        known = [w in self.weights for w in words]
        seen = set()
        for i, is_known in enumerate(known):
            if is_known:
                seen.add(words[i])
                if known[i + 1 : i + 2] == [True]:
                    seen.add(f"{words[i]} {words[i + 1]}")
                    if known[i + 2 : i + 3] == [True]:
                        seen.add(f"{words[i]} {words[i + 1]} {words[i + 2]}")
        score = sum((self.weights[g] for g in seen if g in self.weights), self.bias)
        score = np.exp(score - score.max())
        return score / score.sum()

    def family(self, words: list[str]) -> tuple[str, float] | None:
        """The family of a passage, or unknown, with its probability; None for background."""
        p = self.probabilities(words)
        best = int(p[:-1].argmax())
        if p[best] >= self.threshold:
            return FAMILIES[best], float(p[best])
        licence = float(1 - p[-1])
        return (UNKNOWN, licence) if licence >= self.threshold else None

    def notices(self, pieces: list[list[str]]) -> list[tuple[str, float]]:
        """The notices of a paragraph: its likeliest division into passages.

        Pieces are not joined under a family that one of them alone clearly speaks against.
        """
        alone = [None if self.weights.keys().isdisjoint(p) else self.probabilities(p) for p in pieces]
        live = [p is not None and p[-1] < 0.9 for p in alone]
        if not any(live):
            return []
        best: list[tuple[float, int, tuple[str, float] | None]] = [(0.0, 0, None)]
        for end in range(1, len(pieces) + 1):
            plain = float(np.log(alone[end - 1][-1] + 1e-9)) if live[end - 1] else 0.0
            options = [(best[end - 1][0] + plain, end - 1, None)]
            for start in range(max(0, end - JOINED), end) if alone[end - 1] is not None else ():
                if alone[start] is not None and any(live[start:end]) and (named := self.family([w for p in pieces[start:end] for w in p])):
                    label = FAMILIES.index(named[0])
                    if end - start == 1 or all(p is None or p[label] + p[-1] > CONTRARY for p in alone[start:end]):
                        options.append((best[start][0] + float(np.log(named[1])) - NOTICE_COST, start, named))
            best.append(max(options, key=lambda o: o[0]))
        found, at = [], len(pieces)
        while at:
            end, (_, at, named) = at, best[at]
            if named:
                sure = named[0] == UNKNOWN or confirmed(named[0], [w for p in pieces[at:end] for w in p])
                found.append(named if sure else (UNKNOWN, named[1]))
        return found[::-1]


def _examples(background: list[list[str]], rng: np.random.Generator) -> list[tuple[list[str], int]]:
    """Notices whole and between background words, parts of licence texts; then the background."""
    found = []
    for label, family in enumerate(NAMES):
        texts = [words_of(t) for t in TEXTS.get(family, ())]
        parts = [t[i : i + 12] for t in texts for i in range(0, len(t) - 8, 4)] if family != UNKNOWN else []
        for words in [*[words_of(w.format(n)) for n in NAMES[family] for w in WORDINGS], *texts * 5, *parts]:
            found.append((words, label))
            if background and rng.random() < 0.3:
                beside = background[int(rng.integers(len(background)))][:20]
                found.append((beside + words + beside[::-1], label))
    return found + [(words, len(NAMES)) for words in background]


def train(texts: list[str], steps: int = 400, most: int = 3000, seed: int = 7) -> LicenseModel:
    """Fit the classifier with up to ``most`` pieces of these texts as background; every fifth calibrates the threshold."""
    licences = [words for words, _ in _examples([], np.random.default_rng(seed))]
    marks = {g for words in licences for g in grams(words, (3,))}
    plain = [piece for t in texts for paragraph in paragraphs(t) for piece in paragraph if marks.isdisjoint(grams(piece, (3,)))]
    plain = plain[:: len(plain) // most + 1]
    held, used = plain[::5], [w for i, w in enumerate(plain) if i % 5]
    rows = _examples(used + [words_of(p) for p in PLAIN] * 5, np.random.default_rng(seed))
    names = {g: i for i, g in enumerate(sorted({g for words in licences for g in grams(words)}))}
    x = np.zeros((len(rows), len(names)), dtype=np.float32)
    for i, (words, _) in enumerate(rows):
        x[i, [names[g] for g in grams(words) if g in names]] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[[label for _, label in rows]]
    balance = (1 / y.sum(axis=0).clip(1))[y.argmax(axis=1)][:, None]
    weights, bias = np.zeros((len(names), len(FAMILIES)), dtype=np.float32), np.zeros(len(FAMILIES), dtype=np.float32)
    for _ in range(steps):
        score = x @ weights + bias
        p = np.exp(score - score.max(axis=1, keepdims=True))
        slope = (p / p.sum(axis=1, keepdims=True) - y) * balance
        weights -= 0.5 * (x.T @ slope + 1e-4 * weights)
        bias -= 0.5 * slope.sum(axis=0)
    model = LicenseModel({g: weights[i] for g, i in names.items()}, bias, 0.0)
    tops = [float(1 - model.probabilities(w)[-1]) for w in held]
    return LicenseModel(model.weights, bias, max([0.5, *[min(t + 0.01, 0.9) for t in tops]]))


def fit(docs: DataFrame, sample: int = 200, doc_id: str = "doc_id", text: str = "text") -> LicenseModel:
    """Train with the first 20 lines of up to ``sample`` documents, cut to 100 words each, as background.

    The sample is the same for the same documents: those whose id has the least hash.
    """
    lines = F.slice(F.split(text, "\n"), 1, 20)
    cut = F.transform(lines, lambda p: F.substring_index(p, " ", 100))
    chosen = docs.where(docs[text].isNotNull()).select(F.xxhash64(doc_id).alias("h"), cut.alias("p")).orderBy("h", "p").limit(sample)
    rows = chosen.collect()
    return train([p for row in rows for p in row["p"]])


def scan_licenses(docs: DataFrame, model: LicenseModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the distinct ``licenses`` its notices name, ``unknown`` among them, and notices found."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def scan(value: str | None) -> tuple:
            found = [named for pieces in paragraphs(value or "") for named in sent.value.notices(pieces)]
            families = sorted({name for name, _ in found})
            return families, len(found), min((p for _, p in found), default=None)

        return scan

    return map_texts(docs, [doc_id], [text], "licenses array<string>, n_notices long, least_probability double", make)
