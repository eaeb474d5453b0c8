"""Licence notices in documents: a trained paragraph classifier, confirmed against templates."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import ALPHANUMERIC, LOWER, Words, slices, utf8, window_hashes

# Standard wordings of licence notices, by family.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "Licensed under CC BY 3.0.",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication.",
        "Released under CC0 1.0.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Proprietary": (
        "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher.",
        "This software is proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
}
# How a notice names its licence. A template with such a name only agrees with text that has one too.
NAMES = {
    "Apache-2.0": ("apache license version 2 0", "apache org licenses license 2 0", "identifier apache 2 0"),
    "BSD": ("bsd license", "bsd style license", "identifier bsd"),
    "CC-BY": ("attribution 4 0", "cc by 4 0", "attribution 3 0", "cc by 3 0"),
    "CC-BY-NC": ("attribution noncommercial 4 0", "cc by nc 4 0"),
    "CC-BY-SA": ("attribution sharealike 4 0", "cc by sa 4 0"),
    "CC0": ("cc0 1 0",),
    "GPL": ("gnu general public license", "identifier gpl"),
    "ISC": ("isc license", "identifier isc"),
    "LGPL": ("gnu lesser general public license", "identifier lgpl"),
    "MIT": ("mit license", "identifier mit"),
    "MPL-2.0": ("mozilla public license v 2 0", "mozilla public license version 2 0", "mozilla org mpl 2 0", "identifier mpl 2 0"),
    "Proprietary": (),
}
UNKNOWN = "unknown"

FEATURES = 1 << 14
# Paragraphs are judged in pieces of so many words; the next piece starts half way through.
PIECE = 32
# Documents whose pieces show the classifier what text without a licence looks like.
BACKGROUND_DOCUMENTS = 2000
BACKGROUND_PIECES = 6000
VARIANTS = 40
# Share of background pieces that may pass for a licence before templates are compared.
FALSE_ALARMS = 0.002
# Share of a template's word pairs that the text around a piece must hold.
AGREEMENT = 0.8


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word and of the pair that it opens."""
    hashes = words.hashes()
    pairs = np.append(window_hashes(hashes, 2), np.uint64(0))[: len(hashes)]
    return (hashes % np.uint64(FEATURES)).astype(np.int64), (pairs % np.uint64(FEATURES)).astype(np.int64)


def _pieces(words: Words, paragraphs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges of all pieces; ``paragraphs`` holds the number of each paragraph's first word and the end."""
    counts = np.diff(paragraphs)
    n = np.where(counts > 0, np.maximum(1, -(-(counts - PIECE // 2) // (PIECE // 2))), 0)
    start = np.repeat(paragraphs[:-1], n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * (PIECE // 2)
    return start, np.minimum(start + PIECE, np.repeat(paragraphs[1:], n))


def _tokens(text: str) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words, words[1:], strict=False))


def _named(words: list[str], family: str) -> bool:
    text = f" {' '.join(words)} "
    return any(f" {name} " in text for name in NAMES[family])


# Word pairs of each template, and whether it names its licence.
_WORDINGS = {f: [(frozenset(_pairs(_tokens(t))), _named(_tokens(t), f)) for t in own] for f, own in TEMPLATES.items()}
# The same for the first and the last words of each template, which a piece may hold alone.
_PARTS = [frozenset(part) for own in TEMPLATES.values() for t in own for part in (_pairs(_tokens(t))[: PIECE // 2 - 1], _pairs(_tokens(t))[1 - PIECE // 2 :])]
LONGEST = max(len(_tokens(t)) for own in TEMPLATES.values() for t in own)


def agreement(words: list[str], family: str) -> tuple[float, int]:
    """The largest share of a whole template's word pairs that a stretch of the words holds, and where it starts.

    A stretch is a quarter longer than the template, for words put in. It holds nothing of a
    template that names its licence if it does not name it as well.
    """
    pairs = _pairs(words)
    best, place = 0.0, 0
    for own, named in _WORDINGS[family]:
        length = len(own) + len(own) // 4
        for start in (i for i, pair in enumerate(pairs) if pair in own):
            share = len(own.intersection(pairs[start : start + length])) / len(own)
            if share > best and (not named or _named(words[start : start + length + 1], family)):
                best, place = share, start
    return best, place


def _resembles(piece: str) -> bool:
    """Whether a piece holds half of the beginning or the end of any template."""
    pairs = set(_pairs(_tokens(piece)))
    return any(2 * len(part & pairs) >= len(part) for part in _PARTS)


def _paragraphs(words: Words) -> np.ndarray:
    """The number of each paragraph's first word, and the end.

    A line without words, be it empty or a bare comment mark, ends a paragraph.
    """
    lines = np.concatenate([[0], np.cumsum(words.data == 0x0A)])[words.starts]
    first = np.diff(lines, prepend=0) > 1
    first[words.first[:-1][words.counts > 0]] = True
    return np.append(np.flatnonzero(first), len(words))


@dataclass
class LicenseModel:
    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    threshold: float


def _examples(background: list[str], most: int, rng: np.random.Generator) -> list[tuple[int, str]]:
    """Template variants, some with a word missing and most within other text, and plain background pieces."""
    pieces = []
    for text in background:
        for paragraph in re.split(r"\n[^0-9A-Za-z\x80-\U0010ffff]*\n", text):
            words = paragraph.split()
            pieces += [" ".join(words[i : i + PIECE]) for i in range(0, len(words), PIECE)]
    pieces = [p for p in pieces if p and not _resembles(p)] or ["text"]
    rng.shuffle(pieces)
    pieces = pieces[:most]
    rows = [(0, p) for p in pieces]
    for label, family in enumerate(TEMPLATES, 1):
        for template in TEMPLATES[family]:
            for variant in range(VARIANTS):
                words = template.split()
                if variant % 4 == 3 and len(words) > 8:
                    del words[rng.integers(len(words))]
                room = max(0, PIECE - len(words))
                other = pieces[rng.integers(len(pieces))].split()[: rng.integers(room + 1)] if variant else []
                cut = rng.integers(len(other) + 1)
                rows.append((label, " ".join(other[:cut] + words[:PIECE] + other[cut:])))
    return rows


def train_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", background_documents: int = BACKGROUND_DOCUMENTS, background_pieces: int = BACKGROUND_PIECES) -> LicenseModel:
    """Fit a multinomial logistic regression on hashed words and word pairs.

    Its examples are the templates, varied and set among other text, and as the unknown class at most
    ``background_pieces`` pieces of at most ``background_documents`` documents, picked by a hash of the id. A
    fifth of the unknown pieces is held back to set the probability from which a licence counts.
    """
    spark = documents.sparkSession
    sample = documents.select(F.col(text_column).alias("text"), F.xxhash64(id_column).alias("order")).where("text is not null")
    picked = sample.select("order").orderBy("order").limit(background_documents).agg(F.max("order")).first()[0]
    background = [r.text for r in sample.where(F.col("order") <= F.lit(picked)).select("text").toLocalIterator()] if picked is not None else []
    rows = _examples(sorted(background), background_pieces, np.random.default_rng(7))
    words = Words(*(lambda d, t: (LOWER[d], t))(*utf8(pa.array([text for _, text in rows]))), ALPHANUMERIC)
    single, pair = _features(words)
    labels = np.array([label for label, _ in rows])
    sets = []
    for i in range(len(rows)):
        a, b = words.first[i], words.first[i + 1]
        found, n = np.unique(np.concatenate([single[a:b], pair[a : max(a, b - 1)]]), return_counts=True)
        sets.append((found, n.astype(float)))
    held = (labels == 0) & (np.arange(len(rows)) % 5 == 0)
    examples = spark.createDataFrame(
        [(float(labels[i]), Vectors.sparse(FEATURES, *sets[i])) for i in np.flatnonzero(~held)], ["label", "features"]
    )
    fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False).fit(examples)
    weights = fitted.coefficientMatrix.toArray().T.astype(np.float32)
    model = LicenseModel([UNKNOWN, *TEMPLATES], weights, fitted.interceptVector.toArray(), 0.5)
    scores = np.array([n @ weights[found] for found, n in (sets[i] for i in np.flatnonzero(held))]).reshape(-1, len(model.families))
    chances = _chances(scores + model.intercepts)[:, 1:].max(1) if len(scores) else np.zeros(1)
    model.threshold = float(max(0.5, np.quantile(chances, 1 - FALSE_ALARMS)))
    return model


def _chances(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def find_licenses(documents: DataFrame, model: LicenseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence notices in every paragraph of every whole text.

    A paragraph may run over many lines, with or without comment marks; a line without words ends it.

    A piece of a paragraph belongs to the family with the highest probability if that reaches
    the model's threshold, and is unknown otherwise. A family found is confirmed if the
    paragraph holds, around the piece, most of the wording of one of its whole templates.

    Returns the id, ``n_pieces`` and ``licenses``: for each family found in the text its highest
    ``probability``, the best ``agreement`` with a template, ``confirmed`` and the number of the
    ``line`` where the wording that agrees best starts. Null and empty texts have no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text", 1 << 20):
            data, texts = utf8(batch.column("text"))
            words = Words(LOWER[data], texts, ALPHANUMERIC)
            paragraphs = _paragraphs(words)
            start, end = _pieces(words, paragraphs)
            single, pair = _features(words)
            total = np.zeros((len(words) + 1, len(model.families)))
            np.cumsum(model.weights[single] + model.weights[pair], 0, np.float64, out=total[1:])
            last = end - 1
            chances = _chances(total[end] - total[start] - (model.weights[pair[last]] if len(last) else 0) + model.intercepts)
            family = chances[:, 1:].argmax(1) + 1 if len(start) else start
            hits = np.flatnonzero(chances[np.arange(len(start)), family] >= model.threshold)
            text = words.text_of()
            found: list[dict] = [{} for _ in range(batch.num_rows)]
            for i in hits.tolist():
                row, name = int(text[start[i]]), model.families[family[i]]
                paragraph = np.searchsorted(paragraphs, start[i], "right")
                a, b = max(paragraphs[paragraph - 1], start[i] - LONGEST), min(paragraphs[paragraph], end[i] + LONGEST)
                around = [words.data[x:y].tobytes().decode() for x, y in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist(), strict=True)]
                (same, place), chance = agreement(around, name), float(chances[i, family[i]])
                line = int(np.count_nonzero(data[texts[row] : words.starts[a + place]] == 0x0A))
                before = found[row].get(name, {"family": name, "probability": 0.0, "agreement": -1.0})
                best = {"agreement": same, "line": line} if same > before["agreement"] else {}
                found[row][name] = before | best | {"probability": max(chance, before["probability"])}
            n_pieces = np.bincount(text[start], minlength=batch.num_rows) if len(start) else np.zeros(batch.num_rows, np.int64)
            out = [[x | {"confirmed": x["agreement"] >= AGREEMENT} for _, x in sorted(f.items())] for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_pieces), pa.array(out, _FOUND)], names=["id", "n_pieces", "licenses"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    result = "licenses array<struct<family:string,probability:double,agreement:double,confirmed:boolean,line:bigint>>"
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_pieces long, {result}").withColumnRenamed("id", id_column)


_FOUND = pa.list_(
    pa.struct([("family", pa.string()), ("probability", pa.float64()), ("agreement", pa.float64()), ("confirmed", pa.bool_()), ("line", pa.int64())])
)
