"""Find licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression on hashed word 1- and 2-grams gives every paragraph (a
line of text) a probability for each licence family and for ordinary text.  Long paragraphs
are judged in overlapping pieces, so that a notice is found wherever it stands.  The model
is trained on the notices below, cut and mixed with the corpus's own words, against
paragraphs of the corpus.  A prediction counts as its family only if it is surer than
nearly all right predictions on held-out notices, and if the text holds enough of one of
the family's notices or is itself part of one; other text that reads like a licence is
reported as unknown.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.words import LETTER_OR_DIGIT, hashes, mix, slices, spans, text_buffers

#: Usual notices of each licence family, short ones and the standard text.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution.",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "SPDX-License-Identifier: MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
FAMILIES = [*NOTICES, "unknown"]
#: Documents, chosen by hash, whose paragraphs stand for ordinary text in training.
MOST_DOCUMENTS = 500
BUCKETS = 1 << 16
#: Words that are judged together; the next piece of a longer line begins half as many later.
PIECE = 16
#: Share of a notice's word pairs that the text must hold, or of the text's that a notice must.
CONFIRMED = 0.5
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


class Model(NamedTuple):
    weights: np.ndarray  # buckets x (families and, last, ordinary text)
    bias: np.ndarray
    surest: float  # least probability that counts as a known family


def _pairs(text: str) -> set[tuple[str, str]]:
    words = _WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return set(zip(["", *words], [*words, ""]))


_NOTICE_PAIRS = {family: [_pairs(n) for n in notices] for family, notices in NOTICES.items()}


def _inner(pairs: set[tuple[str, str]]) -> set[tuple[str, str]]:
    """Pairs without the text's beginning and end, which a notice within a text does not share."""
    return {p for p in pairs if all(p)}


def likeness_to_notices(text: str, family: str) -> float:
    """Largest share of a notice's word pairs in the text, or of the text's in a notice."""
    own = _pairs(text)
    shares = ((len(own & notice) / len(own), len(own & _inner(notice)) / len(_inner(notice))) for notice in _NOTICE_PAIRS[family])
    return max(map(max, shares))


def _pieces(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, first word and end of every piece, given each line's first word."""
    sizes, step = np.diff(at), PIECE // 2
    n = np.where(sizes > 0, 1 + -(-np.maximum(sizes - PIECE, 0) // step), 0)
    line = np.repeat(np.arange(len(n)), n)
    starts = at[line] + step * (np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n))
    return line, starts, np.minimum(starts + PIECE, at[line + 1])


def _logits(model: Model, features: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unscaled log probabilities of every range of words."""
    sums = np.zeros((features.shape[1] + 1, model.weights.shape[1]))
    np.cumsum(sum(model.weights[row] for row in features), axis=0, dtype=np.float64, out=sums[1:])
    return (sums[ends] - sums[starts]) / np.sqrt(np.maximum(ends - starts, 1))[:, None] + model.bias


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each paragraph's first word; buckets of each word and of each word with the next one of its paragraph."""
    starts, ends, first = spans(data, offsets, LETTER_OR_DIGIT)
    words = hashes(data, starts, ends)
    after = np.roll(words, -1)
    after[first[1:][np.diff(first) > 0] - 1] = 0
    both = mix(words * np.uint64(3) + after)
    return first, np.stack([words % np.uint64(BUCKETS), both % np.uint64(BUCKETS)]).astype(np.int64)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _made_from_notices(rng: np.random.Generator, filler: list[str]) -> tuple[list[str], list[int]]:
    """Notices as they occur: whole, without their last or first words, or among other words, as far as a piece goes."""
    texts, labels = [], []
    for label, notices in enumerate(NOTICES.values()):
        for notice in notices:
            for _ in range(60):
                words = notice.split()
                cut = rng.integers(0, 1 + len(words) // 4)
                words = words[cut:] if rng.random() < 0.5 else words[: len(words) - cut]
                if len(words) > PIECE:
                    start = rng.integers(0, len(words) - PIECE // 2)
                    words = words[start : start + PIECE]
                most = max(4, PIECE - len(words)) if rng.random() < 0.5 else 4
                extra = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, most))] if filler else []
                place = rng.choice([0, len(extra), rng.integers(0, len(extra) + 1)])
                texts.append(" ".join([*extra[:place], *words, *extra[place:]]))
                labels.append(label)
    return texts, labels


def train(paragraphs: list[str], rounds: int = 60) -> Model:
    """Fit on the notices against ordinary paragraphs, with a tenth held out for calibration."""
    rng = np.random.default_rng(7)
    cut = (p.split() for p in paragraphs)
    plain = [" ".join(words[i : i + PIECE]) for words in cut for i in range(0, len(words), PIECE)]
    plain = [p for p in plain if _WORD.search(p) and max(likeness_to_notices(p, f) for f in NOTICES) < 0.3]
    texts, labels = _made_from_notices(rng, " ".join(plain[:200]).split())
    texts, labels = texts + plain, np.array(labels + [len(NOTICES)] * len(plain))
    data, offsets = text_buffers(pa.array(texts, pa.string()))
    at, features = _features(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    scale = 1 / np.sqrt(np.maximum(np.diff(at), 1))
    held = rng.random(len(texts)) < 0.1
    classes = len(NOTICES) + 1
    gold = np.eye(classes)[labels]
    model = Model(np.zeros((BUCKETS, classes), dtype=np.float32), np.zeros(classes, dtype=np.float32), 0.0)
    past = np.full_like(model.weights, 1e-6)
    for _ in range(rounds):
        wrong = np.where(held[:, None], 0, gold - _softmax(_logits(model, features, at[:-1], at[1:])))
        each = (wrong * scale[:, None])[owner]
        step = np.stack([sum(np.bincount(row, each[:, c], BUCKETS) for row in features) for c in range(classes)], axis=1)
        step -= 0.001 * model.weights
        past += step**2
        model.weights[:] += 0.3 * step / np.sqrt(past)
        model.bias[:] += 0.1 * wrong.mean(axis=0)
    p = _softmax(_logits(model, features, at[:-1], at[1:]))
    right = held & (labels < len(NOTICES)) & (p.argmax(axis=1) == labels)
    return model._replace(surest=float(np.quantile(p.max(axis=1)[right], 0.02)) if right.any() else 0.5)


def fit(docs: DataFrame, most: int = MOST_DOCUMENTS) -> Model:
    """Fit with the paragraphs of ``most`` documents as ordinary text."""
    texts = docs.where(F.length("text") < 50_000).select("text").orderBy(F.xxhash64("text"), "text").limit(most)
    return train([line for row in texts.collect() for line in row.text.split("\n") if _WORD.search(line)])


@lru_cache(maxsize=1)
def _model(shared) -> Model:
    """The model as held by a worker process."""
    return shared.value


def find_licenses(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``licenses``: the licence notices of ``text`` in order, replacing such a column.

    Each has its ``family`` (or "unknown"), the model's ``probability``, the ``likeness`` to
    the family's notices, and the ``line`` number from 0.  Null and empty texts have none.
    """
    docs = docs.drop("licenses")
    kind = "array<struct<family:string,probability:double,likeness:double,line:long>>"
    out = docs.withColumn("licenses", F.lit(None).cast(kind)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        model = _model(shared)
        for batch in slices(batches):
            data, offsets = text_buffers(batch.column("text"))
            edges = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
            at, features = _features(data, edges)
            lines, first, last = _pieces(at)
            p = _softmax(_logits(model, features, first, last))
            word_starts, word_ends, _ = spans(data, edges, LETTER_OR_DIGIT)
            hits = np.flatnonzero(p[:, -1] < 0.5)
            best = p[hits, :-1].argmax(axis=1)
            # Pieces in a row that read like the same family are one notice.
            new = (np.diff(hits) > 1) | (np.diff(lines[hits]) > 0) | (np.diff(best) != 0)
            found = [[] for _ in range(batch.num_rows)]
            for run in np.split(np.arange(len(hits)), np.flatnonzero(new) + 1) if len(hits) else []:
                i, family, pieces = int(lines[hits[run[0]]]), int(best[run[0]]), hits[run]
                text = data[word_starts[first[pieces[0]]] : word_ends[last[pieces[-1]] - 1]].tobytes().decode()
                chance, like = float(p[pieces, family].max()), likeness_to_notices(text, FAMILIES[family])
                sure = chance >= model.surest and like >= CONFIRMED
                of = int(np.searchsorted(offsets, edges[i], side="right")) - 1
                number = i - int(np.searchsorted(edges, offsets[of]))
                name = FAMILIES[family if sure else -1]
                if not (found[of] and (found[of][-1]["line"], found[of][-1]["family"]) == (number, name)):
                    found[of].append({"family": name, "probability": chance, "likeness": like, "line": number})
            column = pa.array(found, pa.list_(pa.struct([("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64()), ("line", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "licenses"])

    return docs.mapInArrow(scan, out)
