"""Toxic passages and document scores from a linear-chain conditional random field.

Only documents are labelled, so tokens get their labels first: the fewest words and word
beginnings that between them explain the toxic documents of the sample and are rare in
others.  The field then learns from windows of such tokens in their context.  For every
text, forward-backward marginals give each word's probability of being toxic.  Their sum
and the text's length, calibrated on the sample, give the document's score, and words
above one half the offending offsets.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.words import LETTER_OR_DIGIT, hashes, mix, slices, spans, text_buffers

#: Most labelled documents of each label, and the longest, that the model is fitted on.
MOST_LABELLED, MOST_CHARS = 2000, 50_000
WINDOW = 64
BUCKETS = 1 << 18
#: Bytes of the word beginnings that are features beside the word itself.
PREFIXES = (4, 6, 8)


class Model(NamedTuple):
    weights: np.ndarray  # of each feature bucket for the toxic state
    moves: np.ndarray  # log weight from state to state
    calibration: np.ndarray  # of a document's evidence, its length and 1


class Tokens(NamedTuple):
    """Words of several texts: byte positions, each text's first word, and hashes.

    ``units`` has a row for the whole words and one for each length in PREFIXES.
    """

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    units: np.ndarray

    def features(self) -> np.ndarray:
        """Buckets of each word, its beginnings, and the words before and after it in its text."""
        before, after = np.roll(self.units[0], 1), np.roll(self.units[0], -1)
        edges = self.first[:-1][np.diff(self.first) > 0]
        before[edges] = 0
        after[edges - 1] = 0
        rows = [*self.units, before, after]
        return np.stack([mix(r + np.uint64(k)) % np.uint64(BUCKETS) for k, r in enumerate(rows)]).astype(np.int64)


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Tokens]:
    data, offsets = text_buffers(texts)
    starts, ends, first = spans(data, offsets, LETTER_OR_DIGIT)
    return data, offsets, Tokens(starts, ends, first, hashes(data, starts, ends, *PREFIXES))


def _windows(first: np.ndarray) -> np.ndarray:
    """Word numbers in rows of WINDOW from each text's first word on, -1 beyond its end."""
    counts = np.diff(first)
    rows = -(-counts // WINDOW)
    of = np.repeat(np.arange(len(counts)), rows)
    number = np.arange(len(of)) - np.repeat(np.cumsum(rows) - rows, rows)
    at = (first[:-1][of] + number * WINDOW)[:, None] + np.arange(WINDOW)
    return np.where(at < first[1:][of][:, None], at, -1)


def marginals(scores: np.ndarray, moves: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at each place, and expected moves between states.

    ``scores`` are the toxic state's log weights in rows; places that are not ``used``
    stand at the end of a row and keep the state as it is.
    """
    size, length = scores.shape
    weight = np.ones((length, size, 2))
    weight[:, :, 1] = np.exp(np.clip(scores, -30, 30)).T
    move = np.exp(moves)
    ahead, back = np.empty((length, size, 2)), np.ones((length, size, 2))
    ahead[0] = weight[0] / weight[0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        ahead[t] = np.where(used[:, t, None], (ahead[t - 1] @ move) * weight[t], ahead[t - 1])
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back[t] = np.where(used[:, t + 1, None], (weight[t + 1] * back[t + 1]) @ move.T, back[t + 1])
        back[t] /= back[t].sum(axis=1, keepdims=True)
    both = ahead * back
    toxic = (both[:, :, 1] / both.sum(axis=2)).T
    pairs = ahead[:-1, :, :, None] * move * (weight[1:] * back[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return toxic, (pairs * used[:, 1:].T[:, :, None, None]).sum(axis=(0, 1))


def label_tokens(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Which words are toxic: those with a unit (word or beginning) that explains toxic documents.

    A unit must be 20 times as frequent in toxic documents as in others.  Units are picked
    one by one by how many documents they explain that none has explained yet, so those
    that merely share documents with a better one, as in copies of a text, add nothing.
    """
    doc = np.repeat(np.arange(len(toxic)), np.diff(tokens.first))
    labels, bad = np.zeros(len(doc), dtype=bool), toxic[doc]
    rate = 20 * max(1, bad.sum()) / max(1, (~bad).sum())
    unit, of = np.unique(tokens.units + np.arange(len(tokens.units), dtype=np.uint64)[:, None], return_inverse=True)
    of = of.reshape(tokens.units.shape)
    inside = np.bincount(of[:, bad].reshape(-1), minlength=len(unit))
    outside = np.bincount(of[:, ~bad].reshape(-1), minlength=len(unit))
    eligible = (inside >= 3) & (inside >= rate * outside)
    rows, at = np.nonzero(eligible[of] & bad)
    pairs = np.unique(np.stack([of[rows, at], doc[at]]), axis=1)
    open_, least = toxic.copy(), max(2, toxic.sum() // 200)
    picked = np.zeros(len(unit), dtype=bool)
    while pairs.shape[1]:
        gain = np.bincount(pairs[0], open_[pairs[1]], len(unit))
        best = int(gain.argmax())
        if gain[best] < least:
            break
        picked[best] = True
        open_[pairs[1][pairs[0] == best]] = False
    # Units as widespread in toxic documents as the picked ones are like them, if hardly found elsewhere.
    spread = np.bincount(pairs[0], minlength=len(unit))
    if picked.any():
        picked |= eligible & (spread >= 0.5 * np.median(spread[picked])) & (inside >= 5 * rate * outside)
    return picked[of].any(axis=0) | labels


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 40) -> Model:
    """Fit the field and the calibration on labelled texts."""
    _, _, tokens = tokenise(texts)
    labels, features, windows = label_tokens(tokens, toxic), tokens.features(), _windows(tokens.first)
    hot = (labels[windows] & (windows >= 0)).any(axis=1)
    clean = np.flatnonzero(~hot)
    at = windows[np.concatenate([np.flatnonzero(hot), clean[:: 1 + len(clean) // (hot.sum() + 200)]])]
    used, buckets = at >= 0, features[:, at]
    gold = labels[at] & used
    change = np.zeros((2, 2))
    np.add.at(change, (gold[:, :-1][used[:, 1:]].astype(int), gold[:, 1:][used[:, 1:]].astype(int)), 1)
    weights, moves = np.zeros(BUCKETS), np.zeros((2, 2))
    past, past_moves = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):  # full-batch steps, each weight scaled by its own past gradients
        p, moved = marginals(weights[buckets].sum(axis=0), moves, used)
        wrong = np.where(used, gold - p, 0)
        step = sum(np.bincount(b.reshape(-1), wrong.reshape(-1), BUCKETS) for b in buckets) - 0.01 * weights
        past += step**2
        weights += 0.3 * step / np.sqrt(past)
        step = change - moved - 0.01 * moves
        past_moves += step**2
        moves += 0.2 * step / np.sqrt(past_moves)
    model = Model(weights.astype(np.float32), moves, np.zeros(3))
    x, fitted = _evidence(word_probabilities(model, tokens), tokens.first), np.zeros(3)
    for _ in range(20):  # logistic regression by Newton's steps
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        fitted += np.linalg.solve(bend, x.T @ (toxic - p) - 0.1 * fitted)
    return model._replace(calibration=fitted)


def word_probabilities(model: Model, tokens: Tokens) -> np.ndarray:
    """Probability of every word to be toxic in its context."""
    out = np.zeros(len(tokens.starts))
    if len(out):
        scores, windows = model.weights[tokens.features()].sum(axis=0), _windows(tokens.first)
        for part in np.array_split(windows, -(-len(windows) // 4096)):
            used = part >= 0
            out[part[used]] = marginals(np.where(used, scores[part], 0), model.moves, used)[0][used]
    return out


def _evidence(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: log of the expected toxic words, log of all words, and 1."""
    sums = np.append(0.0, np.cumsum(np.where(p > 0.1, p, 0)))
    toxic = np.log(sums[first[1:]] - sums[first[:-1]] + 0.05)
    return np.stack([toxic, np.log(np.diff(first) + 10), np.ones(len(toxic))], axis=1)


def scores(model: Model, p: np.ndarray, first: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_evidence(p, first) @ model.calibration, -30, 30)))


def fit(docs: DataFrame, labelled: DataFrame, most: int = MOST_LABELLED) -> Model | None:
    """Fit on up to ``most`` documents of each label, chosen by hash of their id.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1).  None unless both labels occur.
    """
    rows = labelled.where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    parts = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # 2 * most rows
    sample = docs.select("doc_id", "text").where(F.length("text") <= MOST_CHARS).join(chosen, "doc_id")
    sample = sample.orderBy("doc_id").select("text", "toxic").toArrow().combine_chunks()
    toxic = sample["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    return train(sample["text"].combine_chunks(), toxic)


@lru_cache(maxsize=1)
def _model(shared) -> Model:
    """The model as held by a worker process."""
    return shared.value


def with_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` from 0 to 1 and ``toxic_spans``, code points (start, end) of toxic words.

    Columns of these names are replaced.  Null and empty texts get the score of a text
    without evidence.  Without a model every score is 0.
    """
    docs = docs.drop("score", "toxic_spans")
    kind = "array<struct<start:long,end:long>>"
    out = docs.withColumns({"score": F.lit(None).cast("double"), "toxic_spans": F.lit(None).cast(kind)})
    if model is None:
        return out.withColumns({"score": F.lit(0.0), "toxic_spans": F.array().cast(kind)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        model = _model(shared)
        for batch in slices(batches):
            data, offsets, tokens = tokenise(batch.column("text"))
            p = word_probabilities(model, tokens)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            found = np.flatnonzero(p > 0.5)
            of = np.searchsorted(tokens.first, found, side="right") - 1
            place = [pa.array(chars[edge[found]] - chars[offsets[of]]) for edge in (tokens.starts, tokens.ends)]
            at = pa.array(np.searchsorted(found, tokens.first).astype(np.int32))
            places = pa.ListArray.from_arrays(at, pa.StructArray.from_arrays(place, names=["start", "end"]))
            score = pa.array(scores(model, p, tokens.first))
            yield pa.RecordBatch.from_arrays([*batch.columns, score, places], names=[*batch.schema.names, "score", "toxic_spans"])

    return docs.mapInArrow(scan, out.schema)
