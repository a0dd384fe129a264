"""Language of texts by a string kernel.

Two texts are alike by the n-grams of one to four bytes that both hold, each counted once
(a blended-spectrum presence kernel), over the geometric mean of their numbers.  Some
labelled texts serve as landmarks: a text is described by its likeness to each of them,
made independent by the inverse root of the landmarks' own kernel matrix (Nyström's
method).  A ridge regression for each language tells it from the rest.

N-grams are hashed into a fixed number of places.  The landmarks' product with the
coefficients is taken once, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwright.llm.held import held
from logwright.llm.words import LOWER, slices, text_buffers

PLACES = 1 << 16
LONGEST = 4
#: Labelled texts of each language to learn from, and how many of them are landmarks.
MOST_LABELLED, LANDMARKS = 500, 100
_ROWS = 64
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def presence(texts: pa.Array) -> np.ndarray:
    """For each text, which places its n-grams fall into, as rows of 0 and 1.

    A-Z are lower-cased, and characters that are no letters count as a space.
    """
    data, offsets = text_buffers(texts)
    data = np.where(_LETTER[data], LOWER[data], 0x20).astype(np.uint32)
    out = np.zeros((len(texts), PLACES), dtype=np.float32)
    code = np.zeros(len(data), dtype=np.uint32)
    for size in range(1, LONGEST + 1):
        code = code[: len(data) - size + 1] | data[size - 1 :] << np.uint32(8 * (size - 1))
        place = (code * np.uint32(0x9E3779B1) + np.uint32(size * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(16)
        for row, start, end in zip(out, offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - start >= size:
                row[place[start : end - size + 1]] = 1
    return out


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class Model:
    """Languages, and the weight of each place for each of them."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """About 1 for a text of the language, about -1 for others."""
        return _normed(presence(texts)) @ self.weights


def _rows(bits: np.ndarray) -> np.ndarray:
    """Presence rows from one bit for each place."""
    return _normed(np.unpackbits(bits, axis=1).astype(np.float32))


def train(bits: np.ndarray, languages: np.ndarray, landmarks: int = LANDMARKS, ridge: float = 1e-3) -> Model:
    """Kernel ridge regression on presence bits, the first ``landmarks`` of each language being landmarks.

    Only the landmarks are held unpacked; the other texts are unpacked in small blocks.
    """
    names = sorted(set(languages.tolist()))
    marks = _rows(bits[np.concatenate([np.flatnonzero(languages == name)[:landmarks] for name in names])])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    root = vectors[:, used] / np.sqrt(values[used])
    near = np.concatenate([_rows(bits[k : k + _ROWS]) @ marks.T for k in range(0, len(bits), _ROWS)]) @ root
    # Each language weighs the same, however many of its texts are labelled.
    share = np.array([1 / (languages == name).sum() for name in languages])[:, None]
    target = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    gram = near.T @ (near * share) + ridge * np.eye(near.shape[1])
    coefficients = root @ np.linalg.solve(gram, near.T @ (target * share))
    return Model(names, marks.T @ coefficients.astype(np.float32))


def fit(docs: DataFrame, most: int = MOST_LABELLED) -> Model | None:
    """Learn from up to ``most`` texts of each language in ``lang``, chosen by hash of their ``doc_id``.

    Texts are read whole; what reaches the driver process is one bit for each place.  Rows
    without a language or text are left out.  None if no row is left.
    """
    labelled = docs.where("lang IS NOT NULL AND text <> ''")
    # By a language's size, the range of hashes that holds about twice as many texts as needed:
    # only they are put in order.
    sizes = labelled.groupBy("lang").agg(F.least(F.lit(1.0), 2 * most / F.count("*")).alias("share"))
    within = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) <= F.col("share") * (1 << 32)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").join(sizes, "lang").where(within).drop("share")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    sample = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most rows of each language

    def scan(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                part = batch.slice(k, _ROWS)
                bits = np.packbits(presence(part.column("text")).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), part.column("place"), pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "place", "bits"]
                )

    found = sample.mapInArrow(scan, "lang string, place int, bits binary").toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    if not found.num_rows:
        return None
    bits = np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(found.num_rows, -1)
    return train(bits, np.array(found["lang"].to_pylist(), dtype=object))


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred``, the likeliest language of ``text``, and ``score``, its likelihood from 0 to 1.

    Texts that are null or hold no letter get ``und`` and 0, as all do without a model.
    Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    unknown = {"lang_pred": F.lit("und"), "score": F.lit(0.0)}
    if model is None:
        return docs.withColumns(unknown)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumns({c: F.lit(None).cast(v) for c, v in (("lang_pred", "string"), ("score", "double"))}).schema

    def scan(batches):
        model = held(lambda m: m, shared)
        names = np.array(model.languages, dtype=object)
        for batch in slices(batches):
            for k in range(0, batch.num_rows, _ROWS):
                part = batch.slice(k, _ROWS)
                scores = model.scores(part.column("text"))
                likely = np.clip((scores.max(axis=1) + 1) / 2, 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[scores.argmax(axis=1)], pa.string()), pa.array(likely)], names=schema.names
                )

    found = docs.mapInArrow(scan, schema)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({c: F.when(has_letter, F.col(c)).otherwise(v) for c, v in unknown.items()})
