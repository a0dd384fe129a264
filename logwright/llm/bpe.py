"""Byte-level BPE: texts to token ids and back.

A text is pre-tokenised in overlapping chunks, each from a fixed position.  A chunk may
begin inside a pre-token; it is joined to the text before it at the first boundary that
both have found, after which both go on alike.  Each pre-token is then encoded by the
ranks of its merges.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm.held import held
from logwright.llm.words import slices

#: How this family of vocabularies splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK, OVERLAP = 1 << 15, 1 << 10


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks by token from lines of a base64 token and its rank; a vocabulary is small by nature."""
    lines = spark.read.text(path).where("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


def boundaries(split, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Ends of all pre-tokens of a text, found chunk by chunk."""
    size, ends = len(text), [0]
    for start in range(0, size, chunk):
        stop = min(size, start + chunk + overlap)
        own = list(accumulate(map(len, split.findall(text, start, stop)), initial=start))
        if stop < size and len(own) > 1:
            own.pop()  # cut off at the chunk's end, so not certain
        shared = set(own)
        if ends[-1] < start or shared.isdisjoint(ends[-overlap - 2 :]):
            # A pre-token longer than the overlap: go on from the last sure boundary.
            for m in split.finditer(text, ends[-1]):
                ends.append(m.end())
                if m.end() in shared or m.end() >= stop:
                    break
        while ends[-1] not in shared and ends[-1] > start:
            ends.pop()
        if ends[-1] in shared:
            ends.extend(own[bisect_right(own, ends[-1]) :])
    return ends


class Encoder(dict):
    """Token ids by pre-token, as the bytes of 32-bit numbers, worked out when first asked for.

    When it is full, its entries are set aside and come back as they are asked for, so
    that usual words outlast rare ones.
    """

    MOST_KEPT = 1 << 18

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.older = ranks, {}
        # Most pre-tokens are words, so these are tried first; nothing else can begin with a letter.
        self.split = regex.compile(r" ?\p{L}+|" + SPLIT)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.MOST_KEPT:
            self.older = dict(self)
            self.clear()
        self[piece] = ids = self.older.get(piece) or self._ids(piece)
        return ids

    def _ids(self, piece: str) -> bytes:
        data, ranks = piece.encode(), self.ranks
        if data in ranks:
            return array("i", (ranks[data],)).tobytes()
        merge = self._merge if len(data) <= 128 else self._merge_long
        return array("i", map(ranks.__getitem__, merge(data))).tobytes()

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none has a rank."""
        rank, never = self.ranks.get, 1 << 40
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank(data[i : i + 2], never) for i in range(len(data) - 1)]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
        return parts

    def _merge_long(self, data: bytes) -> list[bytes]:
        """The same merges from a queue, for pieces whose length squared would be too much."""
        size = len(data)
        after, before, end = list(range(1, size + 1)), list(range(-1, size - 1)), list(range(1, size + 1))
        pair = lambda i: self.ranks.get(data[i : end[after[i]]]) if after[i] < size else None
        queue = [(r, i, i + 2) for i in range(size - 1) if (r := pair(i)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, stop = heapq.heappop(queue)
            if end[i] < 0 or after[i] >= size or end[after[i]] != stop or pair(i) != rank:
                continue
            gone = after[i]
            end[i], after[i], end[gone] = stop, after[gone], -1
            if after[i] < size:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (r := pair(k)) is not None:
                    heapq.heappush(queue, (r, k, end[after[k]]))
        parts, i = [], 0
        while i < size:
            parts.append(data[i : end[i]])
            i = after[i]
        return parts

    def encode(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
        return np.frombuffer(self.packed(text, chunk, overlap), np.int32).tolist()

    def packed(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> bytes:
        if len(text) <= chunk:
            pieces = self.split.findall(text)
        else:
            ends = boundaries(self.split, text, chunk, overlap)
            pieces = (text[a:b] for a, b in zip(ends, ends[1:]))
        return b"".join(map(self.__getitem__, pieces))


def _encoding(shared):
    def scan(batches):
        encoder = held(Encoder, shared)
        for batch in slices(batches):
            ids = [encoder.packed(t or "") for t in batch.column("text").to_pylist()]
            at = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, flat)], names=[*batch.schema.names, "ids"])

    return scan


def _decoding(shared):
    def scan(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                data = joined(shared.value, rows.column("ids"))
                yield pa.RecordBatch.from_arrays([*rows.columns, data], names=[*rows.schema.names, "decoded"])

    return scan


def joined(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The bytes of each list's tokens in one piece; ``tokens`` holds them by id."""
    found = tokens.take(ids.flatten())
    if found.null_count:
        raise ValueError("ids that the vocabulary lacks")
    _, ends, data = found.buffers()
    ends = np.frombuffer(ends, np.int32, len(found) + 1) if len(found) else np.zeros(1, np.int32)
    sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = ends[np.cumsum([0, *sizes])]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at), data or pa.py_buffer(b"")])


def _tokens(ranks: dict[bytes, int]) -> pa.Array:
    """Tokens by id."""
    by_id = {i: t for t, i in ranks.items()}
    return pa.array(map(by_id.get, range(max(by_id, default=-1) + 1)), pa.binary())


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, replacing a column of that name.

    Null and empty texts have no ids.  Strings that look like special tokens are text.
    """
    spark, docs = docs.sparkSession, docs.drop("ids")
    scan = _encoding(spark.sparkContext.broadcast(read_ranks(spark, ranks_path)))
    return docs.mapInArrow(scan, docs.withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids in ``ids`` stand for; null ids give none."""
    spark, encoded = encoded.sparkSession, encoded.drop("decoded")
    scan = _decoding(spark.sparkContext.broadcast(_tokens(read_ranks(spark, ranks_path))))
    return encoded.mapInArrow(scan, encoded.withColumn("decoded", F.lit(None).cast("binary")).schema)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and then ``decode`` do, with one worker for both."""
    spark, docs = docs.sparkSession, docs.drop("ids", "decoded")
    ranks = read_ranks(spark, ranks_path)
    to_ids, to_bytes = (f(spark.sparkContext.broadcast(r)) for f, r in ((_encoding, ranks), (_decoding, _tokens(ranks))))
    found = docs.withColumn("ids", F.lit(None).cast("array<int>")).withColumn("decoded", F.lit(None).cast("binary"))
    return docs.mapInArrow(lambda batches: to_bytes(to_ids(batches)), found.schema)
