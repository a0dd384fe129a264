"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends; within it,
every stretch between two neighbouring ends belongs to one token of each side, which are
linked.  How often a pair of tokens is linked in the whole corpus tells which token of
one side best stands for one of the other.

The texts of a task are taken in runs.  A run keeps its distinct pairs with their counts,
and which documents hold them, as a zstd-compressed block in a written table.  Spark deals the runs'
pairs out by token, sorts and merges them, spilling to disk where it must, counts each
pair and finds each token's highest count.  The counts go back to the runs that hold
the pair, and are added up for each document there.  So a pair that every document
holds costs one row for each run, not one for each document.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwright.llm.held import held
from logwright.llm.scratch import Scratch
from logwright.llm.words import slices

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster library's pattern engine gives up on white space of about a million characters.
_LONG_SPACE = 10_000
RUN_BYTES = 1 << 21
STATS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_symbols() -> dict[str, int]:
    """Bytes by the character that stands for them in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes in order for the
    characters from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, definitions: tuple[str, bytes]):
        definition, model = definitions
        parts, symbols = json.loads(definition), byte_symbols()
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(symbols[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_slow = Tokenizer.from_str(definition)
        self.a_slow.encode_special_tokens = True
        self.a_bytes = {i: t for t, i in ranks.items()}
        self.b = b = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        self.b_bytes = [piece(i) for i in range(b.vocab_size())]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, dtype=np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Decimal ids with the character that follows them: the next of the side, or the end of its part.
        size = max(len(self.a_sizes), len(self.b_sizes))
        self.shown = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)]
        self.shown_step = size

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of both sides; none where a side does not spell the text with a space before it."""
        ids_a, ids_b = [], self.b.encode([t or "" for t in texts], num_threads=1)
        for k, text in enumerate(texts):
            spaced = f" {text}"
            if not text:
                a = []
            elif len(text) >= _LONG_SPACE and re.search(r"\s{%d}" % _LONG_SPACE, text):
                a = self.a_slow.encode(spaced, add_special_tokens=False).ids
            else:
                a = self.a.encode_ordinary(spaced)
            raw = spaced.encode()
            same = text and b"".join(map(self.b_bytes.__getitem__, ids_b[k])) == raw == b"".join(map(self.a_bytes.__getitem__, a))
            ids_a.append(a if same else [])
            if not same:
                ids_b[k] = []
        return ids_a, ids_b


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one row, and each list's first position (one more at the end)."""
    first = np.cumsum([0, *map(len, ids)])
    return np.fromiter(chain.from_iterable(ids), np.int64, int(first[-1])), first


class Aligned:
    """Groups and links of the texts of a run, which lie back to back."""

    def __init__(self, tokenizers: Tokenizers, texts: list[str | None]):
        self.tokenizers = tokenizers
        (a, self.first_a), (b, self.first_b) = map(_flat, tokenizers.encode(texts))
        self.a, self.b = a, b
        ends_a, ends_b = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
        texts_end = np.append(0, ends_a)[self.first_a]
        sides = np.zeros(int(texts_end[-1]) + 1, dtype=np.uint8)
        sides[ends_a] |= 1
        sides[ends_b] |= 2
        ends = np.flatnonzero(sides)
        side = sides[ends]
        #: Tokens of each link, as positions in ``a`` and ``b``.
        self.link_a = np.cumsum(side & 1, dtype=np.int64) - (side & 1)
        self.link_b = np.cumsum(side >> 1, dtype=np.int64) - (side >> 1)
        self.first_link = np.searchsorted(ends, texts_end, side="right")
        self.group_ends = ends[side == 3]
        self.first_group = np.searchsorted(self.group_ends, texts_end, side="right")
        self.ends = ends_a, ends_b

    def groups(self) -> Iterator[bytes]:
        """Each text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        shown, step = self.tokenizers.shown, self.tokenizers.shown_step
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        upto_a, upto_b = (np.searchsorted(e, self.group_ends, side="right") for e in self.ends)
        group_a, group_b = (np.searchsorted(self.group_ends, e) for e in self.ends)
        closes_a, closes_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        closes_a[upto_a - 1], closes_b[upto_b - 1] = step, 2 * step
        order[np.arange(len(self.a)) + np.append(0, upto_b)[group_a]] = self.a + closes_a
        order[np.arange(len(self.b)) + upto_a[group_b]] = self.b + closes_b
        for start, end in zip(self.first_a + self.first_b, (self.first_a + self.first_b)[1:]):
            yield b"".join(map(shown.__getitem__, order[start:end].tolist()))[:-1]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Distinct linked pairs, ``b`` before ``a``, their counts, and the documents' shares of them."""
        linked = self.b[self.link_b] << 32 | self.a[self.link_a]
        distinct, pair = np.unique(linked, return_inverse=True)
        text = np.repeat(np.arange(len(self.first_link) - 1), np.diff(self.first_link))
        held_by, times = np.unique(text * len(distinct) + pair, return_counts=True)
        steps = np.diff(held_by, prepend=0)
        shares = zstandard.compress(np.concatenate([steps, times]).astype("<i8").tobytes(), 1)
        return distinct, np.bincount(pair, minlength=len(distinct)), shares


def _aligning(shared, digest: bool, fields: list[str]):
    def scan(batches):
        tokenizers, run = held(Tokenizers, shared), TaskContext.get().partitionId() << 32
        for batch in slices(batches, most=RUN_BYTES):
            found = Aligned(tokenizers, batch.column("text").to_pylist())
            groups = [hashlib.sha256(g).hexdigest() if digest and g else g.decode() for g in found.groups()]
            distinct, counts, shares = found.pairs()
            only_first = [None] * (batch.num_rows - 1)
            pairs = [{"b": b, "a": a, "n": n} for b, a, n in zip((distinct >> 32).tolist(), (distinct & 0xFFFFFFFF).tolist(), counts.tolist())]
            firsts = (found.first_a, found.first_b, found.first_group, found.first_link)
            yield pa.RecordBatch.from_arrays([
                batch.column("own"), *(pa.array(np.diff(f), pa.int64()) for f in firsts), pa.array(groups, pa.string()),
                pa.array(np.full(batch.num_rows, run)), pa.array(np.arange(batch.num_rows)),
                pa.array([pairs, *only_first], pa.list_(pa.struct([("b", pa.int32()), ("a", pa.int32()), ("n", pa.int64())]))),
                pa.array([shares, *only_first], pa.binary()),
            ], names=fields)
            run += 1

    return scan


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the corpus-wide counts of each run's pairs for its documents."""
    for batch in batches:
        for k in range(batch.num_rows):
            counts = batch.column("counts").slice(k, 1).flatten()
            total, best = counts.field("total").to_numpy(), counts.field("best").to_numpy(zero_copy_only=False)
            steps, times = np.frombuffer(zstandard.decompress(batch.column("shares")[k].as_py()), "<i8").reshape(2, -1)
            text, pair = np.divmod(np.cumsum(steps), len(total))
            firsts = np.flatnonzero(np.diff(text, prepend=-1))
            sums = (np.add.reduceat(v, firsts) for v in (times * best[pair], times * total[pair]))
            run = np.full(len(firsts), batch.column("run")[k].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (run, text[firsts], *sums)], names=["run", "place", "n_best", "count_sum"])


def _definitions(spark: SparkSession, a_path: str, b_path: str) -> tuple[str, bytes]:
    """The files of both tokenizers, which are small by nature."""
    model = spark.read.format("binaryFile").load(b_path).first()
    return spark.read.text(a_path, wholetext=True).first()[0], bytes(model.content)


def align(docs: DataFrame, a_path: str, b_path: str, digest: bool = False) -> DataFrame:
    """Align a byte-level BPE vocabulary (``a``, JSON) and a sentence-piece model (``b``) on ``text``.

    Both encode the text with one space before it.  Adds the numbers of tokens ``n_a`` and ``n_b``, of
    groups ``n_groups`` and of links ``n_links``; ``groups`` as decimal ids,
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256 in hex; ``n_best``, the links
    whose pair is as frequent in the corpus as any with its ``b`` token; and ``count_sum``,
    the corpus-wide counts of all links added up.

    Texts that are null, empty or not spelled exactly by both sides have no tokens: zeros
    and an empty ``groups``.  All other columns are kept but for ``text`` and those named
    above, and there must be one at least.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "alignment")
    added = [*STATS, "groups", "n_best", "count_sum"]
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", *added))).alias("own")
    rows = docs.select(own, "text")
    schema = spark.createDataFrame([], "n_a long, n_b long, n_groups long, n_links long, groups string, run long, place long, "
                                       "pairs array<struct<b:int,a:int,n:long>>, shares binary").schema
    schema = type(schema)([rows.schema["own"], *schema])
    shared = spark.sparkContext.broadcast(_definitions(spark, a_path, b_path))
    aligned = scratch.keep(rows.mapInArrow(_aligning(shared, digest, schema.names), schema))

    runs = aligned.where("shares IS NOT NULL")
    pairs = runs.select("run", F.posexplode("pairs").alias("pair", "of")).select("run", "pair", "of.*")
    totals = pairs.groupBy("b", "a").agg(F.sum("n").alias("total"))
    totals = scratch.keep(totals)
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "b").select("b", "a", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    # A run's pairs are bounded by its size.
    counts = F.array_sort(F.collect_list(F.struct("pair", "total", "best"))).alias("counts")
    back = pairs.join(totals, ["b", "a"]).groupBy("run").agg(counts)
    shares = runs.select("run", "shares").join(back, "run")
    shares = shares.mapInArrow(_shares, "run long, place long, n_best long, count_sum long")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("pairs", "shares").join(shares, ["run", "place"], "left").select("own.*", *STATS, "groups", *sums)
