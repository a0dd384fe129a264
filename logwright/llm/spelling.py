"""Spelling variants: words of a corpus that differ by one edit, grouped under their common form.

Two words one edit apart agree in all but one of a few segments.  So words are dealt into
groups by their length and by what is left of them without a segment, and only words of
one group are compared.  A group is compared in tiles: the words' code points lie in two
padded matrices, one aligned at the words' beginnings and one at their ends, which give
the lengths of common prefixes and suffixes.  Together they reach the longer word's
length less one just when a single insertion, deletion or replacement turns one word
into the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwright.llm.scratch import Scratch
from logwright.llm.words import slices

#: Words are runs of these letters; all lie below code point 256.
LETTERS = r"A-Za-zÀ-ÿ"
SEGMENTS = 4
#: Words of a group in one tile; larger groups are compared tile by tile, in separate tasks.
TILE = 1024
_PAIRS = 1 << 17
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """Every word of at least ``least_length`` letters of every text, with the document's ``doc_id``.

    A word is a maximal run of Latin letters with A-Z lower-cased.  Null and empty texts
    have none.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"([{LETTERS}]{{{least_length},}})"), 1)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Number ``n`` of occurrences of each ``word`` that is long and frequent enough."""
    long_enough = words.where(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _dealt(counted: DataFrame) -> DataFrame:
    """Words once for each length and segment under which a near word can be found.

    ``length`` is that of the shorter word of a pair, so a word takes part under its own
    length and under one less.
    """
    size, segment = F.length("word"), F.col("segment")
    start, end = (F.floor(F.col("length") * (segment + k) / SEGMENTS).cast("int") for k in (0, 1))
    tail = F.col("length") - end
    rest = F.xxhash64("length", "segment", F.substring("word", F.lit(1), start), F.substring("word", size - tail + 1, tail))
    dealt = counted.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"))
    return dealt.select("word", "n", "length", "segment", rest.alias("tile"))


def _in_tiles(scratch: Scratch, dealt: DataFrame, most: int) -> DataFrame:
    """Cut groups of more than ``most`` words into parts, and give each pair of parts its own tile."""
    large = dealt.groupBy("tile").count().where(F.col("count") > most)
    large = scratch.keep(large.select("tile", F.ceil(F.col("count") / most).cast("int").alias("parts")))
    dealt = dealt.join(large, "tile", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word", F.lit(1)), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.select("*", other.alias("other"))
    pair = F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other"))
    tile = F.when(F.col("parts") == 1, F.col("tile")).otherwise(pair)
    # Words of one part meet in the part's own tile only; in others they meet the other part's.
    side = F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part"))
    return dealt.select("word", "n", "length", "segment", tile.alias("tile"), side.alias("side"))


def _matrices(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of words and their code points, aligned left and right."""
    raw = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    width = int(sizes.max()) + 1
    left = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in raw), np.uint8).reshape(-1, width)
    right = np.frombuffer(b"".join(w.rjust(width, b"\0") for w in raw), np.uint8).reshape(-1, width)
    return sizes, left, right


def _near_in(table: pa.Table) -> pa.RecordBatch | None:
    """For each word of whole tiles: its near words there, and the most frequent of them."""
    tile, side, n, length, segment = (table[c].to_numpy() for c in ("tile", "side", "n", "length", "segment"))
    words = table["word"].combine_chunks()
    sizes, left, right = _matrices(words)
    starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1]))
    ends = np.repeat(np.append(starts[1:], len(tile)), np.diff(np.append(starts, len(tile))))
    partners = ends - np.arange(len(tile)) - 1
    total = np.append(0, np.cumsum(partners))
    most, found, row = max(1, _PAIRS * 32 // left.shape[1]), [], 0
    while row < len(tile):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + most, side="right")) - 1)
        a = np.repeat(np.arange(row, stop), partners[row:stop])
        b = a + 1 + np.arange(len(a)) - (total[a] - total[row])
        fits = (np.minimum(sizes[a], sizes[b]) == length[a]) & ((side[a] < 0) | (side[a] != side[b]))
        a, b = a[fits], b[fits]
        if len(a):
            # Different words, padded beyond the longest, always differ somewhere.
            prefix = (left[a] != left[b]).argmax(axis=1)
            suffix = (right[a] != right[b])[:, ::-1].argmax(axis=1)
            # A pair that agrees without any of several segments counts under the first of them.
            first = np.maximum(-((suffix - length[a]) * SEGMENTS // length[a]) - 1, 0)
            near = (prefix + suffix >= np.maximum(sizes[a], sizes[b]) - 1) & (first == segment[a])
            found.append(np.stack([a[near], b[near]]))
        row = stop
    pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    if not pairs.shape[1]:
        return None
    of, near = np.concatenate([pairs, pairs[::-1]], axis=1)
    spelled = left[near].copy().view(f"S{left.shape[1]}").ravel()
    order = np.lexsort((spelled, -n[near], of))
    of, near = of[order], near[order]
    firsts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
    counts = np.diff(np.append(firsts, len(of)))
    return pa.RecordBatch.from_arrays(
        [words.take(of[firsts]), pa.array(counts), pa.array(n[near[firsts]]), words.take(near[firsts])],
        names=["word", "n_near", "best_n", "best"],
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare tiles as they pass; rows of a tile follow each other, and a batch may cut it."""
    held = None
    for batch in slices(batches, "word", 1 << 18):
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        tile = table["tile"].to_numpy()
        last = int(np.flatnonzero(tile != tile[-1])[-1]) + 1 if tile[0] != tile[-1] else 0
        held = table.slice(last)
        yield from _by_size(table.slice(0, last))
    if held is not None:
        yield from _by_size(held)


def _by_size(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Words of similar sizes together, so that one very long word does not pad all others."""
    if not table.num_rows:
        return
    size = np.log2(table["length"].to_numpy().clip(1)).astype(int)
    for k in np.unique(size):
        if (found := _near_in(table.filter(pa.array(size == k)))) is not None:
            yield found


def near_words(counted: DataFrame, most: int = TILE) -> DataFrame:
    """For each word with near words: their number ``n_near``, and the most frequent as ``best`` with ``best_n``.

    Among equally frequent ones the first in code-point order is taken.
    """
    scratch = Scratch(counted.sparkSession, "spelling")
    tiles = _in_tiles(scratch, _dealt(counted), most)
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    found = tiles.mapInArrow(_scan, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("first"))
    return found.select("word", "n_near", (-F.col("first.n")).alias("best_n"), F.col("first.word").alias("best"))


def _roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """The last form that each word leads to.

    A form is many times as frequent as its word, so chains are short and have no rings;
    each round doubles the length that is followed.
    """
    roots = scratch.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = scratch.keep(roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(counted: DataFrame, ratio: int = 10, most: int = TILE) -> DataFrame:
    """Group words (``word``, ``n``, each word once) that are spelling variants of one another.

    Adds ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most frequent of
    them, where it is at least ``ratio`` times as frequent as the word, which must be more
    than once; else null) and ``root``, which following forms to the last gives: the word
    itself where it has no form.  An empty table gives an empty result; further columns
    are left out.
    """
    scratch = Scratch(counted.sparkSession, "spelling")
    counted = scratch.keep(counted.select("word", F.col("n").cast("long").alias("n")))
    near = near_words(counted, most)
    is_form = F.col("best_n") >= ratio * F.col("n")
    found = scratch.keep(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
    ))
    roots = _roots(scratch, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
