"""Exact similarity self-join of documents on word n-grams, reported as classes.

Two documents link when their sets of word shingles have a Jaccard similarity of at least
``percent`` / 100.  The join is size-aware:

* Shingles get one global order, rare ones first.  Linked sets of n shingles share k of
  their first n - ceil(n * percent / 100) + k shingles for any k.
* Small sets enumerate the 2-element subsets of that prefix, so they only meet documents
  that share two rare shingles.  Large sets, of which the subsets would be too many, enter
  the inverted list of each single prefix shingle.  The boundary is the size at which the
  subsets of a set begin to cost more than scanning its lists, by their mean length.
* Lists are split by set size.  In lists of up to ``ALL_PAIRS`` sets all pairs are checked.
  In longer ones every set is first checked against one centre, and afterwards only sets
  of different components against each other, so a large group of near copies costs its
  size, not its square, and no link between components is lost.
* A pair survives if its sets' counts in 64 hash ranges allow the similarity (a bound, so
  nothing is lost), and is then decided on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm import words
from logwright.llm.components import components
from logwright.llm.scratch import Scratch

#: Lists up to this length are joined pair by pair.
ALL_PAIRS = 8
#: Shingles that begin the sets of this many documents count as common and are ordered
#: last, up to so many of the most frequent.  This changes the order only, never the result.
COMMON_FROM, COMMON_SHINGLES = 12, 500_000
_RANGES = 64
_SET = "set_key binary, n long, ranges array<int>, odd array<long>, marks array<long>"


def _sets(batches: Iterator[pa.RecordBatch], width: int):
    """For each slice of a batch: the slice, all shingle hashes, each text's first one, and set keys."""
    for batch in words.slices(batches):
        data, offsets = words.text_buffers(batch.column("text"))
        starts, ends, first = words.spans(data, offsets, words.NOT_SPACE)
        values, at = words.shingles(words.hashes(data, starts, ends), first, width)
        bounds = at.tolist()
        keys = [
            hashlib.blake2b(values[a:b], digest_size=16).digest() if b > a else None
            for a, b in zip(bounds[:-1], bounds[1:])
        ]
        yield batch, values, at, keys


def _facts(width: int):
    """Per document its set's key and size."""

    def scan(batches):
        for batch, _, at, keys in _sets(batches, width):
            columns = [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(np.diff(at), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_key", "n"])

    return scan


def _beginnings(width: int, percent: int):
    """How many sets have a shingle in their prefix when all are ordered by hash alone."""

    def scan(batches):
        for _, values, at, keys in _sets(batches, width):
            n = np.diff(at)
            place = np.arange(len(values)) - np.repeat(at[:-1], n)
            shingle, count = np.unique(values[place <= np.repeat(n - -(-n * percent // 100), n)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(count)], names=["shingle", "n"])

    return scan


def _marks(width: int, percent: int, boundary: int, common):
    """Per document that can link: its set's key and size, and what is needed to find others.

    ``ranges`` counts the shingles in 64 hash ranges, ``odd`` has a bit for each of 512 that
    says whether its count is odd, and ``marks`` are the set's inverted lists.
    """

    def marks_of(ordered: np.ndarray, n: int, spare: int) -> np.ndarray:
        found = []
        if n < boundary:
            first = ordered[: spare + 2]
            a, b = np.array(list(combinations(range(len(first)), 2)), dtype=np.int64).reshape(-1, 2).T
            found.append(words.mix(words.mix(first[a]) + first[b]))
        if n * 100 >= boundary * percent:
            found.append(ordered[: spare + 1])
        return np.concatenate(found)

    def scan(batches):
        shingle, count = common.value
        for _, values, at, keys in _sets(batches, width):
            rank = np.zeros(len(values), dtype=np.int64)
            if len(shingle):
                near = np.minimum(np.searchsorted(shingle, values), len(shingle) - 1)
                rank = np.where(shingle[near] == values, count[near], 0)
            bounds, rows = at.tolist(), {}
            for a, b, key in zip(bounds[:-1], bounds[1:], keys):
                n = b - a
                if key is None or key in rows or n * (100 - percent) < percent:
                    continue
                own, order = values[a:b], rank[a:b]
                if order.any():
                    own = own[np.argsort(order, kind="stable")]
                ranges = np.bincount((own >> np.uint64(55)).astype(np.int64), minlength=_RANGES * 8)
                odd = np.packbits((ranges & 1).astype(bool)).view(np.int64)
                marks = marks_of(own, n, n - -(-n * percent // 100)).view(np.int64)
                rows[key] = (n, ranges.reshape(_RANGES, 8).sum(axis=1), odd, marks)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(list(rows), pa.binary()),
                    pa.array([r[0] for r in rows.values()], pa.int64()),
                    pa.array([r[1] for r in rows.values()], pa.list_(pa.int32())),
                    pa.array([r[2] for r in rows.values()], pa.list_(pa.int64())),
                    pa.array([r[3] for r in rows.values()], pa.list_(pa.int64())),
                ],
                names=["set_key", "n", "ranges", "odd", "marks"],
            )

    return scan


def _whole_sets(width: int):
    def scan(batches):
        for _, values, at, keys in _sets(batches, width):
            rows = {k: values[a:b].view(np.int64) for k, a, b in zip(keys, at[:-1], at[1:]) if k is not None}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.binary()), pa.array(list(rows.values()), pa.list_(pa.int64()))],
                names=["set_key", "shingles"],
            )

    return scan


def _ratio_allows(percent: int) -> Column:
    return (F.col("xn") * 100 >= F.col("yn") * percent) & (F.col("yn") * 100 >= F.col("xn") * percent)


class _Join:
    """One run of the join; sets are numbered, and x and y are the numbers of two sets."""

    def __init__(self, docs: DataFrame, width: int, percent: int):
        self.docs, self.width, self.percent = docs, width, percent
        self.scratch = Scratch(docs.sparkSession, "ngram-join")

    def common_shingles(self) -> tuple[tuple[np.ndarray, np.ndarray], int]:
        """The most frequent shingles with counts, and the size from which sets count as large."""
        counts = self.docs.select("text").mapInArrow(_beginnings(self.width, self.percent), "shingle long, n long")
        counts = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where("n > 1")
        counts = self.scratch.keep(counts)
        common = F.col("n") >= COMMON_FROM
        top = counts.where(common).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
        shingle = top["shingle"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(shingle)
        others = counts.where(~common).agg(F.coalesce(F.avg(F.col("n") - 1), F.lit(0.0))).first()[0]
        # A prefix with d spare shingles has (d + 2)(d + 1) / 2 subsets, or d + 1 lists of 1 + others sets.
        spare = int(2 * (1 + others)) - 2
        return (shingle[order], top["n"].to_numpy(np.int64)[order]), (spare + 1) * 100 // (100 - self.percent)

    def possible(self, apart: Column) -> Column:
        """Whether sets that differ in at least ``apart`` shingles can be similar enough.

        With union u, similar sets differ in at most u - u * percent / 100 shingles, and
        2u = xn + yn + difference.
        """
        return apart * (100 + self.percent) <= (F.col("xn") + F.col("yn")) * (100 - self.percent)

    def links(self, pairs: DataFrame, sets: DataFrame, facts: DataFrame) -> DataFrame:
        """Those of the candidate pairs of sets that are similar enough."""
        side = lambda name: sets.select(F.col("id").alias(name), F.col("ranges").alias(f"{name}r"), F.col("n").alias(f"{name}n"))
        apart = F.aggregate(F.zip_with("xr", "yr", lambda a, b: F.abs(a - b)), F.lit(0), lambda s, d: s + d)
        pairs = pairs.join(side("x"), "x").join(side("y"), "y").where(self.possible(apart))
        pairs = self.scratch.keep(pairs.select("x", "y", "xn", "yn"))
        needed = pairs.select(F.col("x").alias("id")).union(pairs.select("y")).distinct()
        needed = self.scratch.keep(sets.select("id", "set_key").join(needed, "id", "left_semi"))
        # Written tables have known sizes, so that texts are only shuffled where the ids are many.
        ids = facts.join(needed, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
        ids = self.scratch.keep(ids.select("doc_id").distinct())
        texts = self.docs.join(ids, "doc_id", "left_semi").select("text")
        found = texts.mapInArrow(_whole_sets(self.width), "set_key binary, shingles array<long>")
        found = self.scratch.keep(found.join(needed, "set_key").select("id", "shingles").dropDuplicates(["id"]))
        side = lambda name: found.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}s"))
        shared = F.size(F.array_intersect("xs", "ys"))
        similar = shared * 100 >= (F.col("xn") + F.col("yn") - shared) * self.percent
        return self.scratch.keep(pairs.join(side("x"), "x").join(side("y"), "y").where(similar).select("x", "y"))

    def lists(self, sets: DataFrame) -> DataFrame:
        """Inverted lists (list, id, n) of marks that several sets have."""
        entries = sets.select("id", "n", F.explode("marks").alias("mark"))
        shared = entries.groupBy("mark").count().where("count > 1").select("mark")
        # Sets whose sizes allow a link are at most one size class apart, so they meet in the larger one's list.
        size_class = F.floor(F.log("n") / F.log(F.lit(100 / self.percent + 0.01))).cast("int")
        entries = entries.join(shared, "mark", "left_semi")
        entries = entries.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
        return self.scratch.keep(entries.select(F.xxhash64("mark", "class").alias("list"), "id", "n"))

    def classes(self, facts: DataFrame) -> DataFrame:
        """Keys of sets that link with another one, with the least set number of their class."""
        common, boundary = self.common_shingles()
        scan = _marks(self.width, self.percent, boundary, self.docs.sparkSession.sparkContext.broadcast(common))
        sets = self.docs.select("text").mapInArrow(scan, _SET)
        sets = self.scratch.keep(sets.dropDuplicates(["set_key"]).withColumn("id", F.monotonically_increasing_id()))
        entries = self.lists(sets)
        centre = F.min_by(F.struct("id", "n"), F.xxhash64("list", "id"))
        lists = entries.groupBy("list").agg(F.count("*").alias("size"), centre.alias("c")).where("size > 1")
        lists = self.scratch.keep(lists)
        as_x = [F.col("id").alias("x"), F.col("n").alias("xn")]
        as_y = [F.col("id").alias("y"), F.col("n").alias("yn")]
        short = entries.join(lists.where(F.col("size") <= ALL_PAIRS).select("list"), "list", "left_semi")
        ordered = (F.col("x") < F.col("y")) & _ratio_allows(self.percent)
        pairs = short.select("list", *as_x).join(short.select("list", *as_y), "list").where(ordered).select("x", "y")
        long = entries.join(lists.where(F.col("size") > ALL_PAIRS).select("list", "c"), "list")
        to_centre = long.select(*as_x, F.col("c.id").alias("y"), F.col("c.n").alias("yn"))
        to_centre = to_centre.where((F.col("x") != F.col("y")) & _ratio_allows(self.percent))
        pairs = pairs.unionByName(to_centre.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))
        first = components(self.scratch, self.links(pairs.distinct(), sets, facts))
        # In long lists, the sets outside the largest component still have to meet all others.
        root = F.coalesce(F.col("y"), F.col("id")).alias("root")
        long = long.join(first.withColumnRenamed("x", "id"), "id", "left").select("list", "id", "n", root)
        long = self.scratch.keep(long)
        parts = long.groupBy("list", "root").count().groupBy("list")
        parts = parts.agg(F.max_by("root", "count").alias("main"), F.count("*").alias("parts")).where("parts > 1")
        long = long.join(parts.select("list", "main"), "list").join(sets.select("id", "odd"), "id")
        rest = long.where("root <> main").select("list", *as_x, F.col("odd").alias("xo"), F.col("root").alias("xroot"))
        others = long.select("list", *as_y, F.col("odd").alias("yo"), F.col("root").alias("yroot"))
        # Copies that are just too unlike meet in many lists, so the bound is part of the join.
        apart = sum(F.bit_count(F.get("xo", F.lit(i)).bitwiseXOR(F.get("yo", F.lit(i)))) for i in range(8))
        meet = (rest["list"] == others["list"]) & (F.col("xroot") != F.col("yroot"))
        pairs = rest.join(others, meet & _ratio_allows(self.percent) & self.possible(apart))
        more = self.links(pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct(), sets, facts)
        linked = components(self.scratch, first.unionByName(more)) if more.take(1) else first
        roots = linked.unionByName(linked.select(F.col("y").alias("x"), "y").distinct())
        return self.scratch.keep(sets.select("id", "set_key").join(roots.withColumnRenamed("x", "id"), "id").select("set_key", F.col("y").alias("root")))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Class of similar documents for every row of ``docs`` (doc_id, text, and any others).

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words) and
    ``component_id``, the least doc_id that is reached by links, its own included.

    Words are runs of anything but ASCII white space, compared with A-Z lower-cased.  A
    text with fewer words than ``width`` has its whole sequence as one shingle.  A null or
    empty text has no shingles and links with nothing.  A repeated row gives a repeated
    result row.  An empty table gives an empty result.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be from 50 to 99")
    docs = docs.select("doc_id", "text")
    join = _Join(docs, width, percent)
    documents = docs.mapInArrow(_facts(width), "doc_id long, set_key binary, n long")
    documents = join.scratch.keep(documents.withColumnRenamed("n", "n_shingles"))
    classes = join.classes(documents)
    least = documents.join(classes, "set_key").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    least = classes.join(least, "root").select("set_key", "class_id")
    copies = documents.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    sets = copies.join(least, "set_key", "left").where("n > 1 OR class_id IS NOT NULL")
    sets = join.scratch.keep(sets.select("set_key", F.coalesce("class_id", "least").alias("component_id")))
    return documents.join(sets, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
