"""Drop lines that many documents share, from levelled sorted runs of line hashes.

Document counts of line keys are kept as runs sorted by key hash.  Each batch of documents
is merge-joined against the keys already known as repeated, and what remains becomes a new
run.  When a level holds ``FANOUT`` runs they are compacted into one of the next level, so
a key is rewritten a logarithmic number of times however many batches arrive; keys that
have reached the limit leave the runs for the list of repeated keys.

All of it is DataFrame expressions; only hashes and positions are shuffled for the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwright.llm.scratch import Scratch

FANOUT = 2
_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["h1", "h2"]


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased and nothing else; ``lower`` does that quickly where all is ASCII."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.btrim(lower_ascii(line), F.lit(_SPACE))


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(key: str) -> list[Column]:
    """128 bits of a key, as one 64-bit hash would meet collisions in a large corpus."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def document_lines(docs: DataFrame, min_chars: int, batches: int, counted_by: Column) -> DataFrame:
    """Place and key hash of every line whose key is long enough to count.

    A document is known by ``doc_id`` and ``of``, the hash of its text.  ``holder`` is what
    counts once for a line, and ``batch`` the batch in which it does.
    """
    lines = docs.select(
        "doc_id", F.xxhash64("text").alias("of"), counted_by.alias("holder"),
        F.pmod(F.xxhash64(counted_by), F.lit(batches)).alias("batch"),
        F.posexplode(_lines()).alias("at", "line"),
    )
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    return lines.select("doc_id", "of", "holder", "batch", "at", *_hashes("key"))


class LineRuns:
    """Runs of (h1, h2, n): key hashes with the number of documents that hold the key."""

    def __init__(self, spark: SparkSession, min_docs: int):
        self.min_docs = min_docs
        self.scratch = Scratch(spark, "line-runs")
        self.levels: list[list[DataFrame]] = [[]]
        none = spark.createDataFrame([], "h1 long, h2 long")
        self.repeated = [none]

    def _run(self, rows: DataFrame) -> DataFrame:
        return self.scratch.keep(rows.groupBy(*_HASH).agg(F.sum("n").alias("n")).sortWithinPartitions(*_HASH))

    def known(self) -> DataFrame:
        """Keys that have reached the limit in compacted runs."""
        return reduce(DataFrame.unionByName, self.repeated)

    def add(self, keys: DataFrame) -> None:
        """Add a batch of lines (holder, h1, h2); a holder counts once for each key."""
        counts = keys.select("holder", *_HASH).distinct().groupBy(*_HASH).agg(F.count("*").alias("n"))
        own = counts.join(self.known().hint("merge"), _HASH, "left_anti")
        self.levels[0].append(self.scratch.keep(own.sortWithinPartitions(*_HASH)))
        for level, runs in enumerate(self.levels):
            if len(runs) < FANOUT:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged = self._run(reduce(DataFrame.unionByName, runs))
            self.repeated.append(merged.where(F.col("n") >= self.min_docs).select(*_HASH))
            self.levels[level + 1].append(merged.where(F.col("n") < self.min_docs))
            runs.clear()

    def all_repeated(self) -> DataFrame:
        """Every key that ``min_docs`` documents or more hold, once each."""
        rest = [run for runs in self.levels for run in runs]
        if rest:
            total = reduce(DataFrame.unionByName, rest).groupBy(*_HASH).agg(F.sum("n").alias("n"))
            found = total.where(F.col("n") >= self.min_docs).select(*_HASH)
            return self.scratch.keep(self.known().unionByName(found).distinct())
        return self.scratch.keep(self.known().distinct())


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, keep_first: bool = False, copies_once: bool = False
) -> DataFrame:
    """Replace ``text`` by its lines whose key fewer than ``min_docs`` documents hold.

    Keys shorter than ``min_chars`` code points are never dropped.  Adds ``n_lines``, the
    lines before, and ``n_dropped``; columns of these names are replaced.  A null or empty
    text is one empty line.  A document of which every line is dropped has an empty text.
    Rows with the same doc_id count as one document.  With ``keep_first``, the document
    with the least doc_id of those that hold a line keeps it, so no line is lost altogether.
    With ``copies_once``, documents of equal text count as one, so copies alone don't make
    their lines repeated.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    runs = LineRuns(spark, min_docs)
    lines = runs.scratch.keep(document_lines(docs, min_chars, batches, F.xxhash64("text") if copies_once else F.col("doc_id")))
    for number in range(batches):
        runs.add(lines.where(F.col("batch") == number))
    text_hash = F.xxhash64("text")
    repeated = runs.all_repeated()
    if keep_first:
        firsts = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("first"))
        repeated = runs.scratch.keep(firsts.join(repeated, _HASH, "left_semi"))
    lines = lines.join(repeated, _HASH)
    if keep_first:
        lines = lines.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    drops = lines.groupBy("doc_id", "of").agg(F.sort_array(F.collect_set("at")).alias("__drops"))
    drops = drops.select(F.col("doc_id").alias("__its_id"), F.col("of").alias("__its_text"), "__drops")
    same = F.col("doc_id").eqNullSafe(F.col("__its_id")) & (text_hash == F.col("__its_text"))
    found = docs.join(runs.scratch.keep(drops), same, "left")
    # The kept lines are those before, between and after the dropped ones.
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("__drops", F.array().cast("array<int>")), F.array(F.size("__all_lines")))
    between = F.zip_with(F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    kept = F.flatten(F.transform(between, lambda e: F.slice(F.col("__all_lines"), e["a"] + 2, e["b"] - e["a"] - 1)))
    text = F.when(F.col("__drops").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    found = found.withColumn("__all_lines", _lines())
    return found.select(
        *(text.alias(c) if c == "text" else c for c in docs.columns),
        F.size("__all_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("__drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )
