"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Items and documents are normalised alike: A-Z lower-cased, words of letters, digits and
characters beyond ASCII, one space between them.  Every window of ``width`` item words is
a pattern, so each document is scanned once whatever the number of items.  Matches are
mapped back to positions in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwright.llm.held import held
from logwright.llm.scratch import Scratch
from logwright.llm.words import LETTER_OR_DIGIT, LOWER, slices

#: Characters of items in one automaton.  Larger item tables are split over several, and
#: the documents are scanned for one after the other.  An automaton takes about 440 bytes
#: for each character in every worker, as each word is part of many windows.
AUTOMATON_CHARS = 400_000
_NORMAL = bytes(int(LOWER[b]) if LETTER_OR_DIGIT[b] else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
FOUND = "n_words long, spans array<struct<first:long,last:long,start:long,end:long>>, items array<string>"


def normalise(text: bytes) -> bytes:
    """Words with one space before, between and after them; a single space if there are none."""
    text = b" " + text.translate(_NORMAL) + b" "
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def build_automaton(items: list[tuple[str, str]], width: int) -> ahocorasick.Automaton:
    """An automaton over the items' windows; each gives its number of words and its items."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = normalise(text.encode()).decode().split(" ")[1:-1]
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows[tuple(words[i : i + width])].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        automaton.add_word(f" {' '.join(window)} ", (len(window), tuple(ids)))
    if windows:
        automaton.make_automaton()
    return automaton


def _matches(automaton: ahocorasick.Automaton, text: bytes):
    """Number of words, merged ranges of hit words, and items found."""
    normal = normalise(text)
    n_words, ranges, items, seen, at = normal.count(b" ") - 1, [], set(), 0, 0
    if not len(automaton) or n_words < 1:
        return n_words, ranges, items
    normal = normal.decode()
    for end, (length, ids) in automaton.iter(normal):
        seen, at = seen + normal.count(" ", at, end), end
        first = seen - length
        items.update(ids)
        while ranges and first <= ranges[-1][1]:
            first = min(first, ranges.pop()[0])
        ranges.append((first, seen))
    return n_words, ranges, items


def _positions(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges with the code points of the original text that they cover."""
    edges = {i for first, last in ranges for i in (first, last - 1)}
    at = {i: m.span() for i, m in enumerate(_WORD.finditer(text.translate(_NORMAL))) if i in edges}
    out, read, chars = [], 0, 0
    for first, last in ranges:
        point = []
        for byte in (at[first][0], at[last - 1][1]):
            chars, read = chars + len(text[read:byte].decode()), byte
            point.append(chars)
        out.append({"first": first, "last": last, "start": point[0], "end": point[1]})
    return out


def _scan(shared, width: int):
    def scan(batches):
        automaton = held(build_automaton, shared, width)
        for batch in slices(batches):
            n_words, spans, items = [], [], []
            for text, before, known in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "items"))):
                text = (text or "").encode()
                n, ranges, found = _matches(automaton, text)
                ranges = _merged(ranges, before)
                n_words.append(n)
                spans.append(_positions(text, ranges))
                items.append(sorted(found.union(known or ())))
            columns = {c: batch.column(c) for c in batch.schema.names} | {
                "n_words": pa.array(n_words, pa.int64()),
                "spans": pa.array(spans, batch.schema.field("spans").type),
                "items": pa.array(items, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return scan


def _merged(ranges, before):
    out = []
    for first, last in sorted([*ranges, *((s["first"], s["last"]) for s in before or ())]):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_passages(docs: DataFrame, items: DataFrame, width: int = 13) -> DataFrame:
    """Add to each row of ``docs`` (with a column text) which words occur in item passages.

    ``items`` has ``item_id`` and ``text``.  Adds ``n_words``; ``spans``, the hit passages
    as word numbers (first, last + 1) and code points (start, end) of the original text;
    ``items``, the sorted ids as strings of all items found; and ``n_hit``, the number of
    hit words.  Columns of ``docs`` with these names are replaced.

    An item with fewer words than ``width`` is one pattern as a whole.  Items without id,
    text or words match nothing, repeated items count once, and null texts have no words.
    """
    spark = docs.sparkSession
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    parts = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // AUTOMATON_CHARS
    found = docs.drop("n_words", "spans", "items", "n_hit").selectExpr(
        "*", *(f"CAST(NULL AS {t}) AS {c}" for c, t in (x.split(" ", 1) for x in re.split(", (?=spans|items)", FOUND)))
    )
    scratch = Scratch(spark, "passages")
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        found = found.mapInArrow(_scan(shared, width), found.schema)
        if part < parts - 1:
            found = scratch.keep(found)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.withColumn("n_hit", hit)


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least this share of a document's words lies in passages of items."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)
