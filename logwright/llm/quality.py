"""Keep documents that read like trusted text, by an interpolated modified Kneser-Ney model.

The model predicts each word from the one before it, falling back on how often the word
follows different words and then on its spelling.  Counts of all trusted word pairs are
summed in tasks first and then by pair, and the resulting table, which grows with the
text, is joined to the documents' words and pairs.  Up to ``MOST_HELD`` rows every task
holds the table; a larger one is joined by n-gram, with the same result.  Only the
spelling has a table of fixed size: it predicts a character from the three before it in
its word, with characters mapped to ``SYMBOLS`` classes.

A word's probability is a product with one factor for each of its n-grams, and an n-gram
that trusted text lacks has the factor 1.  So each n-gram is looked up by itself, and a
document's score is a sum.  N-grams that only one trusted document holds shape the
discounts but have no factor, or trusted documents would seem more ordinary than others
like them.  A document's perplexity is then held against quantiles of trusted documents
in its own language.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwright.llm.held import held
from logwright.llm.scratch import Scratch
from logwright.llm.words import LETTER_OR_DIGIT, hashes, mix, slices, spans, text_buffers

#: Rows of the n-gram table that a task may hold, 16 bytes each, and trusted ids that an executor may.
MOST_HELD = 1 << 23
#: Word pairs are counted in so many shares, one after the other.
SHARES = 2
#: Added to a pair's number for each holder, so that one sum has both.
_HOLDER = 1 << 40
_GREATEST = np.uint64((1 << 64) - 1)
_BLOCK = 1 << 16
ORDER = 4
SYMBOLS = 48
_START, _DIGIT, _SPACE, _NEWLINE, _STOP, _COMMA, _MARK, _RARE, _WIDE = 0, 27, 28, 29, 30, 31, 32, 33, 34


def _symbol(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return _WIDE + byte % (SYMBOLS - _WIDE)
    if char.isalpha():
        return 1 + ord(char.lower()) - ord("a")
    if char.isdigit():
        return _DIGIT
    return {" ": _SPACE, "\n": _NEWLINE, ".": _STOP, ",": _COMMA}.get(char, _MARK if char in "'\"-:;!?()" else _RARE)


#: Stands before the first and after the last word of a text.
_EDGE = np.uint64(0x5DEECE66D)
_CLASS = np.array([_symbol(b) for b in range(256)], dtype=np.uint8)


def ngram_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each byte's n-gram; before a text's first byte stand start symbols."""
    symbols = _CLASS[data]
    codes, at = symbols.astype(np.int64), np.arange(len(data))
    since = at - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        before = np.where(since >= back, symbols[np.maximum(at - back, 0)], _START)
        codes += before.astype(np.int64) * SYMBOLS**back
    return codes


def _spelling_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of all bytes and of the beginning of each word, and each text's first word.

    N-grams start anew at each word, so that its spelling has one probability.  That a word
    begins, and not another mark or space, is predicted as a symbol of its own.
    """
    starts, _, first = spans(data, offsets, LETTER_OR_DIGIT)
    codes = ngram_codes(data, np.union1d(offsets, starts))
    before = np.where(np.isin(starts, offsets), _START, codes[np.maximum(starts - 1, 0)])
    return codes, before % SYMBOLS ** (ORDER - 1) * SYMBOLS + _START, first


def _count(batches):
    total = np.zeros(SYMBOLS**ORDER, dtype=np.int64)
    for batch in slices(batches):
        codes, begins, _ = _spelling_codes(*text_buffers(batch.column("text")))
        total += np.bincount(codes, minlength=len(total)) + np.bincount(begins, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["ngram", "n"])


def _interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of the last symbol for every context, given those of one order less."""
    of = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    scale = of[0] / (of[0] + 2 * of[1])
    discount = [0.0, *(min(k, max(0.1, k - (k + 1) * scale * of[k] / of[k - 1])) for k in (1, 2, 3))]
    off = np.array(discount, dtype=np.float32)[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True).astype(np.float32)
    left = off.sum(axis=-1, keepdims=True)
    return np.where(total > 0, (counts - off + left * lower) / np.maximum(total, 1), lower).astype(np.float32)


def kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log2 probability of every n-gram's last symbol given the others.

    Lower orders use the number of different symbols before an n-gram, not its frequency.
    """
    full = np.zeros(SYMBOLS**ORDER, dtype=np.int64)
    full[ngrams] = counts
    orders = [full.reshape((SYMBOLS,) * ORDER)]
    while orders[-1].ndim > 1:
        orders.append((orders[-1] > 0).sum(axis=0))
    p = np.full(SYMBOLS, 1 / SYMBOLS, dtype=np.float32)
    for order in reversed(orders):
        p = _interpolated(order, p)
    return np.log2(p).reshape(-1)


def fit_spelling(trusted: DataFrame) -> np.ndarray:
    """Log2 probabilities of characters in all texts of ``trusted``."""
    counts = trusted.select("text").mapInArrow(_count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # at most SYMBOLS ** ORDER rows
    return kneser_ney(counts["ngram"].to_numpy(), counts["n"].to_numpy())


def _sums(values: np.ndarray) -> np.ndarray:
    """Sum of all values before each place."""
    return np.append(0.0, np.cumsum(values, dtype=np.float64))


def _sum_each(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    return np.bincount(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), values, minlength=len(offsets) - 1)


def _ring(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of each text that has any, after one edge: owner, word, the word before, start and end.

    The last word stands before the edge, so every word occurs as often before as after another.
    """
    starts, ends, first = spans(data, offsets, LETTER_OR_DIGIT)
    full = np.flatnonzero(np.diff(first))
    at = first[full]
    word = np.insert(hashes(data, starts, ends), at, _EDGE)
    starts, ends = np.insert(starts, at, 0), np.insert(ends, at, 0)
    sizes = np.diff(first)[full] + 1
    edges = np.cumsum(sizes) - sizes
    before = np.roll(word, 1)
    before[edges] = word[edges + sizes - 1]
    return np.repeat(full, sizes), word, before, starts, ends


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def _distinct(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each different key, how often it occurs, and whether two texts hold it.

    ``owner`` never falls, so a key's first and last place tell.
    """
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[: len(order)])
    ends = np.append(new, len(order))[1:]
    first = order[new]
    return first, ends - new, owner[first] != owner[order[ends - 1]]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _count_pairs(share: int):
    """Different word pairs of texts, of those in one of ``SHARES``, with their number and ``_HOLDER`` once or twice for one or more holders."""

    def scan(batches):
        for batch in slices(batches):
            owner, word, before, _, _ = _ring(*text_buffers(batch.column("text")))
            own = np.flatnonzero(before % np.uint64(SHARES) == share)
            owner, word, before = owner[own], word[own], before[own]
            one, n, shared = _distinct(_pair(before, word), owner)
            yield _batch(before=before[one].view(np.int64), word=word[one].view(np.int64), found=n + _HOLDER * (1 + shared))

    return scan


def count_pairs(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """How often each pair of words (``before``, ``word``) occurs, and whether one or more texts hold it (``holders`` 1 or 2).

    Nearly all pairs of a corpus are rare, so they are many.  They are counted in shares, of
    which only one is shuffled at a time.
    """
    counted = []
    for share in range(SHARES):
        pairs = texts.mapInArrow(_count_pairs(share), "before long, word long, found long")
        pairs = pairs.groupBy("before", "word").agg(F.sum("found").alias("found"))
        holders = F.least(F.shiftright("found", _HOLDER.bit_length() - 1), F.lit(2)).alias("holders")
        counted.append(scratch.keep(pairs.select("before", "word", F.col("found").bitwiseAND(_HOLDER - 1).alias("n"), holders)))
    return reduce(DataFrame.unionByName, counted)


def _spell_words(spelling):
    """Different words of texts with the log2 probability of their spelling, and 1 or 2 for one or more holders."""

    def scan(batches):
        table = held(np.asarray, spelling)
        for batch in slices(batches):
            data, offsets = text_buffers(batch.column("text"))
            owner, word, _, starts, ends = _ring(data, offsets)
            one, _, shared = _distinct(word, owner)
            sums = _sums(table[_spelling_codes(data, offsets)[0]])
            yield _batch(word=word[one].view(np.int64), spelling=(sums[ends] - sums[starts])[one], holders=1 + shared.astype(np.int64))

    return scan


def _name_pairs(batches):
    """Add the n-gram of each pair, by which documents look it up."""
    for batch in batches:
        before, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
        yield pa.RecordBatch.from_arrays([pa.array(_pair(before, word).view(np.int64)), batch.column("factor")], names=["ngram", "factor"])


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney smoothing takes off the counts 1, 2, and 3 or more."""
    of = counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in range(1, 5))).first()
    of = [max(1, n) for n in of]
    scale = of[0] / (of[0] + 2 * of[1])
    return [float(min(k, max(0.1, k - (k + 1) * scale * of[k] / of[k - 1]))) for k in (1, 2, 3)]


def _off(discounts: list[float]) -> Column:
    return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


def fit_words(trusted: DataFrame, spelling: np.ndarray, scratch: Scratch) -> tuple[DataFrame, float]:
    """Log2 factor of each word and word pair (``ngram``, ``factor``), and of falling back from words to spelling."""
    texts = trusted.select("text")
    pairs = count_pairs(texts, scratch)
    pair_discounts = _discounts(pairs)
    after = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("uses"), F.sum(_off(pair_discounts)).alias("left"))
    words = pairs.groupBy("word").agg(F.count("*").alias("n"))
    words = scratch.keep(words.join(after, "word"))
    word_discounts = _discounts(words)
    off = _off(word_discounts)
    total, left = words.agg(F.sum("n"), F.sum(off)).first()
    if not total:
        return words.select(F.col("word").alias("ngram"), F.lit(0.0).alias("factor")), 0.0
    spelled = texts.mapInArrow(_spell_words(trusted.sparkSession.sparkContext.broadcast(spelling)), "word long, spelling double, holders long")
    # The same word is spelled the same way everywhere; the edge of a text has no spelling.
    spelled = spelled.groupBy("word").agg(F.max("spelling").alias("spelling"), F.sum("holders").alias("holders"))
    words = words.join(spelled.where("holders > 1").drop("holders"), "word")
    above, spelled = (F.col("n") - off) / left, F.pow(F.lit(2.0), F.greatest("spelling", F.lit(-900.0)))
    # That a text ends somewhere is no cost, or short texts would seem odd.
    known = F.when(F.col("word") == int(_EDGE), 0.0).otherwise(F.log2(1 + above / spelled))
    words = scratch.keep(words.select(
        "word", "left", ((above + spelled) * (left / total)).alias("p"), (known + F.log2(F.col("left") / F.col("uses"))).alias("factor"),
    ))
    pairs = pairs.where("holders > 1").join(words.select(F.col("word").alias("before"), "left"), "before").join(words.select("word", "p"), "word")
    factor = F.log2(1 + (F.col("n") - _off(pair_discounts)) / (F.col("left") * F.col("p")))
    pairs = pairs.select("before", "word", factor.alias("factor")).mapInArrow(_name_pairs, "ngram long, factor double")
    return scratch.keep(words.select(F.col("word").alias("ngram"), "factor").unionByName(pairs)), float(np.log2(left / total))


def _ngrams(batches):
    """Distinct words and word pairs of each text with their number."""
    for batch in slices(batches):
        owner, word, before, _, _ = _ring(*text_buffers(batch.column("text")))
        owner, ngram = np.tile(owner, 2), np.concatenate([word, _pair(before, word)])
        order = np.lexsort((ngram, owner))
        owner, ngram = owner[order], ngram[order]
        new = np.flatnonzero(np.append(True, (np.diff(ngram) != 0) | (np.diff(owner) != 0))[: len(order)])
        n = np.diff(np.append(new, len(order))).astype(np.int32)
        columns = [batch.column("doc_id").take(pa.array(owner[new])), pa.array(ngram[new].view(np.int64)), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ngram", "n"])


class _Factors:
    """Log2 factors by n-gram, 0 for one that is not there.

    N-grams are hashes, so their first bits tell about where each stands in the sorted table.
    """

    def __init__(self, ngrams: np.ndarray, factors: np.ndarray):
        """``ngrams`` ascends and ends with the greatest number, so that every search ends."""
        self.ngrams, self.factors = ngrams, factors
        bits = max(1, len(ngrams).bit_length() - 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.empty(1 << bits, dtype=np.int32)
        for at in range(0, len(self.starts), _BLOCK):  # a worker has no room for whole tables besides its own
            first = np.arange(at, min(at + _BLOCK, len(self.starts)), dtype=np.uint64) << self.shift
            self.starts[at : at + _BLOCK] = np.searchsorted(ngrams, first)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        at = self.starts[wanted >> self.shift]
        later = np.flatnonzero(self.ngrams[at] < wanted)
        while len(later):
            at[later] += 1
            later = later[self.ngrams[at[later]] < wanted[later]]
        return np.where(self.ngrams[at] == wanted, self.factors[at], 0)


def _sorted(table: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of a table of ``size`` rows in ascending order with their factors, and the greatest number after them.

    They are fetched in eight ranges, so that there is one copy of the whole in memory.
    """
    ngrams, factors, at = np.full(size + 1, _GREATEST), np.zeros(size + 1, np.float32), 0
    for first in range(8):
        rows = table.where(F.shiftrightunsigned("ngram", 61) == first).select("ngram", F.col("factor").cast("float").alias("factor")).toArrow()
        own = rows["ngram"].to_numpy().view(np.uint64)
        order, to = np.argsort(own), at + len(own)
        ngrams[at:to], factors[at:to] = own[order], rows["factor"].to_numpy()[order]
        at = to
    return ngrams, factors


def _model(value: tuple[np.ndarray, ...]) -> tuple[np.ndarray, _Factors]:
    spelling, ngrams, factors = value
    return spelling, _Factors(ngrams, factors)


def _scored(shared, fall_back: float):
    """Add the log2 probability of each text by its spelling and by the n-grams that the task holds, and its size."""

    def scan(batches):
        table, factors = held(_model, shared)
        for batch in slices(batches):
            data, offsets = text_buffers(batch.column("text"))
            codes, begins, first = _spelling_codes(data, offsets)
            # Each text is summed by itself, so that it has one score whatever stands beside it.
            bits = _sum_each(table[codes], offsets) + _sum_each(table[begins] + fall_back, first)
            owner, word, before, _, _ = _ring(data, offsets)
            for wanted in (word, _pair(before, word)):
                bits += np.bincount(owner, factors.of(wanted), minlength=len(bits))
            columns = [*batch.columns, pa.array(bits), pa.array(np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "__bits", "__size"])

    return scan


def scorer(docs: DataFrame, trusted: DataFrame, scratch: Scratch, most_held: int = MOST_HELD) -> Callable[[DataFrame], DataFrame]:
    """Train on the texts of ``trusted``; the result adds ``perplexity`` per byte to rows of ``docs``.

    It is null without text or doc_id.  Where tasks hold the n-gram table, rows are scored
    where they are read, and no text moves between tasks.
    """
    spelling = fit_spelling(trusted)
    table, fall_back = fit_words(trusted, spelling, scratch)
    size = table.count()
    is_held = size <= most_held
    ngrams, factors = _sorted(table, size) if is_held else (np.array([_GREATEST]), np.zeros(1, np.float32))
    shared = docs.sparkSession.sparkContext.broadcast((spelling, ngrams, factors))

    def with_bits(rows: DataFrame) -> DataFrame:
        schema = T.StructType([*rows.schema.fields, T.StructField("__bits", T.DoubleType()), T.StructField("__size", T.LongType())])
        return rows.mapInArrow(_scored(shared, fall_back), schema)

    def perplexity(bits: Column, size: Column) -> Column:
        return F.pow(F.lit(2.0), -bits / F.nullif(size, F.lit(0)))

    if is_held:
        own = F.when(F.col("doc_id").isNotNull(), perplexity(F.col("__bits"), F.col("__size")))
        return lambda rows: with_bits(rows).withColumn("perplexity", own).drop("__bits", "__size")
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text <> ''")
    found = texts.mapInArrow(_ngrams, "doc_id long, ngram long, n int").join(table, "ngram")
    found = found.groupBy("doc_id").agg(F.sum(F.col("n") * F.col("factor")).alias("__bits"))
    scores = with_bits(texts).drop("text").unionByName(found.withColumn("__size", F.lit(0).cast("long")))
    scores = scratch.keep(scores.groupBy("doc_id").agg(perplexity(F.sum("__bits"), F.sum("__size")).alias("perplexity")))
    return lambda rows: rows.join(scores, "doc_id", "left")


def perplexities(docs: DataFrame, trusted: DataFrame, scratch: Scratch, most_held: int = MOST_HELD) -> DataFrame:
    """``doc_id`` and ``perplexity`` per byte of each document that has text."""
    docs = docs.select("doc_id", "text")
    found = scorer(docs, trusted, scratch, most_held)(docs)
    return found.where("perplexity IS NOT NULL").select("doc_id", "perplexity")


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Add ``perplexity``, ``limit`` and ``keep`` to every row of ``docs`` (doc_id, text, lang).

    ``trusted`` holds the ``doc_id`` of documents known to be good.  All of their text
    trains the model, and the ``quantile`` of their perplexities in a language is its
    limit.  A language without trusted documents, or null, has the limit of all together.
    Documents without text or doc_id, and all if nothing is trusted, are kept.  A doc_id
    stands for one document.
    """
    docs = docs.drop("perplexity", "limit", "keep")
    scratch = Scratch(docs.sparkSession, "quality")
    trusted = scratch.keep(trusted.select("doc_id").distinct())
    if trusted.count() <= MOST_HELD:
        # Else each look at the trusted texts would shuffle all texts.
        trusted = F.broadcast(trusted)
    known = docs.select("doc_id", "lang", "text").join(trusted, "doc_id", "left_semi")
    with_perplexity = scorer(docs, known, scratch)
    known = scratch.keep(with_perplexity(known).where("perplexity IS NOT NULL").select("lang", "perplexity"))
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("limit")
    overall = known.agg(limit).first()[0]
    limits = scratch.keep(known.where("lang IS NOT NULL").groupBy("lang").agg(limit))
    judged = with_perplexity(docs).join(F.broadcast(limits), "lang", "left")
    judged = judged.withColumn("limit", F.coalesce("limit", F.lit(overall).cast("double")))
    keep = F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
    return judged.select(*docs.columns, "perplexity", "limit", keep.alias("keep"))
