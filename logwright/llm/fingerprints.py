"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

As the threshold is the same for every document, a fingerprint grows with its document.
Fingerprints of very unequal documents stay comparable, and the fingerprint of several
documents together is the union of theirs.  Short documents would keep next to nothing,
so the ``LEAST`` smallest hashes are kept in any case; comparisons use only the part of
the hash range that both fingerprints cover.

Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes have 40 bits, 10 hexadecimal digits.
BITS = 40
#: One hash in 16 is below the threshold.
THRESHOLD = (1 << BITS) // 16
LEAST = 64


def fingerprint(text: Column, width: int = 5) -> Column:
    """Kept hashes of the distinct shingles of ``width`` words, ascending.

    Words are separated by white space and compared in lower case.  A text of fewer words
    has its whole sequence as one shingle; a null or blank text has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    # A one-element transform computes the words once, not once for every shingle.
    return F.flatten(F.transform(F.array(words), lambda w: _kept(_shingles(w, width))))


def _shingles(words: Column, width: int) -> Column:
    last = F.size(words) - width
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    word = lambda i, k: F.get(words, i + k)
    return F.transform(starts, lambda i: F.shiftrightunsigned(F.xxhash64(*(word(i, k) for k in range(width))), 64 - BITS))


def _kept(hashes: Column) -> Column:
    return F.filter(F.array_sort(F.array_distinct(hashes)), lambda h, i: (h < THRESHOLD) | (i < LEAST))


def _covered(hashes: Column) -> Column:
    """The hash below which a fingerprint holds every shingle of its document."""
    all_of_it = F.size(hashes) < LEAST
    return F.when(all_of_it, F.lit(1 << BITS)).otherwise(F.greatest(F.lit(THRESHOLD), F.element_at(hashes, -1) + 1))


def _shared_and_sizes(a: Column, b: Column) -> tuple[Column, Column, Column]:
    limit = F.least(_covered(a), _covered(b))
    within = lambda hashes: F.filter(hashes, lambda h: h < limit)
    return F.size(F.array_intersect(within(a), within(b))), F.size(within(a)), F.size(within(b))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two documents; 1 for two without words."""
    shared, of_a, of_b = _shared_and_sizes(a, b)
    return F.when(of_a + of_b == 0, (F.size(a) == F.size(b)).cast("double")).otherwise(shared / (of_a + of_b - shared))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second one holds too."""
    shared, of_a, _ = _shared_and_sizes(a, b)
    return F.when(of_a == 0, F.when(F.size(a) == 0, F.lit(1.0))).otherwise(shared / of_a)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two documents taken together."""
    limit = F.least(_covered(a), _covered(b))
    return _kept(F.filter(F.array_union(a, b), lambda h: h < limit))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string: its hashes in hexadecimal, one after the other."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), BITS // 4, "0")), "")
