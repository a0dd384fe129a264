"""Words of many texts at once, as positions and 64-bit hashes over the raw UTF-8 bytes.

Texts stay in Arrow's buffers: no Python string is made for a text or a word.  A word is
a maximal run of bytes from a given class, compared after lower-casing A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of a word split at ASCII white space.
NOT_SPACE = ~np.isin(np.arange(256), list(SPACES))
#: Bytes of a word of ASCII letters, digits and any character beyond ASCII.
LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> None:
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base & _MASK, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_powers = _Powers()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = _BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = text_buffers(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and each text's offsets into them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (one more at the end).

    Texts lie back to back; a word never crosses from one into the next.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, *prefixes: int) -> np.ndarray:
    """A 64-bit hash of each word with A-Z lower-cased.

    With ``prefixes``, one more row for each such number of bytes: the hashes of the
    words' beginnings, or of the whole word where it is no longer.
    """
    out = np.empty((1 + len(prefixes), len(starts)), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        base, end = starts[i], ends[j - 1]
        _powers.upto(end - base + 1)
        sums = np.zeros(end - base + 1, dtype=np.uint64)
        np.cumsum((LOWER[data[base:end]].astype(np.uint64) + np.uint64(1)) * _powers.up[: end - base], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        for row, length in enumerate((None, *prefixes)):
            to = e if length is None else np.minimum(e, s + length)
            out[row, i:j] = mix((sums[to] - sums[s]) * _powers.down[s] + (to - s).astype(np.uint64))
        i = j
    return out if prefixes else out[0]


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and each text's first.

    A text with fewer words than ``width`` has its whole sequence as one shingle; a text
    without words has none.
    """
    whole = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        whole = whole * np.uint64(_BASE) + words[k : k + len(whole)]
    whole = mix(whole)
    found, counts = [], np.zeros(len(first), dtype=np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), 1):
        if b - a >= width:
            own = np.sort(whole[a : b - width + 1])
            new = np.flatnonzero(own[1:] != own[:-1])
            own = own if len(new) + 1 == len(own) else own[np.append(0, new + 1)]
        elif b > a:
            short = np.uint64(b - a)
            for word in words[a:b]:
                short = mix(np.array([short], dtype=np.uint64) * np.uint64(_BASE) + word)[0]
            own = np.array([short], dtype=np.uint64)
        else:
            continue
        found.append(own)
        counts[i] = len(own)
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64), np.cumsum(counts)
