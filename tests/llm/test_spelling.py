"""Spelling variants against a comparison of all words with all words."""

import random
import re
from collections import Counter

import pytest

from logwright.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(counts, ratio):
    """What the operator promises, by comparing every pair."""
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], form[w] and counts[form[w]], root)
    return out


def found(spark, counts, **options):
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling.group_variants(df, **options).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


@pytest.mark.parametrize("letters, lengths, most", [("abÿ", (1, 7), 1024), ("abcé", (5, 9), 7), ("ab", (9, 12), 16)])
def test_groups_equal_comparing_all_words(spark, letters, lengths, most):
    rng = random.Random(1)
    words = {"".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(700)}
    counts = {w: rng.choice([1, 2, 3, 10, 30, 30, 300, 3000]) for w in words}
    assert found(spark, counts, most=most, ratio=3) == grouped(counts, 3)


def test_very_long_and_missing_words(spark):
    long = "x" * 50_000
    counts = {long: 100, long + "y": 10, "y" + long[1:]: 1, "single": 5}
    assert found(spark, counts) == {
        long: (100, 2, None, None, long), long + "y": (10, 1, long, 100, long),
        "y" + long[1:]: (1, 1, long, 100, long), "single": (5, 0, None, None, "single"),
    }
    assert found(spark, {}) == {}


def test_words_of_texts(spark):
    texts = [None, "", "Éclairs éclairs ECLAIRS, Straßen-bahnen", "abc12defghij" * 3, "½ straßen\nıstanbul中wordsss" * 2000, "Straßen"]
    df = spark.createDataFrame([(i % 3 or None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(w.translate(lower) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    counted = {r.word: r.n for r in spelling.count_words(spelling.words_of(df), least_count=1).collect()}
    assert counted == expected
    assert {r.word for r in spelling.count_words(spelling.words_of(df)).collect()} == {w for w, n in expected.items() if n > 1}
