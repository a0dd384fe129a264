"""Operators on single documents against direct computations in plain Python."""

import base64
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwright.llm import bpe, decontaminate, fingerprints, line_dedup, token_counts, url_filter
from logwright.llm.jobs import tokenizer

UPPER = {i: i + 32 for i in range(65, 91)}
PIECES = ["ing", "th", "e", "A", "'s", " ", "  ", "\n", "é", "é", "Σ", "中", "12", "<|endoftext|>", "!?", "😀", "\x85", "\x00", "İ"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [None, "", " ", *("".join(rng.choices(PIECES, k=rng.randrange(60))) for _ in range(300)), "ab" * 300, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    clash = {"n_tokens": F.lit("x"), "ids": F.lit(1), "score": F.lit("y"), "items": F.lit(0), "drops": F.lit(2)}
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(clash)


def by_id(df, column):
    return {r["doc_id"]: r[column] for r in df.select("doc_id", column).collect()}


def test_token_counts_equal_the_library(docs, texts):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path.removeprefix("file://"))
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert by_id(token_counts.count_tokens(docs, path), "n_tokens") == expected


def test_token_counts_do_not_depend_on_chunks(texts):
    counter = token_counts.TokenCounter(open(tokenizer("word_bpe_49k.json").removeprefix("file://")).read())
    whole = counter.count([t or "" for t in texts])
    for chunk in (1, 7, 64):
        assert counter.count([t or "" for t in texts], chunk) == whole


def test_bpe_equals_the_library_and_round_trips(docs, texts):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path.removeprefix("file://"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.decode(bpe.encode(docs, path), path)
    assert by_id(encoded, "ids") == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {i: bytes(d) for i, d in by_id(encoded, "decoded").items()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert sorted(bpe.encode_and_decode(docs, path).collect()) == sorted(encoded.collect())
    encoder = bpe.Encoder(ranks)
    for text in filter(None, texts):
        assert encoder.encode(text, chunk=11, overlap=5) == library.encode_ordinary(text)


def test_repeated_lines(spark):
    rng = random.Random(4)
    lines = ["", "  ", "Shared line", " shared LINE\t", "É", "é", *(f"own {i}" for i in range(40))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(80)] + [(80, None), (81, ""), (82, "a\n")]
    key = lambda line: line.strip(" \t\n\v\f\r").translate(UPPER)
    split = {i: (t or "").split("\n") for i, t in rows}
    docs_with = Counter(k for own in split.values() for k in {key(x) for x in own})
    for least in (3, 10):
        kept = {i: [x for x in own if not key(x) or docs_with[key(x)] < least] for i, own in split.items()}
        df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("of", "drops", "its_id", "all_lines")})
        found = line_dedup.drop_repeated_lines(df, min_docs=least).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == {
            i: ("\n".join(k), len(split[i]), len(split[i]) - len(k)) for i, k in kept.items()
        }
    assert line_dedup.drop_repeated_lines(df.where("doc_id < 0")).count() == 0


def test_lines_of_copies(spark):
    copy, other = "one\ntwo\nthree", "zero\none\ntwo\nthree"
    rows = [(0, other), *((i, copy) for i in range(1, 30)), *((i, f"shared\nown {i}") for i in range(30, 42))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df, keep_first=True, copies_once=True).collect()}
    assert all(kept[i] == text for i, text in rows[:30])
    assert [kept[i] for i in (30, 31, 41)] == ["shared\nown 30", "own 31", "own 41"]


def test_passages(spark):
    items = [(1, "one two three four five"), (2, "Four, FIVE! six"), (2, "Four, FIVE! six"), (3, "solo"), (4, None), (None, "seven"), (5, "!")]
    rows = [
        (1, "Ä zero One two-three four", 6, [(2, 6)], ["1"], ["One two-three four"]),
        (2, "four five six seven solo", 5, [(0, 3), (4, 5)], ["2", "3"], ["four five six", "solo"]),
        (3, "onetwo three", 2, [], [], []), (4, None, 0, [], [], []), (5, " . ", 0, [], [], []),
    ]
    # "three four five" occurs in no document; "one two three four" holds two windows of three.
    df = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("spans", F.lit(1))
    found = {r.doc_id: r for r in decontaminate.find_passages(df, spark.createDataFrame(items, "item_id long, text string"), 3).collect()}
    for doc_id, text, n_words, ranges, ids, parts in rows:
        r = found[doc_id]
        assert (r.n_words, [(s.first, s.last) for s in r.spans], r["items"]) == (n_words, ranges, ids)
        assert [text[s.start : s.end] for s in r.spans] == parts
        assert r.n_hit == sum(b - a for a, b in ranges)


def test_fingerprints(spark):
    rng = random.Random(6)
    base = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    pairs = [(" ".join(base[:n]), " ".join(base[n - n * 2 // 3 :][:n])) for n in (12, 60, 3000)] + [("a b", "A  b"), ("", None), ("a", "")]
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = F.col("fa"), F.col("fb")
    df = df.withColumns({"fa": fingerprints.fingerprint(F.col("a")), "fb": fingerprints.fingerprint(F.col("b"))})
    rows = df.select("a", "b", fingerprints.likeness(a, b).alias("l"), fingerprints.containment(a, b).alias("c"), fingerprints.as_text(a).alias("t")).collect()

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for r in rows[:3]:
        x, y = grams(r.a), grams(r.b)
        assert abs(r.l - len(x & y) / len(x | y)) < 0.15 and abs(r.c - len(x & y) / len(x)) < 0.15
    assert [r.l for r in rows[3:]] == [1.0, 1.0, 0.0]
    assert rows[4].t == ""


def test_character_grams(spark):
    texts = ["casino.org/ä", "", "ab", "a" * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for i, grams in df.select("i", url_filter.character_grams(F.col("t"))).collect():
        marked = f"^{texts[i]}$"
        assert grams == [marked[k : k + n] for n in (3, 4, 5) for k in range(max(1, len(marked) - n + 1))]


def test_rules_against_plain_python(spark):
    rng = random.Random(7)
    rules = [url_filter.Rule(*r) for r in (("block", "net", "/"), ("allow", "b.net", "/en/"), ("block", "a.b.net", "/e"), ("allow", "org", "/"))]
    part = lambda options, most: "".join(rng.choices(options, k=rng.randrange(most)))
    urls = [f"{part(['http', 'a:'], 2)}{rng.choice(['://', '://', ':/'])}{part(['a.', 'B.', 'ab.'], 4)}{rng.choice(['net', 'NET', 'org', 'com'])}"
            f"{part(['/en/', '/e', '/', '?', '#', '://', chr(10)], 4)}" for _ in range(400)]
    df = spark.createDataFrame(list(enumerate([*urls, None])), "i int, url string")
    for r in url_filter.judge(df, rules, None).collect():
        rest = (r.url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        path = rest[end:]
        path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
        host = rest[:end].translate(UPPER)
        fits = [q for q in rules if f".{host}".endswith(f".{q.host}") and path.startswith(q.path)]
        best = max(fits, key=lambda q: len(q.host + q.path), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best.host + best.path, best.verdict if best else "allow")


def test_url_rules_and_model(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "good.net", "/en/")]
    urls = ["http://A.Good.NET/en/x?q", "http://good.net/de", "http://notgood.net/en/", "http://x.net", None, "no scheme", "ftp://casino-win.org/a#b"]
    df = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("host", F.lit(3))
    df = df.withColumns({c: F.lit(c) for c in ("grams", "features", "is_blocked", "own")})
    labelled = [(f"http://{w}{i}.org/{w}", int(w == "casino")) for i in range(40) for w in ("casino", "school")]
    model = url_filter.fit(spark.createDataFrame(labelled, "url string, blocked int"))
    found = url_filter.judge(df, rules, model)
    assert found.columns == ["url", "grams", "features", "is_blocked", "own", "host", "path", "rule", "verdict"]
    found = [tuple(r) for r in found.select("host", "path", "rule", "verdict").collect()]
    assert found[0] == ("a.good.net", "/en/x", "good.net/en/", "allow")
    assert [f[2:] for f in found[1:3]] == [("net/", "block")] * 2
    assert found[3][:3] == ("x.net", "", None) and found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6] == ("casino-win.org", "/a", None, "block")
    assert url_filter.fit(df.select("url", F.lit(1).alias("blocked"))) is None
