"""Tokenizer alignment against overlaps found token by token, with both libraries' own encodings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwright.llm import alignment
from logwright.llm.jobs import aligned_documents, tokenizer

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECES = ["ing", "the", "e", "A", "'s", " ", "  ", "\n", "é", "é", "中", "12", "<|endoftext|>", "<s>", "▁", "!?", "😀", "\x00", "\t"]


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(tokenizer(A).removeprefix("file://"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=tokenizer(B).removeprefix("file://"))


def spans(sizes):
    end = 0
    for size in sizes:
        yield end, (end := end + size)


def expected(texts, libraries):
    """Stats of each text from all overlapping pairs of tokens."""
    a, b = libraries
    symbols, names = alignment.byte_symbols(), {i: t for t, i in a.get_vocab().items()}
    links, groups, sizes = {}, {}, {}
    for k, text in enumerate(texts):
        links[k], groups[k], sizes[k] = [], "", (0, 0)
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        raw_a = [bytes(symbols[c] for c in names[i]) for i in ids_a]
        raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            continue
        at_a, at_b = list(spans(map(len, raw_a))), list(spans(map(len, raw_b)))
        links[k] = [(x, y) for x, (s, e) in zip(ids_a, at_a) for y, (t, f) in zip(ids_b, at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        inside = lambda ids, at, lo, hi: ",".join(str(i) for i, (s, e) in zip(ids, at) if lo < e <= hi)
        groups[k] = ";".join(f"{inside(ids_a, at_a, lo, hi)}|{inside(ids_b, at_b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        sizes[k] = len(ids_a), len(ids_b)
    counts = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return {
        k: (*sizes[k], groups[k].count("|"), len(found), groups[k],
            sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found))
        for k, found in links.items()
    }


def test_alignment_equals_all_overlaps(spark, libraries, monkeypatch):
    rng = random.Random(2)
    texts = [None, "", " ", "\n", *("".join(rng.choices(PIECES, k=rng.randrange(1, 40))) for _ in range(200)), "the word " * 300]
    clash = {"n_a": F.lit("x"), "run": F.lit(1), "pairs": F.lit(2), "own": F.lit("own"), "groups": F.lit(0)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns(clash).repartition(5)
    monkeypatch.setattr(alignment, "RUN_BYTES", 500)  # several runs in a task
    found = alignment.align(df, tokenizer(A), tokenizer(B))
    assert found.columns == ["doc_id", "run", "pairs", "own", *alignment.STATS, "groups", "n_best", "count_sum"]
    columns = [*alignment.STATS, "groups", "n_best", "count_sum"]
    assert {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()} == expected(texts, libraries)
    assert alignment.align(df.where("doc_id < 0"), tokenizer(A), tokenizer(B)).count() == 0


def test_long_texts(libraries):
    tokenizers = alignment.Tokenizers((libraries[0].to_str(), libraries[1].serialized_model_proto()))
    spaces, letters = " " * 1_200_000 + "a", "ab" * 100_000
    for text, ids in zip([spaces, letters], tokenizers.encode([spaces, letters])[0]):
        assert ids == libraries[0].encode(" " + text, add_special_tokens=False).ids


def test_digests_of_documents(spark, tmp_path):
    texts = ["One two three.", "", None, "One two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(str(tmp_path / "documents.parquet"))
    whole = {r.doc_id: r.groups for r in alignment.align(df, tokenizer(A), tokenizer(B)).collect()}
    found = {r.doc_id: r.groups_sha256 for r in aligned_documents(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, g in whole.items()}
