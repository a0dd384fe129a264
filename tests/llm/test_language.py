"""Language identification: the kernel against sets of n-grams, and accuracy on texts not learnt from."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logwright.llm import language
from logwright.llm.jobs import document_languages

#: Syllables of two languages made up for the test, which share some.
SYLLABLES = {"xa": ["ka", "to", "mi", "ré", "lo"], "xb": ["ka", "to", "sch", "ung", "er"]}


def text_in(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, text_in(lang, rng, rng.randint(4, 80)), lang) for i, lang in enumerate(rng.choices(["xa", "xb"], [9, 1], k=600))]
    rows += [(1000, None, "xa"), (1001, "", "xb"), (1002, "12 34 !", "xa"), (1003, text_in("xb", rng, 50_000), None), (1004, "中", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_presence_is_that_of_distinct_ngrams():
    texts = ["Kato mi", "kato  mi!", "", "ré", None, "a"]
    rows = language.presence(pa.array(texts))
    clean = ["kato mi", "kato  mi ", "", "ré", "", "a"]
    grams = [{t.encode()[i : i + n] for n in range(1, 5) for i in range(len(t.encode()) - n + 1)} for t in clean]
    assert rows.sum(axis=1).tolist() == [len(g) for g in grams]
    assert (rows @ rows.T).tolist() == [[len(g & h) for h in grams] for g in grams]


def test_landmarks_that_are_all_texts_give_exact_kernel_regression():
    rng = random.Random(8)
    texts = pa.array([text_in(lang, rng, 20) for lang in ("xa", "xb") for _ in range(12)])
    names = np.array(["xa"] * 12 + ["xb"] * 12, dtype=object)
    rows = language._normed(language.presence(texts))
    kernel = (rows @ rows.T).astype(float)
    model = language.train(np.packbits(language.presence(texts).astype(bool), axis=1), names, landmarks=12, ridge=1e-2)
    coefficients = np.linalg.solve(kernel + 12 * 1e-2 * np.eye(24), np.where(names == "xa", 1.0, -1.0))
    assert np.allclose(model.scores(texts)[:, 0], kernel @ coefficients, atol=1e-3)


def test_languages_not_learnt_from(spark, docs):
    model = language.fit(docs.where("doc_id % 3 > 0"))
    found = language.identify(docs.withColumn("score", F.lit("x")), model).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id < 1000 and r.doc_id % 3 == 0]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.97 * len(held_out)
    last = {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id >= 1000}
    assert [last[i] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert last[1003][0] == "xb" and last[1004][0] in ("xa", "xb")


def test_without_labels_or_rows(spark, docs):
    assert language.fit(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    model = language.fit(docs.where("lang = 'xa'"))
    assert {r.lang_pred for r in language.identify(docs, model).collect()} == {"xa", "und"}
    assert language.identify(docs.where("doc_id < 0"), model).count() == 0


def test_held_out_rows_are_not_learnt(spark, docs, tmp_path):
    held_out = {i for i in range(2000) if zlib.crc32(str(i).encode()) % 5 == 0}
    wrong = docs.withColumn("lang", F.when(F.col("doc_id").isin(sorted(held_out)), "none").otherwise(F.col("lang")))
    wrong.write.parquet(str(tmp_path / "documents.parquet"))
    found = document_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found if r.held_out} == held_out & {r.doc_id for r in found}
    assert "none" not in {r.lang_pred for r in found}
