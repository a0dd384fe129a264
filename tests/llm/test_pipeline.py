"""Stages of the corpus pipeline on made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_of_many_copies_stays_whole(spark):
    rng = random.Random(2)
    text = lambda: "\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(10))
    exact, near = text() + "\n\n\nend", text()
    rows = [(i, exact) for i in range(12)] + [(100 + i, near.replace("\n", f"\nown{i} ", 1)) for i in range(12)]
    rows += [(200 + i, f"Shared footer\nown text {i}") for i in range(12)] + [(300, ""), (301, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    lines = corpus_pipeline.drop_shared_lines(spark, docs, "").cache()
    kept = {r.doc_id: r.text for r in lines.collect()}
    assert all(kept[i] == exact for i in range(12))
    assert kept[100] == rows[12][1] and kept[200] == rows[24][1] and kept[201] == "own text 1"
    assert 300 in kept and 301 in kept
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each_class(spark, lines, "").collect()}
    assert kept[0] == exact and kept[100] == rows[12][1] and not any(i in kept for i in range(1, 12))


def test_copies_whose_lines_stand_in_an_earlier_document(spark):
    # Words made up for the test.
    lines = [" ".join(f"w{i * 12 + k}" for k in range(12)) for i in range(10)]
    copy = "\n".join(lines)
    rows = [(0, "\n".join(lines[:3] + [f"x{k} " * 9 for k in range(30)])), *((i, copy) for i in range(1, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_each_class):
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == dict(rows[:2])


def test_whole_pipeline(spark, tmp_path, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    found = corpus_pipeline.run(spark, odd)
    rows = found.collect()
    assert 0 < len(rows) < documents.count() and len({r.doc_id for r in rows}) == len(rows)
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in rows)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
