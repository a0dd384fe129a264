"""Trained operators on held-out rows; all texts are made up from random words."""

import random
import time

import pytest
from pyspark.sql import functions as F

from logwright.llm import licenses, quality, toxicity


def prose(rng, n):
    return " ".join(rng.choice(["river", "stone", "green", "walks", "table", "under", "seven", "light"]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rng():
    return random.Random(8)


def test_toxicity(spark, rng):
    rows = []
    for i in range(400):
        words = prose(rng, rng.randrange(20, 80)).split()
        if i % 4 == 0:
            for bad in rng.choices(["grumblefink", "snotwaffle"], k=3):
                words.insert(rng.randrange(len(words)), bad)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([*(r[:2] for r in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    held_out = [r for r in rows if r[0] % 3 == 0]
    assert sum((found[i].score >= 0.7) == bool(t) for i, _, t in held_out) >= 0.97 * len(held_out)
    marked = {text[s.start : s.end] for i, text, t in held_out if t for s in found[i].toxic_spans}
    assert marked == {"grumblefink", "snotwaffle"}
    assert 0 <= found[900].score < 0.7 and found[901].toxic_spans == []
    assert toxicity.fit(docs, labels.where("toxic = 0")) is None


def test_quality(spark, rng):
    rows = [(i, "en" if i % 2 else None, prose(rng, 40)) for i in range(200)]
    junk = [(1000 + i, "en", "".join(rng.choices("%$#|xq7", k=200))) for i in range(20)]
    docs = spark.createDataFrame([*rows, *junk, (2000, "en", None), (2001, "xx", "")], "doc_id long, lang string, text string")
    trusted = docs.where("doc_id < 120").select("doc_id")
    keep = {r.doc_id: r.keep for r in quality.judge(docs, trusted).collect()}
    assert sum(keep[i] for i in range(120, 200)) >= 72
    assert not any(keep[r[0]] for r in junk)
    assert keep[2000] and keep[2001]
    assert quality.judge(docs, trusted.where("doc_id < 0")).where("keep").count() == docs.count()


def test_quality_is_the_same_with_a_joined_table(spark, rng, tmp_path):
    rows = [(i, prose(rng, rng.randrange(1, 90))) for i in range(150)] + [(900, "unknown wörds"), (901, "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held, joined = ({r.doc_id: r.perplexity for r in quality.perplexities(docs, docs.where("doc_id < 100"), quality.Scratch(spark, "test"), most).collect()}
                    for most in (1 << 20, 0))
    assert held.keys() == joined.keys() == {r[0] for r in rows}
    assert all(abs(held[i] - joined[i]) < 1e-3 * joined[i] for i in held)


def test_quality_keeps_the_text_that_sets_the_limit(spark, rng):
    rows = [(i, f"lang{i % 40}", prose(rng, rng.randrange(5, 90))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").coalesce(1)
    trusted = docs.where("doc_id % 3 = 0").select("doc_id")
    found = quality.judge(docs, trusted, quantile=1.0).where("doc_id % 3 = 0")
    assert found.where("NOT keep").count() == 0 and found.where("perplexity = limit").count() >= 40


def test_quality_moves_no_text_between_tasks(spark, rng):
    rows = [(i, "en" if i % 2 else "de", prose(rng, 40)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    # A limit under which no table is known to be small, as for large ones.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality.judge(docs, docs.where("doc_id < 40").select("doc_id"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    blocks = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = blocks()
    kept = quality.Scratch(spark, "test").keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    deadline = time.monotonic() + 20
    while blocks() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert blocks() <= before and kept.count() == 7


def test_quality_knows_words(spark, rng):
    # Made-up junk: known words in an order in which trusted text never has them.  The words begin and end alike.
    trusted = [(i, "en", " ".join(rng.choices(["banking bedding", "boarding bidding"], k=20))) for i in range(300)]
    junk = [(1000 + i, "en", " ".join(rng.choices(["banking", "boarding"], k=40))) for i in range(40)]
    docs = spark.createDataFrame([*trusted, *junk], "doc_id long, lang string, text string")
    keep = {r.doc_id: r.keep for r in quality.judge(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert sum(keep[i] for i in range(200, 300)) >= 90
    assert not any(keep[r[0]] for r in junk)


def test_licenses(spark, rng):
    plain = [(i, "\n".join(prose(rng, 12) for _ in range(4))) for i in range(100)]
    notices = {
        200: ("apache", "\nLicensed under the Apache License, Version 2.0."), 201: ("mit", "\nReleased under the MIT License."),
        202: ("gpl", "\nThis work is licensed under the GNU General Public License, version 3."),
    }
    docs = spark.createDataFrame([*plain, *((i, prose(rng, 9) + t) for i, (_, t) in notices.items()), (300, None)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs, licenses.fit(docs)).collect()}
    assert {i: [(x.family, x.line) for x in found[i]] for i in notices} == {i: [(f, 1)] for i, (f, _) in notices.items()}
    assert not any(found[i] for i, _ in plain) and found[300] == []


def test_licenses_within_long_lines(spark, rng):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    )
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    notices = [("mit", mit), ("gpl", gpl), ("mit", "Released under the MIT License."), ("apache", "Licensed under the Apache License, Version 2.0.")]
    rows = [(i, prose(rng, 90)) for i in range(100)]
    rows += [(200 + i, text) for i, (_, text) in enumerate(notices)]
    rows += [(300 + i, f"{prose(rng, 150)} {text} {prose(rng, 70)}") for i, (_, text) in enumerate(notices)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: {x.family for x in r.licenses} - {"unknown"} for r in licenses.find_licenses(docs, licenses.fit(docs)).collect()}
    assert {i: f for i, f in found.items() if f} == {k + i: {family} for k in (200, 300) for i, (family, _) in enumerate(notices)}
