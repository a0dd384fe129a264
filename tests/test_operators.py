import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwright.operators import latest_per_key, running_aggregate, top_k, with_stream_time
from logwright.operators.fold import ordered_fold
from pyspark.sql import types as T


def brute_running(rows, how):
    acc = defaultdict(lambda: None)
    out = {}
    for key, off, part, v in sorted(rows, key=lambda r: (r[1], r[2])):
        prev = acc[key]
        if v is None:
            cur = prev
        elif how == "sum":
            cur = v if prev is None else prev + v
        else:
            cur = v if prev is None else max(prev, v)
        acc[key] = cur
        out[(off, part)] = cur
    return out


def make_rows(n, keys, seed):
    rnd = random.Random(seed)
    rows = []
    for off in range(n):
        for part in range(2):
            if rnd.random() < 0.7:
                # one hot key holds most rows, as skewed logs do
                key = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(keys)}"
                v = None if rnd.random() < 0.05 else rnd.randint(-50, 100)
                rows.append((key, off, part, v))
    return rows


def test_running_sum_and_max_across_blocks(spark):
    rows = make_rows(300, 5, 1)
    df = spark.createDataFrame(rows, "key string, offset bigint, partition int, v int")
    for how in ("sum", "max"):
        got = running_aggregate(df, ["key"], ["offset", "partition"], "v", "r", how=how, block=7).collect()
        expected = brute_running(rows, how)
        assert {(r.offset, r.partition): r.r for r in got} == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.integers(-5, 5)), min_size=1, max_size=40))
def test_running_count_property(spark, items):
    rows = [(k, i, 0, v) for i, (k, _, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "key string, offset bigint, partition int, v int")
    got = running_aggregate(df, ["key"], ["offset", "partition"], None, "n", how="count", block=3).collect()
    seen = defaultdict(int)
    expected = {}
    for k, off, _, _ in rows:
        seen[k] += 1
        expected[off] = seen[k]
    assert {r.offset: r.n for r in got} == expected


def test_running_aggregate_takes_null_keys_as_one_key(spark):
    rows = [(k, p, o, 1) for o in range(20) for p, k in enumerate([None, "a"])]
    df = spark.createDataFrame(rows, "key string, partition int, offset bigint, v int")
    got = running_aggregate(df, ["key"], ["offset", "partition"], "v", "r", block=6).collect()
    assert {(r.key, r.offset): r.r for r in got} == {(k, o): o + 1 for k, _, o, _ in rows}


def test_stream_time_is_running_max_per_partition(spark):
    rnd = random.Random(3)
    rows = [(p, o, rnd.randint(0, 10_000)) for p in range(3) for o in range(200)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, s bigint").withColumn("t", F.timestamp_seconds("s"))
    got = with_stream_time(df, "t", block=16).select("partition", "offset", F.unix_seconds("stream_time").alias("st")).collect()
    best = {}
    expected = {}
    for p, o, s in sorted(rows):
        best[p] = max(best.get(p, s), s)
        expected[(p, o)] = best[p]
    assert {(r.partition, r.offset): r.st for r in got} == expected


def test_latest_per_key_keeps_null_latest(spark):
    rows = [("a", 0, 0, "x"), ("a", 1, 0, None), ("b", 0, 1, "y"), ("b", 0, 0, "z")]
    df = spark.createDataFrame(rows, "key string, offset bigint, partition int, value string")
    got = {r.key: r.value for r in latest_per_key(df, ["key"], ["offset", "partition"], ["value"]).collect()}
    assert got == {"a": None, "b": "y"}


def test_top_k_per_group_and_overall(spark):
    rows = [("t1", f"k{i}", i % 7) for i in range(100)] + [("t2", "z", 1)]
    df = spark.createDataFrame(rows, "topic string, key string, n int")
    order = [F.col("n").desc(), F.col("key").asc()]
    per = top_k(df, 3, order, ["topic"], salt_buckets=4).collect()
    expected_t1 = sorted([r for r in rows if r[0] == "t1"], key=lambda r: (-r[2], r[1]))[:3]
    assert sorted((r.topic, r.rank, r.key) for r in per) == sorted(
        [("t1", i + 1, r[1]) for i, r in enumerate(expected_t1)] + [("t2", 1, "z")]
    )
    overall = top_k(df, 2, order).collect()
    assert [r.rank for r in overall] == [1, 2]


def test_ordered_fold_matches_sequential_python(spark):
    rnd = random.Random(5)
    rows = [(f"k{rnd.randrange(4)}", o, rnd.randint(1, 9)) for o in range(500)]
    df = spark.createDataFrame(rows, "key string, offset bigint, v int")
    schema = T.StructType([T.StructField("digits", T.StringType())])
    out = ordered_fold(df, ["key"], ["offset"], lambda: "", lambda acc, r: (acc + str(r["v"]))[-20:],
                       lambda acc: {"digits": acc}, schema, partitions=3).collect()
    expected = defaultdict(str)
    for k, _, v in sorted(rows, key=lambda r: r[1]):
        expected[k] = (expected[k] + str(v))[-20:]
    assert {r.key: r.digits for r in out} == dict(expected)


def test_ordered_fold_keeps_large_numbers_exact_beside_nulls(spark):
    df = spark.createDataFrame([("a", 0, 2**53 + 1), ("b", 0, None)], "key string, offset long, n long")
    schema = T.StructType([T.StructField("last", T.LongType())])
    out = ordered_fold(df, ["key"], ["offset"], lambda: None, lambda acc, r: r["offset"] + 2**53 + 1 if r["key"] == "a" else None,
                       lambda acc: {"last": acc}, schema, partitions=1)
    assert {r.key: r.last for r in out.collect()} == {"a": 2**53 + 1, "b": None}
