"""Streams with keyed state give what one pass over the whole log gives, wherever batches end and runs stop."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import envelope
from logwright.plans import purchases, words
from logwright.streaming import activity, status, updates
from logwright.streaming.keyed import advance_keys, once_each, read_values, run_to_end, stepwise
from logwright.sources.topics import read_log_stream


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def deliver_in_runs(log, cuts, folder, start_run):
    """Send a log in offset order, a run after each part; each part repeats some of the one before."""
    for k, (low, high) in enumerate(zip([0, *cuts], [*cuts, 1 << 40])):
        log.where(f"offset >= {low - 2} AND offset < {high}").repartition(3).write.parquet(f"{folder}/topic/c{k}")
        start_run()


@pytest.fixture(scope="module")
def purchase_log(spark):
    rng = random.Random(1)
    # Purchases made up for the test: one member has a third of them, and some payloads are broken.
    ids = [f"S000{i % 3}M{0 if rng.random() < 0.3 else i % 9}" for i in range(150)]
    values = [json.dumps({"id": i, "amount": rng.randrange(10**6) / 100}) for i in ids] + ["{bad", None, "[]", "{}"]
    rng.shuffle(values)
    n = len(values)
    return envelope(spark, values, partitions=[i % 3 for i in range(n)], offsets=[i // 3 for i in range(n)])


@pytest.mark.parametrize("cuts", [[20], [1, 2, 30, 49]])
def test_rewards_updates_equal_the_changelog(spark, tmp_path, purchase_log, cuts):
    root = str(tmp_path)
    deliver_in_runs(purchase_log, cuts, root, lambda: updates.rewards_updates_stream(
        spark, f"{root}/topic/*", f"{root}/out", f"{root}/bad", f"{root}/ck"))
    assert rows(updates.rewards_updates(spark, f"{root}/out")) == rows(purchases.rewards_changelog(purchase_log))
    assert rows(spark.read.parquet(f"{root}/bad").select("partition", "offset", "reason", "raw")) == rows(purchases.quarantine(purchase_log))
    keys = spark.read.parquet(f"{root}/out").select(F.col("key").cast("string"), F.get_json_object(F.col("value").cast("string"), "$.masked_id"))
    assert all(r[0] == r[1] for r in keys.collect())


def test_micro_batches_of_one_run(spark, tmp_path, purchase_log):
    for k in range(5):
        purchase_log.where(f"offset >= {k * 11} AND offset < {k * 11 + 11}").coalesce(1).write.parquet(f"{tmp_path}/topic/c{k}")
    updates.rewards_updates_stream(
        spark, f"{tmp_path}/topic/*", f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/ck", maxFilesPerTrigger="1")
    assert rows(updates.rewards_updates(spark, f"{tmp_path}/out")) == rows(purchases.rewards_changelog(purchase_log))


def test_word_updates_equal_the_changelog(spark, tmp_path):
    rng = random.Random(2)
    lines = [",".join(rng.choices(["a", "A", "", " b", "中"], k=rng.randrange(8))) for _ in range(90)] + [None, ",,", ""]
    log = envelope(spark, lines, partitions=[i % 2 for i in range(93)], offsets=[i // 2 for i in range(93)])
    deliver_in_runs(log, [7, 8, 40], str(tmp_path), lambda: updates.word_updates_stream(
        spark, f"{tmp_path}/topic/*", f"{tmp_path}/out", f"{tmp_path}/ck"))
    assert rows(updates.word_updates(spark, f"{tmp_path}/out")) == rows(words.word_count_changelog(log))


def test_a_busy_word_is_counted_in_several_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(updates, "LINES_PER_BLOCK", 4)
    log = envelope(spark, ["hot,hot,cold"] * 30)
    deliver_in_runs(log, [13], str(tmp_path), lambda: updates.word_updates_stream(
        spark, f"{tmp_path}/topic/*", f"{tmp_path}/out", f"{tmp_path}/ck"))
    assert rows(updates.word_updates(spark, f"{tmp_path}/out")) == rows(words.word_count_changelog(log))


def test_device_status_equals_a_sequential_fold(spark, tmp_path):
    rng = random.Random(3)
    keys = [rng.choice(["hot", "hot", "d1", "d2", "d3", None]) for _ in range(200)]
    values = [rng.choice(["on,1,x", "on,2,y", "off,1,x", " off,1,x", "bad", None, "a,b,,", ""]) for _ in keys]
    partitions = [hash(k or "") % 2 for k in keys]
    log = envelope(spark, values, keys=keys, partitions=partitions, offsets=list(range(200)))
    expected = {}
    times = {r.offset: r.timestamp for r in log.collect()}
    for offset, (key, value) in enumerate(zip(keys, values)):
        if key and value and value.count(",") == 2 and not value.endswith(","):
            state = value.split(",")[0]
            expected.setdefault(key, []).append((state, times[offset]))
    def folded(seen):
        runs = []
        for state, time in seen:
            if runs and runs[-1][0] == state:
                runs[-1][2] += 1
            else:
                runs.append([state, time, 1])
        return len(seen), runs[-1][0], runs[-1][1], len(runs) - 1, max(r[2] for r in runs)
    deliver_in_runs(log, [50, 51, 120], str(tmp_path), lambda: status.device_fold_stream(spark, f"{tmp_path}/topic/*", f"{tmp_path}/ck"))
    found = {r.key: tuple(r)[1:] for r in status.device_status(spark, f"{tmp_path}/ck").collect()}
    assert found == {k: folded(seen) for k, seen in expected.items()}


def test_a_callers_fold(spark, tmp_path):
    log = envelope(spark, ["on,1,x", "off,2,y", "on,3,z"], keys=["a", "b", "a"])
    log.write.parquet(f"{tmp_path}/topic/c0")
    status.device_fold_stream(
        spark, f"{tmp_path}/topic/*", f"{tmp_path}/ck", "texts string", lambda: ("start",), lambda v, r: (f"{v[0]}|{r.text}",))
    assert rows(read_values(spark, f"{tmp_path}/ck")) == Counter([("a", "start|on,1,x|on,3,z"), ("b", "start|off,2,y")])


def test_records_once_each_with_one_offset_kept_per_partition(spark, tmp_path):
    log = envelope(spark, [str(i) for i in range(60)], partitions=[i % 3 for i in range(60)], offsets=[i // 3 for i in range(60)])
    source = lambda: read_log_stream(spark, f"{tmp_path}/topic/*").select("partition", "offset", F.col("value").cast("string").alias("text"))
    deliver_in_runs(log, [5, 12], str(tmp_path), lambda: run_to_end(once_each(source()), f"{tmp_path}/ck", f"{tmp_path}/out"))
    assert rows(spark.read.parquet(f"{tmp_path}/out").select("text")) == Counter((str(i),) for i in range(60))
    assert read_values(spark, f"{tmp_path}/ck").count() == 3


def final_minutes(records):
    """Counts of closed minutes from (topic, partition, offset, time in seconds)."""
    clocks, counts = {}, defaultdict(Counter)
    for topic, partition, _, time in sorted(records, key=lambda r: r[2]):
        clock = clocks[topic, partition] = max(time, clocks.get((topic, partition), time))
        start = time // 60 * 60
        if start + 90 > clock:
            counts[start][topic] += 1
    return {s: (c["plays"], c["messages"]) for s, c in counts.items() if s + 90 <= min(clocks.values())}


def test_windows_over_two_topics(spark, tmp_path):
    rng, t0 = random.Random(4), 1_772_409_600  # 2026-03-02 00:00 UTC
    records, logs = [], {}
    for topic in ("plays", "messages"):
        lines = []
        for offset in range(240):
            partition = rng.randrange(3)
            if partition == 2 and offset < 130:  # starts late
                continue
            time = t0 + offset * 20 - 1800 * (partition == 1) - rng.choice([0, 0, 5, 100, 400])
            lines.append((partition, offset, time))
            records.append((topic, partition, offset, time))
        text = [f"1,x,{dt.datetime.fromtimestamp(t, dt.timezone.utc):%Y-%m-%d %H:%M:%S}" for *_, t in lines]
        logs[topic] = envelope(spark, [*text, "1,x", None, "1,x,2026-13-01 00:00:00"], topic,
                               partitions=[p for p, *_ in lines] + [0] * 3, offsets=[o for _, o, _ in lines] + [500, 501, 502])
    expected, open_windows = final_minutes(records), []

    def start_run(known=(0, 1, 2)):
        activity.final_windows_stream(
            spark, [f"{tmp_path}/{t}/topic/*" for t in logs], {t: list(known) for t in logs}, f"{tmp_path}/sums", f"{tmp_path}/out", f"{tmp_path}/ck")
        open_windows.append(len(read_values(spark, f"{tmp_path}/ck/windows").first().starts))

    for k, (low, high) in enumerate([(0, 60), (58, 125), (125, 200), (198, 1000)]):
        for topic, log in logs.items():
            log.where(f"offset >= {low} AND offset < {high}").write.parquet(f"{tmp_path}/{topic}/topic/c{k}")
        start_run()
        if high <= 130:  # a partition of each topic has sent nothing yet
            assert activity.final_windows(spark, f"{tmp_path}/out", ["plays", "messages"]).count() == 0
    found = activity.final_windows(spark, f"{tmp_path}/out", ["plays", "messages"]).collect()
    assert len(found) == len(expected)
    assert {int(r.window_start.timestamp()): (r.plays, r.messages) for r in found} == expected
    assert open_windows[-1] < len(expected)  # closed windows have left the state
    logs["plays"].where("offset = 0").withColumns({"partition": F.lit(7), "offset": F.lit(900).cast("long")}).write.parquet(f"{tmp_path}/plays/topic/new")
    with pytest.raises(Exception, match="partition not listed: plays 7"):
        start_run()
