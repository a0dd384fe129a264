"""Streaming jobs over envelope files delivered in several runs equal the batch jobs."""

import json
import tempfile
from collections import Counter

import pytest

from helpers import envelope
from logwright.plans import devices, messages, purchases, words
from logwright.streaming import jobs
from logwright.streaming.versioned import BatchLog, KeyedTable, VersionedTable
from pyspark.sql import types as T


def deliver(df, folder, i):
    df.coalesce(1).write.parquet(f"{folder}/topic/c{i:03d}")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rewards_stream_survives_restart_and_replays(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    # purchases made up for the test; the last record of the first chunk is replayed later
    vals = [json.dumps({"id": f"S000{i % 3}M00{i % 4}", "amount": i + 0.25}) for i in range(12)] + ["{bad", None]
    log = envelope(spark, vals, partitions=[i % 2 for i in range(14)], offsets=[i // 2 for i in range(14)])
    first = log.where("offset < 3")
    replay = log.where("offset = 2")
    second = log.where("offset >= 3").unionByName(replay)
    source = f"{root}/topic/*"
    deliver(first, root, 0)
    jobs.rewards_stream(spark, source, f"{root}/result", f"{root}/quarantine", f"{root}/ck")
    deliver(second, root, 1)
    jobs.rewards_stream(spark, source, f"{root}/result", f"{root}/quarantine", f"{root}/ck")
    assert rows(jobs.rewards_result(spark, f"{root}/result")) == rows(purchases.rewards(log))
    q = BatchLog(spark, f"{root}/quarantine", jobs.QUARANTINE).read()
    assert sorted(r.reason for r in q.collect()) == ["malformed_json", "null_value"]


def test_word_count_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    log = envelope(spark, ["a,b,a", "A,,b,,", ",", "", None, "b"])
    deliver(log.where("offset < 3"), root, 0)
    jobs.word_count_stream(spark, f"{root}/topic/*", f"{root}/result", f"{root}/ck")
    deliver(log.where("offset >= 2"), root, 1)  # offset 2 arrives twice
    jobs.word_count_stream(spark, f"{root}/topic/*", f"{root}/result", f"{root}/ck")
    assert rows(jobs.word_count_result(spark, f"{root}/result")) == rows(words.word_count(log))


def test_merge_is_idempotent_for_a_retried_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    log = envelope(spark, ["1,2,3", "1,2", "1,2,3", None, "1", "1,2,3"], keys=["a", "a", "b", "b", "c", "c"])
    table = VersionedTable(spark, f"{root}/target", jobs.MERGED)
    merge = jobs.merge_updates(table)
    merge(log.where("offset < 3"), 0)
    merge(log.where("offset >= 3"), 1)
    merge(log.where("offset >= 3"), 1)  # the retry of batch 1
    merge(log.where("offset < 2"), 2)  # stale records replayed later change nothing
    got = rows(jobs.merged_table(spark, f"{root}/target"))
    assert got == rows(devices.valid_latest_table(log))


def test_versioned_table_reads_newest_complete_version(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    schema = T.StructType([T.StructField("n", T.LongType())])
    t = VersionedTable(spark, root, schema)
    assert t.read().count() == 0
    t.write(spark.createDataFrame([(1,)], schema), 0)
    t.write(spark.createDataFrame([(2,)], schema), 5)
    assert [r.n for r in t.read().collect()] == [2]
    assert [r.n for r in t.read(before=5).collect()] == [1]


def test_files_out_of_offset_order_lose_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    log = envelope(spark, ["a", "b", "a", "c"])
    for i, part in enumerate(("offset >= 2", "offset < 3")):  # offset 2 arrives twice
        deliver(log.where(part), root, i)
        jobs.word_count_stream(spark, f"{root}/topic/*", f"{root}/result", f"{root}/ck")
    assert rows(jobs.word_count_result(spark, f"{root}/result")) == rows(words.word_count(log))


def window_run(spark, root, partitions):
    jobs.windowed_counts_stream(
        spark, jobs.FINAL_MESSAGE_COUNTS, f"{root}/topic/*", f"{root}/state", f"{root}/ck", f"{root}/final", partitions
    )


def test_a_partition_that_starts_late_holds_windows_open(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    times = ["10:00:10", "10:05:00", "10:00:20", "10:05:00"]
    log = envelope(spark, [f"m,update,2024-05-06 {t}" for t in times], partitions=[0, 0, 1, 1], offsets=[0, 1, 0, 1])
    for partition in (0, 1):
        deliver(log.where(f"partition = {partition}"), root, partition)
        window_run(spark, root, [0, 1])
    final = jobs.final_counts_result(spark, jobs.FINAL_MESSAGE_COUNTS, f"{root}/final")
    assert [r["count"] for r in final.collect()] == [2]
    assert rows(final) == rows(messages.window_counts(log, closed=True))


def test_window_counts_refuse_records_out_of_order(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    log = envelope(spark, ["m,update,2024-05-06 10:00:10"] * 3)
    deliver(log.where("offset > 0"), root, 0)
    window_run(spark, root, [0])
    deliver(log.where("offset = 0"), root, 1)
    with pytest.raises(Exception, match="out of order"):
        window_run(spark, root, [0])


def test_keyed_table_keeps_the_newest_row_of_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "WHOLE", 2)
    table, expected = KeyedTable(spark, str(tmp_path), ["k"], "k string, n long"), {}
    for batch, changed in enumerate([{"a": 1, "b": 1}, {"a": 0}, {"c": 5}, {"b": 7}]):
        table.write(spark.createDataFrame(list(changed.items()), "k string, n long"), batch)
        assert dict(map(tuple, table.read(before=batch).collect())) == expected
        expected |= changed
        assert dict(map(tuple, table.read().collect())) == expected


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_archive_holds_replayed_records_once(spark, tmp_path, monkeypatch, most_repeated):
    monkeypatch.setattr(jobs, "MOST_REPEATED", most_repeated)
    log = envelope(spark, [str(i) for i in range(20)], partitions=[i % 2 for i in range(20)], offsets=[i // 2 for i in range(20)])
    for i, part in enumerate(("offset < 6", "offset >= 4")):
        deliver(log.where(part).unionByName(log.where("offset IN (5, 9)").where(part)), str(tmp_path), i)
        jobs.archive_ingest_stream(spark, [f"{tmp_path}/topic/*"], f"{tmp_path}/archive", f"{tmp_path}/ck")
    assert rows(jobs.read_archive(spark, f"{tmp_path}/archive").select("partition", "offset")) == rows(log.select("partition", "offset"))
