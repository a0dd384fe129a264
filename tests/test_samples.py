"""Sample inputs of the jobs and edge cases, on rows built here."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import envelope
from logwright.plans import devices, messages, purchases, words

# Purchases made up for the test: two stores share member 77, one member buys three times.
SAMPLE_PURCHASES = [("AAAAA77", 0.5), ("BBBBB77", 20), ("AAAAA8", 3.25), ("CCCCC9", 100), ("AAAAA8", 6.75), ("AAAAA8", 1000000)]


def purchase_log(spark, extra=()):
    vals = [json.dumps({"id": i, "name": "n", "goods": "Tee", "amount": a, "address": "a", "cashier": "c",
                        "type": "t", "createtime": "2024-05-06 07:08:09"}) for i, a in SAMPLE_PURCHASES]
    return envelope(spark, vals + list(extra))


def test_purchase_running_totals(spark):
    log = purchase_log(spark)
    got = {r.offset: (r.masked_id, r.running_total, r.points) for r in purchases.rewards_changelog(log).collect()}
    expected = [("****77****", 0.5), ("****77****", 20.5), ("****8****", 3.25), ("****9****", 100.0),
                ("****8****", 10.0), ("****8****", 1000010.0)]
    for off, (mid, total) in enumerate(expected):
        assert got[off][0] == mid
        assert got[off][1] == pytest.approx(total)
        assert got[off][2] == pytest.approx(total / 10)
    lines = {r.offset: r.line for r in purchases.receipt_lines(log).collect()}
    assert lines[1] == "****77**** Tee 20.0 2024-05-06 07:08:09"


def test_purchase_validation_reasons(spark):
    # made-up bad payloads, one per reason
    bad = [None, "{not json", '{"id": "ABCD", "amount": 1}', '{"id": 123456, "amount": 1}',
           '{"id": "ABCDE1", "amount": "abc"}', '{"id": "ABCDE1"}', '{"id": "ABCDE1", "amount": 1} tail',
           ' {"id": "ABCDE1", "amount": "12.50"} ']
    log = purchase_log(spark, bad)
    q = {r.offset: r.reason for r in purchases.quarantine(log).collect()}
    assert q == {6: "null_value", 7: "malformed_json", 8: "bad_id", 9: "bad_id", 10: "bad_amount",
                 11: "bad_amount", 12: "malformed_json"}
    totals = {r.masked_id: (r.total, r.purchases) for r in purchases.rewards(log).collect()}
    assert totals["****1****"] == (12.5, 1)
    assert totals["****8****"] == (1000010.0, 3)


def test_word_count_edge_cases(spark):
    log = envelope(spark, ["a,b,a", "A,,b,,", ",", "", None])
    counts = {r.word: r["count"] for r in words.word_count(log).collect()}
    assert counts == {"a": 2, "b": 2, "A": 1, "": 2}
    updates = [(r.word, r["count"]) for r in words.word_count_changelog(log).orderBy("offset", "position").collect()]
    assert updates == [("a", 1), ("b", 1), ("a", 2), ("A", 1), ("", 1), ("b", 2), ("", 2)]


def test_routing_first_match(spark):
    log = envelope(spark, ["ak-1,x", "x-Uzi-2,x", "uzi-ak-3,x", "m4,ak-4", "straße-ak-5"])
    got = {r.offset: r.branch for r in words.route(log).collect()}
    assert got == {0: "ak", 1: "uzi", 2: "ak", 4: "ak"}


def test_map_variants_two_rows(spark):
    log = envelope(spark, ["ab"], keys=["k"])
    got = sorted((r.variant, r.out_key, r.out_value) for r in words.map_variants(log).collect())
    assert got == [("key", "k", "AB"), ("value", "ab", "AB")]


def test_valid_table_filter_after_latest(spark):
    log = envelope(spark, ["1,2,3", "1,2", "1,2,3", None, "1", "1,2,3", "1,2,3"],
                   keys=["a", "a", "b", "b", "c", "c", None])
    assert {r.key: r.value for r in devices.valid_latest_table(log).collect()} == {"c": "1,2,3"}
    changes = devices.valid_changelog(log).collect()
    last = {}
    for r in sorted(changes, key=lambda r: r.offset):
        last[r.key] = r.new_value
    assert last == {"a": None, "b": None, "c": "1,2,3"}


def test_grace_ends_thirty_seconds_after_the_window(spark):
    # the window 10:00 to 10:01 takes records until the clock reaches 10:01:30
    times = ["10:00:20", "10:01:29", "10:00:21", "10:01:30", "10:00:22"]
    log = envelope(spark, [f"m,update,2024-05-06 {t}" for t in times])
    by_minute = lambda df: [(r.window_start.strftime("%H:%M"), r["count"]) for r in df.collect()]
    assert by_minute(messages.window_counts(log, closed=True)) == [("10:00", 2)]
    assert by_minute(messages.window_counts(log, closed=False)) == [("10:01", 2)]
    assert [(r.offset, r.lateness_seconds) for r in messages.late_records(log).collect()] == [(4, 30)]


def test_keys_share_the_clock(spark):
    log = envelope(spark, ["a,x,2024-05-06 00:01:00", "b,x,2024-05-06 00:00:59"], partitions=[0, 0])
    got = {r.id for r in messages.judged(log, grace=0).where("counted").collect()}
    assert got == {"a"}
