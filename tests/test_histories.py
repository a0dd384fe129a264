"""Changes, sessions, repairs and loads against plain computations, across the edges of blocks."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from avro_reader import decode_framed
from helpers import T0, envelope
from logwright.operators.previous import with_previous
from logwright.plans import loads, profiles, purchases, repairs, sessions, users
from logwright.plans.registry import registry
from logwright.sources.topics import read_log


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("block", [1, 7, 1 << 22])
def test_previous_row(spark, block):
    rng = random.Random(block)
    data = [(rng.choice(["hot", "hot", "a", None]), o // 2, o % 2, rng.choice([None, 1, 2])) for o in range(0, 300, rng.choice([1, 3]))]
    df = spark.createDataFrame(data, "k string, offset long, partition int, v int")
    last, expected = {}, Counter()
    for row in sorted(data, key=lambda r: r[1:3]):
        before = last.get(row[0])
        expected[(*row, before and (before[3], before[1]))] += 1
        last[row[0]] = row
    found = with_previous(df, ["k"], ["offset", "partition"], ["v", "offset"], "before", block).collect()
    assert Counter((*r[:4], r.before and tuple(r.before)) for r in found) == expected


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_profile_changes_equal_a_sequential_pass(spark, request, folder):
    path = request.getfixturevalue(folder)
    decoded = users.decode_users(read_log(spark, path, users.LOG), registry(spark, path)).cache()
    live, expected, bad = set(), Counter(), Counter()
    for r in sorted(decoded.collect(), key=lambda r: (r.offset, r.partition)):
        if r.reason or r.user is None:
            bad[r.partition, r.offset, r.reason or "null_key"] += 1
            continue
        change = "delete" if r.value_is_null else "update" if r.user in live else "insert"
        (live.discard if r.value_is_null else live.add)(r.user)
        expected[r.partition, r.offset, r.user, change, r.name, r.age, r.city, r.score] += 1
    assert rows(profiles.profile_changes(decoded, block=16)) == expected
    assert rows(profiles.rejected(decoded)) == bad
    assert rows(profiles.user_profile_changelog(spark, path)) == expected
    assert live == {r.user for r in users.user_latest_profiles(spark, path).collect()}


def test_migrated_values_decode_to_the_same_users(spark, odd):
    schemas = {r.schema_id: r.schema for r in registry(spark, odd).collect()}
    before = {(r.partition, r.offset): r for r in read_log(spark, odd, users.LOG).collect()}
    found = {(r.partition, r.offset): r for r in profiles.user_topic_migrate(spark, odd).collect()}
    for place, old in before.items():
        schema_id = int.from_bytes(old.value[1:5], "big") if old.value else None
        value, reason = decode_framed(old.value and bytes(old.value), schemas.get(schema_id))
        if reason or (old.value is not None and schema_id not in profiles.VALUE_SCHEMAS):
            assert place not in found
            continue
        assert found[place].out_key == old.key
        new = found[place].out_value and bytes(found[place].out_value)
        assert decode_framed(new, schemas[3]) == (value and {"email": None, **value}, None)
        assert new is None or new[:5] == b"\0\0\0\0\3"


@pytest.mark.parametrize("block", [60, 3600, 10**6])
def test_sessions_do_not_depend_on_blocks(spark, block):
    rng = random.Random(9)
    events = [(rng.choice([1, 1, 1, 2]), 20 * rng.randrange(4000)) for _ in range(500)]
    df = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s)) for i, s in events], "id long, event_time timestamp")
    expected = Counter()
    for player in (1, 2):
        times = sorted(s for i, s in events if i == player)
        cuts = [k for k, (a, b) in enumerate(zip(times, times[1:]), 1) if b - a >= 300]
        for a, b in zip([0, *cuts], [*cuts, len(times)]):
            expected[player, times[a], times[b - 1], b - a] += 1
    found = sessions.sessions(df, gap=300, block=block)
    start = int(T0.timestamp())
    seconds = [(F.unix_seconds(c) - start).alias(c) for c in ("session_start", "session_end")]
    assert rows(found.select("id", *seconds, "events")) == expected


def test_repairs_change_nothing_the_second_time(spark, tmp_path):
    # Purchases and repairs made up for the test.
    good = lambda amount, member="M1": json.dumps({"id": f"S0001{member}", "amount": amount})
    log = envelope(spark, [good(10), "{", None, "[]", good(5, "M2")])
    attempts = [(0, 0, 1, good(99)), (0, 1, 1, "{"), (0, 1, 2, good(2.5)), (0, 1, 2, good(2.5)), (0, 2, 1, good(7, "M3")), (0, 2, 2, None), (0, 9, 1, good(1))]
    fixes = spark.createDataFrame([(p, o, a, v and v.encode()) for p, o, a, v in attempts], repairs.REPAIRS)
    once = repairs.replay_quarantine(repairs.stored_rewards(log), purchases.quarantine(log), fixes, f"{tmp_path}/1")
    assert rows(once[0].select("masked_id", F.col("spend").cast("double"), "purchases", "repaired")) == Counter(
        [("****M1****", 12.5, 2, 1), ("****M2****", 5.0, 1, 0)])
    assert {r.offset for r in once[1].collect()} == {2, 3}
    again = repairs.replay_quarantine(*once, fixes, f"{tmp_path}/2")
    assert [rows(df) for df in again] == [rows(df) for df in once]
    later = spark.createDataFrame([(0, 2, 3, good(7, "M3").encode())], repairs.REPAIRS)
    assert {r.masked_id for r in repairs.replay_quarantine(*again, later, f"{tmp_path}/3")[0].collect()} == {"****M1****", "****M2****", "****M3****"}
