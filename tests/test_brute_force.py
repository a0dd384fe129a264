"""Queries without an SQL statement of their result, checked against plain Python over the same rows."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import envelope
from avro_reader import decode_framed
from logwright.plans import devices, purchases, users, words
from logwright.plans.registry import registry, schema_text
from logwright.sources.topics import read_log, read_table
from logwright.schemas import USER_ROWS


def java_split(v):
    if v is None:
        return None
    if v.strip(",") == "" and v != "":
        return []
    return v.rstrip(",").split(",")


def distinct_rows(spark, folder, name):
    seen = {}
    for r in read_log(spark, folder, name).collect():
        seen[(r.partition, r.offset)] = r
    return list(seen.values())


def test_uppercase_and_variants_use_full_unicode_mapping(spark, odd):
    recs = [r for r in distinct_rows(spark, odd, "text_log") if r.value is not None]
    got = {(r.partition, r.offset): (r.out_key, r.out_value) for r in words.uppercase_lines(spark, odd).collect()}
    expected = {(r.partition, r.offset): (None if r.key is None else r.key.decode(), r.value.decode().upper()) for r in recs}
    assert got == expected
    variants = words.map_variant_lines(spark, odd).collect()
    assert len(variants) == 2 * len(recs)
    # special casing made up for the test: sharp s and a ligature
    log = envelope(spark, ["straße ﬁx i"])
    assert words.uppercase(log).first().out_value == "STRASSE FIX I"


def test_distinct_token_estimates(spark, medium):
    toks = Counter()
    per_source = {}
    for r in distinct_rows(spark, medium, "text_log"):
        f = java_split(None if r.value is None else r.value.decode()) or []
        src = None if r.key is None else r.key.decode()
        toks.update(f)
        if src is not None:
            per_source.setdefault(src, Counter()).update(f)
    got = {r.source: (r.tokens, r.distinct_tokens) for r in words.approx_distinct_tokens(spark, medium).collect()}
    assert got[None][0] == sum(toks.values())
    assert abs(got[None][1] - len(toks)) <= 0.05 * len(toks)
    for src, c in per_source.items():
        exact = len(c)
        assert got[src][0] == sum(c.values())
        if exact <= 100:
            assert got[src][1] == exact
        else:
            assert abs(got[src][1] - exact) <= 0.05 * exact
    assert set(got) == set(per_source) | {None}


def test_heavy_hitters(spark, medium):
    counts = {r.word: r["count"] for r in words.word_count_table(spark, medium).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_count for r in words.frequent_tokens_approx(spark, medium).collect()}
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got and abs(got[w] - c) <= 0.0001 * total
        if c < 0.0005 * total:
            assert w not in got


def test_members_per_hour_estimates(spark, medium):
    exact = {}
    for r in purchases.hourly_spend_per_member(spark, medium).collect():
        exact.setdefault(r.hour_start, set()).add(r.masked_id)
    got = {r.hour_start: r.members for r in purchases.approx_members_per_hour(spark, medium).collect()}
    assert set(got) == set(exact)
    for h, ids in exact.items():
        assert got[h] == len(ids) if len(ids) <= 100 else abs(got[h] - len(ids)) <= 0.05 * len(ids)


def test_json_export_round_trip(spark, odd):
    typed = {(r.partition, r.offset): r for r in purchases.purchase_json_ingest(spark, odd).collect()}
    exported = purchases.purchase_json_export(spark, odd).collect()
    assert exported
    for r in exported:
        src = typed[(r.partition, r.offset)]
        back = json.loads(bytes(r.out_value).decode())
        for f in ["id", "name", "goods", "address", "cashier", "type", "createtime"]:
            assert back.get(f) == getattr(src, f)
        assert back.get("amount") == src.amount
        assert (None if r.out_key is None else bytes(r.out_key).decode()) == src.id


def test_user_export_round_trips_through_ingest(spark, small):
    rows = {r.name: r for r in read_table(spark, small, "user_rows", USER_ROWS).collect()}
    key_schema, value_schema = schema_text(spark, small, 1), schema_text(spark, small, 2)
    for r in users.user_avro_export(spark, small).collect():
        key, reason = decode_framed(bytes(r.out_key), key_schema)
        assert reason is None and key == r.name
        value, reason = decode_framed(bytes(r.out_value), value_schema)
        src = rows[r.name]
        assert value == {"name": src.name, "age": src.age, "city": src.city, "score": src.score}


def test_bulk_load_law(spark, small):
    out = users.user_bulk_load(spark, small, n=7).collect()
    assert [r.name for r in sorted(out, key=lambda r: r.score)] == [f"user-bulk-{i}" for i in range(1, 8)]
    assert sum(1 for r in out if r.city is None) == 4
    assert all(r.age == 5 for r in out)


def test_avro_files_round_trip_and_reader_schema(spark, small):
    rows = sorted(tuple(r) for r in read_table(spark, small, "user_rows", USER_ROWS).collect())
    assert sorted(tuple(r) for r in users.user_avro_file_write(spark, small).collect()) == rows
    read = users.user_avro_file_read(spark, small).collect()
    assert sorted(r.name for r in read) == sorted(r[0] for r in rows)
    assert {r.tier for r in read} == {"basic"}


def test_avro_write_fails_on_null_required_field(spark, small):
    from logwright.sources.avro_files import write_avro
    from logwright.session import scratch_folder

    df = spark.createDataFrame([(None, 1, None, 2)], "name string, age int, city string, score int")
    with pytest.raises(Exception):
        write_avro(df, scratch_folder(spark, "bad-avro"), schema_text(spark, small, 2))


def test_user_profiles_follow_latest_record(spark, odd):
    decoded = users.user_avro_ingest(spark, odd).collect()
    latest = {}
    for r in sorted(decoded, key=lambda r: (r.offset, r.partition)):
        if r.user is not None:
            latest[r.user] = r
    expected = {u: (r.name, r.age, r.city, r.score) for u, r in latest.items() if r.schema_id is not None}
    got = {r.user: (r.name, r.age, r.city, r.score) for r in users.user_latest_profiles(spark, odd).collect()}
    assert got == expected


def test_status_fold_matches_sequential_python(spark, odd):
    recs = devices.keyed_records(read_log(spark, odd, "update_log")).collect()
    state = {}
    for r in sorted(recs, key=lambda r: (r.offset, r.partition)):
        s = state.setdefault(r.key, {"updates": 0, "transitions": 0, "last_status": None})
        s["updates"] += 1
        f = java_split(r.value)
        if f is not None and len(f) == 3:
            if s["last_status"] is not None and f[0] != s["last_status"]:
                s["transitions"] += 1
            s["last_status"] = f[0]
    got = {r.key: (r.updates, r.transitions, r.last_status) for r in devices.ordered_status_fold(spark, odd).collect()}
    assert got == {k: (v["updates"], v["transitions"], v["last_status"]) for k, v in state.items()}


def test_peek_passes_rows_and_reports_metrics(spark, odd):
    log = read_log(spark, odd, "purchase_log")
    observed, obs = purchases.peek(log)
    assert observed.count() == log.count()
    m = obs.get
    rows = log.collect()
    assert m["rows"] == len(rows)
    assert m["null_values"] == sum(1 for r in rows if r.value is None)
    assert m["value_bytes"] == sum(len(r.value) for r in rows if r.value is not None)


def test_string_topic_publish_keeps_duplicates(spark, odd):
    from logwright.session import scratch_folder

    log = read_log(spark, odd, "text_log")
    written, report = words.publish(log, scratch_folder(spark, "publish"))
    src = Counter((None if r.key is None else bytes(r.key), None if r.value is None else bytes(r.value)) for r in log.collect())
    out = Counter((None if r.out_key is None else bytes(r.out_key), None if r.out_value is None else bytes(r.out_value))
                  for r in written.collect())
    assert src == out
    assert sum(r.records for r in report.collect()) == sum(src.values())
