import datetime as dt

import pytest
from pyspark.sql import functions as F

from logwright.functions import (
    bytes_to_long,
    decimal_text,
    long_to_bytes,
    mask_id,
    parse_event_time,
    split_fields,
    strict_integer,
    twelve_as_midnight,
)
from logwright.functions.json import is_single_object, number_field, parse_object, string_field

USER_SCHEMA = (
    '{"type":"record","name":"User","fields":[{"name":"name","type":"string"},'
    '{"name":"age","type":["int","null"]},{"name":"city","type":["string","null"]},'
    '{"name":"score","type":["int","null"]}]}'
)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = one_col(spark, ["a,b,,", ",", "", ",a", "a,,b", ",,,", None, "1,click,t,,"], split_fields)
    assert got == [["a", "b"], [], [""], ["", "a"], ["a", "", "b"], [], None, ["1", "click", "t"]]


def test_strict_integer(spark):
    got = one_col(spark, ["12", "+12", "-0", " 12", "12a", "", "99999999999999999999", "１２"], lambda c: strict_integer(c))
    assert got == [12, 12, 0, None, None, None, None, None]
    assert one_col(spark, ["2147483648", "2147483647"], lambda c: strict_integer(c, "int")) == [None, 2147483647]


def test_event_time_is_strict_and_utc(spark):
    texts = ["2026-03-04 12:41:07", "2026-13-01 00:00:00", "2026-02-30 00:00:00", "2026/03/02 00:00:00",
             "2026-03-02 00:00:00.5", "2026-03-02 00:00:00x", "", "2026-03-02 00:00:60"]
    got = one_col(spark, texts, parse_event_time)
    assert got[0] == dt.datetime(2026, 3, 4, 12, 41, 7)
    assert got[1:] == [None] * 7
    mid = one_col(spark, ["2026-03-04 12:41:07", "2026-03-04 17:02:00"],
                  lambda c: twelve_as_midnight(parse_event_time(c), c))
    assert mid == [dt.datetime(2026, 3, 4, 0, 41, 7), dt.datetime(2026, 3, 4, 17, 2)]


def test_event_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = one_col(spark, ["1970-01-01 00:01:00"], lambda c: F.unix_micros(parse_event_time(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == [60_000_000]


def test_mask_id(spark):
    assert one_col(spark, ["AAAAA1", "BBBBB1", "ABCDE", "S0123M0077"], mask_id) == [
        "****1****", "****1****", "********", "****M0077****"]


def test_decimal_text(spark):
    got = one_col(spark, ["7", "31.4", "62.50", "-9", "2048"], lambda c: decimal_text(c.cast("decimal(38,9)")))
    assert got == ["7.0", "31.4", "62.5", "-9.0", "2048.0"]
    numbers = ["0.98765432198", "3e-12", "0", "23456789.5", "7e29", "600"]
    got = one_col(spark, numbers, lambda c: decimal_text(c.cast("double")))
    assert got == ["0.98765432198", "0.000000000003", "0.0", "23456789.5", "7.0E29", "600.0"]


def test_long_bytes_round_trip(spark):
    vals = [0, 1, -1, 2**63 - 1, -(2**63), 10204]
    df = spark.createDataFrame([(v,) for v in vals], "n bigint")
    rows = df.select(long_to_bytes(F.col("n")).alias("b")).select("b", bytes_to_long(F.col("b")).alias("n")).collect()
    assert [bytes(r.b) for r in rows][1] == b"\x00" * 7 + b"\x01"
    assert [r.n for r in rows] == vals


ALL_TYPES = (
    '{"type":"record","name":"All","fields":[{"name":"n","type":["null","long"]},{"name":"ok","type":"boolean"},'
    '{"name":"raw","type":"bytes"},{"name":"score","type":"int"},{"name":"city","type":["string","null"]}]}'
)


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"id":"x"}', True),
        ('  {"id":"x"}\n', True),
        ('{"id":"x"} trailing', False),
        ('{"id":"x"}] {"id":"y"}', False),
        ('{"id":"x","a":[{"b":1}]}', True),
        ('{"a":1}{"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ('[{"a":1}]', False),
        ('"text"', False),
        ('{"id":"x"', False),
        ("", False),
    ],
)
def test_single_json_object(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string").withColumn("j", parse_object(F.col("t")))
    assert df.select(is_single_object(F.col("t"), F.col("j"))).first()[0] is ok


def test_json_field_types(spark):
    df = spark.createDataFrame([('{"id": 12345, "amount": "12.50", "name": "x"}',), ('{"id": "ABCDE1", "amount": 1e3}',),
                                ('{"amount": "1.2.3"}',), ('{"amount": true}',)], "t string")
    j = parse_object(F.col("t"))
    rows = df.select(string_field(j, "id").alias("id"), string_field(j, "name").alias("name"),
                     number_field(j, "amount", "decimal(38,9)").alias("a")).collect()
    assert [r.id for r in rows] == [None, "ABCDE1", None, None]
    assert [r.name for r in rows] == ["x", None, None, None]
    assert [None if r.a is None else float(r.a) for r in rows] == [12.5, 1000.0, None, None]


def test_object_text(spark):
    from logwright.functions.text import object_text

    df = spark.createDataFrame([(1, "Dee"), (2, None)], "id int, name string")
    got = [r[0] for r in df.select(object_text("Student", [("id", F.col("id"), False), ("name", F.col("name"), True)])).collect()]
    assert got == ["Student{id=1, name='Dee'}", "Student{id=2, name='null'}"]


def test_a_null_record_has_no_text(spark):
    from logwright.functions.text import object_text

    df = spark.createDataFrame([((None,),), (None,)], "s struct<id int>")
    got = [r[0] for r in df.select(object_text("Student", [("id", F.col("s.id"), False)], record=F.col("s"))).collect()]
    assert got == ["Student{id=null}", None]


def test_a_final_line_break_is_no_part_of_an_integer(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("-3",), (" 3",)], "t string")
    assert [r[0] for r in df.select(strict_integer(F.col("t"))).collect()] == [12, None, -3, None]
