"""Physical plans: pruned scans, pushed filters, no Python on built-in paths, no global windows."""

import re

import pytest

from logwright.operators import running_aggregate
from logwright.plans import devices, messages, purchases


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(purchases.purchase_rewards(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    assert schemas and all("key" not in s and "timestamp" not in s and "topic" not in s for s in schemas)


def test_time_filter_reaches_the_scan(spark, small):
    p = plan(devices.table_snapshot_as_of(spark, small))
    assert re.search(r"PushedFilters: \[[^\]]*timestamp", p)


def test_running_aggregate_shuffles_its_rows_once(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(100).selectExpr("id AS offset", "IF(id > 5, id % 3, NULL) AS key", "id * 2 AS payload")
        p = plan(running_aggregate(df, ["key"], ["offset"], "offset", "total"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Only rows carry the payload; the other shuffles are those of the totals.
    rows = [line for line in p.splitlines() if "Exchange hashpartitioning" in line]
    with_payload, below = 0, p.splitlines()
    for i, line in enumerate(below):
        if "Exchange hashpartitioning" in line and "payload" in below[i + 1]:
            with_payload += 1
    assert with_payload == 1, p
    assert len(rows) == 4, p
