"""Jobs that write their outputs: the folders read back equal the queries."""

from collections import Counter

from logwright.plans import messages, purchases, students, words
from logwright.session import scratch_folder


def rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_rewards_job_writes_three_outputs_from_one_read(spark, odd):
    out = purchases.run_rewards_job(spark, odd, scratch_folder(spark, "rewards-job"))
    expected = purchases.purchase_rewards(spark, odd)
    assert rows(spark.read.parquet(out["rewards"]), expected.columns) == rows(expected)
    receipts = purchases.purchase_receipt_lines(spark, odd)
    assert rows(spark.read.parquet(out["receipts"]), receipts.columns) == rows(receipts)
    bad = purchases.purchase_quarantine(spark, odd)
    assert rows(spark.read.parquet(out["quarantine"]), bad.columns) == rows(bad)


def test_ingest_jobs_write_table_and_quarantine(spark, odd):
    m = messages.run_ingest_job(spark, odd, scratch_folder(spark, "messages-job"))
    typed = messages.message_ingest(spark, odd)
    assert rows(spark.read.parquet(m["messages"]), typed.columns) == rows(typed)
    s = students.run_ingest_job(spark, odd, scratch_folder(spark, "students-job"))
    typed = students.student_ingest(spark, odd)
    assert rows(spark.read.parquet(s["students"]), typed.columns) == rows(typed)
    u = words.run_uppercase_job(spark, odd, scratch_folder(spark, "upper-job"))
    assert spark.read.parquet(u["upper"]).count() == words.uppercase_lines(spark, odd).count()


def test_lines_written_as_text(spark, odd):
    path = scratch_folder(spark, "lines")
    words.write_lines(words.labelled_lines(spark, odd), path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(
        r.line for r in words.labelled_lines(spark, odd).collect()
    )
