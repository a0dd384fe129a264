"""Every output that the jobs write beside their result, read back."""

import glob
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logwright.plans import messages, published, purchases, students, users, words
from logwright.plans.registry import registry
from logwright.sources.topics import read_log
from logwright.streaming import students as student_streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def run(spark, odd, tmp_path, monkeypatch):
    """Run a job in a folder of the test's own; gives its result and a reader of its other outputs."""
    made = []
    def folder(_, purpose):
        made.append(f"{tmp_path}/{len(made)}-{purpose}")
        return made[-1]
    for module in (published, words, student_streams):
        monkeypatch.setattr(module, "scratch_folder", folder)

    def output(name):
        (path,) = glob.glob(f"{tmp_path}/*/{name}")
        return spark.read.text(path) if name == "text" else spark.read.parquet(path)

    return lambda job: (job(spark, odd), output)


def left_out(log, kept):
    return rows(log.select("partition", "offset").distinct().exceptAll(kept.select("partition", "offset").distinct()))


def test_quarantines_hold_what_the_results_leave_out(spark, odd, run):
    found, output = run(published.purchase_json_ingest)
    assert rows(found) == rows(purchases.purchase_json_ingest(spark, odd))
    assert rows(output("quarantine").select("partition", "offset")) == left_out(read_log(spark, odd, purchases.LOG), found)


def test_quarantine_of_final_counts(spark, odd, run):
    found, output = run(published.final_window_counts)
    assert rows(found) == rows(messages.final_window_counts(spark, odd))
    assert rows(output("quarantine").select("partition", "offset")) == left_out(read_log(spark, odd, messages.LOG), messages.message_ingest(spark, odd))


@pytest.mark.parametrize("job, plain", [(published.user_avro_ingest, users.user_avro_ingest), (published.user_latest_profiles, users.user_latest_profiles)])
def test_quarantine_of_users(spark, odd, run, job, plain):
    found, output = run(job)
    assert rows(found) == rows(plain(spark, odd))
    good = users.decode_users(read_log(spark, odd, users.LOG), registry(spark, odd)).where("reason IS NULL")
    assert rows(output("quarantine").select("partition", "offset")) == left_out(read_log(spark, odd, users.LOG), good)


def test_metrics_beside_unchanged_records(spark, odd, run):
    found, output = run(published.peek_metrics)
    log = read_log(spark, odd, purchases.LOG)
    assert found.columns == log.columns and rows(found) == rows(log)
    (metrics,) = output("metrics").collect()
    assert (metrics["rows"], metrics.null_values) == (log.count(), log.where("value IS NULL").count())


def test_lines_routes_and_delivery_report(spark, odd, run, tmp_path):
    lines, output = run(published.labelled_lines)
    assert "\n".join(sorted("\n".join(r.line for r in lines.collect()).splitlines())) == "\n".join(
        sorted("\n".join(r.value for r in output("text").collect()).splitlines()))
    routed, _ = run(published.route_by_prefix)
    assert rows(routed) == rows(words.route_by_prefix(spark, odd))
    assert {Path(p).name for p in glob.glob(f"{tmp_path}/*-routes/result/branch=*")} == {"branch=ak", "branch=uzi"}
    copied, output = run(words.string_topic_publish)
    assert rows(copied) == rows(read_log(spark, odd, words.LOG).select("key", "value"))
    topic = output("topic")
    assert topic.select("partition", "offset").distinct().count() == topic.count()
    assert {r.partition: (r.records, r.first_offset, r.last_offset) for r in output("report").collect()} == {
        r[0]: tuple(r)[1:] for r in topic.groupBy("partition").agg(F.count("*"), F.min("offset"), F.max("offset")).collect()}


def test_student_stages_go_on_alone(spark, odd, run, tmp_path):
    printed, output = run(student_streams.student_csv_to_json)
    log = read_log(spark, odd, students.LOG)
    expected = students.render(students.to_json_records(students.parse_students(log)))
    assert rows(printed) == rows(expected)
    assert rows(output("quarantine")) == rows(students.quarantine(log))
    assert output("text").count() == printed.count()
    # The second stage finds nothing new, then only what the topic has gained.
    (out,) = glob.glob(f"{tmp_path}/*-student-json")
    again = lambda: student_streams.print_json(spark, f"{out}/topic", f"{out}/printed", f"{out}/text", f"{out}/second")
    again()
    assert spark.read.parquet(f"{out}/printed").count() == printed.count()
