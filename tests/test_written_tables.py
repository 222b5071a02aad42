"""Reports that also write: what they leave behind is what they return."""

import os

from logpulse.plans import collector, logs


def test_quarantine_table_holds_the_returned_records(spark, data_root, tmp_path):
    table = str(tmp_path / "quarantine")
    got = logs.json_quarantine(spark, os.path.join(data_root, "sf0.001"), table)
    assert got.count() > 0
    assert sorted(map(str, spark.read.parquet(table).collect())) == sorted(map(str, got.collect()))


def test_archive_holds_a_line_for_each_message(spark, data_root, tmp_path):
    archive = str(tmp_path / "archive")
    lines = collector.kv_archive_lines(spark, os.path.join(data_root, "sf0.001"), archive)
    want = "\n".join(r["value"] or "" for r in lines.collect()).split("\n")
    stored = spark.read.text(archive).collect()
    assert sorted(r["value"] for r in stored) == sorted(want)
