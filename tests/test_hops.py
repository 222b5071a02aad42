"""Records followed from topic to collection.  All log lines are made up for the test."""

import datetime as dt

from logpulse.operators import hops

DAY = dt.datetime(2026, 2, 2)
PIPELINES = [("a", "logs", "regex"), ("b", "logs1", "trim_regex"), ("c", "logs1", "split")]


def _tables(spark):
    lines = [("a", 0, b"T1 h1 one"), ("a", 1, b" T1 h1 one"), ("a", 2, None), ("b", 0, b" T2 h2 two  "),
             ("c", 0, b"T3 h3 x, y"), ("c", 1, b"T3  three"), ("unknown", 0, b"T4 h4 four"), ("a", 3, b"T5 h5 \xff")]
    rows = [(series, 0, offset, DAY, value) for series, offset, value in lines]
    records = spark.createDataFrame(rows + rows[:4], "series string, partition int, offset long, timestamp timestamp, value binary")
    sources = spark.createDataFrame([("d1", 0, 0)], "doc_id string, partition int, offset long")
    docs = spark.createDataFrame([("d1", "a")], "doc_id string, series string")
    return records, sources, docs, spark.createDataFrame(PIPELINES, "series string, collection string, parser string")


def test_missing_documents_are_parsed_by_their_pipeline_and_restored_once(spark):
    records, sources, docs, pipelines = _tables(spark)
    missing = hops.missing_documents(records, sources, docs, pipelines)
    assert sorted(tuple(r) for r in missing.select("series", "offset", "collection", *hops.FIELDS).collect()) == [
        ("a", 1, "logs", "", "", ""), ("a", 3, "logs", "T5", "h5", "\ufffd"), ("b", 0, "logs1", "T2", "h2", "two"),
        ("c", 1, "logs1", "T3", "", "three")]
    sources = sources.unionByName(missing.select("doc_id", "partition", "offset"))
    docs = docs.unionByName(missing.select("doc_id", "series"))
    assert hops.missing_documents(records, sources, docs, pipelines).isEmpty()
