"""Streams from a chosen start position, and delivery measured on collections just written."""

import os

import pytest
from pyspark.sql import functions as F

from logpulse.operators import delivery, hops
from logpulse.plans import pipelines
from logpulse.sources.tables import read_table


@pytest.mark.parametrize("start", ["2026-02-05 00:00:00", "2000-01-01 00:00:00", "latest"])
def test_replay_starts_at_the_first_offset_of_that_time(spark, data_root, start):
    base = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, base, "topic_records").where("topic = 'syslog'").select("partition", "offset", "timestamp").toPandas()
    first = {} if start == "latest" else rows[rows["timestamp"] >= start].groupby("partition")["offset"].min().to_dict()
    want = {(p, o) for p, o in zip(rows["partition"], rows["offset"]) if p in first and o >= first[p]}
    got = [(r["partition"], r["offset"]) for r in pipelines.replay_topic_from_time(spark, base, start).collect()]
    assert len(got) == len(want) and set(got) == want


def test_delivery_measured_on_written_collections(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    parsed = hops.parsed_records(read_table(spark, base, "pipeline_records"), read_table(spark, base, "pipelines"))
    want = delivery.match_probes(delivery.probe_outcomes(read_table(spark, base, "probes"), parsed))
    got = pipelines.ingest_and_measure_delivery(spark, base)
    assert got.where(F.col("latency_us").isNotNull()).count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
