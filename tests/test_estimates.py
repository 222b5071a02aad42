"""Reports that return estimates, checked against exact answers and their
stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from logpulse.functions.parsing import LINE_PATTERN
from logpulse.plans import delivery, logs, store
from logpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_hosts_within_five_percent(spark, folder):
    est = {r["day"]: r["hosts_estimate"] for r in logs.approx_distinct_hosts(spark, folder).collect()}
    recs = read_table(spark, folder, "topic_records").where("topic = 'syslog'")
    host = F.regexp_extract(F.try_validate_utf8(F.col("value").cast("string")), LINE_PATTERN, 2)
    exact = {r["day"]: r["n"] for r in recs.groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.countDistinct(host).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def test_approx_quantiles_within_rank_error(spark, folder):
    approx = delivery.approx_latency_quantiles(spark, folder).collect()
    found = (delivery.match_probes(spark, folder).where(F.col("latency_us").isNotNull())
             .select("series", (F.col("latency_us") / 1e6).alias("x")).collect())
    by_series = {}
    for r in found:
        by_series.setdefault(r["series"], []).append(r["x"])
    assert {r["series"] for r in approx} == set(by_series)
    for r in approx:
        xs = sorted(by_series[r["series"]])
        n = len(xs)
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["latency_s"]]
        assert ranks, "estimate must be an observed latency"
        assert min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1


def test_preview_returns_whole_documents(spark, folder):
    rows = store.collection_preview(spark, folder).collect()
    docs = read_table(spark, folder, "stored_logs")
    assert len(rows) == min(10, docs.count())
    assert len({r["doc_id"] for r in rows}) == len(rows)
    for r in rows:
        assert docs.where(F.col("doc_id") == r["doc_id"]).count() == 1
