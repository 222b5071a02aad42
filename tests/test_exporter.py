"""Hand-made cases for the exporter replay, counter rates and bucket quantiles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.operators.delivery import exact_latency_percentiles, latency_summary
from logpulse.operators.exporter import final_metrics, running_probe_metrics, scrape_metrics
from logpulse.operators.metrics import bucket_quantiles, counter_rates

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)
OUTCOME_SCHEMA = "probe_id string, series string, sent_at timestamp, observed_at timestamp, latency_us long"


def outcomes(spark, latencies, series="s1", step_s=20):
    rows = []
    for i, lat in enumerate(latencies):
        sent = T0 + dt.timedelta(seconds=step_s * i)
        if lat is None:
            rows.append((f"p{i:03d}", series, sent, None, None))
        else:
            us = int(round(lat * 1e6))
            rows.append((f"p{i:03d}", series, sent, sent + dt.timedelta(microseconds=us), us))
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def test_spread_sequence(spark):
    df = outcomes(spark, [0.6, 0.3, 1.5, 0.0, 0.5])
    rows = running_probe_metrics(df).orderBy("event_at").collect()
    assert [round(r["spread_s"], 6) for r in rows] == [0.489898, 0.244949, 0.866025, 0.883176, 0.588784]
    assert [r["min_s"] for r in rows] == [0.6, 0.3, 0.3, 0.3, 0.3]
    assert [r["max_s"] for r in rows] == [0.6, 0.6, 1.5, 1.5, 1.5]
    assert [r["stored_total"] for r in rows] == [1, 2, 3, 4, 5]


def test_lost_probes_keep_gauges_and_count_at_deadline(spark):
    df = outcomes(spark, [0.6, None, 0.3, None])
    rows = running_probe_metrics(df).orderBy("event_at").collect()
    assert [r["not_found_total"] for r in rows] == [0, 1, 1, 2]
    assert [r["latest_s"] for r in rows] == [0.6, 0.6, 0.3, 0.3]
    assert rows[1]["spread_s"] == rows[0]["spread_s"]
    assert rows[1]["event_at"] == T0 + dt.timedelta(seconds=30)


def test_chunk_boundaries_do_not_change_state(spark):
    # Probes every 7 minutes cross many hour chunks; the state must equal a
    # single ordered pass.
    lats = [0.2, None, 1.7, 0.0, 3.1, 0.4, None, 9.9, 0.05, 2.2] * 3
    df = outcomes(spark, lats, step_s=420)
    rows = running_probe_metrics(df).orderBy("event_at").collect()
    lo = hi = None
    sent = stored = lost = 0
    spread = latest = 0.0
    for r, lat in zip(rows, lats):
        sent += 1
        if lat is None:
            lost += 1
        else:
            stored += 1
            a, b = (lo or 0.0), (hi or 0.0)
            spread = (((a - lat) ** 2 + (b - lat) ** 2) / 3) ** 0.5
            latest = lat
            if lat > 0:
                lo = lat if lo is None else min(lo, lat)
                hi = lat if hi is None else max(hi, lat)
        assert (r["sent_total"], r["stored_total"], r["not_found_total"]) == (sent, stored, lost)
        assert r["latest_s"] == pytest.approx(latest)
        assert r["spread_s"] == pytest.approx(spread)
        assert r["min_s"] == pytest.approx(lo or 0.0)


def test_final_metrics_and_scrape(spark):
    df = outcomes(spark, [0.6, 0.3, None, 12.0])
    final = {(r["metric"], r["le"]): r["value"] for r in final_metrics(df).collect()}
    assert final[("messages_sent_total", None)] == 4
    assert final[("messages_not_found_total", None)] == 1
    assert final[("message_processing_latency_seconds_bucket", 0.5)] == 1
    assert final[("message_processing_latency_seconds_bucket", float("inf"))] == 3
    assert final[("message_processing_latency_seconds_sum", None)] == pytest.approx(12.9)
    ticks = scrape_metrics(df).where(F.col("metric") == "messages_sent_total").orderBy("ts").collect()
    assert ticks[0]["ts"] == T0 and ticks[0]["value"] == 1.0
    assert ticks[-1]["ts"] == T0 + dt.timedelta(seconds=60) and ticks[-1]["value"] == 4.0


def test_exact_percentiles_and_median(spark):
    df = outcomes(spark, [1.0, 2.0, 3.0, 4.0, None])
    pct = {r["q"]: r["latency_s"] for r in exact_latency_percentiles(df).collect()}
    assert pct[0.5] == pytest.approx(2.5)
    assert pct[0.95] == pytest.approx(3.85)
    summary = latency_summary(df).first()
    assert (summary["found"], summary["median_s"], summary["mean_s"]) == (4, 2.5, 2.5)


SAMPLE_SCHEMA = "metric string, series string, instance string, le double, ts timestamp, value double"


def counter(spark, points, metric="messages_sent_total"):
    return spark.createDataFrame([(metric, "s", "i", None, T0 + dt.timedelta(seconds=s), float(v))
                                  for s, v in points], SAMPLE_SCHEMA)


@pytest.mark.parametrize("points,expected", [
    ([(5, 10), (20, 13), (35, 16), (50, 19)], 0.2),
    ([(5, 10), (20, 13), (35, 2), (50, 5)], 0.177778),
    ([(35, 0), (50, 3)], 0.0666667),
])
def test_counter_rate_at_last_sample(spark, points, expected):
    rates = counter_rates(counter(spark, points), span_seconds=45)
    last = rates.where(F.col("ts") == T0 + dt.timedelta(seconds=50)).first()
    assert last["rate"] == pytest.approx(expected, rel=1e-5)


def test_counter_rate_needs_two_samples(spark):
    assert counter_rates(counter(spark, [(50, 3)])).count() == 0


def buckets(spark, at_end):
    rows = []
    for le, v in at_end.items():
        for s, value in ((0, 0.0), (60, v)):
            rows.append(("message_processing_latency_seconds_bucket", "s", "i", le,
                         T0 + dt.timedelta(seconds=s), float(value)))
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_bucket_quantiles(spark):
    inf = float("inf")
    base = {0.1: 0, 0.5: 0, 1.0: 0, 2.0: 0, 5.0: 0, 10.0: 0, 20.0: 0, 50.0: 0, 100.0: 0, inf: 0}
    inside = {**base, 1.0: 100, 2.0: 100, 5.0: 100, 10.0: 100, 20.0: 100, 50.0: 100, 100.0: 100, inf: 100}
    got = {r["q"]: r["value"] for r in bucket_quantiles(buckets(spark, inside))
           .where(F.col("ts") == T0 + dt.timedelta(seconds=60)).collect()}
    assert got == pytest.approx({0.5: 0.75, 0.95: 0.975, 0.99: 0.995})
    above = {**base, inf: 10}
    got = {r["q"]: r["value"] for r in bucket_quantiles(buckets(spark, above))
           .where(F.col("ts") == T0 + dt.timedelta(seconds=60)).collect()}
    assert got == {0.5: 100.0, 0.95: 100.0, 0.99: 100.0}
    got = [r["value"] for r in bucket_quantiles(buckets(spark, base)).collect()]
    assert got and all(v is None for v in got)


def test_percentiles_with_a_null_key(spark):
    from logpulse.operators.delivery import exact_percentiles

    df = spark.createDataFrame([(None, v) for v in (1, 2, 3, 4)] + [("k", v) for v in (10, 20)], "g string, v long")
    got = {(r["g"], r["q"]): r["lo_value"] + r["frac"] * (r["hi_value"] - r["lo_value"])
           for r in exact_percentiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {(None, 0.5): 2.5, ("k", 0.5): 15.0}
