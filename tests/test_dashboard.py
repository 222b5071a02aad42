"""The dashboard from raw probes.  All probes are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logpulse.operators import dashboard, exporter, metrics
from logpulse.plans import delivery

T0 = dt.datetime(2026, 2, 2, 23, 58)
OUTCOME = "probe_id string, series string, sent_at timestamp, observed_at timestamp, latency_us long"


def probe(number, series, second, latency):
    sent = T0 + dt.timedelta(seconds=second)
    return f"p{number}", series, sent, None if latency is None else sent + dt.timedelta(seconds=latency), None if latency is None else int(latency * 1e6)


def test_curves_of_three_probes_by_hand(spark):
    # The scrape at 0 s sees nothing; from 15 s on the first probe counts, from 30 s on the second.  Series b has one scrape.
    outcomes = spark.createDataFrame([probe(1, "a", 0, 0.75), probe(2, "a", 20, 1.5), probe(3, "a", 45, None), probe(4, "b", 14, 3.0)], OUTCOME)
    ticks = exporter.state_at_ticks(outcomes).select(*dashboard.STATE_COLUMNS)
    found = {(row["legend"], row["series"], (row["ts"] - T0).seconds): row["value"]
             for row in dashboard.series_curves(ticks).unionByName(dashboard.overall_curves(ticks)).collect()}
    assert [found["Latest Latency", "a", s] for s in (0, 15, 30, 45)] == [0, 0.75, 1.5, 1.5]
    assert [found["Average Latency (5m)", "a", s] for s in (0, 15, 30, 45)] == pytest.approx([0, 0.375, 0.75, 0.9375])
    assert ("50th Percentile (5m)", "a", 0) not in found
    # One latency between 0.5 and 1 s: interpolated inside that bucket.
    assert [found[f"{q}th Percentile (5m)", "a", 15] for q in (50, 95, 99)] == pytest.approx([0.75, 0.975, 0.995])
    # b counts at 15 s with its state of then (nothing found yet), and for five minutes on.
    assert found["Max Latency", None, 15] == 0.75 and found["Min Latency", None, 45] == 0
    assert found["Stddev Latency", None, 0] == 0


def test_equals_the_operators_over_single_samples(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    delivery.probe_metrics_scrape(spark, base).withColumn("instance", F.col("series")).write.parquet(str(tmp_path / "samples"))
    samples = spark.read.parquet(str(tmp_path / "samples"))
    columns = ["legend", "series", "ts", "value"]
    none = F.lit(None).cast("string").alias("series")
    means = metrics.moving_average(samples).select(F.format_string("Average Latency (%dm)", "span_minutes").alias("legend"), "series", "ts",
                                                   F.col("avg_value").alias("value"))
    percentiles = metrics.bucket_quantiles(samples).select(F.format_string("%.0fth Percentile (5m)", 100 * F.col("q")).alias("legend"), *columns[1:])
    overall = (metrics.cross_series_aggregates(samples, "2026-01-01", "2026-03-01").join(samples.select("ts").distinct(), "ts")
               .select(F.concat(F.initcap("panel"), F.lit(" Latency")).alias("legend"), none, "ts", "value"))
    latest = samples.where(F.col("metric") == metrics.LATEST_METRIC).select(F.lit("Latest Latency").alias("legend"), *columns[1:])
    want = means.unionByName(percentiles).unionByName(overall).unionByName(latest)
    near = lambda df: df.select("legend", "series", "ts", F.round("value", 7).alias("value"))
    got = delivery.probes_to_dashboard(spark, base)
    assert got.count() == want.count()
    assert near(got).exceptAll(near(want)).isEmpty()
