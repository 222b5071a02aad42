"""Every curve of the latency dashboard, straight from the exporter's state at each scrape.

One row per series and scrape holds all gauges and buckets side by side.  Trailing
means and bucket rates are windowed over these rows, so no sample is written out per
metric.  The exporter's counters never restart here, which makes an increase the
difference between the ends of a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.delivery import INF, LATENCY_BUCKETS, QUANTILES, US
from logpulse.operators.exporter import SCRAPE_STEP_US
from logpulse.operators.metrics import extrapolated_rate, quantiles_of_buckets
from logpulse.operators.series import DAY_US, ticks_between, with_overlap_chunks

MEAN_MINUTES = (5, 10, 15)
RANGE_SECONDS = 300
# How far below a rank a bucket may stay, relative to it, and still reach it: sums of rates are not exact.
TOLERANCE = 1e-9
BOUNDS = [*LATENCY_BUCKETS, INF]
STATE_COLUMNS = ["series", "ts", "latest_us", "min_us", "max_us", "spread_s", *(f"b{i}" for i in range(len(BOUNDS)))]


def series_curves(ticks: DataFrame, chunk_us: int = DAY_US) -> DataFrame:
    """``legend, series, ts, value``: latest latency, its trailing means and the latency percentiles of each series."""
    rows = ticks.withColumn("t", F.unix_micros("ts"))
    rows = with_overlap_chunks(rows, "t", chunk_us, max(MEAN_MINUTES) * 60 * US)
    order = Window.partitionBy("series", "_chunk").orderBy("t")
    latest = F.col("latest_us") / F.lit(float(US))
    means = {f"_mean{m}": F.avg(latest).over(order.rangeBetween(-m * 60 * US, 0)) for m in MEAN_MINUTES}
    span = order.rangeBetween(-RANGE_SECONDS * US, 0)
    buckets = F.array(*[F.col(f"b{i}").cast("double") for i in range(len(BOUNDS))])
    rows = rows.withColumns({**means, "_n": F.count(F.lit(1)).over(span), "_from": F.min("t").over(span), "_before": F.first(buckets).over(span)})
    rows = rows.where(~F.col("_context"))
    value = lambda legend, column: F.struct(F.lit(legend).alias("legend"), column.alias("value"))
    gauges = rows.select(F.inline(F.array(value("Latest Latency", latest), *(value(f"Average Latency ({m}m)", F.col(f"_mean{m}")) for m in MEAN_MINUTES))),
                         "series", "ts")
    rate = lambda i: extrapolated_rate(F.col(f"b{i}") - F.col("_before")[i], F.col("_before")[i], F.col("t"), F.col("_from"), F.col("_n"), RANGE_SECONDS)
    rates = rows.where("_n >= 2").select("series", "ts", F.array(*[
        F.struct(F.lit(float(bound)).alias("le"), rate(i).alias("rate")) for i, bound in enumerate(BOUNDS)]).alias("b"))
    percentiles = quantiles_of_buckets(rates, ["series", "ts"], QUANTILES, TOLERANCE)
    legend = F.concat(F.round(100 * F.col("q")).cast("int").cast("string"), F.lit("th Percentile (5m)"))
    columns = ["legend", "series", "ts", "value"]
    return gauges.select(*columns).unionByName(percentiles.withColumn("legend", legend).select(*columns))


def overall_curves(ticks: DataFrame, step_us: int = SCRAPE_STEP_US) -> DataFrame:
    """The same columns for the extremes and the spread across all series, at each scrape of any of them.

    A series that ended still counts for the length of the range."""
    gauges = ["min_us", "max_us", "spread_s"]
    seen = ticks.select("ts", *gauges, F.lit(1).alias("scraped"))
    last = ticks.groupBy("series").agg(F.max_by(F.struct("ts", *gauges), "ts").alias("_last")).select("_last.*")
    end = F.unix_micros("ts")
    after = (last.withColumn("_tick", F.explode(ticks_between(end + 1, end + RANGE_SECONDS * US - 1, step_us)))
             .select(F.timestamp_micros("_tick").alias("ts"), *gauges, F.lit(0).alias("scraped")))
    found = (seen.unionByName(after).groupBy("ts")
             .agg((F.min("min_us") / F.lit(float(US))).alias("low"), (F.max("max_us") / F.lit(float(US))).alias("high"),
                  F.stddev_pop("spread_s").alias("spread"), F.sum("scraped").alias("scraped")).where("scraped > 0"))
    curves = F.array(*[F.struct(F.lit(legend).alias("legend"), F.col(name).alias("value"))
                       for legend, name in (("Min Latency", "low"), ("Max Latency", "high"), ("Stddev Latency", "spread"))])
    return found.select(F.inline(curves), F.lit(None).cast("string").alias("series"), "ts").select("legend", "series", "ts", "value")
