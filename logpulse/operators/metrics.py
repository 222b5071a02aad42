"""Operations on scraped exporter metrics: ``metric, series, instance, le, ts, value``.

A time series is one ``(metric, series, instance, le)`` (``le`` only set for
histogram buckets; grouping treats its nulls as equal).  Scrapes can repeat a
row; ``unique_samples`` keeps one sample per series and time, the largest value
when copies disagree.

Ordered work (previous/next sample, trailing ranges) is windowed per series and
time chunk, never per series alone, so a long or dominant series is spread over
many tasks (see ``logpulse.operators.series``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.delivery import INF, LATENCY_BUCKETS, QUANTILES
from logpulse.operators.series import (DAY_US, HOUR_US, ticks_between, time_chunk, with_next,
                                       with_overlap_chunks, with_previous)

SERIES_KEY = ["metric", "series", "instance", "le"]
SCRAPE_STEP_US = 15_000_000
COUNTER_SUFFIX_PATTERN = r"(_total|_bucket|_sum|_count)$"
BUCKET_METRIC = "message_processing_latency_seconds_bucket"
COUNT_METRIC = "message_processing_latency_seconds_count"
LATEST_METRIC = "latest_message_latency_seconds"
# Dashboard panels across series: panel name, gauge metric, aggregate.
CROSS_SERIES_PANELS = (
    ("min", "min_message_latency_seconds", "min"),
    ("max", "max_message_latency_seconds", "max"),
    ("stddev", "stddev_message_latency_seconds", "stddev_pop"),
)


def unique_samples(samples: DataFrame) -> DataFrame:
    """One row per time series and ``ts``; the largest value wins among copies."""
    return (samples.groupBy(*SERIES_KEY, "ts").agg(F.max("value").alias("value"))
            .withColumn("t", F.unix_micros("ts")))


def window_select(samples: DataFrame, metric: str, end=None, span_seconds: float = 900.0) -> DataFrame:
    """Rows of one metric with ``end - span <= ts <= end`` (copies kept).

    Without ``end`` the range ends at the metric's latest sample (a scalar
    subquery, evaluated by Spark, not on the driver)."""
    picked = samples.where(F.col("metric") == metric)
    end_ts = (F.lit(end).cast("timestamp") if end is not None
              else picked.select(F.max("ts")).scalar())
    start_ts = F.timestamp_micros(F.unix_micros(end_ts) - F.lit(int(round(span_seconds * 1_000_000))))
    return (picked.where(F.col("ts").between(start_ts, end_ts))
            .select("metric", "series", "instance", "le", "ts", "value"))


def last_values(samples: DataFrame) -> DataFrame:
    """Each time series reduced to its latest sample (largest value among copies)."""
    return (samples.groupBy(*SERIES_KEY)
            .agg(F.max_by(F.struct("ts", "value"), F.struct("ts", "value")).alias("_last"))
            .select(*SERIES_KEY, "_last.ts", "_last.value"))


def resample_on_grid(samples: DataFrame, step_us: int = SCRAPE_STEP_US, chunk_us: int = DAY_US) -> DataFrame:
    """Each time series on a regular grid, carrying the latest value forward.

    A sample covers the ticks from itself up to (not including) the next sample,
    so every tick is produced by exactly one sample: an as-of join without a
    join.  The last sample only covers a tick at its own time.
    """
    s = unique_samples(samples)
    s = with_next(s, SERIES_KEY, ["t"], time_chunk("t", chunk_us), ["t"])
    last = F.coalesce(F.col("next_t") - 1, F.col("t"))
    return (s.select(*SERIES_KEY, "value", F.explode(ticks_between(F.col("t"), last, step_us)).alias("_tick"))
            .select(*SERIES_KEY, F.timestamp_micros("_tick").alias("ts"), "value"))


def moving_average(samples: DataFrame, metric: str = LATEST_METRIC, spans_minutes: Sequence[int] = (5, 10, 15),
                   chunk_us: int = DAY_US) -> DataFrame:
    """``series, instance, ts, span_minutes, avg_value``: plain trailing means over
    ``[ts - span, ts]`` at every sample of one gauge."""
    s = unique_samples(samples.where(F.col("metric") == metric))
    widest = max(spans_minutes) * 60_000_000
    s = with_overlap_chunks(s, "t", chunk_us, widest)
    base = Window.partitionBy(*SERIES_KEY, "_chunk").orderBy("t")
    avgs = {f"_a{m}": F.avg("value").over(base.rangeBetween(-m * 60_000_000, 0)) for m in spans_minutes}
    out = s.withColumns(avgs).where(~F.col("_context"))
    pairs = F.array(*[F.struct(F.lit(m).alias("span_minutes"), F.col(f"_a{m}").alias("avg_value"))
                      for m in spans_minutes])
    return out.select("series", "instance", "ts", F.inline(pairs))


def counter_rates(samples: DataFrame, span_seconds: int = 300, chunk_us: int = DAY_US,
                  metric_filter=None) -> DataFrame:
    """Per-second increase of every counter series over a trailing range, at each
    sample: reset-corrected, then extrapolated towards the range ends as a
    Prometheus 2.x ``rate()`` does (range closed at both ends).

    ``delta`` is last minus first plus, at each decrease inside the range, the
    value before it.  With ``head``/``tail`` the distances from the outer samples
    to the range ends: ``head`` is capped at ``covered * first / delta`` when
    ``delta > 0``, and each becomes ``gap / 2`` when at least ``1.1 * gap``.
    """
    span_us = span_seconds * 1_000_000
    counters = samples.where(F.col("metric").rlike(COUNTER_SUFFIX_PATTERN))
    if metric_filter is not None:
        counters = counters.where(metric_filter)
    s = with_overlap_chunks(unique_samples(counters), "t", chunk_us, span_us)
    w = Window.partitionBy(*SERIES_KEY, "_chunk").orderBy("t")
    prev = F.lag("value").over(w)
    s = s.withColumn("_reset", F.when(F.col("value") < prev, prev).otherwise(F.lit(0.0)))
    r = w.rangeBetween(-span_us, 0)
    s = s.withColumns({
        "_n": F.count(F.lit(1)).over(r),
        "_first": F.first("value").over(r),
        "_t_first": F.min("t").over(r),
        "_resets": F.sum("_reset").over(r) - F.first("_reset").over(r),
    }).where(~F.col("_context") & (F.col("_n") >= 2))
    delta = F.col("value") - F.col("_first") + F.col("_resets")
    rate = extrapolated_rate(delta, F.col("_first"), F.col("t"), F.col("_t_first"), F.col("_n"), span_seconds)
    return s.select("metric", "series", "instance", "le", "ts", rate.alias("rate"))


def extrapolated_rate(delta: Column, first: Column, t: Column, t_first: Column, n: Column, span_seconds: int) -> Column:
    """Per-second rate of a counter that grew by ``delta`` over ``n`` samples from ``t_first`` to ``t``,
    carried on towards the start of the range; see ``counter_rates``."""
    covered = (t - t_first) / F.lit(1e6)
    gap = covered / (n - 1)
    head = (t_first - (t - F.lit(span_seconds * 1_000_000))) / F.lit(1e6)
    head = F.when(delta > 0, F.least(head, covered * first / delta)).otherwise(head)
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    return delta * (covered + head) / covered / F.lit(float(span_seconds))


def bucket_quantiles(samples: DataFrame, qs: Sequence[float] = QUANTILES, span_seconds: int = 300) -> DataFrame:
    """``series, instance, ts, q, value``: latency percentiles estimated from bucket
    rates by linear interpolation inside the bucket that reaches the rank
    (``histogram_quantile`` over ``rate(..._bucket[5m])``).  A bucket without a
    bound cannot be placed and is ignored.

    The buckets of one scrape are gathered into a short array - its length is
    the exporter's fixed bucket count - and walked with array functions.
    """
    rates = counter_rates(samples, span_seconds, metric_filter=F.col("metric") == BUCKET_METRIC)
    rates = rates.where(F.col("le").isNotNull())
    grouped = rates.groupBy("series", "instance", "ts").agg(
        F.array_sort(F.collect_list(F.struct("le", "rate"))).alias("b"))
    return quantiles_of_buckets(grouped, ["series", "instance", "ts"], qs)


def quantiles_of_buckets(rows: DataFrame, by: Sequence[str], qs: Sequence[float] = QUANTILES, tolerance: float = 0.0) -> DataFrame:
    """``by..., q, value`` from rows with ``b``, their buckets ``(le, rate)`` in order of ``le``.

    A bucket reaches the rank when its rate is at most ``tolerance`` (relative)
    below it.  Rows without a +Infinity bucket give none."""
    n = F.size("b")
    prev = F.concat(F.array(F.struct(F.lit(0.0).alias("le"), F.lit(0.0).alias("rate"))),
                    F.slice("b", 1, n - 1))
    steps = F.zip_with("b", prev, lambda cur, p: F.struct(cur["le"].alias("le"), cur["rate"].alias("rate"),
                                                          p["le"].alias("lower"), p["rate"].alias("below")))
    total = F.try_element_at(F.filter("b", lambda x: x["le"] == F.lit(INF)), F.lit(1))["rate"]
    finite_top = F.array_max(F.transform(F.filter("b", lambda x: x["le"] != F.lit(INF)), lambda x: x["le"]))
    g = rows.select(*by, steps.alias("steps"), total.alias("total"),
                    finite_top.alias("top")).where(F.col("total").isNotNull())
    g = g.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).withColumn("rank", F.col("q") * F.col("total"))
    hit = F.try_element_at(F.filter("steps", lambda s: s["rate"] >= F.col("rank") * F.lit(1 - tolerance)), F.lit(1))
    g = g.withColumn("_hit", hit)
    interp = F.col("_hit.lower") + (F.col("_hit.le") - F.col("_hit.lower")) * \
        (F.col("rank") - F.col("_hit.below")) / (F.col("_hit.rate") - F.col("_hit.below"))
    value = (F.when(F.col("total") == 0, F.lit(None).cast("double"))
             .when(F.col("_hit.le") == F.lit(INF), F.col("top"))
             .otherwise(interp))
    return g.select(*by, "q", value.alias("value"))


def cross_series_aggregates(samples: DataFrame, start, end, lookback_seconds: int = 300,
                            step_us: int = SCRAPE_STEP_US, chunk_us: int = DAY_US) -> DataFrame:
    """``ts, panel, value`` at every dashboard instant in ``[start, end]``.

    At instant t each time series contributes its latest sample with
    ``t - lookback < ts <= t``.  Each sample is expanded to the instants it
    answers (until the next sample or the end of the lookback, at most
    ``lookback / step`` instants), then instants are aggregated.
    """
    wanted = [m for _, m, _ in CROSS_SERIES_PANELS]
    lb = lookback_seconds * 1_000_000
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    lo, hi = F.unix_micros(first), F.unix_micros(last)
    reach = F.col("ts").between(first - F.make_dt_interval(secs=F.lit(lookback_seconds)), last)
    s = unique_samples(samples.where(F.col("metric").isin(*wanted) & reach))
    s = with_next(s, SERIES_KEY, ["t"], time_chunk("t", chunk_us), ["t"])
    until = F.least(F.coalesce(F.col("next_t"), F.col("t") + lb), F.col("t") + lb) - 1
    ticks = s.select("metric", "value", F.explode(ticks_between(F.col("t"), until, step_us)).alias("_tick"))
    ticks = ticks.where(F.col("_tick").between(lo, hi))
    panel = F.when(F.lit(False), F.lit(None))
    for name, metric, _ in CROSS_SERIES_PANELS:
        panel = panel.when(F.col("metric") == metric, F.lit(name))
    agg = ticks.groupBy("_tick").agg(*[
        getattr(F, fn)(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
        for name, metric, fn in CROSS_SERIES_PANELS
    ], *[F.count(F.when(F.col("metric") == metric, 1)).alias(f"_n_{name}") for name, metric, _ in CROSS_SERIES_PANELS])
    pairs = F.array(*[F.struct(F.lit(name).alias("panel"), F.col(name).alias("value"), F.col(f"_n_{name}").alias("n"))
                      for name, _, _ in CROSS_SERIES_PANELS])
    return (agg.select(F.timestamp_micros("_tick").alias("ts"), F.inline(pairs))
            .where(F.col("n") > 0).select("ts", "panel", "value"))


def scrape_gaps(samples: DataFrame, max_gap_seconds: float = 22.5, chunk_us: int = DAY_US) -> DataFrame:
    """``series, instance, gap_start, gap_end, gap_s`` for consecutive scrape
    instants of an exporter instance more than ``max_gap_seconds`` apart."""
    instants = samples.select("series", "instance", "ts").distinct().withColumn("t", F.unix_micros("ts"))
    s = with_previous(instants, ["series", "instance"], ["t"], time_chunk("t", chunk_us), ["t", "ts"])
    gap = (F.col("t") - F.col("prev_t")) / F.lit(1e6)
    return (s.where(gap > max_gap_seconds)
            .select("series", "instance", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_s")))


def exporter_restarts(samples: DataFrame, metric: str = "messages_sent_total", chunk_us: int = DAY_US) -> DataFrame:
    """``series, instance, samples, resets``: drops of a counter between
    consecutive samples, each a restart of the exporter process."""
    s = unique_samples(samples.where(F.col("metric") == metric))
    s = with_previous(s, SERIES_KEY, ["t"], time_chunk("t", chunk_us), ["value"])
    return s.groupBy("series", "instance").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") < F.col("prev_value")).alias("resets"))


def histogram_integrity(samples: DataFrame, bounds: Sequence[float] = LATENCY_BUCKETS) -> DataFrame:
    """``series, instance, ts, problem`` for every inconsistent histogram scrape:
    ``decreasing`` (a bucket below a bucket of smaller bound), ``missing_bucket``
    (an expected bound absent) or ``count_mismatch`` (_count differs from the
    +Infinity bucket).  Bucket rows without a bound take part in no check but
    still make their scrape a histogram scrape."""
    expected = [float(b) for b in bounds] + [INF]
    s = unique_samples(samples.where(F.col("metric").isin(BUCKET_METRIC, COUNT_METRIC)))
    is_bucket = (F.col("metric") == BUCKET_METRIC) & F.col("le").isNotNull()
    scrape = s.groupBy("series", "instance", "ts").agg(
        F.array_sort(F.collect_list(F.when(is_bucket, F.struct("le", "value")))).alias("b"),
        F.max(F.when(F.col("metric") == COUNT_METRIC, F.col("value"))).alias("count_value"))
    running = F.aggregate(
        "b", F.struct(F.lit(None).cast("double").alias("top"), F.lit(False).alias("bad")),
        lambda acc, x: F.struct(F.greatest(acc["top"], x["value"]).alias("top"),
                                (acc["bad"] | F.coalesce(x["value"] < acc["top"], F.lit(False))).alias("bad")))
    les = F.transform("b", lambda x: x["le"])
    missing = F.size(F.array_except(F.array(*[F.lit(b) for b in expected]), les)) > 0
    inf_value = F.try_element_at(F.filter("b", lambda x: x["le"] == F.lit(INF)), F.lit(1))["value"]
    mismatch = F.coalesce(F.col("count_value") != inf_value, F.lit(False))
    problems = F.array_compact(F.array(
        F.when(running["bad"], F.lit("decreasing")),
        F.when(missing, F.lit("missing_bucket")),
        F.when(mismatch, F.lit("count_mismatch"))))
    return scrape.select("series", "instance", "ts", F.explode(problems).alias("problem"))


def hourly_rollup(samples: DataFrame, chunk_us: int = DAY_US) -> DataFrame:
    """One row per time series and UTC hour: ``samples, min_value, max_value, mean_value,
    last_value`` and, for counters, their ``increase``.

    Each sample adds what its counter grew since the previous one, in whatever hour
    that lies; after a restart it adds its own value.  The increases of all hours
    thus add up to that of the whole time series."""
    s = with_previous(unique_samples(samples), SERIES_KEY, ["t"], time_chunk("t", chunk_us), ["value"])
    grown = (F.when(F.col("prev_value").isNull(), 0.0).when(F.col("value") < F.col("prev_value"), F.col("value"))
             .otherwise(F.col("value") - F.col("prev_value")))
    return (s.groupBy(*SERIES_KEY, F.timestamp_micros(time_chunk("t", HOUR_US)).alias("hour"))
            .agg(F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.avg("value").alias("mean_value"), F.max_by("value", "t").alias("last_value"),
                 F.sum(F.when(F.col("metric").rlike(COUNTER_SUFFIX_PATTERN), grown)).alias("increase")))
