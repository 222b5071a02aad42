"""Dashboard and health reports over scraped exporter metrics (``metric_samples``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import metrics as m
from logpulse.session import use_utc
from logpulse.sources.tables import read_table

# Dashboard time range of the sample data, and a default end for the window pick.
DASHBOARD_START = "2026-02-02 00:00:00"
DASHBOARD_END = "2026-02-09 23:59:59.999999"


def _samples(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "metric_samples")


def metric_window_select(spark: SparkSession, base: str, metric: str = m.LATEST_METRIC,
                         end: str | None = None, span_seconds: float = 900.0) -> DataFrame:
    """One metric's samples over a trailing range ending at ``end`` (by default
    its latest sample: the dashboard's "last 15 minutes")."""
    return m.window_select(_samples(spark, base), metric, end, span_seconds)


def resample_metrics_on_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every scraped series on a regular 15 s grid, latest value carried forward."""
    return m.resample_on_grid(_samples(spark, base))


def latency_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 5, 10 and 15 minute means of the latest-latency gauge."""
    return m.moving_average(_samples(spark, base))


def counter_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-second increase of every counter series over a trailing 5 minutes."""
    return m.counter_rates(_samples(spark, base))


def latency_percentiles_5m(spark: SparkSession, base: str) -> DataFrame:
    """50th, 95th and 99th latency percentiles from 5-minute bucket rates."""
    return m.bucket_quantiles(_samples(spark, base))


def cross_series_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Min, max and population spread of the extreme and spread gauges across series."""
    return m.cross_series_aggregates(_samples(spark, base), DASHBOARD_START, DASHBOARD_END)


def last_metric_values(spark: SparkSession, base: str) -> DataFrame:
    """Every scraped series reduced to its last value."""
    return m.last_values(_samples(spark, base))


def scrape_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Missed scrapes: more than 1.5 intervals without a sample."""
    return m.scrape_gaps(_samples(spark, base))


def exporter_restarts(spark: SparkSession, base: str) -> DataFrame:
    """Exporter restarts per instance, seen as drops of the sent counter."""
    return m.exporter_restarts(_samples(spark, base))


def histogram_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Scraped latency histograms that decrease, miss a bucket or disagree with _count."""
    return m.histogram_integrity(_samples(spark, base))


def hourly_metric_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Scraped series condensed to one row per hour, for long-term keeping."""
    return m.hourly_rollup(_samples(spark, base))
