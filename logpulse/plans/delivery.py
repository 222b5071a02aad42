"""Probe delivery reports over ``probes`` and ``stored_logs``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators import dashboard, events, hops
from logpulse.operators import delivery as d
from logpulse.operators import exporter as ex
from logpulse.session import use_utc, work_dir
from logpulse.sources.sinks import append_to_store, read_store
from logpulse.sources.tables import read_table


def outcomes(spark: SparkSession, base: str, deadline_s: float = d.DEADLINE_SECONDS) -> DataFrame:
    use_utc(spark)
    return d.probe_outcomes(read_table(spark, base, "probes"), read_table(spark, base, "stored_logs"), deadline_s)


def match_probes(spark: SparkSession, base: str) -> DataFrame:
    """Earliest sighting of each probe within 10 s of sending, and its latency."""
    return d.match_probes(outcomes(spark, base))


def lost_probes(spark: SparkSession, base: str) -> DataFrame:
    """Probes not seen within 10 s, marked when they arrived later anyway."""
    return d.lost_probes(outcomes(spark, base))


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Probes that missed the deadline but were stored later: when, how late."""
    return d.late_deliveries(outcomes(spark, base))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Per series, probes stored more than once and the surplus copies."""
    return d.duplicate_deliveries(outcomes(spark, base))


def delivery_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per series, probes sent, stored within the deadline, and not found."""
    return d.delivery_counts(outcomes(spark, base))


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the exporter's cumulative latency histogram with sum and count."""
    return d.latency_histogram(outcomes(spark, base))


def latest_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the latency of the most recently found probe."""
    return d.latest_latency(outcomes(spark, base))


def latency_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the extremes of strictly positive latencies (0 when none)."""
    return d.latency_extremes(outcomes(spark, base))


def latency_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per series, mean, exact median, minimum and maximum found latency."""
    return d.latency_summary(outcomes(spark, base))


def exact_latency_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per series, exact 50th, 95th and 99th latency percentiles."""
    return d.exact_latency_percentiles(outcomes(spark, base))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per series, sketch-based 50th, 95th and 99th latency percentiles."""
    return d.approx_latency_quantiles(outcomes(spark, base))


def hourly_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per series and hour of sending: sent, found, lost, mean and max latency."""
    return d.hourly_delivery_report(outcomes(spark, base))


def scenario_latency_summary(spark: SparkSession, base: str) -> DataFrame:
    """The three pipeline scenarios compared: counts and latency summary."""
    return d.scenario_latency_summary(outcomes(spark, base), read_table(spark, base, "pipelines"))


def extract_probe_ids(spark: SparkSession, base: str) -> DataFrame:
    """Probe ID and claimed send time recovered from stored probe messages."""
    use_utc(spark)
    return d.extract_probe_ids(read_table(spark, base, "stored_logs"))


def running_probe_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Exporter counters and gauges of a series after each probe's outcome."""
    return ex.running_probe_metrics(outcomes(spark, base))


def latency_spread(spark: SparkSession, base: str) -> DataFrame:
    """The exporter's three-point spread gauge at every found probe."""
    return ex.latency_spread(outcomes(spark, base))


def probe_metrics_final(spark: SparkSession, base: str) -> DataFrame:
    """Every series' final exporter counters, gauges and latency histogram."""
    return ex.final_metrics(outcomes(spark, base))


def probe_metrics_scrape(spark: SparkSession, base: str) -> DataFrame:
    """The exporter's metric state sampled every 15 s per series."""
    return ex.scrape_metrics(outcomes(spark, base))


def daily_delivery_loss(spark: SparkSession, base: str) -> DataFrame:
    """Per series and day of sending: probes sent, lost and the loss ratio."""
    return d.daily_delivery_loss(outcomes(spark, base))


def collection_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Per series, documents stored more than once and their surplus copies."""
    use_utc(spark)
    return d.collection_duplicates(read_table(spark, base, "stored_logs"))


def store_lag_by_series(spark: SparkSession, base: str) -> DataFrame:
    """Per series, how long stored lines took from their header time to the store."""
    use_utc(spark)
    return d.store_lag_by_series(read_table(spark, base, "stored_logs"))


def delivery_outages(spark: SparkSession, base: str) -> DataFrame:
    """Outages of each pipeline: unbroken runs of lost probes."""
    return d.delivery_outages(outcomes(spark, base))


def message_kinds(spark: SparkSession, base: str) -> DataFrame:
    """Stored messages grouped by their text with numbers masked."""
    use_utc(spark)
    return d.message_kinds(read_table(spark, base, "stored_logs"))


def pipeline_stage_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline, latency split into header to broker and broker to store."""
    use_utc(spark)
    return hops.stage_lag(*(read_table(spark, base, name) for name in ("pipeline_records", "document_sources", "stored_logs")))


def lost_probe_hops(spark: SparkSession, base: str) -> DataFrame:
    """The hop at which each lost probe was lost."""
    return hops.lost_probe_hops(outcomes(spark, base), read_table(spark, base, "pipeline_records"))


def latency_under_load(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline and quarter hour, load beside probe latency."""
    return hops.latency_under_load(outcomes(spark, base), read_table(spark, base, "pipeline_records"))


def missing_document_repair(spark: SparkSession, base: str, collections: str | None = None, positions: str | None = None) -> DataFrame:
    """Restore the documents whose records never reached their collection.

    They are appended to the folder ``collections`` (``collection=NAME/run=N``) and
    their source positions to the folder ``positions``, by default new ones in the
    shared work folder.  What these hold from earlier runs counts as stored, so a
    second run with the same folders restores nothing.  Returns this run's documents.
    """
    use_utc(spark)
    out = work_dir(spark, "repair")
    collections, positions = collections or os.path.join(out, "collections"), positions or os.path.join(out, "document_sources")
    records, sources, docs, pipelines = (read_table(spark, base, name) for name in (
        "pipeline_records", "document_sources", "stored_logs", "pipelines"))
    sources, docs = sources.select("doc_id", "partition", "offset"), docs.select("doc_id", "series")
    earlier = read_store(spark, "parquet", {"path": collections})
    if earlier is not None:     # their own positions count, should an earlier run have ended before it noted them
        docs = docs.unionByName(earlier.select("doc_id", "series"))
        sources = sources.unionByName(earlier.select("doc_id", "partition", "offset"))
    run = os.path.basename(out)
    (hops.missing_documents(records, sources, docs, pipelines).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("collection", "run").parquet(collections))
    restored = spark.read.schema(hops.RESTORED_SCHEMA).parquet(collections)
    append_to_store(restored.select("doc_id", "partition", "offset"), "parquet", {"path": positions}, ["doc_id"])
    return restored.where(F.col("run") == run).select(*hops.RECORD_KEY, *hops.FIELDS)


def probes_to_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """All curves of the latency dashboard from raw probes: exporter, scraper and dashboard in one job.

    The exporter's state at each scrape is written once to the shared work folder."""
    folder = work_dir(spark, "dashboard")
    ex.state_at_ticks(outcomes(spark, base)).select(*dashboard.STATE_COLUMNS).write.parquet(folder)
    ticks = spark.read.parquet(folder)
    return dashboard.series_curves(ticks).unionByName(dashboard.overall_curves(ticks))


def windows_event_table(spark: SparkSession, base: str) -> DataFrame:
    """Windows events that were logged as quoted text, one row of fields for each."""
    return events.windows_events(read_table(spark, base, "stored_logs"))


def consolidate_collections(spark: SparkSession, base: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Move the documents of all pipelines into one store, one for each source record.

    The store is any Spark source that can be read and appended to, named by ``fmt``
    and connection ``options``; by default a new Parquet folder.  A repeated run adds
    only what the store lacks.  Returns the content of the store.
    """
    use_utc(spark)
    options = options or {"path": work_dir(spark, "consolidated")}
    rows = hops.one_per_source(read_table(spark, base, "stored_logs"), read_table(spark, base, "document_sources"))
    append_to_store(rows, fmt, options, ["doc_id"])
    return read_store(spark, fmt, options).select(*rows.columns)


def audit_stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Stored documents that differ from the line they were made from, or cannot be traced to one."""
    use_utc(spark)
    return hops.audit(*(read_table(spark, base, name) for name in ("stored_logs", "document_sources", "pipeline_records", "pipelines")))


def delivery_bundle(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Every delivery report from one probe-to-document join.

    The outcomes are computed once and written to ``<out>/outcomes`` (``out`` is
    a new folder on shared storage); each report then reads that table instead
    of repeating the join.  Returns report name -> DataFrame.
    """
    path = os.path.join(out, "outcomes")
    outcomes(spark, base).write.mode("errorifexists").parquet(path)
    o = spark.read.parquet(path)
    pipes = read_table(spark, base, "pipelines")
    return {
        "match_probes": d.match_probes(o), "lost_probes": d.lost_probes(o),
        "late_deliveries": d.late_deliveries(o), "duplicate_deliveries": d.duplicate_deliveries(o),
        "delivery_counts": d.delivery_counts(o), "latency_histogram": d.latency_histogram(o),
        "latest_latency": d.latest_latency(o), "latency_extremes": d.latency_extremes(o),
        "latency_summary": d.latency_summary(o), "exact_latency_percentiles": d.exact_latency_percentiles(o),
        "approx_latency_quantiles": d.approx_latency_quantiles(o),
        "hourly_delivery_report": d.hourly_delivery_report(o), "daily_delivery_loss": d.daily_delivery_loss(o),
        "scenario_latency_summary": d.scenario_latency_summary(o, pipes),
        "running_probe_metrics": ex.running_probe_metrics(o), "latency_spread": ex.latency_spread(o),
        "probe_metrics_final": ex.final_metrics(o), "probe_metrics_scrape": ex.scrape_metrics(o),
    }
