"""Continuous probe matching and exporter state.

``start_probe_matching`` is the streaming form of ``probe_outcomes``: an
event-time left outer interval join of probes to sightings, followed by a
per-probe ``min``.  Watermarks on both inputs bound the join state; Spark holds
a probe until its deadline plus the allowed document lateness has passed and
then emits its outcome exactly once (append mode), found or lost.

``start_running_metrics`` merges each micro-batch of outcomes into one state row
per series with built-in aggregates.  The merge does not depend on arrival order,
so the final state equals the ordered batch replay, and the outcomes of one series
are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.probes import may_carry_probe, probe_id
from logpulse.operators.delivery import DEADLINE_SECONDS, US
from logpulse.operators.exporter import spread
from logpulse.sources.sinks import batch_path, path_exists, run_stream, write_batch

OUTCOME_COLUMNS = ["probe_id", "series", "sent_at", "observed_at", "latency_us"]
STATE_COLUMNS = ["series", "sent_total", "stored_total", "not_found_total", "latest_s", "min_s", "max_s", "spread_s"]
SUMMARY = ["series", "sent", "stored", "last", "low", "high"]


def probe_outcome_stream(probes: DataFrame, docs: DataFrame, deadline_s: float = DEADLINE_SECONDS,
                         doc_lateness: str = "7 days", probe_lateness: str = "7 days") -> DataFrame:
    """Streaming outcomes ``probe_id, series, sent_at, observed_at, latency_us``.

    Rows further behind the newest one than the lateness are dropped, so it must
    cover how far both inputs are out of order.  Only documents that carry a probe
    advance time on their side.
    """
    p = probes.select("probe_id", "series", "sent_at").withWatermark("sent_at", probe_lateness)
    s = (docs.withWatermark("stored_at", doc_lateness)
         .where(may_carry_probe(F.col("content")))
         .select(F.col("series").alias("doc_series"), probe_id(F.col("content")).alias("doc_probe"), "stored_at")
         .where(F.col("doc_probe").isNotNull() & F.col("stored_at").isNotNull())
         # Copies stored at the same instant cannot change the earliest sighting.
         .dropDuplicatesWithinWatermark(["doc_series", "doc_probe", "stored_at"]))
    cond = F.expr(f"series = doc_series AND probe_id = doc_probe AND stored_at >= sent_at "
                  f"AND stored_at <= sent_at + INTERVAL {int(deadline_s * 1_000_000)} MICROSECONDS")
    joined = p.join(s, cond, "leftOuter")
    out = joined.groupBy("probe_id", "series", "sent_at").agg(F.min("stored_at").alias("observed_at"))
    return out.withColumn("latency_us", F.unix_micros("observed_at") - F.unix_micros("sent_at"))


def outcome_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*OUTCOME_COLUMNS), path, batch_id)
    return write


def start_probe_matching(probes: DataFrame, docs: DataFrame, sink: str, checkpoint: str,
                         deadline_s: float = DEADLINE_SECONDS, trigger: dict | None = None,
                         doc_lateness: str = "7 days", probe_lateness: str = "7 days") -> StreamingQuery:
    """Write every probe's outcome once its deadline (plus lateness) has passed."""
    stream = probe_outcome_stream(probes, docs, deadline_s, doc_lateness, probe_lateness)
    return run_stream(stream, outcome_batch_writer(sink), checkpoint, trigger)


def merged_state(summaries: DataFrame) -> DataFrame:
    """One summary per series from any number of them, with built-in aggregates only.

    A summary counts outcomes and holds the last found probe (time, ID, latency) and
    the positive extremes of all others; a single outcome is one too.  The latency of
    every last probe but the very last joins the extremes.  The result does not depend
    on how outcomes are spread over summaries or tasks, nor on their order.
    """
    last = (summaries.groupBy("series").agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored"), F.max("last").alias("_last")))
    ended = F.when((F.col("last") != F.col("_last")) & (F.col("last.us") > 0), F.col("last.us"))
    extremes = (summaries.join(last.select("series", "_last"), "series")
                .groupBy("series").agg(F.min(F.least("low", ended)).alias("low"), F.max(F.greatest("high", ended)).alias("high")))
    return last.join(extremes, "series").select("series", "sent", "stored", F.col("_last").alias("last"), "low", "high")


def outcome_summaries(outcomes: DataFrame) -> DataFrame:
    """Each probe outcome as a summary of its own."""
    found = F.col("observed_at").isNotNull()
    last = F.struct(F.unix_micros("observed_at").alias("t"), F.col("probe_id").alias("id"), F.col("latency_us").alias("us"))
    none = F.lit(None).cast("long")
    return outcomes.select("series", F.lit(1).cast("long").alias("sent"), found.cast("long").alias("stored"),
                           F.when(found, last).alias("last"), none.alias("low"), none.alias("high"))


def exporter_state(state: DataFrame) -> DataFrame:
    """A summary's counters and gauges beside it, as the exporter shows them."""
    zero, us = F.lit(0), F.lit(float(US))
    latest = F.coalesce("last.us", zero)
    positive = F.when(latest > 0, latest)
    return state.select(
        "series", F.col("sent").alias("sent_total"), F.col("stored").alias("stored_total"), (F.col("sent") - F.col("stored")).alias("not_found_total"),
        (latest / us).alias("latest_s"), (F.coalesce(F.least("low", positive), zero) / us).alias("min_s"),
        (F.coalesce(F.greatest("high", positive), zero) / us).alias("max_s"),
        F.when(F.col("last").isNull(), 0.0).otherwise(spread(F.coalesce("low", zero), F.coalesce("high", zero), latest)).alias("spread_s"),
        F.struct(*SUMMARY).alias("summary"))


def state_batch_writer(path: str):
    """``foreachBatch`` function: the state after each micro-batch, one row per series.

    It continues from the state that the batch before left, so a retried batch
    gives the same rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, batch_path(path, batch_id - 1)
        summaries = outcome_summaries(batch)
        if path_exists(spark, before):
            summaries = summaries.unionByName(spark.read.parquet(before).select("summary.*"))
        write_batch(exporter_state(merged_state(summaries)), path, batch_id)

    return write


def start_running_metrics(outcomes: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each series' counters and gauges current; every micro-batch writes the
    state of all series (the highest batch holds the current values)."""
    return run_stream(outcomes, state_batch_writer(sink), checkpoint, trigger)
