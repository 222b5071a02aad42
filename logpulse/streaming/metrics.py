"""Continuous metric and volume streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.operators.metrics import LATEST_METRIC
from logpulse.sources.sinks import run_stream, write_batch
from logpulse.sources.topics import SYSLOG_TOPIC, topic_records

AVG_COLUMNS = ["series", "instance", "ts", "avg_value"]
THROUGHPUT_COLUMNS = ["window_start", "messages", "bytes", "bytes_per_second"]


def avg_over_time_stream(samples: DataFrame, metric: str = LATEST_METRIC, span_seconds: int = 300,
                         step_seconds: int = 15, lateness: str = "10 minutes") -> DataFrame:
    """Trailing ``span`` mean of one gauge at every ``step`` tick, per exporter.

    Repeated samples are first collapsed (largest value per series and time),
    then each sample is counted in every sliding window that ends on a tick
    within ``span`` after it.  A window ``[t - span, t]`` closes once the
    watermark passes it, and its tick is emitted exactly once (append mode).
    """
    unique = (samples.where(F.col("metric") == metric).withWatermark("ts", lateness)
              .groupBy("series", "instance", "le", "ts").agg(F.max("value").alias("value")))
    width = f"{span_seconds * 1_000_000 + 1} microseconds"
    w = unique.groupBy("series", "instance", F.window("ts", width, f"{step_seconds} seconds")).agg(
        F.avg("value").alias("avg_value"))
    tick = F.timestamp_micros(F.unix_micros("window.start") + F.lit(span_seconds * 1_000_000))
    return w.select("series", "instance", tick.alias("ts"), "avg_value")


def start_avg_over_time(samples: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                        **kwargs) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*AVG_COLUMNS), sink, batch_id)
    return run_stream(avg_over_time_stream(samples, **kwargs), write, checkpoint, trigger)


def throughput_stream(records: DataFrame, replay_lateness: str = "1 hour") -> DataFrame:
    """Syslog messages and bytes per second of broker time.

    Replayed copies of a record are dropped by ``(partition, offset)`` while
    the watermark allows them to arrive, and only then is a second closed.
    """
    rows = (topic_records(records, SYSLOG_TOPIC).where(F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", F.length("value").alias("size"))
            .withWatermark("timestamp", replay_lateness)
            .dropDuplicatesWithinWatermark(["partition", "offset"]))
    agg = rows.groupBy(F.window("timestamp", "1 second")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("size").cast("long") + 1).alias("bytes"))
    return agg.select(F.col("window.start").alias("window_start"), "messages", "bytes",
                      F.col("bytes").cast("double").alias("bytes_per_second"))


def start_log_throughput(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                         replay_lateness: str = "1 hour") -> StreamingQuery:
    """Standing throughput meter in update mode: every micro-batch writes the
    seconds it changed; the newest row per second is its current count."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*THROUGHPUT_COLUMNS), sink, batch_id)
    w = (throughput_stream(records, replay_lateness).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).outputMode("update"))
    return w.trigger(**(trigger or {"availableNow": True})).start()
