"""Volume, lag and liveness reports over the syslog topic.

Every report first reduces each record to the few small columns it needs, then
drops landed copies by ``(partition, offset)``, so the de-duplicating shuffle
never carries the (multi-kilobyte) log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.parsing import LINE_PATTERN, header_time
from logpulse.operators.series import with_previous
from logpulse.sources.topics import SYSLOG_TOPIC, once_per_record, record_text, topic_records, value_text

HEARTBEAT_TEXT = "-- MARK --"


def _host(line):
    return F.regexp_extract(line, LINE_PATTERN, 2)


def _syslog(records: DataFrame) -> DataFrame:
    return topic_records(records, SYSLOG_TOPIC)


def host_log_volume(records: DataFrame) -> DataFrame:
    """``hostname, hour, lines, bytes, max_line_bytes`` per host and UTC hour.

    A line counts as its length in bytes plus one (the newline)."""
    rows = _syslog(records).where(F.col("value").isNotNull()).select(
        "partition", "offset",
        _host(record_text()).alias("hostname"),
        F.date_trunc("hour", "timestamp").alias("hour"),
        F.length("value").alias("size"))
    return (once_per_record(rows)
            .groupBy("hostname", "hour")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("size").cast("long") + 1).alias("bytes"),
                 F.max("size").cast("int").alias("max_line_bytes")))


def log_throughput(records: DataFrame, every: str = "second") -> DataFrame:
    """``window_start, messages, bytes, bytes_per_second`` per interval of broker time."""
    rows = _syslog(records).where(F.col("value").isNotNull()).select(
        "partition", "offset", F.date_trunc(every, "timestamp").alias("window_start"),
        F.length("value").alias("size"))
    seconds = {"second": 1, "minute": 60, "hour": 3600}[every]
    return (once_per_record(rows)
            .groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("size").cast("long") + 1).alias("bytes"))
            .withColumn("bytes_per_second", F.col("bytes").cast("double") / F.lit(float(seconds))))


def top_hosts_by_volume(records: DataFrame, n: int = 10) -> DataFrame:
    """``day, rank, hostname, lines``: the ``n`` busiest hosts of each UTC day,
    ties broken by host name.  Spark pushes the per-day limit below the shuffle
    (a partial top-n per task), so only candidate rows are exchanged."""
    rows = _syslog(records).where(F.col("value").isNotNull()).select(
        "partition", "offset", F.to_date("timestamp").alias("day"),
        _host(record_text()).alias("hostname"))
    counts = once_per_record(rows).groupBy("day", "hostname").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("day").orderBy(F.col("lines").desc(), F.col("hostname").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("day", F.col("rank").cast("int"), "hostname", "lines"))


def ingest_lag_by_host(records: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """``hostname, lines, min_lag_s, max_lag_s, late_lines``: broker time minus
    header time, over lines whose header time is valid."""
    text = value_text()
    rows = _syslog(records).select(
        "partition", "offset", "timestamp",
        header_time(F.regexp_extract(text, LINE_PATTERN, 1)).alias("header_at"),
        _host(text).alias("hostname"))
    rows = once_per_record(rows.where(F.col("header_at").isNotNull()))
    lag = ((F.unix_micros("timestamp") - F.unix_micros("header_at")) / F.lit(1e6))
    return (rows.withColumn("lag", lag).groupBy("hostname")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("lag").alias("min_lag_s"),
                 F.max("lag").alias("max_lag_s"),
                 F.count_if(F.col("lag") > late_after_s).alias("late_lines")))


def heartbeats(records: DataFrame) -> DataFrame:
    """``partition, offset, hostname, timestamp`` of every distinct heartbeat line
    (lines without the heartbeat text are dropped by a substring test before
    any parsing)."""
    text = value_text()
    rows = _syslog(records).where(F.col("value").cast("string").contains(HEARTBEAT_TEXT)).select(
        "partition", "offset", "timestamp",
        _host(text).alias("hostname"),
        F.rtrim(F.regexp_extract(text, LINE_PATTERN, 3)).alias("content"))
    return once_per_record(rows.where(F.col("content") == HEARTBEAT_TEXT).drop("content"))


def heartbeat_gaps(records: DataFrame, gap_seconds: float = 1200.0) -> DataFrame:
    """``hostname, gap_start, gap_end`` for consecutive heartbeats of a host more
    than ``gap_seconds`` apart (20 minutes by default)."""
    beats = heartbeats(records).withColumn("t", F.unix_micros("timestamp"))
    beats = with_previous(beats, keys=["hostname"], order=["t", "partition", "offset"],
                          chunk=F.col("t") - F.pmod(F.col("t"), F.lit(86_400_000_000)),
                          carry=["timestamp"])
    limit_us = F.lit(int(round(gap_seconds * 1_000_000)))
    return (beats.where((F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) > limit_us)
            .select("hostname", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end")))


def approx_distinct_hosts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, hosts_estimate``: HyperLogLog++ estimate of distinct hosts per UTC day.

    Copies of a record do not change a distinct count, so no de-duplication
    shuffle is needed; the sketch is merged map-side."""
    text = value_text()
    rows = _syslog(records).select(F.to_date("timestamp").alias("day"), _host(text).alias("hostname"))
    return rows.groupBy("day").agg(F.approx_count_distinct("hostname", rsd).cast("double").alias("hosts_estimate"))


def host_silence_gaps(records: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """``hostname, silent_from, silent_until, silence_s``: consecutive syslog
    lines of a host (by broker time) more than ``gap_seconds`` apart, whatever
    the line says - hosts that went quiet, heartbeats or not.

    Lines in one span of ``gap_seconds`` are never further apart than that, so
    only the first and last time of each span are kept and compared."""
    span = F.floor(F.unix_micros("timestamp") / F.lit(int(round(gap_seconds * 1_000_000))))
    spans = (_syslog(records).select("timestamp", _host(value_text()).alias("hostname"))
             .where(F.col("hostname").isNotNull()).groupBy("hostname", span.alias("span"))
             .agg(F.min("timestamp").alias("silent_until"), F.max("timestamp").alias("last")))
    before = F.lag("last").over(Window.partitionBy("hostname").orderBy("span"))
    silence = (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / F.lit(1e6)
    return (spans.withColumn("silent_from", before).withColumn("silence_s", silence).where(F.col("silence_s") > gap_seconds)
            .select("hostname", "silent_from", "silent_until", "silence_s"))
