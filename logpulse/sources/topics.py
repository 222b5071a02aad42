"""Message topics: live Kafka topics or their landed copies.

A landed copy has the Kafka source's columns ``topic, partition, offset,
timestamp, key, value`` and may hold the same record more than once; a record is
identified by ``(partition, offset)`` within its topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.sources.sinks import path_exists

SYSLOG_TOPIC = "syslog"
PROCESSED_TOPIC = "SyslogProcessed"


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str, start: str = "latest",
               streaming: bool = True, max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic.  A fresh streaming query starts at ``start``
    (``latest`` skips what is already there, ``earliest`` replays it); later
    runs resume from their checkpoint.  ``max_offsets_per_trigger`` bounds each
    micro-batch and ``min_partitions`` splits a topic with few partitions over
    more tasks.  Needs the Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", start))
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.options(**(options or {})).load()


def from_position(stream: DataFrame, landed: DataFrame, start: str, saved: str, by: tuple[str, ...] = ("partition",)) -> DataFrame:
    """The records of ``stream`` from a start position on.

    ``start`` is ``earliest``, ``latest`` (only records that land from now on) or a
    time: each partition then starts at its lowest offset with a broker time at or
    after it.  The position is found in ``landed``, the same topic read as a table,
    and kept in the folder ``saved``, so a restarted query keeps it.
    """
    if start == "earliest":
        return stream
    if not path_exists(stream.sparkSession, saved):
        after = F.lit(False) if start == "latest" else F.col("timestamp") >= F.lit(start).cast("timestamp")
        first = F.coalesce(F.min(F.when(after, F.col("offset"))), F.max("offset") + 1)
        landed.groupBy(*by).agg(first.alias("first_offset")).write.parquet(saved)
    positions = stream.sparkSession.read.parquet(saved)
    return (stream.join(positions, list(by), "left").where(F.col("offset") >= F.coalesce("first_offset", F.lit(0)))
            .select(*stream.columns))


def value_text(value: str = "value"):
    """A record value as UTF-8 text; null when the bytes are not valid UTF-8, so
    malformed bytes never reach parsers, JSON writers or downstream stores."""
    return F.try_validate_utf8(F.col(value).cast("string"))


def record_text(value: str = "value"):
    """A record value as text; each part that is not UTF-8 reads as U+FFFD, so the rest of the line stays readable."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic from a landed copy (filter pushed to the scan)."""
    return records.where(F.col("topic") == topic)


def decode_envelope(records: DataFrame, keep_metadata: bool = True) -> DataFrame:
    """Key and value as text (null when not valid UTF-8); with ``keep_metadata`` also topic, partition, offset
    and the broker timestamp."""
    cols = [value_text("key").alias("key"), value_text("value").alias("value")]
    if keep_metadata:
        cols += [F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp")]
    return records.select(*cols)


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per ``(partition, offset)``.

    Landed copies of a record are identical rows, so the rows derived from them
    are identical too and a plain ``distinct`` over the caller's projection
    (which includes ``partition`` and ``offset``) removes exactly the copies.
    It runs as a hash aggregation with a map-side pre-aggregation, and callers
    project to the few columns they need first, so the shuffle carries only
    those."""
    return df.distinct()
