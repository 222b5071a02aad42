"""What the syslog collector does with received messages: merge its sources,
stamp each message with a header, and render the key-value archive line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.formats import format_key_values, stamp_header

# The collector's sources, by transport.
TRANSPORTS = ("internal", "udp", "tcp")


def merge_sources(*sources: DataFrame) -> DataFrame:
    """Bag union of message sources by column name; nothing is filtered, so
    heartbeats and statistics lines pass through."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)


def split_by_transport(wire: DataFrame) -> list[DataFrame]:
    """The collector's internal, UDP and TCP sources, plus any other transport
    so that no message is lost."""
    t = F.col("transport")
    known = [wire.where(t == name) for name in TRANSPORTS]
    rest = wire.where(~t.isin(*TRANSPORTS) | t.isNull())
    return known + [rest]


def stamped_lines(messages: DataFrame) -> DataFrame:
    """``received_at, value``: each message as the ``TIME HOST TEXT`` line put on the topic."""
    return messages.select("received_at", stamp_header(F.col("received_at"), F.col("sender"), F.col("body")).alias("value"))


def kv_lines(messages: DataFrame) -> DataFrame:
    """``received_at, value``: each message as its key-value archive line."""
    return messages.select("received_at", format_key_values(F.col("received_at"), F.col("sender"), F.col("attrs")).alias("value"))


def collected_lines(messages: DataFrame) -> DataFrame:
    """``received_at, value, kv``: what topic and archives get of each message, rendered in one pass."""
    return messages.select(
        "received_at", stamp_header(F.col("received_at"), F.col("sender"), F.col("body")).alias("value"),
        format_key_values(F.col("received_at"), F.col("sender"), F.col("attrs")).alias("kv"))


def source_mix(messages: DataFrame) -> DataFrame:
    """``day, transport, messages, body_bytes, senders`` per UTC day and transport."""
    return messages.groupBy(F.to_date("received_at").alias("day"), "transport").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("long").alias("body_bytes"),
        F.countDistinct("sender").alias("senders"))
