"""Reports over what the collector received (``wire_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import collector as col
from logpulse.session import use_utc, work_dir
from logpulse.sources.sinks import write_text_archive
from logpulse.sources.tables import read_table


def _wire(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "wire_messages")


def kv_archive_lines(spark: SparkSession, base: str, archive: str | None = None) -> DataFrame:
    """Each received message as its key-value archive line.

    The lines are appended to the plain-text folder ``archive``, by default a
    new one in the shared work folder."""
    lines = col.kv_lines(_wire(spark, base))
    write_text_archive(lines, archive or work_dir(spark, "kv-archive"))
    return lines


def collector_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per day and transport: messages, body bytes and distinct senders."""
    return col.source_mix(_wire(spark, base))


def stamped_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each received message as the header-stamped line published to the topic."""
    return col.stamped_lines(col.merge_sources(*col.split_by_transport(_wire(spark, base))))
