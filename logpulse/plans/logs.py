"""Reports over the landed syslog and processed topics (``topic_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import logstats as ls
from logpulse.operators import records as rec
from logpulse.session import use_utc, work_dir
from logpulse.sources.sinks import SOURCE_KEY, append_to_store
from logpulse.sources.tables import read_table
from logpulse.sources.topics import once_per_record


def _records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "topic_records")


def structured_syslog(spark: SparkSession, base: str) -> DataFrame:
    """Scenario 1 documents for every distinct syslog record (batch form)."""
    return once_per_record(rec.structure_syslog(_records(spark, base)))


def host_log_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per host and hour: syslog lines and bytes."""
    return ls.host_log_volume(_records(spark, base))


def log_throughput_per_second(spark: SparkSession, base: str) -> DataFrame:
    """Messages and bytes per second of broker time."""
    return ls.log_throughput(_records(spark, base))


def top_hosts_by_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the ten hosts with the most syslog lines."""
    return ls.top_hosts_by_volume(_records(spark, base), 10)


def ingest_lag_by_host(spark: SparkSession, base: str) -> DataFrame:
    """Per host, how far broker times trail or lead header times."""
    return ls.ingest_lag_by_host(_records(spark, base))


def heartbeat_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Hosts whose heartbeat lines stopped for more than 20 minutes."""
    return ls.heartbeat_gaps(_records(spark, base), 1200.0)


def approx_distinct_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Per day, an estimate of the number of distinct hosts that logged."""
    return ls.approx_distinct_hosts(_records(spark, base))


def delimited_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Syslog records the one-column delimited read skips (they hold a comma)."""
    return rec.delimited_rejects(_records(spark, base))


def parser_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Syslog lines on which the three scenario parsers disagree."""
    return rec.parser_disagreements(_records(spark, base))


def invalid_header_times(spark: SparkSession, base: str) -> DataFrame:
    """Syslog lines whose first token is not an ISO time with a UTC offset."""
    return rec.invalid_header_times(_records(spark, base))


def json_quarantine(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Processed-topic records that are not one valid JSON object.

    Those that the Parquet folder ``table`` does not hold yet are appended to it,
    and its content is returned.  By default it is a new one in the shared work
    folder."""
    table = table or work_dir(spark, "quarantine")
    bad = once_per_record(rec.quarantined(rec.processed_records(_records(spark, base))))
    append_to_store(bad, "parquet", {"path": table}, SOURCE_KEY)
    return spark.read.parquet(table)


def decoded_processed(spark: SparkSession, base: str) -> DataFrame:
    """Valid processed-topic records decoded to their three fields (batch form)."""
    return once_per_record(rec.decode_processed(rec.processed_records(_records(spark, base))))


def collection_field_census(spark: SparkSession, base: str) -> DataFrame:
    """Field names of processed-topic documents with how many carry each."""
    return rec.field_census(rec.processed_records(_records(spark, base)))


def host_silence_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Hosts that logged nothing for more than an hour."""
    return ls.host_silence_gaps(_records(spark, base), 3600.0)


def parser_loss_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per pipeline parser: records kept and records with empty fields."""
    return rec.parser_loss_summary(_records(spark, base))
