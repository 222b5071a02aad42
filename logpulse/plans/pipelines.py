"""The pipelines run end to end over a folder of landed tables.

Each job streams the landed topic (every ``topic_records*.parquet`` file in the
folder, so files landed later are picked up by the same query), drains it with
``availableNow`` and returns the final content of its output table.  Outputs
and checkpoints go to a fresh folder under the cluster's checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logpulse.operators import collector as col
from logpulse.operators import delivery
from logpulse.operators import records as rec
from logpulse.session import use_utc, work_dir
from logpulse.sources.sinks import SOURCE_KEY, append_to_store, latest_per_key, path_exists, read_batched, write_text_archive
from logpulse.sources.tables import SCHEMAS, read_collection, read_table, stream_table
from logpulse.sources.topics import PROCESSED_TOPIC, SYSLOG_TOPIC, from_position, topic_records
from logpulse.streaming import metrics as sm
from logpulse.streaming import pipelines as sp


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def syslog_to_collection(spark: SparkSession, base: str, show: bool = True) -> DataFrame:
    """Scenario 1: stream syslog records, parse, append to the logs collection."""
    use_utc(spark)
    out = work_dir(spark, "logs")
    _await(sp.start_syslog_to_collection(stream_table(spark, base, "topic_records"), os.path.join(out, "logs"),
                                         os.path.join(out, "checkpoint"), show=show))
    return read_batched(spark, os.path.join(out, "logs"), sp.COLLECTION_COLUMNS)


def replay_topic_from_time(spark: SparkSession, base: str, start: str = "2026-02-05 00:00:00") -> DataFrame:
    """Scenario 1 from a chosen start (``earliest``, ``latest`` or a time), to catch up after an outage."""
    use_utc(spark)
    out = work_dir(spark, "replay-from")
    landed = topic_records(read_table(spark, base, "topic_records"), SYSLOG_TOPIC)
    records = from_position(topic_records(stream_table(spark, base, "topic_records"), SYSLOG_TOPIC), landed, start,
                            os.path.join(out, "start"))
    _await(sp.start_syslog_to_collection(records, os.path.join(out, "logs"), os.path.join(out, "checkpoint"), show=False))
    return read_batched(spark, os.path.join(out, "logs"), sp.COLLECTION_COLUMNS)


def ingest_and_measure_delivery(spark: SparkSession, base: str, start: str = "earliest", fmt: str = "parquet",
                                options: dict | None = None) -> DataFrame:
    """Stream every pipeline's raw lines into its collection, then match probes against what was written."""
    use_utc(spark)
    out = work_dir(spark, "ingest")
    pipes = read_table(spark, base, "pipelines")
    records = from_position(stream_table(spark, base, "pipeline_records"), read_table(spark, base, "pipeline_records"), start,
                            os.path.join(out, "start"), by=("series", "partition"))
    collections = os.path.join(out, "collections")
    _await(sp.start_pipeline_ingest(records, pipes, collections, os.path.join(out, "checkpoint"), fmt, options))
    docs = (read_collection(spark, os.path.join(collections, "*", "*"), fmt, options) if path_exists(spark, collections)
            else spark.createDataFrame([], SCHEMAS["stored_logs"]))
    return delivery.match_probes(delivery.probe_outcomes(read_table(spark, base, "probes"), docs))


def syslog_to_json_topic(spark: SparkSession, base: str, show: bool = True) -> DataFrame:
    """Scenario 2: stream syslog records, trim and parse, publish compact JSON."""
    use_utc(spark)
    out = work_dir(spark, "json-topic")
    _await(sp.start_syslog_to_json_topic(stream_table(spark, base, "topic_records"), os.path.join(out, "topic"),
                                         os.path.join(out, "checkpoint"), show=show))
    return read_batched(spark, os.path.join(out, "topic"), sp.TOPIC_COLUMNS)


def json_topic_to_collection(spark: SparkSession, base: str, on_error: str = "quarantine", start: str = "earliest") -> DataFrame:
    """Processed topic into the logs1 collection, invalid records quarantined.

    ``start`` is ``earliest``, ``latest`` or a time."""
    use_utc(spark)
    out = work_dir(spark, "logs1")
    landed = topic_records(read_table(spark, base, "topic_records"), PROCESSED_TOPIC)
    records = from_position(topic_records(stream_table(spark, base, "topic_records"), PROCESSED_TOPIC), landed, start,
                            os.path.join(out, "start"))
    _await(sp.start_json_topic_to_collection(records, os.path.join(out, "logs1"),
                                             os.path.join(out, "quarantine"), os.path.join(out, "checkpoint"),
                                             on_error))
    return read_batched(spark, os.path.join(out, "logs1"), sp.PROCESSED_COLUMNS)


def typed_log_table(spark: SparkSession, base: str) -> DataFrame:
    """The syslog topic streamed into a typed table, lines without a valid time set aside."""
    use_utc(spark)
    out = work_dir(spark, "typed")
    table = os.path.join(out, "table")
    _await(sp.start_typed_log_table(stream_table(spark, base, "topic_records"), table, os.path.join(out, "undated"),
                                    os.path.join(out, "checkpoint")))
    return read_batched(spark, table, sp.TYPED_COLUMNS)


def recover_rejected_records(spark: SparkSession, base: str, collection: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Repair the processed-topic records that are not valid JSON, as far as they still hold a log entry.

    Repaired ones are appended to the folder ``collection`` and the rest to
    ``quarantine``, by default new ones in the shared work folder; what these hold
    already is not stored again.  Returns every rejected record with its repair."""
    use_utc(spark)
    out = work_dir(spark, "recover")
    rec.recovered_records(read_table(spark, base, "topic_records")).write.parquet(os.path.join(out, "repairs"))
    rows = spark.read.parquet(os.path.join(out, "repairs"))
    append_to_store(rows.where("repair != 'none'").select(*sp.PROCESSED_COLUMNS), "parquet", {"path": collection or os.path.join(out, "logs1")}, SOURCE_KEY)
    append_to_store(rows.where("repair = 'none'").select(*sp.TOPIC_COLUMNS), "parquet", {"path": quarantine or os.path.join(out, "quarantine")}, SOURCE_KEY)
    return rows.select("partition", "offset", "repair", "TIMESTAMP", "HOSTNAME", "MESSAGE")


def syslog_split_to_json_topic(spark: SparkSession, base: str) -> DataFrame:
    """Scenario 3: standing SQL stream splitting lines on single spaces."""
    use_utc(spark)
    out = work_dir(spark, "split-topic")
    _await(sp.start_split_sql_stream(stream_table(spark, base, "topic_records"), os.path.join(out, "topic"),
                                     os.path.join(out, "checkpoint")))
    return read_batched(spark, os.path.join(out, "topic"), sp.TOPIC_COLUMNS)


def stream_fan_out(spark: SparkSession, base: str, show: bool = True) -> DataFrame:
    """One read of the syslog stream fanned out to collection, topic and console."""
    use_utc(spark)
    out = work_dir(spark, "fan-out")
    _await(sp.start_fan_out(stream_table(spark, base, "topic_records"), os.path.join(out, "logs1"),
                            os.path.join(out, "topic"), os.path.join(out, "checkpoint"), show=show))
    return read_batched(spark, os.path.join(out, "topic"), sp.TOPIC_COLUMNS)


def stream_log_throughput(spark: SparkSession, base: str) -> DataFrame:
    """Standing per-second syslog throughput meter, replays dropped."""
    use_utc(spark)
    out = work_dir(spark, "throughput")
    _await(sm.start_log_throughput(stream_table(spark, base, "topic_records"), os.path.join(out, "meter"),
                                   os.path.join(out, "checkpoint")))
    return latest_per_key(spark, os.path.join(out, "meter"), ["window_start"], sm.THROUGHPUT_COLUMNS)


def collector_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The collector: merge its sources, stamp each message with time and sender,
    publish the lines to the syslog topic and keep text and key-value archives.

    ``wire_messages`` holds the internal, UDP and TCP sources already merged; it is
    read once, and what was rendered then feeds the topic and both archives."""
    use_utc(spark)
    out = work_dir(spark, "collector")
    outbox, topic = os.path.join(out, "outbox"), os.path.join(out, "syslog")
    col.collected_lines(read_table(spark, base, "wire_messages")).write.parquet(outbox)
    lines = spark.read.parquet(outbox)
    lines.select("received_at", "value").write.parquet(topic)
    write_text_archive(lines, os.path.join(out, "messages"))
    write_text_archive(lines, os.path.join(out, "messages-kv"), value_col="kv")
    return spark.read.parquet(topic)
