"""The three log pipelines as streaming jobs, plus the fan-out and replay jobs.

* Scenario 1: syslog topic -> regex parse -> ``logs`` collection.
* Scenario 2: syslog topic -> trim + regex -> JSON -> processed topic, and the
  processed topic -> JSON check -> ``logs1`` collection.
* Scenario 3: a standing SQL stream: syslog read as one delimited column,
  split on single spaces, JSON to the processed topic.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.jsonfmt import decode_record, is_json_object
from logpulse.operators.collector import kv_lines, stamped_lines
from logpulse.operators.events import typed_syslog
from logpulse.operators.hops import FIELDS, RECORD_KEY, document_id, parsed_records
from logpulse.operators.records import decode_processed, structure_syslog, syslog_to_json
from logpulse.sources.sinks import (archive_batch_writer, console_writer, fan_out, keyed_batch_writer, new_keys,
                                    run_stream, topic_batch_writer, write_batch, write_collection, write_topic)
from logpulse.sources.files import read_log_lines
from logpulse.sources.topics import PROCESSED_TOPIC, topic_records, value_text

COLLECTION_COLUMNS = ["partition", "offset", "timestamp", "hostname", "content"]
PROCESSED_COLUMNS = ["partition", "offset", "TIMESTAMP", "HOSTNAME", "MESSAGE"]
TOPIC_COLUMNS = ["partition", "offset", "value"]
TYPED_COLUMNS = ["partition", "offset", "event_time", "hostname", "program", "pid", "message"]

# Scenario 3 as standing SQL.  The raw stream reads the topic as one delimited
# column: a line with a comma has too many columns and is skipped.
RAW_STREAM_SQL = """
SELECT `partition`, `offset`, value
FROM (SELECT `partition`, `offset`, try_validate_utf8(CAST(value AS STRING)) AS value
      FROM {records} WHERE topic = 'syslog')
WHERE value IS NULL OR NOT contains(value, ',')
"""
# Time is the first piece of SPLIT(value, ' '), host the second (splitting at
# most twice gives the same two pieces), and the message
# the rest of the line after both, trimmed of spaces, tabs, CR and LF.
PARSED_STREAM_SQL = r"""
SELECT `partition`, `offset`,
       to_json(named_struct(
         'TIMESTAMP', try_element_at(split(value, ' ', 3), 1),
         'HOSTNAME', try_element_at(split(value, ' ', 3), 2),
         'MESSAGE', CASE WHEN try_element_at(split(value, ' ', 3), 2) IS NOT NULL
                         THEN btrim(substring(value, length(try_element_at(split(value, ' ', 3), 1))
                                                     + length(try_element_at(split(value, ' ', 3), 2)) + 2),
                                    ' \t\r\n') END)) AS value
FROM {raw}
"""


def derived_stream(spark, name: str, sql: str) -> DataFrame:
    """A named standing query: ``sql`` over other named streams, registered as
    ``name`` so later statements can read from it."""
    df = spark.sql(sql)
    df.createOrReplaceTempView(name)
    return df


def start_syslog_to_collection(records: DataFrame, collection: str, checkpoint: str, show: bool = True,
                               trigger: dict | None = None) -> StreamingQuery:
    """Scenario 1: parse each syslog record with the regex parser and append it
    to the collection once (empty batches skipped, batches shown untruncated)."""
    return write_collection(structure_syslog(records), collection, checkpoint, show=show, trigger=trigger)


def start_syslog_to_json_topic(records: DataFrame, topic_path: str, checkpoint: str, bootstrap_servers: str | None = None,
                               show: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Scenario 2: trim and parse each syslog line, publish compact JSON to the
    processed topic with no key, and show each batch untruncated.  The source is
    read once for both."""
    publish = topic_batch_writer(PROCESSED_TOPIC, bootstrap_servers) if bootstrap_servers else keyed_batch_writer(topic_path)
    writers = [publish, console_writer()] if show else [publish]
    return run_stream(syslog_to_json(records, parser="trim_regex"), fan_out(*writers), checkpoint, trigger)


def processed_batch_writer(collection: str, quarantine: str, on_error: str = "quarantine"):
    """``foreachBatch`` function for the processed topic: valid JSON objects are
    decoded into the collection, invalid records go to the quarantine table
    (``on_error="quarantine"``) or stop the stream (``on_error="fail"``)."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select("partition", "offset", value_text().alias("value")).persist()
        try:
            checked = rows.withColumn("valid", F.col("value").isNotNull() & is_json_object(F.col("value")))
            checked = new_keys(checked, collection, batch_id).persist()
            bad = checked.where(~F.col("valid")).select(*TOPIC_COLUMNS)
            if on_error == "fail":
                first = bad.orderBy("partition", "offset").first()
                if first is not None:
                    raise ValueError(f"record {first['partition']}/{first['offset']} is not a JSON object")
            else:
                write_batch(new_keys(bad, quarantine, batch_id), quarantine, batch_id, sort_by=["partition", "offset"])
            write_batch(decode_processed(checked), collection, batch_id, sort_by=["partition", "offset"])
            checked.unpersist()
        finally:
            rows.unpersist()

    return write


def start_json_topic_to_collection(records: DataFrame, collection: str, quarantine: str, checkpoint: str,
                                   on_error: str = "quarantine", trigger: dict | None = None) -> StreamingQuery:
    """Sink the processed topic into the ``logs1`` collection."""
    processed = topic_records(records, PROCESSED_TOPIC).select("partition", "offset", "value")
    return run_stream(processed, processed_batch_writer(collection, quarantine, on_error), checkpoint, trigger)


def typed_batch_writer(table: str, quarantine: str):
    """``foreachBatch`` function for the typed log table: dated lines go to ``table``,
    in one folder per UTC date, the others with their text to ``quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.persist()
        try:
            dated = new_keys(rows.where("event_time IS NOT NULL").drop("line"), table, batch_id).withColumn("date", F.to_date("event_time"))
            write_batch(dated, table, batch_id, sort_by=["date", "event_time"], partition_by=["date"])
            undated = rows.where("event_time IS NULL").select("partition", "offset", F.col("line").alias("value"))
            write_batch(new_keys(undated, quarantine, batch_id), quarantine, batch_id)
        finally:
            rows.unpersist()

    return write


def start_typed_log_table(records: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse the syslog topic into a table with event times, programs and process IDs."""
    return run_stream(typed_syslog(records), typed_batch_writer(table, quarantine), checkpoint, trigger)


def start_split_sql_stream(records: DataFrame, topic_path: str, checkpoint: str,
                           bootstrap_servers: str | None = None, trigger: dict | None = None,
                           names: tuple[str, str, str] = ("syslog_records", "syslog_raw", "syslog_parsed"),
                           ) -> StreamingQuery:
    """Scenario 3: declare named streams with SQL and publish the derived one.

    ``syslog_raw`` is declared over the topic; ``syslog_parsed`` is derived from
    it with one output row per kept input row and written to the processed topic.
    """
    spark = records.sparkSession
    records_view, raw_view, parsed_view = names
    records.createOrReplaceTempView(records_view)
    derived_stream(spark, raw_view, RAW_STREAM_SQL.format(records=records_view))
    parsed = derived_stream(spark, parsed_view, PARSED_STREAM_SQL.format(raw=raw_view))
    return write_topic(parsed, PROCESSED_TOPIC, checkpoint, bootstrap_servers, topic_path, trigger)


def fan_out_batch_writer(collection: str, topic_path: str, show: bool = True):
    """``foreachBatch`` function sending one parsed batch to the topic, the
    collection and the console: the source is read once per micro-batch, and
    each sink write is repeatable."""
    to_topic = keyed_batch_writer(topic_path)
    to_collection = keyed_batch_writer(collection)
    writers = [
        lambda batch, batch_id: to_topic(batch.select(*TOPIC_COLUMNS), batch_id),
        lambda batch, batch_id: to_collection(
            batch.select("partition", "offset", decode_record(F.col("value")).alias("d"))
                 .select("partition", "offset", "d.*"), batch_id),
    ]
    if show:
        writers.append(lambda batch, batch_id: console_writer()(batch.select(*TOPIC_COLUMNS), batch_id))
    return fan_out(*writers)


def start_fan_out(records: DataFrame, collection: str, topic_path: str, checkpoint: str, show: bool = True,
                  trigger: dict | None = None) -> StreamingQuery:
    """One streaming query writing every parsed record to three sinks."""
    parsed = syslog_to_json(records, parser="trim_regex")
    return run_stream(parsed, fan_out_batch_writer(collection, topic_path, show), checkpoint, trigger)


def start_collector(messages: DataFrame, topic_path: str, archive_path: str, kv_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """The collector as a standing job: every micro-batch of received messages
    (internal, UDP and TCP sources already merged) is stamped once and sent to
    the syslog topic, the plain-text archive and the key-value archive.  Each
    sink write is repeatable, so a retried batch duplicates nothing."""
    def to_topic(batch: DataFrame, batch_id: int) -> None:
        write_batch(stamped_lines(batch), topic_path, batch_id)

    writers = fan_out(to_topic, archive_batch_writer(archive_path, stamped_lines),
                      archive_batch_writer(kv_path, kv_lines))
    return run_stream(messages, writers, checkpoint, trigger)


def start_pipeline_ingest(records: DataFrame, pipelines: DataFrame, collections: str, checkpoint: str,
                          fmt: str = "parquet", options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Parse the records of all monitored pipelines, each by its own parser, and
    append them to their collections, tables in the folder ``collections``.

    Documents carry ``doc_id``, ``series`` and ``stored_at`` (the broker time), so
    the delivery reports can read them.  ``fmt`` and ``options`` choose the format.
    """
    parsed = parsed_records(records, pipelines).select("collection", document_id().alias("doc_id"), *RECORD_KEY, *FIELDS, "stored_at")

    def into(name: str):
        write = keyed_batch_writer(os.path.join(collections, name), RECORD_KEY, fmt=fmt, options=options)
        return lambda batch, batch_id: write(batch.where(F.col("collection") == name).drop("collection"), batch_id)

    names = [row["collection"] for row in pipelines.select("collection").distinct().collect()]
    return run_stream(parsed, fan_out(*map(into, names)), checkpoint, trigger)


def start_replay_by_bytes(path: str, spark, bytes_per_trigger: int, sink: str, checkpoint: str,
                          interval: str = "1 second") -> StreamingQuery:
    """Backfill archived log files as a stream admitting at most
    ``bytes_per_trigger`` bytes of files per trigger (a larger single file is
    admitted alone), one trigger per ``interval``; lines land in ``sink``."""
    lines = read_log_lines(spark, path, streaming=True, max_bytes_per_trigger=bytes_per_trigger)
    return (lines.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
