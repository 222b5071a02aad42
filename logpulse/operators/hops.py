"""Follow records from a pipeline's topic to its collection.

``records`` are landed topic records of the monitored pipelines (``series,
partition, offset, timestamp, value``), identified by series, partition and offset;
``sources`` names the record that each stored document was made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.parsing import header_time
from logpulse.functions.probes import may_carry_probe, probe_id
from logpulse.operators import delivery
from logpulse.operators.records import PARSERS
from logpulse.operators.series import time_chunk
from logpulse.sources.topics import record_text

RECORD_KEY = ["series", "partition", "offset"]
FIELDS = ("timestamp", "hostname", "content")
OBSERVATION_SECONDS = 900
RESTORED_SCHEMA = ("series string, partition int, offset bigint, timestamp string, hostname string, content string, "
                   "stored_at timestamp, doc_id string, collection string, run string")


def pipeline_fields(parser: Column, text: Column) -> Column:
    """The three fields that the pipeline parser named by ``parser`` makes of ``text``."""
    fields = F.lit(None)
    for name, parse in PARSERS.items():
        own = F.struct(*(field.alias(column) for field, column in zip(parse(text), FIELDS)))
        fields = F.when(parser == name, own).otherwise(fields)
    return fields


def parsed_records(records: DataFrame, pipelines: DataFrame) -> DataFrame:
    """``series, partition, offset, collection, stored_at`` and the three fields that
    the parser of the record's pipeline makes; ``stored_at`` is the broker time.

    Null values, series without a pipeline and, for the split parser, lines with a
    comma give no row.
    """
    return (records.where(F.col("value").isNotNull())
            .select(*RECORD_KEY, F.col("timestamp").alias("stored_at"), record_text().alias("line"))
            .join(pipelines.select("series", "collection", "parser"), "series")
            .where((F.col("parser") != "split") | ~F.col("line").contains(","))
            .select(*RECORD_KEY, "collection", "stored_at", pipeline_fields(F.col("parser"), F.col("line")).alias("_f"))
            .select(*RECORD_KEY, "collection", "stored_at", "_f.*"))


def stage_lag(records: DataFrame, sources: DataFrame, docs: DataFrame) -> DataFrame:
    """``series, stage, records, mean_s, median_s, min_s, max_s``: time from the header
    of a line to the broker, and from there to the first stored document."""
    header = header_time(F.regexp_extract(record_text(), r"^\s*(\S+)", 1))
    read = records.select(*RECORD_KEY, F.col("timestamp").alias("broker_at"), header.alias("header_at"))
    read = read.where(F.col("header_at").isNotNull()).distinct()
    stored = (docs.where(F.col("stored_at").isNotNull()).select("doc_id", "series", "stored_at").join(sources, "doc_id")
              .groupBy(*RECORD_KEY).agg(F.min("stored_at").alias("stored_at")))
    lag = lambda stage, start, end: F.struct(
        F.lit(stage).alias("stage"), (F.unix_micros(end) - F.unix_micros(start)).alias("latency_us"))
    lags = read.join(stored, RECORD_KEY).select(
        "series", F.inline(F.array(lag("header_to_broker", "header_at", "broker_at"), lag("broker_to_store", "broker_at", "stored_at"))))
    return delivery.latency_summary(lags, ["series", "stage"], bucket_width=delivery.US).withColumnRenamed("found", "records")


def lost_probe_hops(outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """``probe_id, series, sent_at, topic_at, stage`` for every lost probe: whether it
    never reached the topic, got lost after it, or was only stored too late."""
    text = record_text()
    topic = (records.where(may_carry_probe(text)).groupBy("series", probe_id(text).alias("probe_id"))
             .agg(F.min("timestamp").alias("topic_at")))
    stage = (F.when(F.col("arrived_later"), "stored_late").when(F.col("topic_at").isNotNull(), "after_topic")
             .otherwise("before_topic"))
    return (delivery.lost_probes(outcomes).join(topic, ["series", "probe_id"], "left")
            .select("probe_id", "series", "sent_at", "topic_at", stage.alias("stage")))


def latency_under_load(outcomes: DataFrame, records: DataFrame, seconds: int = OBSERVATION_SECONDS) -> DataFrame:
    """Per series and interval of sending: the topic's load in KB/s beside the number
    of probes sent and found and the latency of the found ones."""
    interval = lambda t: F.timestamp_micros(time_chunk(F.unix_micros(t), seconds * delivery.US)).alias("interval_start")
    by = ["series", "interval_start"]
    load = (records.where(F.col("value").isNotNull())
            .select(*RECORD_KEY, interval("timestamp"), F.octet_length("value").alias("size")).distinct()
            .groupBy(*by).agg((F.sum(F.col("size") + 1) / F.lit(seconds * 1024.0)).alias("load_kb_s")))
    sent = outcomes.select("*", interval("sent_at"))
    counts = delivery.delivery_counts(sent, by).select(*by, "sent", F.col("stored").alias("found"))
    return (counts.join(load, by, "left").join(delivery.latency_summary(sent, by).drop("found"), by, "left")
            .select(*by, F.coalesce("load_kb_s", F.lit(0.0)).alias("load_kb_s"), "sent", "found",
                    "mean_s", "median_s", "min_s", "max_s"))


def missing_documents(records: DataFrame, sources: DataFrame, docs: DataFrame, pipelines: DataFrame) -> DataFrame:
    """``parsed_records`` without a stored document, once each, with a new ``doc_id``
    that follows from the record's position."""
    stored = docs.select("doc_id", "series").join(sources, "doc_id").select(*RECORD_KEY)
    missing = parsed_records(records.join(stored, RECORD_KEY, "left_anti"), pipelines).distinct()
    return missing.withColumn("doc_id", document_id())


def document_id() -> Column:
    """24 hexadecimal digits from the position of a document's record."""
    return F.substring(F.sha2(F.concat_ws("/", *RECORD_KEY).cast("binary"), 256), 1, 24)


def one_per_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` without surplus copies, with ``partition, offset`` of their record and the number of ``copies``.

    Documents of one series, partition and offset are copies; the first stored one
    stays (an unknown time counts as last, ties go to the smaller ``doc_id``).  A
    document without a source is its own only copy.  Copies are told apart on
    identifiers and times; the texts are joined to the chosen ones afterwards.
    """
    source = F.struct("series", "partition", "offset", F.when(F.col("partition").isNull(), F.col("doc_id")).alias("own"))
    order = F.struct(F.col("stored_at").isNull().alias("unknown"), "stored_at", "doc_id")
    chosen = (docs.select("doc_id", "series", "stored_at").join(sources.select("doc_id", "partition", "offset"), "doc_id", "left")
              .groupBy(source.alias("source")).agg(F.min(order).alias("first"), F.count("*").alias("copies"))
              .select("first.doc_id", "source.partition", "source.offset", "copies"))
    return docs.join(chosen, "doc_id").select("doc_id", "series", "partition", "offset", *FIELDS, "stored_at", "copies")


def audit(docs: DataFrame, sources: DataFrame, records: DataFrame, pipelines: DataFrame) -> DataFrame:
    """``doc_id, series, problem, expected_timestamp, expected_hostname, expected_content`` of faulty documents.

    ``no_parser``: the series has no pipeline.  ``no_source``: no record, or one
    without a value.  ``dropped_line``: the split parser skips the record for its
    comma.  ``altered``: a field differs from what the parser makes of the record.
    Only digests of the fields are compared across the join; the expected text
    is kept in full only where they differ.
    """
    digest = lambda fields: F.sha2(F.to_json(F.struct(*(F.coalesce(field, F.lit("")).alias(str(i)) for i, field in enumerate(fields)))), 256)
    text = F.col("line")
    read = (records.where(F.col("value").isNotNull()).select(*RECORD_KEY, record_text().alias("line")).join(pipelines.select("series", "parser"), "series")
            .select(*RECORD_KEY, ((F.col("parser") == "split") & text.contains(",")).alias("dropped"), pipeline_fields(F.col("parser"), text).alias("_f")))
    made = read.select(*RECORD_KEY, "dropped", digest([F.col(f"_f.{name}") for name in FIELDS]).alias("made")).distinct()
    stored = (docs.select("doc_id", "series", digest([F.col(name) for name in FIELDS]).alias("stored")).join(sources, "doc_id", "left")
              .join(pipelines.select("series", F.lit(True).alias("known")), "series", "left").join(made, RECORD_KEY, "left"))
    problem = (F.when(F.col("known").isNull(), "no_parser").when(F.col("made").isNull(), "no_source")
               .when(F.col("dropped"), "dropped_line").when(F.col("made") != F.col("stored"), "altered"))
    faulty = stored.select("doc_id", *RECORD_KEY, problem.alias("problem")).where(F.col("problem").isNotNull())
    altered = faulty.where("problem = 'altered'").select("doc_id", *RECORD_KEY)
    expected = (read.join(altered, RECORD_KEY).select("doc_id", *(F.coalesce(f"_f.{name}", F.lit("")).alias(f"expected_{name}") for name in FIELDS))
                .dropDuplicates(["doc_id"]))
    return (faulty.join(expected, "doc_id", "left")
            .select("doc_id", "series", "problem", *(f"expected_{name}" for name in FIELDS)))
