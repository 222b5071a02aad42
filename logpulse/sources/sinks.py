"""Writing collections, topics, archives and the console.

Structured Streaming's ``foreachBatch`` is at-least-once: a micro-batch can run
again after a failure.  Every batch writer here is therefore *repeatable*:

* each micro-batch goes to its own ``batch_id=N`` folder; a retried batch
  whose folder is committed is skipped, and an uncommitted attempt's debris
  is replaced, so a retry never adds rows;
* keyed tables (rows identified by their source position) also skip keys that
  earlier batches already stored, looking only into batches that hold offsets
  of the same range;
* external stores, which have no folder of Spark's, get only the rows whose key
  they do not hold yet.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.sources.offset_ranges import offset_ranges, read_segments, with_batch, write_segments

BatchWriter = Callable[[DataFrame, int], None]
SOURCE_KEY = ("partition", "offset")
# Types of the written columns that are not text.
COLUMN_TYPES = {"partition": "int", "offset": "bigint", "sent_at": "timestamp", "observed_at": "timestamp",
                "latency_us": "bigint", "ts": "timestamp", "avg_value": "double", "event_time": "timestamp"}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                sort_by: Sequence[str] | None = None, options: dict | None = None, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the ``batch_id=N`` folder of a batch-partitioned table, in any
    file format of Spark with its ``options``; ``partition_by`` splits the folder further.

    A batch whose folder is already committed (``_SUCCESS`` present) was fully
    written by an earlier attempt and is left as it is.  Otherwise any folder
    there is debris of an uncommitted attempt of this same batch and is
    replaced, so a retry never adds rows and committed data is never deleted.
    """
    target = batch_path(path, batch_id)
    if path_exists(df.sparkSession, os.path.join(target, "_SUCCESS")):
        return
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    (writer.partitionBy(*partition_by) if partition_by else writer).save(target)


def new_keys(batch: DataFrame, path: str, batch_id: int, key: Sequence[str] = SOURCE_KEY,
             fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Rows of ``batch`` (one per key) whose key no earlier batch has stored.

    The batch's offset ranges are noted beside the collection before it is
    written.  Only earlier batches whose ranges meet them are read, and of these
    only the key columns, so a batch of new offsets reads nothing.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(list(key))
    earlier = F.col("batch_id") != batch_id
    if "offset" in key:
        ranges = offset_ranges(rows, key)
        segments = read_segments(spark, path, batch_id)
        if not any(s.first == s.last == batch_id for s in segments):
            write_segments(spark, path, with_batch(segments, batch_id, ranges))
        met = [s for s in segments if s.meets(ranges) and not s.first == s.last == batch_id]
        if not met:
            return rows
        earlier &= reduce(or_, (F.col("batch_id").between(s.first, s.last) for s in met))
        earlier &= F.col("offset").between(min(low for low, _ in ranges.values()), max(high for _, high in ranges.values()))
    elif not path_exists(spark, path):
        return rows
    stored = spark.read.format(fmt).options(**(options or {})).load(path).where(earlier)
    return rows.join(stored.select(*key), on=list(key), how="left_anti")


def read_store(spark: SparkSession, fmt: str, options: dict) -> DataFrame | None:
    """A store named by a format and connection options; None while a folder that it names does not exist."""
    try:
        return spark.read.format(fmt).options(**options).load()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_to_store(rows: DataFrame, fmt: str, options: dict, key: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append the rows whose ``key`` the store does not hold yet.

    The store is any Spark source that reads and appends, named by ``fmt`` and
    connection ``options``.  Writing again, also after a write that failed
    half-way, adds only what is missing.  ``key`` is unique in ``rows`` and never null.
    """
    stored = read_store(rows.sparkSession, fmt, options)
    if stored is not None:
        rows = rows.join(stored.select(*key), list(key), "left_anti").select(*rows.columns)
    writer = rows.write.format(fmt).options(**options).mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).save()


def store_batch_writer(fmt: str, options: dict, key: Sequence[str], show: bool = False) -> BatchWriter:
    """A ``foreachBatch`` function appending each micro-batch to an external store once per key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            if show:
                console_writer()(batch, batch_id)
            append_to_store(batch.dropDuplicates(list(key)), fmt, options, key)
        finally:
            batch.unpersist()

    return write


def keyed_batch_writer(path: str, key: Sequence[str] = SOURCE_KEY, show: bool = False,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       fmt: str = "parquet", options: dict | None = None) -> BatchWriter:
    """A ``foreachBatch`` function appending each micro-batch to a keyed table
    exactly once: empty batches are skipped, keys already stored are dropped,
    and a retried batch replaces its own earlier attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            if show:
                print(f"batch {batch_id}")
                batch.show(truncate=False)
            rows = transform(batch) if transform else batch
            write_batch(new_keys(rows, path, batch_id, key, fmt, options), path, batch_id, fmt, list(key), options)
        finally:
            batch.unpersist()

    return write


def run_stream(df: DataFrame, writer: BatchWriter, checkpoint: str, trigger: dict | None = None,
               name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer and a durable checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to drain what is there and stop, or
    ``{"processingTime": "1 second"}`` for a standing job).
    """
    w = df.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def write_store(stream: DataFrame, fmt: str, options: dict, checkpoint: str, key: Sequence[str] = SOURCE_KEY,
                show: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Append every micro-batch of ``stream`` to an external store exactly once per key."""
    return run_stream(stream, store_batch_writer(fmt, options, key, show), checkpoint, trigger)


def write_collection(stream: DataFrame, path: str, checkpoint: str, key: Sequence[str] = SOURCE_KEY,
                     show: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Append every micro-batch of ``stream`` to the collection at ``path``
    exactly once per key; the checkpoint lets a restart resume where it stopped."""
    writer = keyed_batch_writer(path, key, show)
    return run_stream(stream, writer, checkpoint, trigger)


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """One ``foreachBatch`` function feeding several sinks from the same batch:
    the batch is computed once (persisted) and handed to each writer; each
    writer is repeatable, so a retried batch duplicates nothing anywhere."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        try:
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def console_writer(num_rows: int = 20) -> BatchWriter:
    """Print a batch untruncated (a ``foreachBatch`` stand-in for the console sink)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"batch {batch_id}")
        batch.show(num_rows, truncate=False)

    return write


def write_console(df: DataFrame, checkpoint: str, trigger: dict | None = None, num_rows: int = 20) -> StreamingQuery:
    """Print every micro-batch with cells untruncated (debugging sink)."""
    return run_stream(df, console_writer(num_rows), checkpoint, trigger)


def write_topic(df: DataFrame, topic: str, checkpoint: str, bootstrap_servers: str | None = None,
                path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish ``value`` to a topic with no record key.

    With ``bootstrap_servers`` this is Spark's Kafka sink (at-least-once; needs
    the Kafka connector).  Otherwise the topic is a Parquet folder at ``path``
    keyed by source position and written exactly once per record.
    """
    if bootstrap_servers:
        return (df.select("value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(**(trigger or {"availableNow": True})).start())
    return run_stream(df, keyed_batch_writer(path), checkpoint, trigger)


def topic_batch_writer(topic: str, bootstrap_servers: str) -> BatchWriter:
    """A ``foreachBatch`` function publishing ``value`` to a Kafka topic with no key (at least once)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())

    return write


def read_batched(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a batch-partitioned table back without its ``batch_id`` column; no rows if no batch was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"`{c}` {COLUMN_TYPES.get(c, 'string')}" for c in columns))
    return spark.read.parquet(path).select(*columns)


def latest_per_key(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The last written row per key of an update-mode table (highest batch wins)."""
    df = spark.read.parquet(path)
    rest = [c for c in columns if c not in key]
    last = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return last.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def write_text_archive(lines: DataFrame, path: str, time_col: str = "received_at", value_col: str = "value") -> None:
    """Plain-text archive, one line per message, in one folder per UTC date."""
    (lines.select(F.to_date(time_col).alias("date"), F.col(value_col).alias("value"))
     .write.mode("append").partitionBy("date").text(path))


def archive_batch_writer(path: str, render: Callable[[DataFrame], DataFrame],
                         time_col: str = "received_at") -> BatchWriter:
    """``foreachBatch`` function appending ``render(batch)`` (``received_at,
    value``) to a text archive as ``batch_id=N/date=D`` folders: per UTC date
    within each batch, and repeatable like every batch writer here."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = batch_path(path, batch_id)
        if path_exists(batch.sparkSession, os.path.join(target, "_SUCCESS")):
            return
        lines = render(batch).select(F.to_date(time_col).alias("date"), F.col("value"))
        lines.write.mode("overwrite").partitionBy("date").text(target)

    return write


def merge_into_collection(updates: DataFrame, path: str, staging: str, key: Sequence[str] = SOURCE_KEY,
                          block_size: int = 100_000) -> None:
    """Upsert ``updates`` into a Parquet collection keyed by ``key``.

    The collection is partitioned by topic ``partition`` and ``offset`` block,
    so a load rewrites only the blocks it touches (dynamic partition overwrite);
    stored rows of other records are left untouched.  Within touched blocks an
    incoming record replaces the stored row with the same key and new records
    are inserted.  The merged blocks are first written to ``staging`` (a folder
    the caller made for this load) because Spark cannot overwrite a table it is
    reading.  ``updates`` is computed once, when it is staged; what follows reads
    the staged rows.
    """
    spark = updates.sparkSession
    block = F.floor(F.col("offset") / F.lit(block_size)).cast("long")
    updates.dropDuplicates(list(key)).write.mode("errorifexists").parquet(staging)
    if path_exists(spark, path):
        staged = spark.read.parquet(staging)
        # One row per block, no more than the folders that Spark lists for the collection and the load.
        touched = staged.select("partition", block.alias("block")).distinct().persist()
        try:
            # With the first and last block known, the scan leaves out the folders before and after them.
            first, last = touched.agg(F.min("block"), F.max("block")).first()
            kept = (spark.read.parquet(path).where(F.col("block").between(first, last))
                    .join(F.broadcast(touched), on=["partition", "block"], how="left_semi")
                    .join(staged.select(*key), on=list(key), how="left_anti"))
            kept.select(*(F.col(c.name).cast(c.dataType) for c in staged.schema)).write.mode("append").parquet(staging)
        finally:
            touched.unpersist()
    (spark.read.parquet(staging).withColumn("block", block).repartition("partition", "block").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("partition", "block").parquet(path))
