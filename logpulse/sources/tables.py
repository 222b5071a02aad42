"""Parquet tables in one folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Schemas of the tables the jobs read, used where a stream needs them up front.
SCHEMAS = {
    "topic_records": "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    "wire_messages": "received_at timestamp, sender string, transport string, body string, "
                     "attrs array<struct<name:string,value:string>>",
    "probes": "probe_id string, series string, sent_at timestamp, text string",
    "stored_logs": "doc_id string, series string, timestamp string, hostname string, content string, "
                   "stored_at timestamp",
    "pipeline_records": "series string, partition int, offset bigint, timestamp timestamp, value binary",
    "metric_samples": "metric string, series string, instance string, le double, ts timestamp, value double",
    "pipelines": "series string, scenario int, route string, collection string, parser string",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.  The table may be one file or a folder of
    files; files added later are picked up too."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(base, f"{name}*.parquet"))


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a stored-document collection (a Parquet table, or any Spark source
    such as a MongoDB connector when one is installed)."""
    return spark.read.format(fmt).options(**(options or {})).load(path)
