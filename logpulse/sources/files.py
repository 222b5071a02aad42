"""Raw log files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_log_lines(spark: SparkSession, path: str, streaming: bool = False,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as a ``value`` column; with
    ``streaming`` the files are read as a stream (new files are picked up),
    admitting at most ``max_bytes_per_trigger`` bytes of files per trigger."""
    if not streaming:
        return spark.read.text(path)
    reader = spark.readStream
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.text(path)
