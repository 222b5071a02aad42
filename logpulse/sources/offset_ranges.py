"""Which micro-batches of a collection may hold which offsets.

A small file beside the batch folders lists segments: runs of batches with the
range of offsets that each topic partition has in them.  A new batch is compared
with these ranges first, so one that only brings new offsets never opens the
collection.  Older segments are merged in pairs, so the file grows with the
logarithm of the number of batches.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE = "_offset_ranges.json"
SEGMENTS_OF_A_SIZE = 8
Ranges = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class Segment:
    """Batches ``first`` to ``last``; ``ranges`` is None where their offsets are unknown."""
    first: int
    last: int
    batches: int
    ranges: Ranges | None

    def meets(self, ranges: Ranges) -> bool:
        return self.ranges is None or any(
            name in self.ranges and low <= self.ranges[name][1] and self.ranges[name][0] <= high for name, (low, high) in ranges.items())

    def joined(self, later: Segment) -> Segment:
        ranges = None
        if self.ranges is not None and later.ranges is not None:
            ranges = dict(self.ranges)
            for name, (low, high) in later.ranges.items():
                known = ranges.get(name, (low, high))
                ranges[name] = (min(low, known[0]), max(high, known[1]))
        return Segment(min(self.first, later.first), max(self.last, later.last), self.batches + later.batches, ranges)


def with_batch(segments: list[Segment], batch_id: int, ranges: Ranges) -> list[Segment]:
    """``segments`` and one more batch, the oldest of too many equally large ones merged."""
    out = [*segments, Segment(batch_id, batch_id, 1, ranges)]
    while True:
        size, count = Counter(s.batches for s in out).most_common(1)[0]
        if count <= SEGMENTS_OF_A_SIZE:
            return out
        first = next(i for i, s in enumerate(out) if s.batches == size)
        out[first:first + 2] = [out[first].joined(out[first + 1])]


def offset_ranges(rows: DataFrame, key: Sequence[str]) -> Ranges:
    """Least and greatest offset of each topic partition in ``rows``, one row for each partition."""
    by = [name for name in key if name != "offset"]
    found = rows.groupBy(*by).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    return {json.dumps([row[name] for name in by]): (row["low"], row["high"]) for row in found if row["low"] is not None}


def _file(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder, FILE)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def read_segments(spark: SparkSession, folder: str, batch_id: int) -> list[Segment]:
    """Segments noted for ``folder``.  Without a readable file all earlier batches form one of unknown ranges."""
    files, path = _file(spark, folder)
    if files.exists(path):
        stream = files.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            return [Segment(**segment) for segment in json.loads(text)]
        except (ValueError, TypeError):    # cut short by a crash
            pass
        finally:
            stream.close()
    return [Segment(0, batch_id - 1, max(1, batch_id), None)] if files.exists(path.getParent()) else []


def write_segments(spark: SparkSession, folder: str, segments: list[Segment]) -> None:
    files, path = _file(spark, folder)
    stream = files.create(path, True)
    try:
        stream.write(json.dumps([asdict(segment) for segment in segments]).encode())
    finally:
        stream.close()
