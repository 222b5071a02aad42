"""Find passages that repeat across documents, by content-defined chunks.

A gear rolling hash runs over the bytes of each text.  A chunk ends where the hash
is the largest within a neighbourhood, so cuts depend on nearby text only: an
insertion changes the chunks around it and no others.  Chunks are compared by
128-bit digest; runs of chunks that other documents hold too form the repeated passages.
A run is split where the first document that holds its chunks changes, so every
passage stays whole in one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.llm.wordhash import blocks, mix

REACH = 20              # bytes on both sides within which a cut has the largest hash; chunks are longer than that
LEAST_BYTES = 110       # shortest repeated passage that is reported
FILTER_BITS = 1 << 27
_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(77)) >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash of the last 16 bytes at every position, by doubling the window four times."""
    out = _GEAR[data]
    for span in (1, 2, 4, 8):
        longer = out.copy()
        longer[span:] += out[:-span] << np.uint32(span)
        out = longer
    return out


def cut_points(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text, the last one included."""
    n = len(data)
    if n <= 2 * REACH + 1:
        return np.array([n] if n else [], np.int64)
    value = gear_hash(data)
    width, most = 1, value
    while 2 * width <= 2 * REACH + 1:
        most = np.maximum(most[:-width], most[width:])
        width *= 2
    rest = 2 * REACH + 1 - width
    if rest:
        most = np.maximum(most[:-rest], most[rest:])
    cuts = np.flatnonzero(value[REACH:n - REACH] == most) + REACH + 1
    for _ in range(3):  # a cut within a character moves to its end
        cuts += (data[cuts] & 0xC0) == 0x80
    return np.append(cuts, n)


def digests(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each chunk; chunks follow one another from ``starts`` on and are not empty.

    Every byte counts with its place, so a changed case or order gives other hashes."""
    sizes = np.diff(starts, append=len(data))
    placed = data | ((np.arange(len(data)) - np.repeat(starts, sizes)) << 8).astype(np.uint64)
    return tuple(mix(np.add.reduceat(mix(placed * np.uint64(odd) + np.uint64(odd >> 7)), starts) + sizes.astype(np.uint64)) if len(starts)
                 else np.zeros(0, np.uint64) for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))


def _chunks(wanted) -> Callable:
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value if wanted is not None else None
        for batch in batches:
            for first, _, data, offsets in blocks(batch.column("text")):
                ends = [cut_points(data[a:b]) + a for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                count = np.array([len(own) for own in ends])
                row = np.repeat(np.arange(len(ends)), count)
                stop = np.concatenate(ends)
                start = np.concatenate([[0], stop[:-1]]).astype(np.int64)[:len(stop)]
                digest, check = digests(data, start)
                number = np.arange(len(stop)) - np.repeat(np.cumsum(count) - count, count)
                if bits is not None:
                    place = digest & np.uint64(FILTER_BITS - 1)
                    keep = np.flatnonzero((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                    row, start, stop, digest, check, number = (x[keep] for x in (row, start, stop, digest, check, number))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + first)), pa.array(number), pa.array(start - offsets[row]),
                     pa.array(stop - offsets[row]), pa.array(digest.view(np.int64)), pa.array(check.view(np.int64))],
                    ["doc_id", "number", "start", "stop", "digest", "check"])
    return chunks


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, start, stop, first_doc_id, kept) for each passage that other documents hold too.

    ``start`` and ``stop`` are byte offsets into the UTF-8 text.  ``first_doc_id`` is
    the smallest identifier that holds the passage; there ``kept`` is true, and all
    other copies may be cut.  Neighbouring passages with different first documents
    have a row each, and ``least_bytes`` applies to their total length.  Documents
    without repeated passages have no row.
    A null or empty text has no chunks.  Repeats within one document, and rows
    without an identifier, do not count.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, number long, start long, stop long, digest long, check long"
    shared_chunks = shared.saved(
        docs.mapInArrow(_chunks(None), schema).groupBy("digest", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").select("digest", "check", "first"))
    bits = docs.sparkSession.sparkContext.broadcast(
        shared.bit_filter(shared_chunks.select(F.col("digest").bitwiseAND(FILTER_BITS - 1).alias("place")), FILTER_BITS))
    chunks = docs.mapInArrow(_chunks(bits), schema).join(shared_chunks, ["digest", "check"])
    place = ["number", "start"]
    runs = (chunks.withColumn("run", F.col("number") - F.dense_rank().over(Window.partitionBy("doc_id").orderBy(*place)))
            .withColumn("piece", F.col("number") - F.dense_rank().over(Window.partitionBy("doc_id", "first").orderBy(*place))))
    whole = Window.partitionBy("doc_id", "run")
    return (runs.groupBy("doc_id", "run", "first", "piece").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .withColumn("length", F.max("stop").over(whole) - F.min("start").over(whole)).where(F.col("length") >= least_bytes)
            .select("doc_id", "start", "stop", F.col("first").alias("first_doc_id"), (F.col("doc_id") == F.col("first")).alias("kept")))


def without_passages(text: str, spans: str) -> Column:
    """The text without the (start, stop) byte ranges of the array ``spans``, which must not overlap."""
    data = F.col(text).cast("binary")
    ordered = F.array_sort(spans)
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(ordered, lambda x: x["stop"]))
    stops = F.concat(F.transform(ordered, lambda x: x["start"]), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    return F.decode(F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece)), "UTF-8")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several ``documents`` share."""
    return repeated_passages(shared.documents(spark, folder))
