"""Quality of texts, scored by boosted trees over statistics of the whole text.

The statistics describe form, not topic: shares of character classes, word
lengths, repeated words, line lengths.  They are computed for whole Arrow batches
with array operations, and the same pass runs the trees, so text is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import boosted_trees, shared
from logpulse.llm.wordhash import blocks, words
from logpulse.sources.tables import read_table

SAMPLE_ROWS = 20_000    # labelled texts that the trees learn from, at most
THRESHOLD = 0.3

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-", b"!?",
            b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(0xC0, 0x100)))
_CLASS = np.stack([np.isin(np.arange(256), list(own)) for own in _CLASSES], axis=1).astype(np.float64)
_MARK = np.isin(np.arange(256), list(_CLASSES[6] + _CLASSES[7]))
_UPPER = np.isin(np.arange(256), list(_CLASSES[0]))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a null or empty text has zeros."""
    return np.concatenate([np.zeros((0, len(_CLASSES) + 10)),
                           *(_block_statistics(data, offsets) for _, _, data, offsets in blocks(texts))])


def _block_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = len(offsets) - 1
    size = np.diff(offsets)
    each = np.bincount(np.repeat(np.arange(rows) * 256, size) + data, minlength=rows * 256).reshape(rows, 256) @ _CLASS
    hashes, starts, ends, ranges = words(data, offsets)
    count = np.diff(ranges)
    row = np.repeat(np.arange(rows), count)
    per_row = lambda flags: np.bincount(row, flags, rows)
    length = ends - starts
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    keys = np.sort((row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
    some = np.maximum(count, 1)
    mean = per_row(length) / some
    lines = each[:, 4] + 1
    return np.column_stack([
        each / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(count), mean,
        np.sqrt(np.maximum(per_row(length.astype(float) ** 2) / some - mean ** 2, 0)),
        np.log1p(distinct) / np.log1p(some), per_row(again) / some, per_row(_MARK[data[ends - 1]] if len(ends) else again) / some,
        per_row(_UPPER[data[ends - 1]] | _UPPER[data[np.maximum(ends - 3, starts)]] if len(ends) else again) / some,
        np.log1p(count / lines), per_row(length == 1) / some])


def _sample_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(text_statistics(batch.column("text"))),
                                                                         pa.list_(pa.float64()))], ["label", "statistics"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> boosted_trees.Forest:
    """Fit the trees to ``labels.quality`` on at most ``sample_rows`` labelled texts outside the held-out fifth."""
    sample = (shared.labelled_sample(docs, labels, "quality", sample_rows)
              .mapInArrow(_sample_statistics, "label double, statistics array<double>").toPandas())
    rows = np.stack(sample["statistics"].to_list()) if len(sample) else np.zeros((0, len(_CLASSES) + 10))
    return boosted_trees.fit(rows, sample["label"].to_numpy(float))


def _score(forest, name: str) -> Callable:
    """Replace the last column, the text to score, by its score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(forest.value.predict(_block_statistics(data, offsets))
                                                    for _, _, data, offsets in blocks(batch.columns[-1]))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*batch.schema.names[:-1], name])
    return score


def with_quality(docs: DataFrame, forest: boosted_trees.Forest, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a last column ``name``, the chance (0 to 1) that a text is good.

    Every row is scored by its own text, so repeated identifiers do no harm.  A
    null or empty text gets the score of a text without words.  A column
    of that name that ``docs`` already has is replaced.
    """
    kept = docs.drop(name)
    given = docs.select(*[F.col(f"`{name}`") for name in kept.columns], F.col(text).alias(shared.free_name(docs, "scored_text")))
    schema = kept.withColumn(name, F.lit(0.0)).schema
    return given.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(forest), name), schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text of ``documents`` with trees learnt from ``labels``."""
    docs = shared.documents(spark, folder)
    forest = train(docs, read_table(spark, folder, "labels"))
    return (with_quality(docs.select("doc_id", "text", shared.held_out().alias("held_out")), forest)
            .select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
