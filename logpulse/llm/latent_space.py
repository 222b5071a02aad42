"""Latent semantic vectors of passages, from a randomised decomposition of the TF-IDF matrix of all documents.

Rows of the matrix A are passages, columns are hashed words.  Spark multiplies A'A
by a random matrix in one pass over the documents.  Each task adds up its own
passages, and the partial sums are added in parts of the columns, so the driver only
gets one matrix of fixed size.  Its Nystroem decomposition gives the singular vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logpulse.llm import shared
from logpulse.llm.wordhash import SPACE, blocks, words

WORD_BITS = 15            # words are hashed into 2 ** WORD_BITS columns
RANK = 64                 # dimensions of the latent space
PASSAGE_WORDS = 32        # words of a row of the matrix
PART_WORDS = 128          # columns whose sums travel together
MOST_COMMON = 0.02        # words that a larger part of the documents holds have no weight

# Words end at white space and at ASCII punctuation, so changed punctuation hides nothing.
BETWEEN = SPACE.copy()
BETWEEN[[i for i in range(33, 127) if not chr(i).isalnum()]] = True


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def runs(ranges: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of ``length`` words, and for each text the range of its runs."""
    count = -(-np.diff(ranges) // length)
    ends = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(ranges[:-1] - length * ends[:-1], count) + length * np.arange(ends[-1]), ends


def inverse_frequencies(held: np.ndarray, documents: int) -> np.ndarray:
    """TF-IDF weight of every word bucket from the number of documents that hold it.

    Words of a whole language or source say nothing about a passage and get none.
    """
    return np.where(held > max(1, MOST_COMMON * documents), 0, np.log((1 + documents) / (1 + held)) + 1e-3).astype(np.float32)


def run_vectors(columns: np.ndarray, starts: np.ndarray, table: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Sum of the table's rows over the words of each run; only ``weighted`` words (places in ``columns``) count."""
    out = np.zeros((len(starts), table.shape[1]), np.float32)
    if len(weighted):
        run = np.searchsorted(starts, weighted, "right") - 1
        first = np.flatnonzero(np.diff(run, prepend=-1))
        out[run[first]] = np.add.reduceat(table[columns[weighted]], first, axis=0)
    return out


def _multiply(sent) -> Callable:
    """Partial sums of A'(A R) for the words that the task has met."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, right = sent.value
        weighted = right * weights[:, None]
        out = np.zeros_like(weighted)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column("text"), 1 << 18):
                hashes, _, _, ranges = words(data, offsets, BETWEEN)
                starts, _ = runs(ranges, PASSAGE_WORDS)
                columns = buckets(hashes)
                own = np.flatnonzero(weights[columns])
                if not len(own):
                    continue
                product = run_vectors(columns, starts, weighted, own)
                column = columns[own].astype(np.uint16)
                order = np.argsort(column, kind="stable")
                first = np.flatnonzero(np.diff(column[order].astype(np.int32), prepend=-1))
                passage = np.searchsorted(starts, own, "right") - 1
                out[column[order[first]]] += np.add.reduceat(product[passage[order]], first, axis=0)
        out *= weights[:, None]
        met = np.flatnonzero(out.any(axis=1))
        # 16-bit numbers with a factor for each word halve what is shuffled.
        factors = np.abs(out).max(axis=1) / np.float32(32767)
        small = np.rint(out[met] / np.maximum(factors[met, None], 1e-38)).astype(np.int16)
        part, first = np.unique(met // PART_WORDS, return_index=True)
        own = np.split(met, first[1:]) if len(met) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([(c % PART_WORDS).astype(np.uint8).tobytes() for c in own], pa.binary()),
             pa.array([factors[c].tobytes() for c in own], pa.binary()),
             pa.array([c.tobytes() for c in np.split(small, first[1:])] if own else [], pa.binary())], ["part", "columns", "factors", "sums"])
    return multiply


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum for each part of the columns; a task holds no more than the whole matrix."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, columns, factors, sums in zip(*(column.to_pylist() for column in batch.columns)):
            own = total.setdefault(part, np.zeros((PART_WORDS, RANK), np.float64))
            own[np.frombuffer(columns, np.uint8)] += (
                np.frombuffer(sums, np.int16).reshape(-1, RANK) * np.frombuffer(factors, np.float32)[:, None])
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([own.tobytes() for own in total.values()], pa.binary())],
                                     ["part", "sums"])


def random_directions() -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).standard_normal((1 << WORD_BITS, RANK)))[0]


def word_vectors(product: np.ndarray, start: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Latent vector of every word bucket, times its TF-IDF weight, from ``product`` = A'A ``start``.

    Singular vectors are divided by their singular values, so that what whole
    languages or sources share does not outweigh the rest, and each word's
    direction gets unit length, since rare words tell passages apart best.
    """
    shift = 1e-6 * np.linalg.norm(product) + 1e-12
    moved = product + shift * start
    core = start.T @ moved
    root = np.linalg.cholesky((core + core.T) / 2)
    vectors, values, _ = np.linalg.svd(np.linalg.solve(root, moved.T).T, full_matrices=False)
    terms = vectors / np.maximum(values, 1e-30)
    terms /= np.maximum(np.linalg.norm(terms, axis=1), 1e-30)[:, None]
    return (weights[:, None] * terms).astype(np.float32)


def fit(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """``word_vectors`` of all passages of ``docs`` (text); ``weights`` has the inverse frequency of each word bucket."""
    start = random_directions()
    sent = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), start.astype(np.float32)))
    sums = (docs.select("text").mapInArrow(_multiply(sent), "part long, columns binary, factors binary, sums binary")
            .repartition("part").mapInArrow(_add, "part long, sums binary"))
    product = np.zeros_like(start)
    for part, own in shared.saved(sums).toLocalIterator():
        product[part * PART_WORDS:(part + 1) * PART_WORDS] = np.frombuffer(own).reshape(PART_WORDS, RANK)
    return word_vectors(product, start, weights)
