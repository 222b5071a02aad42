"""Ranked lexical search: the best documents for each query text, by sorted access only.

Two passes read the documents.  The first counts documents, terms and the document
frequency of the query terms.  In the second, each batch of documents gets an
index: for every query term its documents, sorted by falling score contribution.
Lists are read from their heads, ever deeper, without looking up single documents.
What was read of a document bounds its score from below; the heads of its unread
lists bound it from above.  Reading ends when no bound is open among those that can
still be returned.  Batches start from the scores that earlier ones reached, and
only the best documents of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.llm.wordhash import blocks, words
from logpulse.sources.tables import read_table

RETURNED = 20
ITEMS_AT_ONCE = 20_000    # queries answered by one pass over the documents, at most
FIRST_DEPTH = 64          # entries read from each list before bounds are compared
NO_ID = np.iinfo(np.int64).max

# Terms are runs of A-Z, a-z, 0-9 and of all characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


@dataclass(frozen=True)
class Queries:
    """Distinct term hashes in order, and for each query its places among them with their repeats."""
    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def parse_queries(texts: list[str | None]) -> Queries:
    hashes = [words(data, offsets, _BETWEEN)[0] for _, _, data, offsets in map(_single, texts)]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    found = [np.unique(np.searchsorted(terms, own), return_counts=True) for own in hashes]
    return Queries(terms, [places for places, _ in found], [repeats for _, repeats in found])


def _single(text: str | None) -> tuple[int, int, np.ndarray, np.ndarray]:
    return next(blocks(pa.array([text], pa.string())))


def _postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, occurrences) of the given terms in each text, and the number of all terms of each text."""
    keys, counts, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first, _, data, offsets in blocks(texts):
        hashes, _, _, ranges = words(data, offsets, _BETWEEN)
        place = np.searchsorted(terms, hashes)
        known = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, np.int64)
        document = np.searchsorted(ranges, known, "right") - 1 + first
        own, count = np.unique(document * len(terms) + place[known], return_counts=True)
        keys.append(own)
        counts.append(count)
        lengths.append(np.diff(ranges))
    key = np.concatenate(keys)
    return key // max(1, len(terms)), key % max(1, len(terms)), np.concatenate(counts), np.concatenate(lengths)


def _count(terms) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; -1 counts those with any term, -2 all terms of all documents."""
        holding = np.zeros(len(terms.value), np.int64)
        documents = total = 0
        for batch in batches:
            _, term, _, lengths = _postings(batch.column(0), terms.value)
            holding += np.bincount(term, minlength=len(holding))
            documents += int(np.count_nonzero(lengths))
            total += int(lengths.sum())
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *used], pa.int64()), pa.array([documents, total, *holding[used]], pa.int64())],
                                         ["term", "n"])
    return count


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms in all, and the weight of each query term."""
    documents: int
    total: int
    weights: np.ndarray


def corpus_statistics(texts: DataFrame, queries: Queries) -> Statistics:
    terms = texts.sparkSession.sparkContext.broadcast(queries.terms)
    counts = texts.mapInArrow(_count(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = dict(zip(counts["term"].tolist(), counts["n"].tolist()))
    documents = n.get(-1, 0)
    holding = np.array([n.get(term, 0) for term in range(len(queries.terms))], np.float64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    return Statistics(documents, n.get(-2, 0), weights)


@dataclass
class _Index:
    """Documents and contributions of every term, the highest first; list ``t`` is ``start[t]`` to ``start[t + 1]``."""
    start: np.ndarray
    document: np.ndarray
    amount: np.ndarray
    documents: int

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray, corpus: Statistics) -> _Index:
        document, term, count, length = _postings(texts, terms)
        spread = 75 + 25 * length * corpus.documents // max(1, corpus.total)
        amount = corpus.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * spread[document]))
        order = np.lexsort((-amount, term))
        return cls(np.searchsorted(term[order], np.arange(len(terms) + 1)), document[order], amount[order], len(length))

    def best(self, places: np.ndarray, repeats: np.ndarray, floor: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of all that may be among the ``most`` best, none below ``floor``; their scores are final."""
        first, size = self.start[places], self.start[places + 1] - self.start[places]
        lower, depth, begun = np.zeros(self.documents, np.int64), FIRST_DEPTH, np.zeros(len(places), np.int64)
        read: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            reach = np.minimum(size, depth)
            step = reach - begun
            which = np.repeat(np.arange(len(places)), step)
            entry = np.arange(len(which)) - np.repeat(np.cumsum(step) - step, step) + (first + begun)[which]
            np.add.at(lower, self.document[entry], self.amount[entry] * repeats[which])
            read.append((self.document[entry], which))
            # No unread entry of a list exceeds the last one read.
            head = np.where(reach < size, self.amount[np.minimum(first + reach, len(self.amount)) - 1] * repeats, 0)
            missing = np.full(self.documents, head.sum())
            if missing.any():
                for document, seen in read:
                    np.subtract.at(missing, document, head[seen])
            bar = max(floor, 1)
            if self.documents > most:
                bar = max(bar, int(np.partition(lower, -most)[-most]))
            open_ = np.flatnonzero(lower + missing >= bar)
            if not missing[open_].any():
                return open_, lower[open_]
            begun, depth = reach, depth * 4


def _search(shared_queries, shared_corpus, most: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of the whole task for each query."""
        queries, corpus = shared_queries.value, shared_corpus.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.places)
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            index = _Index.of(batch.column("text"), queries.terms, corpus)
            if not len(index.amount):
                continue
            for query, (places, repeats) in enumerate(zip(queries.places, queries.repeats)):
                own, score = best[query]
                document, found = index.best(places, repeats, int(score[-1]) if len(score) == most else 0, most) if len(places) else ([], [])
                if len(document):
                    own, score = np.concatenate([own, ids[document]]), np.concatenate([score, found])
                    order = np.lexsort((own, -score))[:most]
                    best[query] = own[order], score[order]
        sizes = [len(own) for own, _ in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)),
                                          *(pa.array(np.concatenate([np.zeros(0, np.int64), *(row[i] for row in best)])) for i in (0, 1))],
                                         ["query", "doc_id", "score"])
    return search


def _first_rows(rows: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = RETURNED) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best rows of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    The score sums, over the terms of an item with their repeats, the weight of the
    term times a share that grows with its occurrences and falls with the length of
    the document.  Equal scores rank by ``doc_id``, a null one last.  Items without
    a term and documents that score 0 give no row.  Repeated documents rank one
    after the other; repeated item rows count once.  Other columns are ignored.

    Items are the small side: their texts pass through the driver, and each
    ``ITEMS_AT_ONCE`` of them take their own pass over the documents.  Terms are
    compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    context = spark.sparkContext
    texts = docs.select("doc_id", "text")
    wanted = items.select("item_id", "text").distinct().orderBy("item_id", "text").toPandas()
    parts = []
    for first in range(0, max(1, len(wanted)), ITEMS_AT_ONCE):
        own = wanted.iloc[first:first + ITEMS_AT_ONCE]
        queries = parse_queries([text if isinstance(text, str) else None for text in own["text"]])
        corpus = corpus_statistics(texts.select("text"), queries)
        found = texts.mapInArrow(_search(context.broadcast(queries), context.broadcast(corpus), most), "query long, doc_id long, score long")
        # First within parts of the documents, so that no task sorts what all tasks found for an item.
        found = _first_rows(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["query", "part"], most).drop("rank")
        names = spark.createDataFrame([(i, None if item != item else int(item)) for i, item in enumerate(own["item_id"].tolist())],
                                      "query long, item_id long")
        parts.append(_first_rows(found, ["query"], most).join(F.broadcast(names), "query")
                     .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of all ``documents`` for each item of ``benchmark``."""
    return ranked_documents(shared.documents(spark, folder), read_table(spark, folder, "benchmark"))
