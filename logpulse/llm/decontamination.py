"""Find benchmark items inside documents, whole or paraphrased.

1. Count how often each (hashed) word occurs in all documents, and in how many.
2. Fit a latent semantic space to the TF-IDF matrix of all passages.
3. Move windows over every document.  A window is a candidate for an item whose
   latent vector points in nearly the same direction.
4. A few paraphrases share too little for that.  So a window is also a candidate if
   it holds enough of the item's rarest words.  How many, follows from what a match
   has to keep, so no match is lost.
5. Confirm candidates by the longest common subsequence of words.  A passage that
   keeps most of an item's words in order is a copy.  With fewer, it is a
   paraphrase, and counts only if it also holds the item's answer, its last words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import latent_space, shared
from logpulse.llm.latent_space import BETWEEN, WORD_BITS, buckets, runs
from logpulse.llm.wordhash import blocks, words
from logpulse.sources.tables import read_table

ITEMS_PER_PASS = 1_000    # benchmark items that one pass over the documents looks for
STEP = 8                  # words between the starts of two windows
LEAST_COSINE = 0.5        # between the latent vectors of an item and a window as long as the item
SPREAD = 2                # a passage may be this many times as long as the item
COPY_SHARE = 0.8          # of an item's words found in order: a copy
PARAPHRASE_SHARE = 0.6    # the same with the answer present: a paraphrase
ANSWER_WORDS = 6          # an item with fewer words must occur unchanged, unless the whole text is short


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word bucket and documents that hold it; bucket -1 counts all documents."""
    size = 1 << WORD_BITS
    counts, held, rows = np.zeros(size, np.int64), np.zeros(size, np.int64), 0
    for batch in batches:
        for first, stop, data, offsets in blocks(batch.column("text")):
            hashes, _, _, ranges = words(data, offsets, BETWEEN)
            own = buckets(hashes)
            counts += np.bincount(own, minlength=size)
            once = np.sort(np.repeat(np.arange(stop - first) << WORD_BITS, np.diff(ranges)) | own)
            held += np.bincount(once[np.flatnonzero(np.diff(once, prepend=-1))] & (size - 1), minlength=size)
            rows += stop - first
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(counts[found], 0)),
                                      pa.array(np.append(held[found], rows))], ["bucket", "n", "held"])


def word_statistics(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Share of every word bucket in the words of all documents, and its TF-IDF weight."""
    counts = (docs.select("text").mapInArrow(_count_words, "bucket long, n long, held long")
              .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("held").alias("held")).toPandas())
    every, held = np.zeros((2, (1 << WORD_BITS) + 1))
    every[counts["bucket"]] = counts["n"]
    held[counts["bucket"]] = counts["held"]
    return every[:-1] / max(every.sum(), 1), latent_space.inverse_frequencies(held[:-1], held[-1])


@dataclass
class Items:
    """Benchmark items of one pass, shortest first."""
    ids: list
    words: list[np.ndarray]
    places: list[dict[int, int]]            # of each word in the item, see ``places``
    row: np.ndarray                         # of ``chosen``, for each word bucket; row 0 is for words of no item
    chosen: np.ndarray                      # 1 where the item (column) is searched by the word (row)
    least: np.ndarray                       # chosen words that a match holds at least
    classes: list[tuple[int, int, int]]     # first item, end item and chunks in a window
    latent: np.ndarray                      # latent vector of each item, of length 1
    lengths: list[tuple[int, int, int]]     # first item, end item and chunks of the item itself


def _chunk_counts(hashes: np.ndarray, ranges: np.ndarray, starts: np.ndarray, ends: np.ndarray, items: Items) -> np.ndarray:
    """How many of each item's chosen words every chunk holds."""
    stop = np.repeat(ranges[1:], np.diff(ends))
    rows = np.append(items.row[buckets(hashes)], 0)
    out = np.zeros((len(starts), items.chosen.shape[1]), np.uint8)
    for i in range(STEP):
        at = starts + i
        out += items.chosen[np.where(at < stop, rows[np.minimum(at, len(hashes))], 0)]
    return out


def _rarest(own: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, int]:
    """Words to search an item by, and how many of them any match holds.

    A match may lack some of the words, at worst all of them among the chosen
    ones.  Of all numbers of rarest words, take the one whose least count is the
    most unlikely in a window of ordinary text.
    """
    n = len(own)
    lacking = n - int(np.ceil(PARAPHRASE_SHARE * n - 1e-9))
    order = own[np.argsort(shares[own], kind="stable")]
    new = np.zeros(n, bool)
    new[np.unique(order, return_index=True)[1]] = True
    usual = (SPREAD * n + STEP) * np.cumsum(shares[order] * new)[lacking:] + 1e-9
    least = np.arange(1, n - lacking + 1)
    unlikely = np.where(least > usual, least * np.log(least / usual) - least + usual, 0)
    best = int(np.argmax(unlikely))
    return np.unique(order[:lacking + best + 1]), best + 1


def _classes(chunks: np.ndarray) -> list[tuple[int, int, int]]:
    bounds = np.append(np.flatnonzero(np.diff(chunks, prepend=-1)), len(chunks)).tolist()
    return [(a, b, int(chunks[a])) for a, b in zip(bounds[:-1], bounds[1:])]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]


def _prepare(ids: list, texts: list[str], shares: np.ndarray, table: np.ndarray) -> Items:
    every = [(i, words(data, offsets, BETWEEN)[0]) for i, text in zip(ids, texts) for _, _, data, offsets in blocks(pa.array([text]))]
    every = sorted((own for own in every if len(own[1])), key=lambda own: len(own[1]))
    chosen = [_rarest(buckets(own), shares) for _, own in every]
    used = np.unique(np.concatenate([own for own, _ in chosen] or [np.zeros(0, np.int64)]))
    row = np.zeros(1 << WORD_BITS, np.int32)
    row[used] = np.arange(1, len(used) + 1)
    columns = np.zeros((len(used) + 1, len(every)), np.uint8)
    for i, (own, _) in enumerate(chosen):
        columns[row[own], i] = 1
    sizes = np.array([len(own) for _, own in every], np.int64)
    latent = np.array([table[buckets(own)].sum(axis=0) for _, own in every], np.float32).reshape(-1, table.shape[1])
    return Items([i for i, _ in every], [own for _, own in every], [places(own.tolist()) for _, own in every], row, columns, np.array([least for _, least in chosen], np.int32),
                 _classes(np.where(sizes >= ANSWER_WORDS, -(-SPREAD * sizes // STEP) + 1, 0)),
                 _unit(latent), _classes(np.where(sizes >= ANSWER_WORDS, -(-sizes // STEP), 0)))


def places(words: list[int]) -> dict[int, int]:
    """Where each word stands, as the bits of an integer."""
    out: dict[int, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


def common_subsequence(a: dict[int, int], length: int, b: list[int]) -> int:
    """Length of the longest common subsequence of ``length`` words with the places ``a`` and of the words ``b``.

    One integer is the row of the table.
    """
    full = (1 << length) - 1
    row = full
    for word in b:
        if word in a:
            hit = row & a[word]
            row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def _confirm(item: np.ndarray, own: dict[int, int], passage: list[int]) -> float | None:
    """Share of the item's words (with places ``own``) that the passage holds in order, if that makes it a copy or a paraphrase."""
    # Every different word that the passage lacks is missing at least once, which already rules out most passages.
    if (len(item) - len(own) + len(own.keys() & passage)) / len(item) < PARAPHRASE_SHARE:
        return None
    share = common_subsequence(own, len(item), passage) / len(item)
    if share >= COPY_SHARE:
        return share
    answer = item[-ANSWER_WORDS:].tolist()
    return share if share >= PARAPHRASE_SHARE and common_subsequence(places(answer), len(answer), passage) >= COPY_SHARE * len(answer) else None


def _similar_windows(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray, items: Items,
                     table: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(first chunk, end chunk, item, cosine) of windows that are more similar to an item than their neighbours are."""
    columns = buckets(hashes)
    sums = np.zeros((len(starts) + 1, table.shape[1]))
    np.cumsum(latent_space.run_vectors(columns, starts, table, np.flatnonzero(table.any(axis=1)[columns])), axis=0, out=sums[1:])
    at = np.arange(len(starts))
    for low, high, chunks in items.lengths:
        if not chunks:
            continue
        stop = np.minimum(at + chunks, ends[row + 1])
        cosine = _unit((sums[stop] - sums[:-1]).astype(np.float32)) @ items.latent[low:high].T
        hits, own = np.divmod(np.flatnonzero(cosine >= LEAST_COSINE), high - low)
        value = cosine[hits, own]
        before, after = np.maximum(hits - 1, 0), np.minimum(hits + 1, len(at) - 1)
        peak = (((value > cosine[before, own]) | (row[before] != row[hits]) | (before == hits))
                & ((value >= cosine[after, own]) | (row[after] != row[hits])))
        yield from zip(hits[peak].tolist(), stop[hits[peak]].tolist(), (own[peak] + low).tolist(), value[peak].tolist())


def _windows_with_words(hashes: np.ndarray, ranges: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray,
                        items: Items) -> Iterator[tuple[int, int, int]]:
    """(first chunk, end chunk, item) of windows with enough of the item's chosen words."""
    # Differences of running totals stay right when the totals overflow, as long as a window's own count fits.
    kind = np.min_scalar_type(STEP * max(SPREAD * ANSWER_WORDS, *(chunks for _, _, chunks in items.classes)))
    sums = np.zeros((len(starts) + 1, len(items.ids)), kind)
    np.cumsum(_chunk_counts(hashes, ranges, starts, ends, items), axis=0, dtype=kind, out=sums[1:])
    for low, high, chunks in items.classes:
        # Items shorter than an answer are compared with whole short texts only.
        at = np.arange(len(starts)) if chunks else np.flatnonzero(np.diff(ranges)[row] <= SPREAD * ANSWER_WORDS)
        stop = np.minimum(at + (chunks or len(starts)), ends[row[at] + 1])
        hits, own = np.nonzero(sums[stop, low:high] - sums[at, low:high] >= items.least[low:high].astype(kind))
        yield from zip(at[hits].tolist(), stop[hits].tolist(), (own + low).tolist())


def _unchanged(hashes: np.ndarray, ranges: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """(text, item, first word) where items shorter than an answer occur word for word."""
    for j, item in enumerate(items.words):
        if len(item) >= ANSWER_WORDS:
            break
        at = np.flatnonzero(hashes[:len(hashes) - len(item) + 1] == item[0])
        for i in range(1, len(item)):
            at = at[hashes[at + i] == item[i]]
        text = np.searchsorted(ranges, at, "right") - 1
        inside = at + len(item) <= ranges[text + 1]
        yield from ((t, j, a - int(ranges[t])) for t, a in zip(text[inside].tolist(), at[inside].tolist()))


def _search(prepared) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, table = prepared.value
        for batch in batches:
            found, cosines = {}, {}
            for first, _, data, offsets in blocks(batch.column("text"), 1 << 18):
                hashes, _, _, ranges = words(data, offsets, BETWEEN)
                starts, ends = runs(ranges, STEP)
                if not len(starts) or not items.ids:
                    continue
                row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                every, bounds, begins, texts = hashes.tolist(), ranges.tolist(), starts.tolist(), row.tolist()

                def check(i: int, k: int, j: int, more: int = 0) -> bool:
                    """Confirm item j in the chunks i to k and ``more`` words on both sides."""
                    text = texts[i]
                    a, b = bounds[text], bounds[text + 1]
                    begin = max(a, begins[i] - more)
                    share = _confirm(items.words[j], items.places[j], every[begin:min(b, begins[k - 1] + STEP + more)])
                    # The last of the best windows starts closest to the passage.
                    if share is not None and share >= found.get((first + text, j), (0,))[0]:
                        found[first + text, j] = (share, begin - a)
                    return share is not None

                for i, k, j, cosine in _similar_windows(hashes, starts, ends, row, items, table):
                    if check(i, k, j, len(items.words[j]) // 2):
                        key = (first + texts[i], j)
                        cosines[key] = max(cosine, cosines.get(key, 0))
                for window in _windows_with_words(hashes, ranges, starts, ends, row, items):
                    check(*window)
                for text, j, word in _unchanged(hashes, ranges, items):
                    found[first + text, j] = (1.0, word)
            rows = [row for row, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array([items.ids[j] for _, j in found], pa.int64()),
                 pa.array([s for s, _ in found.values()], pa.float64()), pa.array([w for _, w in found.values()], pa.int64()),
                 pa.array([cosines.get(key) for key in found], pa.float64())], ["doc_id", "item_id", "share", "word", "cosine"])
    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, word, cosine) for each benchmark item that a document holds.

    ``share`` is the part of the item's words found in order, ``word`` the number
    of the first word of the matching window, ``cosine`` its similarity in the
    latent space (null where only the item's rare words led to it).  Documents
    without items have no row.  Null or empty texts, of documents and items, match
    nothing; repeated rows are judged each for itself.  Items of fewer than
    ``ANSWER_WORDS`` words must occur unchanged in longer texts.  Columns other than doc_id, item_id and text are ignored.
    A long benchmark is searched in several passes over the documents.
    """
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, share double, word long, cosine double"
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.trim("text") != "")
    passes = -(-items.count() // ITEMS_PER_PASS)
    if not passes:
        return docs.sparkSession.createDataFrame([], schema)
    shares, weights = word_statistics(docs)
    table = latent_space.fit(docs, weights)
    found = []
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toPandas()
        prepared = context.broadcast((_prepare(own["item_id"].tolist(), own["text"].tolist(), shares, table), table))
        found.append(docs.mapInArrow(_search(prepared), schema))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_benchmark_items(shared.documents(spark, folder), read_table(spark, folder, "benchmark"))
