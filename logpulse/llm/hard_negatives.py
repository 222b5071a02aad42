"""Hard negatives for contrastive training, from blocks of vectors with zone maps.

Vectors are written as Parquet folders ("blocks") in the order of a Hilbert curve,
so close vectors tend to share a block.  The least and greatest value of each
dimension in a block bound every inner product with it.  Anchors are searched in
slices of bounded size: only blocks whose bounds reach a score that some anchor of
the slice can still use are read, and within them only such anchors are compared.
Each comparison is an exact integer product, and a task keeps a few best rows for
each anchor, so neither vectors nor candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.session import work_dir
from logpulse.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80        # of the positive's score that a hard negative reaches
BLOCK_ROWS = 8_192        # vectors of a block, about
SLICE_ANCHORS = 8_192     # anchors searched at once, about
_COMPARED = 1 << 21       # scores held at a time
_CURVE_DIMENSIONS, _CURVE_BITS = 15, 4
_NONE, _NO_ID = -(1 << 62), np.iinfo(np.int64).max
_TABLE = "vec_id long, label long, codes array<long>, anchor boolean, block int"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on a Hilbert curve of each row of ``cells`` (values below ``2 ** bits``)."""
    x = cells.T.astype(np.int64)
    levels = [1 << b for b in range(bits - 1, 0, -1)]
    for level in levels:      # undo the turns and mirrorings of the sub-cubes, from large to small
        for axis in range(len(x)):
            mirrored = (x[axis] & level) != 0
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & (level - 1))
            x[0] ^= np.where(mirrored, level - 1, swap)
            x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in levels:
        turn ^= np.where(x[-1] & level, level - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _runs(batch: pa.RecordBatch, *names: str) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Columns ``names`` and the code matrix of the rows of each vector length."""
    codes = batch.column("codes")
    lengths = codes.value_lengths().to_numpy()
    flat, ends = codes.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])
    columns = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in names}
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield {name: column[own] for name, column in columns.items()}, flat[ends[own][:, None] + np.arange(length)]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles hold them while they stay below 2^53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the vector's place on the curve, from its first dimensions relative to its own spread."""
    for batch in batches:
        lengths = batch.column("codes").value_lengths().to_numpy()
        curve = np.zeros(len(lengths), np.int64)
        for own, codes in _runs(batch.append_column("row", pa.array(np.arange(len(lengths)))), "row"):
            if codes.shape[1]:
                spread = np.sqrt((codes.astype(float) ** 2).mean(axis=1, keepdims=True))
                steps = 1 << _CURVE_BITS
                cells = np.floor((codes[:, :_CURVE_DIMENSIONS] / np.maximum(spread, 1) + 2) * steps / 4)
                curve[own["row"]] = hilbert_keys(np.clip(cells, 0, steps - 1), _CURVE_BITS)
        yield batch.append_column("curve", pa.array(curve))


def write_blocks(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` (vec_id, label, codes, anchor) to ``path``, one folder for each block of the curve."""
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    order = ["length", "curve", "vec_id"]
    (rows.mapInArrow(_place, _TABLE.replace("block int", "curve long")).withColumn("length", F.size("codes"))
     .repartitionByRange(blocks, *order).withColumn("block", F.spark_partition_id())
     .sortWithinPartitions("block", *order).drop("length", "curve").write.partitionBy("block").parquet(path))
    return rows.sparkSession.read.schema(_TABLE).parquet(path)


def _survey(wanted: int) -> Callable:
    """For each run of a block its zone map, and for each anchor in it a score that its positives reach at least."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
            for first, end in zip(cuts[:-1], cuts[1:]):
                for own, codes in _runs(batch.slice(first, end - first), "vec_id", "label", "anchor"):
                    chosen = np.flatnonzero(own["anchor"].astype(bool))
                    floors = np.full(len(chosen), _NONE)
                    size = max(1, _COMPARED // len(codes))
                    for start in range(0, len(chosen), size):
                        part = chosen[start:start + size]
                        alike = (own["label"][part][:, None] == own["label"]) & (own["vec_id"][part][:, None] != own["vec_id"])
                        scores = np.where(alike, _products(codes[part], codes), _NONE)
                        if len(codes) >= wanted:
                            floors[start:start + size] = np.partition(scores, -wanted, axis=1)[:, -wanted]
                    none = pa.nulls(1, pa.int64())
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array(np.full(len(chosen) + 1, blocks[first]), pa.int32()),
                        "vec_id": pa.concat_arrays([none, pa.array(own["vec_id"][chosen])]),
                        "label": pa.concat_arrays([none, pa.array(own["label"][chosen])]),
                        "codes": pa.array([codes.min(axis=0), *codes[chosen]], pa.list_(pa.int64())),
                        "high": pa.array([codes.max(axis=0), *[None] * len(chosen)], pa.list_(pa.int64())),
                        "floor": pa.concat_arrays([none, pa.array(floors)])})
    return survey


@dataclass(frozen=True)
class _Search:
    """Anchors of one vector length, each with windows of scores (``least`` to ``most``) to fill with ``keep`` rows."""
    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    keep: int

    def reached(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Anchors with a window that a vector between ``low`` and ``high`` may fall into."""
        up, down = np.maximum(self.codes, 0), np.minimum(self.codes, 0)
        top = (_products(up, high[None]) + _products(down, low[None]))
        bottom = (_products(up, low[None]) + _products(down, high[None]))
        return np.flatnonzero(((top >= least) & (bottom <= self.most) & (least <= self.most)).any(axis=1))

    def nothing(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (*self.least.shape, self.keep)
        return np.full(shape, _NONE), np.full(shape, _NO_ID)

    def add(self, best: tuple[np.ndarray, np.ndarray], own: dict[str, np.ndarray], codes: np.ndarray) -> None:
        """Compare the rows with the anchors that they may matter to, and keep the best of each window."""
        order = np.argsort(own["vec_id"], kind="stable")
        ids, labels, codes = own["vec_id"][order], own["label"][order], codes[order]
        scores, found = best
        # What a full window holds already can only be replaced by more.
        near = self.reached(codes.min(axis=0), codes.max(axis=0), np.maximum(self.least, scores[:, :, -1]))
        size, keep = max(1, _COMPARED // len(ids)), min(self.keep, len(ids))
        for part in (near[i:i + size] for i in range(0, len(near), size)):
            score = _products(self.codes[part], codes)
            fits = ((self.labels[part][:, None] == labels) == self.same_label) & (self.ids[part][:, None] != ids)
            # One number for each row: higher scores first, then smaller identifiers.
            key = score * len(ids) + np.arange(len(ids) - 1, -1, -1)
            for window in range(self.least.shape[1]):
                inside = fits & (score >= self.least[part, window, None]) & (score <= self.most[part, window, None])
                some = np.flatnonzero(inside.any(axis=1))
                if not len(some):
                    continue
                top = np.argpartition(np.where(inside[some], key[some], _NONE), -keep, axis=1)[:, -keep:]
                valid = np.take_along_axis(inside[some], top, 1)
                new = np.where(valid, np.take_along_axis(score[some], top, 1), _NONE)
                rows = part[some]
                both = np.concatenate([scores[rows, window], new], axis=1)
                both_ids = np.concatenate([found[rows, window], np.where(valid, ids[top], _NO_ID)], axis=1)
                first = np.lexsort((both_ids, -both), axis=1)[:, :self.keep]
                scores[rows, window] = np.take_along_axis(both, first, 1)
                found[rows, window] = np.take_along_axis(both_ids, first, 1)


def _searches(anchors: pd.DataFrame, least: np.ndarray, most: np.ndarray, same_label: bool, keep: int) -> dict[int, _Search]:
    lengths = anchors["codes"].map(len).to_numpy()
    out = {}
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        codes = np.array(anchors["codes"].iloc[own].tolist(), np.int64).reshape(len(own), length)
        out[int(length)] = _Search(own, anchors["vec_id"].to_numpy(np.int64)[own], anchors["label"].to_numpy(np.int64)[own], codes,
                                   least[own], most[own], same_label, keep)
    return out


def _blocks_to_read(searches) -> Callable:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needed = []
            for block, low, high in zip(*(batch.column(name).to_pylist() for name in ("block", "codes", "high"))):
                search = searches.value.get(len(low))
                if search is not None and len(search.reached(np.array(low, np.int64), np.array(high, np.int64), search.least)):
                    needed.append(block)
            yield pa.RecordBatch.from_arrays([pa.array(needed, pa.int32())], ["block"])
    return choose


def _read(searches) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {length: search.nothing() for length, search in searches.value.items()}
        for batch in batches:
            for own, codes in _runs(batch, "vec_id", "label"):
                if codes.shape[1] in best:
                    searches.value[codes.shape[1]].add(best[codes.shape[1]], own, codes)
        for length, (scores, ids) in best.items():
            anchor, window, place = np.nonzero(scores > _NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(searches.value[length].numbers[anchor]), pa.array(window), pa.array(ids[anchor, window, place]),
                 pa.array(scores[anchor, window, place])], ["anchor", "place", "found_id", "score"])
    return read


def _best_rows(table: DataFrame, zones: DataFrame, searches: dict[int, _Search], keep: int) -> DataFrame:
    """(anchor, place, found_id, score, rank): the first ``keep`` rows of every window."""
    sent = table.sparkSession.sparkContext.broadcast(searches)
    blocks = [row["block"] for row in zones.mapInArrow(_blocks_to_read(sent), "block int").distinct().collect()]
    found = (table.where(F.col("block").isin(blocks)).select("vec_id", "label", "codes")
             .mapInArrow(_read(sent), "anchor long, place long, found_id long, score long"))
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``rows`` has vec_id, embedding and an integer label.  Scores are inner products
    of the vectors in steps of 1/256, rounded down, as whole numbers (below 2^48).  An anchor's positives are
    its best other rows of the same label.  Each gets the best rows of other labels
    that score at most as high as it and at least ``least_percent`` of that; equal
    scores go by vec_id.  Rows with a null identifier or label, or with a vector that
    is null or holds null or non-finite numbers, take no part.  Vectors of different
    lengths are not compared, nor rows with the anchor's own vec_id.  Repeated rows
    count as rows, a repeated anchor once.  Other columns are ignored.
    """
    spark = rows.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    codes = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    table = write_blocks(sound.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), codes.alias("codes"),
                                      F.coalesce(anchor, F.lit(False)).alias("anchor")), work_dir(spark, "vectors"))
    known = shared.saved(table.mapInArrow(_survey(positives), "block int, vec_id long, label long, codes array<long>, high array<long>, floor long"))
    zones, anchors = known.where("high is not null"), known.where("high is null")
    size = anchors.agg(F.count("*"), F.max("block")).first()
    slices = max(1, -(-size[0] // SLICE_ANCHORS))
    out = []
    for number in range(slices):
        own = (anchors.where(F.floor(F.col("block") * slices / ((size[1] or 0) + 1)) == number)
               .groupBy("vec_id", "label", "codes").agg(F.max("floor").alias("floor")).orderBy("vec_id").toPandas())
        floors = own["floor"].to_numpy(np.int64).reshape(-1, 1)
        found = _best_rows(table, zones, _searches(own, floors, np.full_like(floors, _NO_ID), True, positives), positives).toPandas()
        score = np.zeros((len(own), positives), np.int64)
        score[:] = -1         # a negative score leaves its window empty
        score[found["anchor"], found["rank"] - 1] = found["score"]
        least = -(-score * least_percent // 100)
        names = pd.DataFrame({"anchor": found["anchor"].astype("int64"), "place": found["rank"].astype("int64") - 1,
                              "anchor_id": own["vec_id"].to_numpy()[found["anchor"]] if len(found) else found["anchor"].astype("int64"),
                              "positive_id": found["found_id"], "positive_score": found["score"]})
        names = spark.createDataFrame(names, "anchor long, place long, anchor_id long, positive_id long, positive_score long")
        hard = _best_rows(table, zones, _searches(own, np.where(score < 0, 1, least), np.where(score < 0, 0, score), False, negatives), negatives)
        out.append(shared.saved(hard.join(F.broadcast(names), ["anchor", "place"])
                                .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                                        F.col("score").alias("negative_score"))))
    whole = out[0]
    for part in out[1:]:
        whole = whole.unionByName(part)
    return whole


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``; a seventh of the labels is moved on by one first."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 100 == 0)
