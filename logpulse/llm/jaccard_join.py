"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

Every distinct shingle set is indexed under a prefix of its shingles, the rarest
ones by one order that all sets share; similar sets must meet in a list of that
index.  Two rules keep the lists from being compared pair by pair:

* Index lists are skipped by position.  Where a shingle stands in two sets bounds
  how much they can still share, so entries too far down a set never form a pair.
* Answers are derived from those of a similar set.  Each list is first compared
  with one hub only, the set that shares most with all others.  What the hub's
  answers already connect needs no comparison; only members of different groups
  are compared after that.

The result is exact: no list is cut and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.llm.components import connected_components
from logpulse.llm.wordhash import blocks, mix, shingles, words

BUCKET_BITS = 20        # shingle frequencies are counted in this many buckets
COMMON_BUCKETS = 1 << 16  # the most frequent buckets, which order shingles last
HUB_TURNS = 1           # times that lists are compared with one hub before the rest is compared pair by pair
FILTER_BITS = 1 << 26   # bits of the filter that picks the texts to compare
PARTNERS = 16           # sets that are compared with one copy of another set
MEMBER_BYTES = 6        # leading bytes of a shingle hash that whole sets are compared by


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, _, data, offsets in blocks(batch.column("text")):
        hashes, _, _, ranges = words(data, offsets)
        yield first, shingles(hashes, ranges, width)


def _set_id(own: np.ndarray) -> int:
    """An identifier of a whole set, equal for equal sets."""
    return int(mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def _spread(own: np.ndarray) -> np.ndarray:
    """Members of a set in equal ranges of hashes, a power of 2 of them, with 6 to 12 members in most."""
    bits = max(4, (len(own) // 12).bit_length())
    return np.bincount((own >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.int32)


def _count_common(width: int) -> Callable:
    """Buckets of shingles far above the average of their partition, with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, sets in _sets(batch, width):
                found = np.concatenate(sets) >> np.uint64(64 - BUCKET_BITS)
                counts += np.bincount(found.astype(np.int64), minlength=1 << BUCKET_BITS)
        high = np.flatnonzero(counts >= 8 + 2 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(counts[high])], ["bucket", "n"])
    return count


def shingle_order(docs: DataFrame, width: int) -> np.ndarray:
    """How late each bucket of shingles comes in the common order: the frequent ones last.

    Any order gives the same links; this one keeps passages that many texts share
    out of the prefixes.  At most ``COMMON_BUCKETS`` counts reach the driver.
    """
    top = (docs.select("text").mapInArrow(_count_common(width), "bucket long, n long")
           .groupBy("bucket").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "bucket").limit(COMMON_BUCKETS).toPandas())
    order = np.zeros(1 << BUCKET_BITS, np.int32)
    order[top["bucket"].to_numpy()] = np.arange(len(top), 0, -1)
    return order


def _sign(width: int, percent: int, order) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = order.value
        for batch in batches:
            for first, sets in _sets(batch, width):
                sizes, ids, prefixes, spreads = [], [], [], []
                for own in sets:
                    n = len(own)
                    place = late[(own >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                    if place.any():
                        own = own[np.argsort(place, kind="stable")]
                    sizes.append(n)
                    spreads.append(_spread(own))
                    ids.append(_set_id(own) if n else None)
                    prefixes.append(own[:n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
                ends = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sets)), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes))), pa.array(spreads, pa.list_(pa.int32()))],
                    ["doc_id", "n_shingles", "set_id", "prefix", "spread"])
    return sign


def _index(met) -> Callable:
    """Index entries of the shingles that may occur in other sets too."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = met.value
        for batch in batches:
            prefix = batch.column("prefix")
            ends = prefix.offsets.to_numpy()
            shingle = prefix.values.to_numpy()[ends[0]:ends[-1]]
            row = np.repeat(np.arange(len(prefix)), np.diff(ends))
            place = shingle & (FILTER_BITS - 1)
            keep = np.flatnonzero((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1)
            own = pa.array(row[keep])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle[keep]), batch.column("set_id").take(own), batch.column("n_shingles").take(own),
                 pa.array(keep - (ends[row[keep]] - ends[0]))], ["shingle", "set_id", "size", "pos"])
    return index


def _pack(own: np.ndarray) -> bytes:
    return own.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :MEMBER_BYTES].tobytes()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    own = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, MEMBER_BYTES)
    wide = np.zeros((len(own), 8), np.uint8)
    wide[:, :MEMBER_BYTES] = own
    return wide.view(">u8").ravel().astype(np.uint64)


def _fetch(width: int, wanted) -> Callable:
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            place = batch.column("place").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for _, sets in _sets(batch, width):
                sets = [own for own in sets if len(own)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(own) for own in sets], pa.int64()), pa.array(map(_pack, sets), pa.binary())],
                    ["set_id", "members"])
    return fetch


def _verify(percent: int) -> Callable:
    """Links between a set and its partners, which follow it in the sorted rows; only one set is held at a time."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, of_a = None, None
        for batch in batches:
            linked = []
            members = batch.column("members")
            for row, (a, b) in enumerate(zip(batch.column("a").to_pylist(), batch.column("set_id").to_pylist())):
                if a == b:
                    if held != a:
                        held, of_a = a, _unpack(members[row])
                    continue
                of_b = _unpack(members[row])
                share = len(np.intersect1d(of_a, of_b, assume_unique=True))
                if (100 + percent) * share >= percent * (len(of_a) + len(of_b)):
                    linked.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in linked], pa.int64()) for i in (0, 1)], ["a", "b"])
    return verify


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS))


def _members(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(set_id, members) of the sets of the ``wanted`` (doc_id) texts, and of a few others.

    A bit filter of fixed size picks the texts where they are read, so that only
    texts with a possible partner are shuffled.
    """
    bits = shared.bit_filter(wanted.select(_place("doc_id").alias("place")), FILTER_BITS)
    return docs.select("text", _place("doc_id").alias("place")).mapInArrow(
        _fetch(width, docs.sparkSession.sparkContext.broadcast(bits)), "set_id long, members binary")


def _can_link(percent: int, x: str, y: str) -> Column:
    """What two sets can share from the positions of a common shingle on is enough for a link."""
    return F.expr(f"{100 + percent} * least({x}.size - {x}.pos, {y}.size - {y}.pos) >= {percent} * ({x}.size + {y}.size)")


def _compare(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` that link.

    How both sets spread over ranges of hashes bounds what they share; sets of
    similar size have as many ranges or twice as many.  Only the texts of pairs
    that pass this bound are read into sets and compared.
    """
    of = lambda side: classes.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("spread").alias(f"spread_{side}"))

    def ranges(own: str, other: str) -> Column:
        merged = F.transform(F.sequence(F.lit(0), F.size(own) - 1, F.lit(2)), lambda i: F.get(own, i) + F.get(own, i + 1))
        return F.when(F.size(own) > F.size(other), merged).otherwise(F.col(own))

    common = F.zip_with(ranges("spread_a", "spread_b"), ranges("spread_b", "spread_a"), lambda x, y: F.least(x, y))
    most = F.aggregate(common, F.lit(0).cast("long"), lambda total, x: total + x)
    sizes = F.col("size_a") + F.col("size_b")
    # No set that is less than half as large can link, whatever the bound.
    near = (2 * F.col("size_a") >= F.col("size_b")) & (2 * F.col("size_b") >= F.col("size_a"))
    pairs = shared.saved(pairs.join(of("a"), "a").join(of("b"), "b").where(near)
                         .where((100 + percent) * most >= percent * sizes).select("a", "b"))
    # One copy of a set serves a block of its partners, so a set with many partners is spread over many tasks.
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("blocks"))
    placed = pairs.join(many, "a").select("a", "b", F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    sides = (placed.select("a", "block", F.col("b").alias("set_id"))
             .unionByName(placed.select("a", "block", F.col("a").alias("set_id")).distinct()))
    wanted = sides.select("set_id").distinct().join(classes, "set_id").select("doc_id")
    return (sides.join(_members(docs, wanted, width), "set_id").repartition("a", "block")
            .sortWithinPartitions("a", "block", F.col("set_id") != F.col("a"))
            .mapInArrow(_verify(percent), "a long, b long"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    Two texts link when ``100 * intersection >= percent * union`` of their
    distinct ``width``-word shingles, with ``percent`` above 50; ``component_id`` is the smallest doc_id
    reachable by links.  Words ignore the case of A-Z.  A text with fewer words
    has its whole sequence as one shingle.  A null or empty text has no shingle
    and is its own component.  Repeated rows and identifiers stay, each judged by
    its text; a null identifier never names a component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    order = spark.sparkContext.broadcast(shingle_order(docs, width))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = shared.saved(docs.mapInArrow(
        _sign(width, percent, order), f"doc_id {kind}, n_shingles long, set_id long, prefix array<long>, spread array<int>"))
    full = signed.where("n_shingles > 0")
    classes = shared.saved(full.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("spread").alias("spread")))

    met = (full.select("set_id", F.explode("prefix").alias("shingle")).groupBy("shingle")
           .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high"))
    bits = spark.sparkContext.broadcast(
        shared.bit_filter(met.select(F.col("shingle").bitwiseAND(FILTER_BITS - 1).alias("place")), FILTER_BITS))
    entries = shared.saved(full.select("set_id", "n_shingles", "prefix")
                           .mapInArrow(_index(bits), "shingle long, set_id long, size long, pos long").distinct())
    often = entries.groupBy("shingle").agg(F.count("*").alias("met")).where("met > 1")
    lists = entries.join(often, "shingle")
    known = lists.groupBy("set_id").agg(F.sum("met").alias("known"))
    lists = lists.join(known, "set_id").select("shingle", F.struct("known", "set_id", "size", "pos").alias("x"),
                                               F.col("set_id").alias("group"))

    links = []
    for turn in range(HUB_TURNS + 1):
        mixed = (lists.groupBy("shingle").agg(F.max("x").alias("hub"), F.max_by("group", "x").alias("hub_group"),
                                              F.min("group").alias("low"), F.max("group").alias("high"))
                 .where("low < high").drop("low", "high"))
        lists = shared.saved(lists.join(mixed, "shingle"))
        if turn < HUB_TURNS:
            meetings = lists.where("group != hub_group").select(F.col("hub").alias("y"), "x")
        else:
            other = lists.select("shingle", F.col("group").alias("other"), F.col("x").alias("y"))
            meetings = lists.join(other, "shingle").where("group < other").select("y", "x")
        pairs = (meetings.where(_can_link(percent, "x", "y"))
                 .select(F.col("y.set_id").alias("a"), F.col("x.set_id").alias("b")).distinct())
        links.append(shared.saved(_compare(pairs, docs, classes, width, percent)))
        groups = connected_components(reduce(DataFrame.unionByName, links))
        lists = (lists.where("x.set_id != hub.set_id")
                 .join(groups.select(F.col("node").alias("_node"), "component"), F.col("x.set_id") == F.col("_node"), "left")
                 .select("shingle", "x", F.coalesce("component", "x.set_id").alias("group")))

    named = (classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = named.select("set_id", "component").join(lowest, "component").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(result, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their four-word shingles."""
    return jaccard_components(shared.documents(spark, folder), width=4, percent=85)
