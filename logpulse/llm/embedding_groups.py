"""Near duplicates among embeddings, by small-world graphs of shards.

Equal vectors are merged first.  The distinct ones are dealt into shards, a graph
is built for each, and every vector is searched in every shard.  Each task audits
its beam width against an exact comparison of some of its queries and widens the
beam until it finds enough; a query whose whole beam is similar is widened too.
Found pairs are verified in double precision.  A task returns counts and one link
for each vector and group, not all pairs of a group.

Shards and blocks of queries have a bounded size, so more vectors make more tasks
and not larger ones, and a task looks at its pairs a part at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared, small_world
from logpulse.llm.components import connected_components
from logpulse.sources.tables import read_table

SIMILARITY = 0.9
LEAST_SHARDS = 4
SHARD_NUMBERS = 4_000_000   # numbers in the vectors of a shard, and in those of a block of queries, about
LEAST_LENGTH = 64           # shorter vectors count as if they had this length
PART_PAIRS = 1 << 22        # pairs that a task compares at once
WIDEST_BEAM = 512           # queries that need a wider one are compared with the shard directly
AUDITED = 64                # queries of a block that are also compared exactly
LEAST_RECALL = 0.98


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard in a single row."""
    rows = rows.sort_values("turn")
    unit = _unit(_matrix(rows["embedding"]))
    graph = small_world.build(unit.astype(np.float32))
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
                         "copies": [rows["copies"].to_numpy(np.int64).tobytes()], "vectors": [unit.tobytes()],
                         "links": [[own.astype(np.int32).tobytes() for own in graph.layers]]})


def _similar(graph: small_world.Graph, unit: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) positions of all pairs found with at least that similarity, in parts of at most ``PART_PAIRS``
    pairs or one query."""
    beam, rough = small_world.BEAM, queries.astype(np.float32)
    widest = min(len(unit), WIDEST_BEAM)
    step = max(1, len(queries) // AUDITED)
    exact = np.concatenate([(part @ unit.T >= least).sum(axis=1) for part in _parts(queries[::step], len(unit))])
    while beam < widest:
        _, close = small_world.search(graph, rough[::step], beam)
        if (close >= least - 1e-5).sum() >= LEAST_RECALL * np.minimum(exact, beam).sum():
            break
        beam *= 2
    open_ = np.arange(len(queries))
    while len(open_) and beam < widest:
        full = []
        for part in _parts(open_, 64 * beam):
            near, close = small_world.search(graph, rough[part], beam)
            whole = close[:, -1] >= least - 1e-5
            full.append(part[whole])
            q, b = np.nonzero((close >= least - 1e-5) & ~whole[:, None])
            v = near[q, b]
            sure = np.einsum("ij,ij->i", queries[part[q]], unit[v]) >= least
            yield part[q][sure], v[sure]
        open_ = np.concatenate(full)
        beam *= 4
    for part in _parts(open_, len(unit)):   # very large groups
        q, v = np.nonzero(queries[part] @ unit.T >= least)
        yield part[q], v


def _parts(rows: np.ndarray, width: int) -> list[np.ndarray]:
    """``rows`` in parts that have at most ``PART_PAIRS`` cells when each row has ``width`` of them."""
    size = max(1, PART_PAIRS // width)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def _search(least: float):
    def search(queries: pd.DataFrame, shards: pd.DataFrame) -> pd.DataFrame:
        """Copies linked to each query in this shard, and links that connect the query's group."""
        if not len(queries) or not len(shards):
            return pd.DataFrame({"vec_id": [], "n": [], "other": []})
        shard = shards.iloc[0]
        ids, copies = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["copies"], np.int64)
        unit = np.frombuffer(shard["vectors"], np.float64).reshape(len(ids), -1)
        layers = [np.frombuffer(own, np.int32).reshape(-1, small_world.MOST_LINKS).astype(np.int64) for own in shard["links"]]
        own = queries["vec_id"].to_numpy(np.int64)
        counts = np.zeros(len(own), np.int64)
        # Every vector keeps a link to one query, and every other query of it one to that query: the same groups.
        first = np.full(len(ids), -1)
        pairs = []
        for q, v in _similar(small_world.Graph(unit.astype(np.float32), layers), unit, _unit(_matrix(queries["embedding"])), least):
            other = ids[v] != own[q]
            q, v = q[other], v[other]
            counts += np.bincount(q, copies[v], len(own)).astype(np.int64)
            new = first[v] < 0
            first[v[new]] = q[new]
            pairs.append(pd.unique(q * len(own) + first[v]))
        q, to = np.divmod(np.concatenate(pairs), len(own))
        met = np.flatnonzero(first >= 0)
        links = np.concatenate([np.column_stack([own[first[met]], ids[met]]), np.column_stack([own[q], own[to]])])
        links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
        return pd.DataFrame({"vec_id": np.concatenate([own, links[:, 0]]), "n": np.concatenate([counts, np.zeros(len(links), np.int64)]),
                             "other": pd.array(np.concatenate([own, links[:, 1]]), "Int64")})
    return search


def near_duplicate_vectors(rows: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, embedding, ...).

    ``n_links`` counts the other rows with a cosine of at least ``least``,
    ``component_id`` is the smallest vec_id reachable by such links, and ``kept``
    marks the row that stands for its group.  Vectors that are null, empty, zero
    or hold null or non-finite numbers link with nothing.  Vectors of different
    lengths are never compared.  Other columns are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    given = shared.saved(rows.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding")))
    distinct = shared.saved(given.where("embedding is not null").groupBy("embedding")
                            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                            .withColumn("turn", F.xxhash64("vec_id", F.lit(1))).withColumn("length", F.size("embedding")))
    numbers = distinct.agg(F.sum(F.greatest("length", F.lit(LEAST_LENGTH)))).first()[0] or 0
    shards = blocks = max(LEAST_SHARDS, -(-numbers // SHARD_NUMBERS))
    graphs = shared.saved(
        distinct.withColumn("shard", F.struct("length", F.pmod("turn", F.lit(shards)).alias("n"))).withColumn("shard", F.to_json("shard"))
        .groupBy("shard").applyInPandas(_build, "shard string, ids binary, copies binary, vectors binary, links array<binary>"))
    block = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(blocks))
    queries = (distinct.select("vec_id", "embedding", "length", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("n"))
               .withColumn("shard", F.to_json(F.struct("length", F.col("n").cast("long").alias("n")))))
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = shared.saved(queries.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block"))
                         .applyInPandas(_search(least), "vec_id long, n long, other long"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("vec_id != other"), "vec_id", "other")
    named = (distinct.select("embedding", "vec_id", "copies").join(counts, "vec_id", "left")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select(F.col("embedding").alias("_same"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (given.join(named, F.col("embedding") == F.col("_same"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of at least 0.9."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
