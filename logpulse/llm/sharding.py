"""Shards of a corpus by jump consistent hashing.

The identifier of a row and the number of shards alone decide its shard.  When a
shard is appended, rows move only into the new shard, about one in ``shards + 1``.
There is no table of ring positions: the shard follows from a chain of hashes that
is evaluated as a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared

SHARDS = 16
# A row jumps ln(shards) times on average; more jumps than this have a chance below 1e-150.
MOST_JUMPS = 256


def jump(key: Column, shards: int) -> Column:
    """struct(at, next): the shard of ``key`` among ``shards``, and the first higher shard it would jump to.

    Jump ``i`` draws a uniform number from the hash of the key and ``i``.  With one
    more shard the key stays at ``at`` unless ``next`` equals ``shards``.
    """
    def step(state: Column, i: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1
        leap = F.floor((state["next"] + 1) * (F.lit(float(1 << 31)) / draw)).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), leap.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, step)


def with_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``grown_shard``, its shard once one more is appended.

    Rows with equal keys share a shard, also those with a null key.  Columns of
    these names that ``docs`` already has are replaced.
    """
    found = shared.free_name(docs, "_jump")
    at = F.col(found)["at"].cast("int")
    return (docs.drop("shard", "grown_shard").withColumn(found, jump(F.col(key), shards))
            .withColumn("shard", at)
            .withColumn("grown_shard", F.when(F.col(found)["next"] == shards, shards).otherwise(at).cast("int"))
            .drop(found))


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text, ...).

    ``size`` is the number of UTF-8 bytes of the text plus one.  Slots number the
    rows of a shard from 0 without gaps; each input partition is numbered on its
    own, so a shard is never sorted as a whole.  A null text counts as empty.
    Texts are read once and never shuffled.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = shared.saved(with_shards(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.spark_partition_id().alias("part")), shards))
    return (shared.running_total(rows, ["shard"], "part", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, files_per_shard: int = 64) -> None:
    """Write ``docs`` as Parquet folders ``shard=N``, each spread over at most ``files_per_shard`` files."""
    rows = with_shards(docs, shards).drop("grown_shard")
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_shard))
    rows.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all ``documents`` in 16 shards by their identifier."""
    return (shard_slots(shared.documents(spark, folder))
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))
