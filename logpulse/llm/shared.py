"""Small helpers that several text operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.session import work_dir
from logpulse.sources.tables import read_table


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and cut its lineage.

    Later steps read the files, so a lost executor costs a re-read and not a
    re-computation.  Only a local session without ``spark.checkpoint.dir`` gets
    a folder of its own.
    """
    context = df.sparkSession.sparkContext
    # Spark deletes the shuffle files and checkpoints of earlier steps only after the JVM has collected their plans.
    context._jvm.System.gc()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit(-1))
                   .cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out fifth.

    The sample takes the smallest hashes of the identifier, so it is the same on
    every run.  It is bounded, which makes it safe to send to every executor.
    """
    chosen = (labels.where(~held_out() & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def bit_filter(places: DataFrame, bits: int) -> np.ndarray:
    """Bits set at every ``place`` (0 to ``bits - 1``), packed into bytes; its size does not depend on the data."""
    parts = (places.groupBy(F.shiftright("place", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).toPandas())
    out = np.zeros(bits // 8, np.uint8)
    for part, own in zip(parts["part"], parts["bits"]):
        out[part * 4096:(part + 1) * 4096] = np.frombuffer(own, np.uint8)
    return out


def sent_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcasting when it has at most ``rows`` (short) rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def running_total(rows: DataFrame, group: list[str], part: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all earlier rows of the same group.

    Rows of a group are ordered by ``part`` and then by ``order``.  Each part is
    summed on its own and starts from the totals of the parts before it, so a
    group of any size is spread over as many tasks as it has parts.
    """
    rows = rows.withColumn("_amount", amount.cast("long"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, part).agg(F.sum("_amount").alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
              .select(*(F.col(c).alias(f"_{c}") for c in [*group, part]), "_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, part]]
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(starts, same).withColumn(name, F.col("_start") + F.col("_within"))
            .select(*(c for c in rows.columns if c not in ("_amount", name)), name))
