"""Mix sources of a corpus to target weights, without leaving a document out.

Source shares of the tokens are raised to an exponent between 0 and 1 and
normalised.  An exponent of 1 keeps the natural mix, 0 gives every source the same
weight.  The exponent is found by nested intervals: the mix gets as even as the
target entropy asks, as long as no source has to be repeated more than allowed.

The token budget is the smallest one in which every document occurs.  A source
whose weight exceeds its share is repeated: full epochs first, then part of one more.
Every epoch is a new permutation, cut into blocks that each hold the target mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared

TARGET_EVENNESS = 0.98  # entropy of the weights as a part of that of equal weights
MOST_REPEATS = 2.0      # epochs of the most repeated source
BLOCKS = 1024
PARTS_BITS = 12         # each epoch of a source is ordered in this many (as a power of 2) independent parts
_STEPS = 32             # exponents that one pass tries


def token_count(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _turn(epoch: Column) -> Column:
    """Place of a document in the permutation of an epoch."""
    return F.xxhash64("doc_id", epoch)


def find_exponent(totals: DataFrame, evenness: float = TARGET_EVENNESS, most_repeats: float = MOST_REPEATS) -> float:
    """The smallest exponent whose mix is no more even than asked and repeats no source too often.

    ``totals`` has the ``tokens`` of each source.  Both conditions are monotone in
    the exponent, so each pass over the totals narrows the range by ``_STEPS``.
    """
    low, high = 0.0, 1.0
    for _ in range(4):
        tried = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        weight = F.exp(F.col("x") * F.log("tokens"))
        found = (totals.where("tokens > 0").withColumn("x", F.explode(F.array(*map(F.lit, tried)))).withColumn("w", weight)
                 .groupBy("x").agg(F.sum("w").alias("sum"), F.sum(F.col("w") * F.log("w")).alias("logs"), F.count("*").alias("n"),
                                   F.max("tokens").alias("most"), F.min("tokens").alias("least"))
                 .where((F.log("sum") - F.col("logs") / F.col("sum") <= evenness * F.log("n") + 1e-12)
                        & (F.pow(F.col("most") / F.col("least"), 1 - F.col("x")) <= most_repeats + 1e-12))
                 .agg(F.min("x")).first()[0])
        if found is None:
            return 1.0
        if found == low:
            return low
        low, high = found - (high - low) / _STEPS, found
    return high


def plan_mix(rows: DataFrame, evenness: float = TARGET_EVENNESS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """One row for each source of ``rows`` (doc_id, source, tokens): its weight and how to repeat it.

    ``epochs`` full epochs are followed by the documents of one more epoch up to
    the place ``last_turn`` of its permutation.  Where the budget ends inside a
    document, that document is left to the next epoch.
    """
    totals = shared.saved(rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")))
    exponent = find_exponent(totals, evenness, most_repeats)
    whole = totals.where("tokens > 0").agg(F.max("tokens").alias("most"),
                                           F.sum(F.exp(exponent * F.log("tokens"))).alias("sum"))
    sources = (totals.join(F.broadcast(whole), how="left")
               .withColumn("weight", F.when(F.col("tokens") > 0, F.exp(exponent * F.log("tokens")) / F.col("sum")).otherwise(0.0))
               .withColumn("repeats", F.when(F.col("tokens") > 0, F.pow(F.col("most") / F.col("tokens"), F.lit(1 - exponent)))
                           .otherwise(1.0))
               .withColumn("epochs", F.floor(F.col("repeats") + 1e-9).cast("int"))
               .withColumn("last_budget", F.floor((F.col("repeats") - F.col("epochs")) * F.col("tokens") + 1e-6))
               .drop("most", "sum"))
    sources = shared.saved(sources)
    ordered = (rows.join(shared.sent_if_small(sources.select(F.col("source").alias("_s"), "epochs", "last_budget")),
                         F.col("source").eqNullSafe(F.col("_s")))
               .where("last_budget > 0").withColumn("turn", _turn(F.col("epochs")))
               .withColumn("part", F.shiftright("turn", 64 - PARTS_BITS)))
    ends = (shared.running_total(ordered, ["source"], "part", ["turn", "doc_id"], F.col("tokens"), "before")
            .where("before + tokens <= last_budget").groupBy("source").agg(F.max("turn").alias("last_turn"))
            .withColumnRenamed("source", "_s"))
    return shared.saved(sources.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "last_budget"))


def repeat_documents(docs: DataFrame, plan: DataFrame, name: str = "epoch") -> DataFrame:
    """``docs`` with one row for each time a document occurs in the mix, and the number of that epoch (from 0) as ``name``.

    Every document occurs at least once.  Texts are not shuffled.  A column
    of that name that ``docs`` already has is replaced.
    """
    docs = docs.drop(name)
    found = shared.free_name(docs, "_plan")
    own = plan.select(F.struct("source", "epochs", "last_turn").alias(found))
    of = F.col(found)
    again = (_turn(of["epochs"]) <= of["last_turn"]).cast("int")
    return (docs.join(shared.sent_if_small(own), docs["source"].eqNullSafe(of["source"]))
            .withColumn(name, F.explode(F.sequence(F.lit(0), of["epochs"] - 1 + F.coalesce(again, F.lit(0)))))
            .drop(found))


def mix_sources(docs: DataFrame, evenness: float = TARGET_EVENNESS, most_repeats: float = MOST_REPEATS,
                blocks: int = BLOCKS) -> DataFrame:
    """(doc_id, source, tokens, weight, epoch, block) for every occurrence of a document in the mix.

    Reading the blocks in order gives each source its weight throughout.  ``docs``
    needs doc_id, source and text; other columns are ignored.  Documents without a
    source form one source.  A null or empty text has no tokens; a source of such
    texts only has weight 0 and occurs once.
    """
    rows = shared.saved(docs.select("doc_id", "source", token_count().alias("tokens")))
    plan = plan_mix(rows, evenness, most_repeats)
    turns = (repeat_documents(rows, plan).withColumn("turn", _turn(F.col("epoch")))
             .withColumn("part", F.shiftright("turn", 64 - PARTS_BITS)))
    placed = shared.running_total(turns, ["source", "epoch"], "part", ["turn", "doc_id"], F.col("tokens"), "before")
    own = plan.select(F.col("source").alias("_s"), F.col("tokens").alias("_tokens"), "weight", "repeats")
    part = (F.col("epoch") + F.col("before") / F.greatest("_tokens", F.lit(1))) / F.col("repeats")
    return (placed.join(shared.sent_if_small(own), F.col("source").eqNullSafe(F.col("_s")))
            .select("doc_id", "source", "tokens", "weight", "epoch",
                    F.least(F.floor(part * blocks), F.lit(blocks - 1)).cast("int").alias("block")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule all ``documents`` in an even mix of their sources."""
    return mix_sources(shared.documents(spark, folder))
