"""A training corpus in five stages, each written as a table before the next one starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import decontamination, jaccard_join, mixing, quality, shared, sharding
from logpulse.session import work_dir
from logpulse.sources.tables import read_table


def _digest() -> Column:
    return F.md5(F.col("text").cast("binary"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under an identifier that differs for different texts, also where ``doc_id`` is repeated or null."""
    return docs.select(F.struct("doc_id", _digest().alias("digest")).alias("doc_id"), "text")


def _holding(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose identifier is among ``keys`` (``left_semi``) or not (``left_anti``)."""
    keys = keys.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.digest").alias("_digest")).distinct()
    name = shared.free_name(docs, "digest")
    return (docs.withColumn(name, _digest())
            .join(keys, F.col("doc_id").eqNullSafe(keys["_id"]) & F.col(name).eqNullSafe(keys["_digest"]), how).drop(name))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    forest = quality.train(docs, read_table(spark, sf_dir, "labels"))
    score = shared.free_name(docs, "score")
    return quality.with_quality(docs, forest, name=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates (five-word shingles, similarity 0.8).

    Of rows with the same identifier and text one stays.  Texts without words are in no group and all stay.
    """
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        # Identifiers that tell all rows apart need no digest, which keeps the tables of the join small.
        groups = jaccard_join.jaccard_components(docs)
        return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    groups = shared.saved(jaccard_join.jaccard_components(_keyed(docs)))
    kept = _holding(docs, groups.where("doc_id != component_id"), "left_anti")
    repeated = shared.saved(groups.where("doc_id = component_id and n_shingles > 0").groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return kept
    return _holding(kept, repeated, "left_anti").unionByName(_holding(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = decontamination.find_benchmark_items(_keyed(docs), read_table(spark, sf_dir, "benchmark"))
    return _holding(docs, found, "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    rows = docs.select("doc_id", "source", mixing.token_count().alias("tokens"))
    epoch = shared.free_name(docs, "epoch")
    return mixing.repeat_documents(docs, mixing.plan_mix(rows), epoch).drop(epoch)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document."""
    return sharding.with_shards(docs).drop("grown_shard")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them are kept in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
