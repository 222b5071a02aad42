"""Queries against a stored-document collection (``stored_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.session import use_utc
from logpulse.sources.tables import read_table


def search_messages(docs: DataFrame, pattern: str, field: str = "content") -> DataFrame:
    """Documents whose ``field`` contains a match of the Java regular expression
    ``pattern`` anywhere (case-sensitive); null fields never match."""
    return docs.where(F.col(field).rlike(pattern)).select("doc_id")


def preview(docs: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` documents; ordered by ``order_by`` when the pick must repeat."""
    return (docs.orderBy(*order_by) if order_by else docs).limit(n)


def search_stored_messages(spark: SparkSession, base: str, pattern: str = "Failed password",
                           field: str = "content") -> DataFrame:
    """Stored documents whose text matches a regular expression."""
    use_utc(spark)
    return search_messages(read_table(spark, base, "stored_logs"), pattern, field)


def collection_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Ten stored documents, to inspect a collection."""
    use_utc(spark)
    docs = read_table(spark, base, "stored_logs")
    return preview(docs, n).select("doc_id", "series", "timestamp", "hostname", "content", "stored_at")
