"""Odd rows: nulls, empty texts, repeated rows and columns with clashing names.  All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from logpulse.llm import secrets, sharding

ROWS = [(1, "one two three", "a"), (1, "one two three", "a"), (2, None, "a"), (3, "", None), (None, "x", "b"), (4, "word " * 5000, "b")]


@pytest.fixture
def docs(spark):
    return (spark.createDataFrame(ROWS, "doc_id long, text string, source string")
            .withColumn("shard", F.lit("clash")).withColumn("epoch", F.lit("clash")))


def test_shards_keep_every_row_and_number_it(docs):
    rows = sharding.shard_slots(docs).collect()
    assert len(rows) == len(ROWS)
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)


def test_secrets_of_odd_rows(spark, docs):
    assert all(r["spans"] == [] for r in secrets.find_secrets(docs).collect())
    made_up = spark.createDataFrame([(1, "é password=abcdef12 end")], "doc_id long, text string")
    (row,) = secrets.find_secrets(made_up).collect()
    assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == [("assign", 2, 19)]
