"""Ranked search against scores computed one document at a time.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logpulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def by_hand(docs, items, most):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    some = sum(1 for _, own in counted if own)
    total = sum(own.total() for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    out = []
    for item, text in items:
        scores = []
        for doc_id, own in counted:
            spread = 100 - 25 + 25 * own.total() * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * own[term] // (1000 * own[term] + 12 * spread)) for term in terms(text) if own[term])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("partitions,depth", [(1, 1), (7, 4), (3, 64)])
def test_equals_scoring_every_document(spark, monkeypatch, partitions, depth):
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", depth)
    draw = random.Random(partitions)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "İx", "a-b", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda most: " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, most)))
    docs = [(i, text(80)) for i in range(400)]
    docs += [(400 + i, docs[0][1]) for i in range(50)] + [(450, None), (451, "w1 " * 5000), (452, "\x00!")]
    items = [(i, text(15)) for i in range(25)] + [(25, None), (26, "unseen"), (27, docs[0][1])]
    found = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions),
                                            spark.createDataFrame(items, "item_id long, text string"), most=10)
    assert sorted(tuple(row) for row in found.collect()) == by_hand(docs, items, 10)


def test_reading_stops_before_the_end_of_long_lists(spark):
    import numpy as np
    amounts = np.arange(100_000, 0, -1)
    index = lexical_search._Index(np.array([0, 100_000]), np.arange(100_000), amounts, 100_000)
    read = []
    index.amount = type("Counted", (), {"__getitem__": lambda self, i: (read.append(np.size(i)), amounts[i])[1], "__len__": lambda self: 100_000})()
    documents, scores = index.best(np.array([0]), np.array([1]), 0, 20)
    assert documents.tolist()[:20] == list(range(20)) and scores[0] == 100_000
    assert sum(read) < 1000


def test_items_in_several_passes(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red apple"), (2, "green pear"), (3, "plum")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "apple"), (2, "pear"), (2, "pear"), (3, "plum")], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 1)
    assert sorted((r["item_id"], r["doc_id"], r["rank"]) for r in lexical_search.ranked_documents(docs, items).collect()) == [
        (1, 1, 1), (2, 2, 1), (3, 3, 1)]


def test_odd_rows(spark):
    docs = (spark.createDataFrame([(None, "apple"), (2, "apple"), (2, "apple"), (3, None)], "doc_id long, text string")
            .withColumn("score", F.lit("clash")).withColumn("part", F.lit("clash")))
    items = spark.createDataFrame([(1, "Apple apple")], "item_id long, text string").withColumn("query", F.lit("clash"))
    assert [(r["rank"], r["doc_id"]) for r in lexical_search.ranked_documents(docs, items).orderBy("rank").collect()] == [(1, 2), (2, 2), (3, None)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
