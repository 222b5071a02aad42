"""The shingle join against all pairs compared one by one, on small invented texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from logpulse.llm.jaccard_join import jaccard_components, similar_documents


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (key, _) in enumerate(rows):
        lowest[root(i)] = min(lowest.get(root(i), key), key)
    return sorted((key, len(sets[i]), lowest[root(i)]) for i, (key, _) in enumerate(rows))


def invented_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d", "a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 120))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "\n".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randint(2, 30))]) for _ in range(20)]
    return list(enumerate(texts))


@pytest.mark.parametrize("width,percent,seed", [(4, 85, 1), (5, 80, 2), (4, 85, 3)])
def test_matches_comparing_every_pair(spark, width, percent, seed):
    rows = invented_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = jaccard_components(docs, width, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == expected(rows, width, percent)


def test_repeated_rows_null_ids_and_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(5, long), (5, long), (3, long + " end"), (None, "x y"), (None, "x y"), (9, "x y")]
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r[0] or 0), r[2]) for r in got) == [(0, 9), (0, 9), (3, 3), (5, 3), (5, 3), (9, 9)]


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_table_matches_comparing_every_pair(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    got = similar_documents(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, got.collect())) == expected([tuple(r) for r in docs.collect()], 4, 85)
