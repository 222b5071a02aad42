"""Stages of the corpus pipeline on small tables with odd rows.  All texts are made up for the tests."""

import random

import corpus_pipeline
import pytest

CLASHES = "score string, epoch string, scored_text string, _jump string, _plan string, digest string"
SCHEMA = f"doc_id long, text string, source string, {CLASHES}"


def text(rng, n=60):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    rng = random.Random(8)
    one, two, three, item = text(rng), text(rng), text(rng), text(rng, 30)
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (None, three), (5, text(rng)), (5, text(rng)),
            (None, f"{text(rng)} {item} {text(rng)}"), (7, f"{text(rng)} {item}"), (8, None), (9, ""), (9, "")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, float(i % 2)) for i in range(10)], "doc_id long, quality double").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(*row, "ab"[i % 2], *["own"] * 6) for i, row in enumerate(rows)], SCHEMA)
    return docs, folder, (one, two, three, item)


def test_one_document_of_each_group_stays(spark, case):
    docs, folder, (one, two, three, _) = case
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert left.columns == docs.columns
    rows = left.collect()
    texts = [r["text"] for r in rows]
    assert [texts.count(t) for t in (one, two, three, "", None)] == [1, 1, 1, 2, 1]
    assert len(rows) == 10
    assert [r["doc_id"] for r in rows if r["text"] == one] == [1]


def test_distinct_identifiers_give_the_same_groups(spark, case):
    docs, folder, (one, two, *_) = case
    rows = [(1, one, "a"), (2, two, "a"), (3, one, "b"), (4, None, "b"), (5, "", None), (6, "", None)]
    left = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), folder)
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2, 4, 5, 6]


def test_documents_with_benchmark_items_go(spark, case):
    docs, folder, (*_, item) = case
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()
    assert len(left) == 11
    assert not any(item in (r["text"] or "") for r in left)


def test_stages_keep_columns_with_clashing_names(spark, case):
    docs, folder, _ = case
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.columns[:len(docs.columns)] == docs.columns, name
        assert {r[c] for r in out.collect() for c in docs.columns[3:]} <= {"own"}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_mixing_and_sharding_lose_no_document(spark, case):
    docs, folder, _ = case
    given = {(r["doc_id"], r["text"]) for r in docs.collect()}
    mixed = corpus_pipeline.balance_sources(spark, docs, folder)
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == given
    assert corpus_pipeline.place_in_shards(spark, docs, folder).where("shard between 0 and 15").count() == docs.count()
