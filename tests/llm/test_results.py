"""Results of the text operators on small rows.  All texts, links and vectors are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.llm import decontamination, embedding_groups, mixing, quality, shared_passages, small_world, toxicity, url_trust

DOCS = "doc_id long, text string, source string"
ODD = [(1, "one two three", "a"), (1, "one two three", "a"), (2, None, "a"), (3, "", None), (None, "x", "b"), (4, "word " * 5000, "b")]


def invented(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


def test_vectors_link_as_in_comparing_every_pair(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:15] + 0.25 * rng.normal(size=(15, 16)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    reach = links
    for _ in range(6):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    want = {i: (int(links[i].sum()) - 1, int(np.flatnonzero(reach[i])[0])) for i in range(len(vectors))} | {i: (0, i) for i, _ in odd}
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("kept", F.lit("clash"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_groups.near_duplicate_vectors(given).collect()}
    assert got == want


def test_a_task_sees_a_large_group_of_near_copies_in_parts():
    """Memory of a task must not grow with the number of pairs in a group."""
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=16) + 0.01 * rng.normal(size=(2500, 16)), rng.normal(size=(500, 16))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = unit[rng.permutation(len(unit))]
    parts = list(embedding_groups._similar(small_world.build(unit.astype(np.float32)), unit, unit, 0.9))
    assert max(len(q) for q, _ in parts) <= 1 << 22
    assert sum(len(q) for q, _ in parts) == (unit @ unit.T >= 0.9).sum()


def test_vectors_link_alike_in_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "SHARD_NUMBERS", 640)
    test_vectors_link_as_in_comparing_every_pair(spark)


def test_a_passage_of_two_documents_is_found_and_can_be_cut(spark):
    rng = random.Random(2)
    passage = invented(rng, 80)
    texts = {i: f"{invented(rng, 60)} {passage if i < 2 else ''} {invented(rng, 60)}" for i in range(4)}
    docs = spark.createDataFrame([(10 + i, t, "a") for i, t in texts.items()] + ODD[2:], DOCS)
    found = shared_passages.repeated_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {10, 11}
    for r in found:
        assert texts[r["doc_id"] - 10].encode()[r["start"]:r["stop"]].decode() in passage
        assert r["first_doc_id"] == 10 and r["kept"] == (r["doc_id"] == 10)


def test_copies_that_share_a_passage_with_an_earlier_document_keep_their_own_text_once(spark):
    rng = random.Random(4)
    accented = lambda n: invented(rng, n).replace("a", "é").replace("b", "語")
    licence, before, after = accented(60), accented(90), accented(90)
    copy = f"{before} {licence} {after} {licence}"
    texts = {1: f"{accented(50)} {licence} {accented(50)}", 5: copy, 6: copy}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    spans = (shared_passages.repeated_passages(docs).where("not kept").groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    left = dict(docs.join(spans, "doc_id").select("doc_id", shared_passages.without_passages("text", "spans")).collect())
    assert set(left) == {5, 6}
    assert before in left[5] and after in left[5] and licence not in left[5]
    assert left[6] == ""
    assert "\ufffd" not in left[5]


def test_benchmark_item_is_found_where_it_was_planted(spark):
    rng = random.Random(3)
    items = [(i, invented(rng, 40)) for i in range(5)]
    docs = [(i, invented(rng, 200), "a") for i in range(20)] + [(50, f"{invented(rng, 90)} {items[2][1]} {invented(rng, 90)}", "a")]
    benchmark = spark.createDataFrame(items + [(8, None), (9, "")], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs + ODD[2:], DOCS), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(50, 2)]


def paraphrase(rng, item):
    """The item with its answer and three fifths of its words left, the others replaced by invented ones."""
    own = item.split()
    for i in rng.sample(range(len(own) - 6), int(0.4 * len(own))):
        own[i] = invented(rng, 1)
    return " ".join(own)


def test_every_short_item_and_every_paraphrase_is_found(spark):
    rng = random.Random(5)
    items = [(i, invented(rng, 8 if i < 40 else rng.randint(15, 90))) for i in range(120)]
    texts = [(i, f"{invented(rng, 90 + i % 8)} {item if i < 40 else paraphrase(rng, item)} {invented(rng, 90)}") for i, item in items]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(120)]


def test_paraphrases_are_found_for_all_items_of_a_long_benchmark(spark):
    rng = random.Random(6)
    items = [(i, invented(rng, 30)) for i in range(5500)]
    texts = [(i, f"{invented(rng, 60)} {paraphrase(rng, items[i][1])} {invented(rng, 60)}") for i in range(0, 5500, 25)]
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i, _ in texts]


def test_rules_and_trust_judge_pages(spark):
    link = '<a href="http://{}/">x</a>'.format
    rows = [(1, "http://A.org/x", link("near-good.net")), (2, "https://example.org/es/1", link("b.org")), (3, "http://shop.com/de/", None),
            (4, "http://near-good.net/", None), (5, "http://near-bad.net/?q", link("shop.com")), (6, None, None), (7, "no address", "")]
    got = {r["page_id"]: r for r in url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r["rule"], r["verdict"]) for i, r in got.items()} == {
        1: ("org/", "allow"), 2: ("example.org/es/", "block"), 3: ("com/de/", "block"), 4: (None, "allow"),
        5: (None, "block"), 6: (None, "allow"), 7: (None, "allow")}
    assert (got[1]["host"], got[1]["path"], got[6]["host"], got[7]["path"]) == ("a.org", "/x", "", "")


def test_mix_keeps_every_document_and_repeats_small_sources(spark):
    rows = [(i, "word " * 50, "big" if i < 80 else "small") for i in range(100)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"] for r in mixed} == set(range(100))
    times = {s: sum(r["source"] == s for r in mixed) for s in ("big", "small")}
    assert times["big"] == 80 and 20 < times["small"] <= 40
    odd = mixing.mix_sources(spark.createDataFrame(ODD, DOCS).withColumn("epoch", F.lit("clash"))).collect()
    assert {r["doc_id"] for r in odd} == {1, 2, 3, 4, None}


@pytest.mark.parametrize("score", [
    lambda docs, labels: quality.with_quality(docs, quality.train(docs, labels)),
    lambda docs, labels: toxicity.toxicity_scores(docs, toxicity.train(docs, labels))])
def test_scores_of_odd_rows_and_empty_tables(spark, score):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (4, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(ODD, DOCS).withColumn("score", F.lit("clash"))
    rows = score(docs, labels).collect()
    assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert score(docs.limit(0), labels.limit(0)).collect() == []


def test_held_out_quality_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = quality.document_quality(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    assert scores.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.9
