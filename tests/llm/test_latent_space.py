"""The latent space of passages, and benchmark items that are found by it."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from logpulse.llm import decontamination, latent_space
from logpulse.llm.wordhash import blocks, words


def invented(rng, vocabulary, n):
    """Made-up text whose words are as unevenly frequent as in real text."""
    return " ".join(vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(n))


def test_one_pass_gives_the_product_of_all_passages(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [invented(rng, vocabulary, rng.randint(0, 150)) for _ in range(60)] + [None, "", " . "]
    weights = np.random.default_rng(2).random(1 << latent_space.WORD_BITS).astype(np.float32)
    weights[:5000] = 0
    start = latent_space.random_directions()
    expected = np.zeros_like(start)
    for text in texts:
        for _, _, data, offsets in blocks(pa.array([text], pa.string())):
            own = latent_space.buckets(words(data, offsets, latent_space.BETWEEN)[0])
            for i in range(0, len(own), latent_space.PASSAGE_WORDS):
                passage = own[i:i + latent_space.PASSAGE_WORDS]
                np.add.at(expected, passage, weights[passage, None] * (weights[passage] @ start[passage]))
    seen = []
    monkeypatch.setattr(latent_space, "word_vectors", lambda product, *_: seen.append(product))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    latent_space.fit(docs, weights)
    assert np.allclose(seen[0], expected, atol=1e-4)


def test_paraphrases_are_found_by_their_latent_vectors(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(20_000)]
    items = [(i, invented(rng, vocabulary, rng.randint(15, 60))) for i in range(100)]
    texts = [(1000 + i, invented(rng, vocabulary, 300)) for i in range(500)]
    for i, item in items:
        own = item.split()
        for place in rng.sample(range(len(own) - 6), int(0.38 * len(own))):
            own[place] = invented(rng, vocabulary, 1)
        texts.append((i, f"{invented(rng, vocabulary, 100 + i % 8)} {' '.join(own)} {invented(rng, vocabulary, 100)}"))
    found = decontamination.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(100)]
    assert sum(r["cosine"] is not None for r in found) >= 90


def test_windows_that_lack_too_many_words_are_not_compared_in_order(monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [invented(rng, vocabulary, 40) for _ in range(30)]
    texts = [f"{invented(rng, vocabulary, 300)} {item} {invented(rng, vocabulary, 300)}" for item in items]
    compared, compare = [], decontamination.common_subsequence
    monkeypatch.setattr(decontamination, "common_subsequence", lambda *own: compared.append(1) or compare(*own))
    table = np.random.default_rng(3).standard_normal((1 << latent_space.WORD_BITS, latent_space.RANK)).astype(np.float32)
    prepared = decontamination._prepare(list(range(30)), items, np.full(1 << latent_space.WORD_BITS, 1e-3), table)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(30)), "text": texts})
    found = next(decontamination._search(SimpleNamespace(value=(prepared, table)))(iter([batch]))).to_pylist()
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in found) == [(i, i, 1.0) for i in range(30)]
    assert len(compared) < 1_000


def test_items_of_few_words_are_found_unchanged_in_long_texts(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [(1, "Zebra"), (2, "seven red apples"), (3, "how old is she")]
    texts = [(1, f"{invented(rng, vocabulary, 200)} a zebra, {invented(rng, vocabulary, 90)}"),
             (2, f"{invented(rng, vocabulary, 200)} Seven red apples"),
             (3, f"{invented(rng, vocabulary, 200)} seven apples red how old"), (4, "is she"), (5, None), (6, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = decontamination.find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 2)]


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven", 0.5), (1, "one two three four five six seven", 0.5)],
                                 "doc_id long, text string, cosine double")
    items = spark.createDataFrame([(7, "one two three four five six seven", "x")], "item_id long, text string, doc_id string")
    assert [tuple(r)[:3] for r in decontamination.find_benchmark_items(docs, items).collect()] == [(1, 7, 1.0)] * 2
    assert decontamination.find_benchmark_items(docs.limit(0), items).count() == 0
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0
