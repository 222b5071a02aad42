"""Language identification.  All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.llm import languages, shared

WORDS = {"en": "the house and water with morning light over small green hills".split(),
         "de": "das haus und wasser mit morgen licht über kleine grüne hügel".split(),
         "el": "το σπίτι και νερό με πρωί φως πάνω από μικρούς λόφους".split()}


@pytest.fixture(scope="module")
def texts(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(WORDS[lang], k=draw.randint(3, 40))).upper() if i % 5 == 0 else
             " ".join(draw.choices(WORDS[lang], k=draw.randint(3, 40))), lang)
            for i, lang in enumerate(draw.choices(list(WORDS), weights=[8, 3, 1], k=600))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_held_out_texts_get_their_language(texts):
    found = languages.text_languages(texts, languages.train(texts)).join(texts, "doc_id").where(shared.held_out())
    assert found.count() > 80
    assert found.where("lang_pred = lang AND score > 0.9 AND score <= 1").count() >= 0.99 * found.count()


def test_labels_of_held_out_rows_teach_nothing(texts):
    other = texts.withColumn("lang", F.when(shared.held_out(), "xx").otherwise(F.col("lang")))
    a, b = languages.train(texts), languages.train(other)
    assert a.languages == b.languages == ("de", "el", "en")
    assert np.array_equal(a.weights, b.weights) and np.array_equal(a.priors, b.priors)


def test_ngrams_match_a_plain_count_in_pieces_of_any_size(monkeypatch):
    given = ["One, two!  ", None, "", "é1é", "x" * 50, "...", "a"]

    def count():
        rows = [sorted(b for t, bucket in languages.ngrams(given) for b in bucket[t == i]) for i in range(len(given))]
        return [list(map(int, row)) for row in rows]

    whole = count()
    plain = [" one two ", " ", " ", " é é ", " " + "x" * 50 + " ", " ", " a "]
    assert [len(row) for row in whole] == [sum(max(0, len(text) - n + 1) for n in languages.LENGTHS) for text in plain]
    monkeypatch.setattr(languages, "_PIECE", 7)
    assert count() == whole


def test_odd_rows(spark, texts):
    model = languages.train(texts)
    rows = [(1, None), (1, None), (2, ""), (3, "123 ... !"), (None, "water and light"), (4, "das wasser " * 50_000), (5, "日本")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("lettered", F.lit("clash"))
    found = [tuple(row) for row in languages.text_languages(odd, model).collect()]
    assert [(i, lang) for i, lang, _ in found[:6]] == [(1, "und"), (1, "und"), (2, "und"), (3, "und"), (None, "en"), (4, "de")]
    assert found[6][1] in model.languages
    assert all(score == 0 for _, lang, score in found if lang == "und")


def test_no_documents_and_no_languages(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert languages.text_languages(none, languages.train(none)).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [row["lang_pred"] for row in languages.text_languages(unlabelled, languages.train(unlabelled)).collect()] == ["und"]
