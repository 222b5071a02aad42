"""Trust of hosts against a plain ranking.  All addresses and links are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.llm import url_trust

PAGES = "page_id long, url string, html string"


def test_sites_under_a_shared_suffix_do_not_stain_each_other(spark):
    link = '<a href="https://bad.com/de/x">'
    rows = [(1, "http://bad.com/de/x", ""), (2, "http://spam.co.uk/", link), (3, "http://good.co.uk/", ""), (4, "http://shop.spam.co.uk/", ""),
            (5, None, None), (5, None, None), (None, "no address", "")]
    given = spark.createDataFrame(rows, PAGES).withColumn("rank", F.lit("clash")).withColumn("kind", F.lit("clash"))
    found = [tuple(row) for row in url_trust.judge_pages(given).select("page_id", "verdict").collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "block"), (2, "block"), (3, "allow"), (4, "block"), (5, "allow"), (5, "allow"), (None, "allow")], key=str)
    assert url_trust.judge_pages(given.limit(0)).count() == 0


def test_ranks_equal_a_plain_personalised_ranking(spark):
    draw = random.Random(6)
    n = 12
    weights = np.zeros((n, n))
    for _ in range(30):
        a, b = draw.sample(range(n), 2)
        weights[a, b] += 1
    rows = [(f"h{a}", f"h{b}", float(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    seeds = [("h0", 2.0, 0.0), ("h1", 1.0, 1.0), ("h2", 0.0, 3.0)]

    def ranked(ways, start):
        out = ways.sum(axis=1, keepdims=True)
        ways, start = np.divide(ways, out, out=np.zeros_like(ways), where=out > 0), start / start.sum()
        rank = start
        for _ in range(300):
            rank = url_trust.DAMPING * rank @ ways + (1 - url_trust.DAMPING) * start
        return rank

    start = np.zeros((2, n))
    for i, (_, trust, distrust) in enumerate(seeds):
        start[:, i] = trust, distrust
    trust, distrust = ranked(weights, start[0]), ranked(weights.T, start[1])
    found = url_trust.spread_trust(spark.createDataFrame(rows, "source string, target string, links double"),
                                   spark.createDataFrame(seeds, "host string, trust double, distrust double"), 1e-4).collect()
    for row in found:
        i = int(row["host"][1:])
        assert (row["trust"], row["distrust"]) == pytest.approx((trust[i], distrust[i]), abs=1e-3)
    assert {int(row["host"][1:]) for row in found} >= set(np.flatnonzero(trust + distrust > 1e-6).tolist())
