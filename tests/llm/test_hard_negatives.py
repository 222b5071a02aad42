"""Hard-negative mining against comparing all rows.  All vectors are made up for the tests."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logpulse.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows, every, positives=5, negatives=5):
    sound = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, own, vector in sound:
        if anchor % every:
            continue
        scored = sorted((-int(vector @ v), i, label) for i, label, v in sound if i != anchor and len(v) == len(vector))
        for score, positive, _ in [row for row in scored if row[2] == own][:positives]:
            near = [row for row in scored if row[2] != own and 80 * -score <= 100 * -row[0] <= 100 * -score][:negatives]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 2), (5, 1)])
def test_curve_visits_neighbouring_cells(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hard_negatives.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block,anchors", [(10_000, 10_000), (40, 25)])
def test_equals_comparing_all_rows(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "SLICE_ANCHORS", anchors)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(4)), (centres[draw.integers(6)] + 0.3 * draw.normal(size=8)).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[0][2]) for i in range(200)]                       # a third of copies: many ties
    rows += [(900, 1, [0.5, 0.25]), (901, 1, [0.5, 0.5]), (902, 2, [0.5, 0.25]), (910, 1, [0.0] * 8)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == by_hand(rows, 10)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 2, [0.8, 0.0]), (3, 2, [nan, 1.0]), (4, 2, None), (5, None, [1.0, 0.0]),
            (None, 2, [1.0, 0.0]), (6, 2, [None, 1.0]), (7, 2, []), (8, 2, [float("inf"), 1.0])]
    given = spark.createDataFrame(rows, SCHEMA).withColumn("anchor", F.lit("clash")).withColumn("codes", F.lit("clash"))
    found = [tuple(row) for row in hard_negatives.hard_negatives(given, F.col("vec_id") == 0).collect()]
    assert found == [(0, 1, 1, 2, 256 * 230, 256 * 204)]
    assert hard_negatives.hard_negatives(given.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(given, F.col("vec_id") == 99).count() == 0
