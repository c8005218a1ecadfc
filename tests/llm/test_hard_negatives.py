"""Hard negatives against scoring every pair. Vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest

from parcelspark.llm import hard_negatives as H
from parcelspark.sources.tables import read_table

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute(rows, anchor):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in usable:
        if not anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable)
        positives = [(j, -s) for s, j, other in scored if other == label and j != i][:5]
        for j, top in positives:
            near = [(n, -s) for s, n, other in scored if other != label and 80 * top <= -100 * s <= 100 * top][:5]
            out += [(i, j, rank, n, top, s) for rank, (n, s) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, anchor="vec_id % 100 = 0"):
    return sorted(map(tuple, H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), anchor).collect()))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tables_match_all_pairs(spark, request, which):
    table = read_table(spark, request.getfixturevalue(which), "embeddings", ["vec_id", "label", "embedding"])
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 and r.label is not None else r.label, r.embedding) for r in table.collect()]
    got = mined(spark, rows)
    assert got == brute(rows, lambda i: i % 100 == 0) and got


def test_ties_odd_vectors_and_several_blocks(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, i % 3, [rng.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(5)]) for i in range(300)]
    rows += [(300, None, [0.5] * 5), (301, 1, None), (302, 1, [0.5, None]), (303, 1, [float("nan")] * 5), (304, 1, [float("-inf")]),
             (305, 1, []), (306, 2, [0.5, 0.5]), (310, 0, [0.5] * 70), (320, 1, [0.5] * 70), (330, 1, [-3.0] * 5)]
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 10)
    monkeypatch.setattr(H, "PAIRS_AT_ONCE", 200)
    assert mined(spark, rows, "vec_id % 10 = 0") == brute(rows, lambda i: i % 10 == 0)


def test_no_anchors_and_no_rows(spark):
    rows = [(1, 1, [0.5]), (2, 2, [0.5])]
    assert mined(spark, rows) == []
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(50, 64)))
    rows = H.Vectors(np.arange(50), np.zeros(50), vectors, *H.segments(vectors))
    scores = vectors @ vectors.T
    width = None
    for n in H.LEVELS:
        low, high = H.score_bounds(rows, rows, n)
        assert (low <= scores).all() and (scores <= high).all()
        assert width is None or (high - low).sum() <= width
        width = (high - low).sum()
