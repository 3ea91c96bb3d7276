"""Hard negatives against a direct search over all pairs; vectors and labels are made up."""

import math

import numpy as np
import pytest

from atlasflow.llm import hard_negatives as module
from atlasflow.llm.hard_negatives import hard_negatives, spanning_tree, window_scores


def direct(rows, anchors):
    """Score everything with every anchor; ``rows`` maps an id to (label, vector)."""
    whole = {i: [math.floor(256 * float(x)) for x in v] for i, (_, v) in rows.items()}
    out = []
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in rows if i != a)
        for score, positive in [x for x in scored if rows[x[1]][0] == rows[a][0]][:5]:
            fits = [(s, i) for s, i in scored if rows[i][0] != rows[a][0] and -80 * score <= -100 * s <= -100 * score]
            out += [(a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits[:5], 1)]
    return sorted(out)


def mined(spark, rows, anchors="vec_id % 20 = 0"):
    table = spark.createDataFrame([(i, v, label, "x") for i, (label, v) in rows], "vec_id long, embedding array<double>, label int, rank string")
    return sorted(tuple(r) for r in hard_negatives(table.repartition(3), table.where(anchors)).collect())


@pytest.mark.parametrize("block", [1 << 13, 7])
def test_all_pairs_agree(spark, monkeypatch, block):
    monkeypatch.setattr(module, "_VECTORS", 10 * block)
    monkeypatch.setattr(module, "_ANCHORS", block)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 6))
    rows = {i: (int(rng.integers(3)), (centres[i % 4] + 0.3 * rng.standard_normal(6)).tolist()) for i in range(400)}
    rows |= {400 + i: (i % 2, rows[20][1]) for i in range(12)}  # ties
    want = direct(rows, [i for i in rows if i % 20 == 0])
    assert want and mined(spark, rows.items()) == want


def test_odd_rows(spark):
    nan = float("nan")
    good = {0: (1, [1.0, 0.0]), 1: (1, [0.9, 0.0]), 2: (2, [0.89, 5.0]), 3: (2, [-1e-9, 0.0]), 4: (1, [-1.0, 0.0]), 20: (5, [1.0, 1.0])}
    odd = [(None, (1, [1.0, 0.0])), (5, (None, [1.0, 0.0])), (6, (2, None)), (7, (2, [nan, 0.0])), (8, (2, [None, 0.0])), (9, (2, [])),
           (10, (2, [1e300, 0.0])), (11, (2, [0.85])), (2, good[2]), (2, (3, [0.85, 0.0])), (40, (None, [1.0, 0.0]))]
    want = direct(good, [0, 20])
    assert want and mined(spark, [*good.items(), *odd]) == want
    assert mined(spark, [(0, (1, [1.0])), (1, (1, [1.0]))]) == []
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, table).count() == 0


def test_large_scores_stay_exact(spark):
    rows = {0: (1, [3e5, 1.0]), 1: (1, [3e5, 2.0]), 2: (2, [3e5, 0.5]), 3: (2, [3e5, 1.5])}
    assert mined(spark, rows.items()) == direct(rows, [0])


def test_bounds_spare_most_scores():
    rng = np.random.default_rng(6)
    anchors = np.floor(1000 + 5 * rng.standard_normal((50, 8)))
    vectors = np.floor(rng.standard_normal((2000, 8)) * 1000)
    assert sorted(at for at, _, _ in spanning_tree(anchors)) == list(range(50))
    scored = 0
    for at, places, scores in window_scores(anchors, vectors, lambda at: np.ones(2000, bool), lambda at: None, 5):
        every = vectors @ anchors[at]
        assert set(np.argsort(-every)[:5]) <= set(places) and (every[places] == scores).all()
        scored += len(places)
    assert scored < 0.3 * 50 * 2000
