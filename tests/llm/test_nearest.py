"""Nearest neighbours against exact search: results for odd rows, and recall on made-up clusters."""

import numpy as np
import pytest

from atlasflow.llm import nearest
from atlasflow.llm.nearest import nearest_neighbours


def exact(rows, queries, k):
    """Best (score, id) of each query among all rows with a direction."""
    out = {}
    for i in queries:
        q = np.array(rows[i])
        near = sorted((-float(q @ v) / float(np.linalg.norm(q) * np.linalg.norm(v)), j) for j, v in rows.items() if j != i)
        out[i] = [j for _, j in near[:k]]
    return out


@pytest.mark.parametrize("block", [1 << 12, 17])
def test_recall_on_clusters(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "_SHARD_ROWS", 50 * block)
    monkeypatch.setattr(nearest, "_QUERY_BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 40))
    rows = {i: (centres[i % 12] + 0.7 * rng.standard_normal(40)) for i in range(3000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = exact(rows, [i for i in rows if i % 50 == 0], 5)
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.95 * 5 * len(want)


def test_odd_rows_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0, 1.0]),
            (9, [2.0, 0.0]), (8, [3.0, 0.0]), (7, [-1.0, 0.0]), (0, [1.0, 0.0]), (None, [1.0, 0.0]), (50, [0.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int")
    got = nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 8, 1.0), (0, 2, 9, 1.0), (0, 3, 7, -1.0)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
