"""The source mix: targets against direct sharing out, shares near the targets, and odd rows."""

import random

import pytest

from atlasflow.llm.mixing import mix_sources


def targets(sizes):
    """Hand out what is left by weight until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: k % 3 + 1 for k, s in enumerate(names)}
    capped, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not over:
            return capped | {s: level * weights[s] for s in open_}
        for s in over:
            capped[s] = 3 * sizes[s]
            left -= 3 * sizes[s]
        open_ -= over
    return capped


def test_targets_and_shares(spark):
    rng = random.Random(4)
    names = ["big", "b", "é", "Z", "", None, "tiny", "none"]
    rows = [(i, "w " * (0 if s == "none" else rng.randrange(0, 12)), s) for i in range(6000)
            for s in [rng.choices(names, [300, 30, 30, 40, 20, 30, 1, 2])[0]]]
    rows += [(9000, None, "b"), (9001, "a\x0bb\tc d", "b"), (9001, "a\x0bb\tc d", "b"), (None, "x y", "b")]
    table = spark.createDataFrame([(i, t, s, 5) for i, t, s in rows], "doc_id long, text string, source string, size int")
    got = mix_sources(table).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    source[None] = "b"
    sizes = {}
    for r in got:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
    want = targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
        assert r.taken in ({0} if not r.size else {k * r.size for k in range(4)})
        taken[s] += r.taken
    assert sum(taken.values()) <= sum(sizes.values())
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 40
    assert sorted(got, key=repr) == sorted(mix_sources(table.repartition(7)).collect(), key=repr)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert [(r.target, r.taken) for r in mix_sources(docs).collect()] == [(0.0, 0)] * 2
    assert mix_sources(docs.limit(0)).count() == 0
