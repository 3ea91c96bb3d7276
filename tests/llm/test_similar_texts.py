"""Groups of similar texts against a comparison of all pairs of small made-up texts."""

import random
import re

import numpy as np

from atlasflow.llm import similar_texts
from atlasflow.llm.prefix_tree import PrefixTree
from atlasflow.llm.similar_texts import group_similar_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text, width=5):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows):
    sets = {i: runs(t) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up(rng):
    texts = []
    passage = " ".join(rng.choices("abcdefgh", k=40))
    for _ in range(14):
        base = [rng.choice(["the", "of", "An", "é"]) + str(rng.randrange(60)) for _ in range(rng.choice([3, 8, 40, 90]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.3 else ""))
    texts += [None, "", "  ", "one two", "ONE two", "a b c d e", "A  b\nc d e", passage, passage.upper()]
    rng.shuffle(texts)
    return [(3 * i - 50, t) for i, t in enumerate(texts)]


def test_matches_all_pairs(spark, monkeypatch):
    rows = made_up(random.Random(6))
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int").repartition(5)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(table).collect()} == expected(rows)


def test_large_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "_TREE_RUNS", 300)
    rows = made_up(random.Random(8))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(table).collect()} == expected(rows)


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (None, "x y"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "p q r"), (7, "p q r")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in group_similar_texts(table).collect() if r.doc_id)
    assert got == [(5, 2, None), (5, 2, None), (6, 1, 6), (7, 1, 6)]
    assert group_similar_texts(table).count() == 6
    assert group_similar_texts(table.limit(0)).count() == 0


def test_repeated_row_beside_half_similar_texts(spark):
    x, y, z, w = (" ".join(f"{part}{i}" for i in range(40)) for part in "xyzw")
    rows = [(1, f"{x} {y}"), (2, f"{x} {z}"), (2, f"{x} {z}"), (3, f"{y} {w}"), (4, f"{z} {w}")]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in group_similar_texts(table).collect())
    assert got == [(1, 1), (2, 2), (2, 2), (3, 3), (4, 4)]


def test_near_copies_of_rows_with_one_id(spark):
    a, b, c, d = (" ".join(f"{part}{i}" for i in range(60)) for part in "abcd")
    rows = [(None, a), (None, b), (5, a), (6, f"{a} more"), (7, c), (7, d), (8, c), (9, f"{c} more"), (10, f"more {d}"), (11, f"{b} more")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in group_similar_texts(table).collect())
    assert got == [(0, 0), (0, 0), (5, 0), (6, 0), (7, 7), (7, 7), (8, 7), (9, 7), (10, 7), (11, 0)]


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(0)
    for _ in range(20):
        core = rng.choice(200, 40, replace=False)
        sets = [np.union1d(core[rng.random(40) < rng.choice([1, 0.95, 0.8])], rng.choice(200, 4)).astype(np.uint64) for _ in range(12)]
        group, sizes = np.arange(12) % 2, np.array([len(s) for s in sets]) + rng.integers(0, 3, 12)
        tree = PrefixTree(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), sizes, group)
        want = {(i, j) for i in range(12) for j in range(12) if i != j and group[i] == group[j]
                and 100 * (x := len(np.intersect1d(sets[i], sets[j]))) >= 75 * (sizes[i] + sizes[j] - x)}
        assert set(zip(*(x.tolist() for x in tree.similar(np.arange(12), 75)))) == want
