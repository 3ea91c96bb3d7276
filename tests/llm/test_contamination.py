"""Benchmark matches against a direct search over small made-up texts."""

import random
import re

import numpy as np
import pytest

from atlasflow.llm.contamination import suffix_array, with_benchmark_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, width):
    windows = [(i, tuple(w[s:s + width])) for i, t in items if (w := words_of(t))
               for s in range(max(1, len(w) - width + 1))]
    out = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, window in windows:
            for s in range(len(words) - len(window) + 1):
                if tuple(words[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found.add(str(item)) if item is not None else None
        out.append((i, len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block_chars", [1 << 20, 40])
def test_matches_direct_search(spark, block_chars):
    rng = random.Random(2)
    vocabulary = ["a", "B", "b", "é", "9", "_", "の"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(0, 14)))) for i in range(12)]
    items += [(2, "A, b? a"), (None, "9 9 9 9 a"), (50, None), (51, ""), (10, "b é b é b é b é b é")]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(0, 70)))) for i in range(50)]
    docs += [(90, None), (91, ""), (92, "b é " * 900), (93, items[4][1]), (93, items[4][1]), (None, "9 9 9 9 a b")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, leak string")
    got = with_benchmark_matches(table, spark.createDataFrame(items, "item_id long, text string"), width=4,
                                 block_chars=block_chars).collect()
    assert sorted(((r.doc_id, r.leak.n_words, r.leak.n_hit, r.leak["items"]) for r in got), key=repr) == \
        sorted(expected(docs, items, 4), key=repr)
    assert all(r.leak.longest <= r.leak.n_hit and (r.leak.longest > 0) == (r.leak.n_hit > 0) for r in got)


def test_longest_match_and_place(spark):
    docs = spark.createDataFrame([(1, "x y one two three four five z"), (2, "two three"), (3, "one two three x five")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "zero one two three four six")], "item_id long, text string")
    got = {r.doc_id: (r.leak.longest, [tuple(s) for s in r.leak.spans])
           for r in with_benchmark_matches(docs, items, width=3).collect()}
    assert got == {1: (4, [(2, 4)]), 2: (0, []), 3: (3, [(0, 3)])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.leak.n_words for r in with_benchmark_matches(docs, items).collect()] == [2]
    assert with_benchmark_matches(docs.limit(0), items).count() == 0


def test_suffix_array_orders_by_following_words():
    words = np.random.default_rng(4).integers(0, 3, 300).astype(np.uint64)
    got = [tuple(words[i:i + 12]) for i in suffix_array(words, 12)]
    assert got == sorted(got)
