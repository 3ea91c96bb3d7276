"""Removal of repeated passages against a direct search over small made-up texts."""

import random
import re

from atlasflow.llm.substrings import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, width):
    """Word lists kept per (id, text), comparing every window with every other."""
    first = {}
    docs = [(-1 << 63 if i is None else i, WORD.findall(t or "")) for i, t in rows]
    for i, words in docs:
        for s in range(len(words) - width + 1):
            key = tuple(words[s:s + width])
            first[key] = min(first.get(key, (i, s)), (i, s))
    out = []
    for i, words in docs:
        gone = set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s:s + width])] != (i, s):
                gone.update(range(s, s + width))
        out.append((None if i == -1 << 63 else i, len(words), len(gone),
                    " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def key(row):
    return tuple((x is not None, x) if not isinstance(x, str) else x for x in row)


def test_matches_direct_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "B", "b", "é", "x-1", "の", "\x00"]
    passage = " ".join(rng.choices(vocabulary, k=30))
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(rng.choices(vocabulary, k=rng.randrange(0, 60)))) for i in range(60)]
    rows += [(100 + i, f"s{i} {passage} t{i}") for i in range(20)] + [(-5, passage), (7, None), (8, ""), (9, "  ")]
    rows += [(300, passage), (300, passage), (None, passage), (None, passage), (400, "w " * 5000)]
    got = remove_repeated_passages(
        spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n_words string, bucket int"),
        width=5).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=key) == sorted(expected(rows, 5), key=key)
    for r in got:
        assert sum(s.n_words for s in r.removed) == r.n_removed
        assert all(a.first_word + a.n_words < b.first_word for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
