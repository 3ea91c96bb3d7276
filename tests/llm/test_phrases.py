"""Collocations against direct counting; all texts are made up."""

import random
import re
from collections import Counter

import numpy as np

from atlasflow.llm.phrases import collocations, equal_runs


def direct(rows, least, top, longest=3):
    """Count every run of words of every language in plain Python."""
    times = {}
    for text, lang in rows:
        found = times.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in times.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        covered = {p[i:i + n] for p in candidates for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * f[p] >= 50 * f[p[i:i + n]]}
        scored = []
        for p in set(candidates) - covered:
            score, cut = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, f[()], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_counts_and_scores(spark):
    rng = random.Random(8)
    words = ["New", "york", "CITY", "é", "É", "the", "of", "\x00", "1", "a-b", "日本", "x" * 300]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]) for _ in range(rng.randrange(40))),
             rng.choice(["en", "en", "de", "und", None])) for _ in range(400)]
    rows += [("new york city", "en")] * 300 + [(None, "en"), ("", None), (" . ", "fr"), ("rare words", "fr"), ("w " * 5000, "es"), ("w", "es")]
    table = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, a int").repartition(4)
    for longest, least, top in ((3, 10, 2000), (3, 3, 7), (4, 5, 50), (2, 10, 20)):
        got = sorted(tuple(r) for r in collocations(table, longest=longest, least=least, top=top).collect())
        assert got and got == direct(rows, least, top, longest)
    assert collocations(table.limit(0)).count() == 0
    assert collocations(table.where("text IS NULL")).count() == 0


def test_scores_beyond_64_bits(spark):
    text = "a b " * 30000
    table = spark.createDataFrame([(text, "en")] * 60, "text string, lang string")
    got = [tuple(r) for r in collocations(table, longest=2).orderBy("rank").collect()]
    n = 60 * 30000
    assert got == [("en", 1, "a b", n, n, n, 2 * n, 1000000), ("en", 2, "b a", n - 60, n, n, 2 * n, 1000000 * (n - 60) ** 2 // n ** 2)]


def test_equal_fingerprints_are_told_apart():
    check = np.array([1, 2, 1, 3, 2], np.uint64) << np.uint64(48)
    order, at = equal_runs(np.array([7, 7, 7, 5, 7], np.uint64), check + np.uint64(1))
    groups = [sorted(order[low:high].tolist()) for low, high in zip(at[:-1], at[1:])]
    assert groups == [[3], [0, 2], [1, 4]]
