"""Removal of shared lines against a direct count over small made-up texts, and the perfect hash."""

import random

import numpy as np

from atlasflow.llm.lines import PerfectHash, drop_shared_lines

SPACE = " \t\n\x0b\x0c\r"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(-1 << 63 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or len(holders[line_key(x)]) < 2
                or min(holders[line_key(x)]) == (-1 << 63 if i is None else i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def order(row):
    return (row[0] is not None, row[0] or 0, *row[1:])


def test_matches_direct_count(spark):
    rng = random.Random(3)
    pool = ["Shared line one", " shared LINE one\t", "short", "ééééééééé", "éééééééééé", "", "  ", "ÄÖÜ shared äöü", "ÄÖÜ SHARED äöü",
            "0123456789", "012345678", "a\x0b b c d e f g", "\r0123456789\r"]
    rows = [(i, "\n".join(rng.choices([*pool, f"only in {i} here"], k=rng.randrange(0, 9)))) for i in range(80)]
    rows += [(200, None), (201, ""), (202, "\n"), (-3, "Shared line one\n\n"), (203, "0123456789\n0123456789")]
    rows += [(300, "0123456789 twice"), (300, "0123456789 twice"), (None, "only in 5 here"), (None, "no id at all")]
    table = spark.createDataFrame([(t, i, "x", 7) for i, t in rows], "text string, doc_id long, bucket string, n_lines int")
    got = drop_shared_lines(table)
    assert got.columns == ["text", "doc_id", "bucket", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=order) == sorted(expected(rows), key=order)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_numbers_without_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    again = PerfectHash.unpacked(PerfectHash.of(keys).packed())
    assert sorted(again.numbers(keys)) == list(range(len(keys)))
