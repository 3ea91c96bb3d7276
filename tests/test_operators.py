"""Generic operators: keys, keep-first, allocation, analyses edge cases."""

import random

from pyspark.sql import functions as F

from atlasflow.operators.components import connected_components
from atlasflow.operators.dedup import dedup_keep_first
from atlasflow.operators.keys import assign_keys
from atlasflow.plans import analyses as A
from atlasflow.plans import load as L


def test_assign_keys_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("ord"))
    for parts in (1, 3, 8):
        got = assign_keys(df.repartition(parts), ["ord"], "k", partitions=parts).orderBy("ord").collect()
        assert [r["k"] for r in got] == list(range(1, 1001))


def test_keep_first_is_order_defined(spark):
    rows = [(1, "a", 3), (1, "b", 1), (None, "c", 5), (None, "d", 2), (2, "e", 9)]
    df = spark.createDataFrame(rows, "k INT, v STRING, o INT").repartition(3)
    got = sorted(dedup_keep_first(df, ["k"], ["o"]).collect(), key=lambda r: (r["k"] is None, r["k"]))
    assert [(r["k"], r["v"]) for r in got] == [(1, "b"), (2, "e"), (None, "d")]


def _targets(spark, n):
    return spark.createDataFrame([(i, 100 + i) for i in range(n)], "pos BIGINT, migration_id BIGINT")


def test_cyclic_blocks(spark):
    items = spark.createDataFrame([("x", 1), ("y", 2)], "description STRING, first_seen BIGINT")
    risks = spark.createDataFrame([(7, "x"), (8, "y")], "risk_id BIGINT, description STRING")
    got = L.link_risks(items, risks, _targets(spark, 12)).collect()
    by_risk = {}
    for r in got:
        by_risk.setdefault(r["risk_id"], set()).add(r["migration_id"] - 100)
    assert by_risk[7] == set(range(10))
    assert by_risk[8] == {10, 11, 0, 1, 2, 3, 4, 5, 6, 7}


def test_strided_links(spark):
    impacts = spark.createDataFrame([(1,), (2,)], "impact_id BIGINT")
    got = L.link_impacts(impacts, _targets(spark, 5)).collect()
    pos = {}
    for r in got:
        pos.setdefault(r["impact_id"], set()).add(r["migration_id"] - 100)
    assert pos == {1: {0, 2, 4}, 2: {1, 3}}


def test_pair_yoy_edges(spark):
    ps = spark.createDataFrame([("A", y, v, 0.0) for y, v in [(2001, 0), (2002, 5), (2003, 0), (2004, 0)]],
                               "country STRING, year INT, total_migrants BIGINT, world_percentage DOUBLE")
    got = [r["yoy"] for r in A.pair_yoy(ps).orderBy("year").collect()]
    assert got == [0.0, float("inf"), -100.0, 0.0]


def test_risk_combo_example(spark):
    risks_view = spark.createDataFrame([("Physical", "Drowning", 10), ("Physical", "Drowning,Violence", 10)],
                               "risk_type STRING, risk STRING, cases BIGINT")
    s = A.risk_combo_summary(risks_view).first()
    assert (s["total"], s["combined"], s["combined_share"], s["top_tag"], s["top_tag_cases"]) == \
        (20, 10, 50.0, "Drowning", 20)
    tags = {r["tag"]: (r["cases"], r["combo_cases"]) for r in A.risk_tag_totals(risks_view).collect()}
    assert tags["Drowning"] == (20, 10) and tags["Violence"] == (10, 10) and tags["Accidental death"] == (0, 0)


def test_share_before_dedup(spark):
    from atlasflow.plans.clean import statistics_with_shares
    rows = [("", "A", 2020, -10.0, "WB_API", 0, 1), ("", "A", 2020, -10.0, "WB_API", 0, 2),
            ("", "B", 2020, 20.0, "WB_API", 0, 3)]
    df = spark.createDataFrame(rows, "iso STRING, pais STRING, anio INT, value DOUBLE, fuente STRING, "
                                     "_src INT, _ord BIGINT")
    got = sorted((r["pais"], r["total_migrantes"], r["world_percentage"])
                 for r in statistics_with_shares(df).collect())
    assert got == [("A", 10, 25.0), ("A", 10, 25.0), ("B", 20, 50.0)]


def test_components_of_a_long_chain(spark):
    order = list(range(40))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 99), (99, 100), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 40)} | {100: 99}
