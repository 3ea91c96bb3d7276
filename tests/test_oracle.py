"""Spark jobs against their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from atlasflow import jobs
from atlasflow.oracles import ORACLE_SQL

TABLES = ["population_series", "migrant_stock", "indicator_wide", "survey_responses", "survey_codebook"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    got = df.collect()
    assert len(got) == len(expected)
    assert _bag(got) == _bag(expected)


def test_approximate_aggregates_within_bounds(spark, sf001):
    stock = jobs.clean_stock(spark, sf001).collect()
    exact = {}
    totals = {}
    for r in stock:
        exact.setdefault(r["Destination"], set())
        if r["Origin"] is not None:
            exact[r["Destination"]].add(r["Origin"])
        if r["Total"] is not None:
            totals.setdefault(r["Destination"], []).append(r["Total"])
    for r in jobs.approx_distinct_origins(spark, sf001).collect():
        n = len(exact[r["destination"]])
        assert abs(r["origins_estimate"] - n) <= max(0.05 * n, 0.5)
    for r in jobs.approx_stock_quantiles(spark, sf001).collect():
        vals = sorted(totals[r["destination"]])
        n = len(vals)
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= tol + 1
