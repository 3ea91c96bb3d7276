"""Views over a small made-up warehouse, with results worked out by hand."""

import datetime
from types import SimpleNamespace

import pytest

from atlasflow.plans import analyses as A
from atlasflow.plans import countries as CO
from atlasflow.plans import views as V
from atlasflow.plans.lookup import lookup_records
from atlasflow.plans.warehouse import warehouse_for

TABLES = {
    "regions": ("region_id BIGINT, name STRING", [(1, "North"), (2, "South")]),
    "countries": ("country_id BIGINT, name STRING, iso_code STRING, region_id BIGINT",
                  [(1, "Meridia", "MX", 1), (2, "Ada", "AD", 2), (3, "Bo", "BO", None), (4, "Caldora", "CU", 1)]),
    "motive_categories": ("category_id BIGINT, name STRING", [(1, "Economic"), (2, "Social")]),
    "motives": ("motive_id BIGINT, name STRING, category_id BIGINT", [(1, "Job", 1), (2, "Family", 2), (3, "Unused", 2), (4, "Lost", 9)]),
    "periods": ("period_id BIGINT, year INT", [(1, 2015), (2, 2016)]),
    "socioeconomic_levels": ("level_id BIGINT, description STRING", [(1, "Low"), (2, "High")]),
    "risks": ("risk_id BIGINT, description STRING, type STRING", [(1, "Drowning", "Physical"), (2, "Drowning", "Physical"), (3, "Debt", "Economic")]),
    "impacts": ("impact_id BIGINT, type STRING, description STRING", [(1, "Economic", "Pay"), (2, "Social", "Care"), (3, "Social", "Art")]),
    "migrants": ("migrant_id BIGINT, age INT, sex STRING, origin_country_id BIGINT, socioeconomic_level_id BIGINT",
                 [(1, 20, "Male", 2, 1), (2, 25, "Male", 3, 1), (3, 30, "Female", 2, 2), (4, 31, "Male", 2, 1), (5, 40, "Other", 2, 9)]),
    "migrations": ("migration_id BIGINT, migrant_id BIGINT, destination_country_id BIGINT, motive_id BIGINT, period_id BIGINT, migration_status STRING",
                   [(1, 1, 1, 1, 1, "Returned"), (2, 2, 1, 1, 1, "In transit"), (3, 3, 2, 2, 2, "Established"), (4, 4, 1, 2, 1, "In transit"),
                    (5, 5, 1, 4, 2, "Deported")]),
    "migration_risk": ("id BIGINT, migration_id BIGINT, risk_id BIGINT", [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 3, 1)]),
    "migration_impact": ("id BIGINT, migration_id BIGINT, impact_id BIGINT", [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 3), (5, 4, 3)]),
    "global_statistics": ("id BIGINT, year INT, country_id BIGINT, total_migrants BIGINT, world_percentage DOUBLE, source STRING",
                          [(1, 2015, 2, 10, 1.0, "UNHCR"), (2, 2016, 2, 5, 2.0, "UNHCR"), (3, 2016, 3, 7, None, "UNHCR"), (4, 2016, 1, 99, 3.0, "UNHCR"),
                           (5, 2016, 2, 50, 4.0, "IOM / World Data"), (6, 2016, 8, 1, 0.0, "UNHCR")]),
    "audit": ("affected_table STRING, affected_id BIGINT, action_type STRING, action_timestamp TIMESTAMP",
              [("migrations", 1, "Update", datetime.datetime(2024, 1, 2)), ("migrations", 1, "Insert", datetime.datetime(2024, 1, 1)),
               ("countries", 1, "Insert", datetime.datetime(2024, 1, 1)), ("migrations", 2, "Insert", datetime.datetime(2024, 1, 3))]),
}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}


@pytest.fixture(scope="module")
def wh(tables):
    return SimpleNamespace(**{name: (lambda df=df: df) for name, df in tables.items()})


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("view, want", [
    (V.vw_top_motives, [("Economic", "Job", 2), ("Social", "Family", 2)]),
    (V.vw_top_motives_base, [("Economic", "Job", 2), ("Social", "Family", 1)]),
    (V.vw_origin_countries, [("Ada", "AD", "South", 15), ("Bo", "BO", "Unknown", 7)]),
    (V.vw_origin_countries_base, [("Ada", "South", 3)]),
    (V.vw_international_comparison, [("Meridia", "MX", 2016, 99, 3.0, "UNHCR"), ("Ada", "AD", 2016, 50, 4.0, "IOM / World Data"),
                                     ("Bo", "BO", 2016, 7, None, "UNHCR"), ("Ada", "AD", 2016, 5, 2.0, "UNHCR"), ("Ada", "AD", 2015, 10, 1.0, "UNHCR")]),
    (V.vw_international_comparison_base, [("Meridia", 2016, 99, 3.0, "UNHCR"), ("Ada", 2016, 50, 4.0, "IOM / World Data"),
                                          ("Bo", 2016, 7, None, "UNHCR"), ("Ada", 2016, 5, 2.0, "UNHCR"), ("Ada", 2015, 10, 1.0, "UNHCR")]),
    (V.vw_migrant_risks, [("Physical", "Drowning", 3), ("Economic", "Debt", 1)]),
    (V.vw_migrant_risks_base, [("Physical", "Drowning", 2)]),
    (V.vw_impacts_on_home, [("Social", "Art", 2), ("Social", "Care", 1), ("Economic", "Pay", 2)]),
    (V.vw_impacts_base, [("Social", "Art", 1), ("Economic", "Pay", 2)]),
    (V.vw_demographic_profile, [("Male", "Low", 3), ("Female", "High", 1)]),
    (V.vw_demographic_profile_base, [("Male", "Low", 25.3, 3)]),
    (V.vw_yearly_trends, [(2016, "Ada", 1), (2016, "Meridia", 1), (2015, "Meridia", 3)]),
    (V.vw_status_distribution, [("Ada", 2016, "Established", 1, 100.0), ("Meridia", 2015, "In transit", 2, 66.67),
                                ("Meridia", 2015, "Returned", 1, 33.33), ("Meridia", 2016, "Deported", 1, 100.0)]),
    (V.vw_audit_summary, [("countries", "Insert", 1, datetime.datetime(2024, 1, 1)), ("migrations", "Insert", 2, datetime.datetime(2024, 1, 3)),
                          ("migrations", "Update", 1, datetime.datetime(2024, 1, 2))]),
    (V.view_row_counts, [("vw_top_motives", 2), ("vw_origin_countries", 2), ("vw_international_comparison", 5), ("vw_migrant_risks", 2),
                         ("vw_impacts_on_home", 3), ("vw_demographic_profile", 2)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_view(wh, view, want):
    assert rows(view(wh)) == want


def test_headline_indicators(wh):
    views = [V.vw_top_motives, V.vw_origin_countries, V.vw_international_comparison, V.vw_migrant_risks, V.vw_impacts_on_home]
    assert rows(A.headline_indicators(*[v(wh) for v in views])) == [(4, 2, 5, 4, 5)]
    assert rows(A.headline_indicators(*[v(wh).limit(0) for v in views])) == [(0, 0, 0, 0, 0)]


def test_lookup_records(spark, tables):
    keys = [("countries", 3), ("countries", 3), ("countries", 77), ("periods", 2016), ("elsewhere", 1), ("migration_risk", 4)]
    got = rows(lookup_records(tables, spark.createDataFrame(keys, "table_name STRING, key BIGINT")))
    assert sorted(got, key=str) == sorted([
        ("countries", 3, "country_id", "3"), ("countries", 3, "name", "Bo"), ("countries", 3, "iso_code", "BO"), ("countries", 3, "region_id", None),
        ("periods", 2016, "period_id", "2"), ("periods", 2016, "year", "2016"),
        ("migration_risk", 4, "id", "4"), ("migration_risk", 4, "migration_id", "3"), ("migration_risk", 4, "risk_id", "1")], key=str)


def test_aliases(spark, tables):
    codes = spark.createDataFrame([("ad", "ADA"), ("BO", " bol "), ("XX", "XXX"), ("MX", "")], "request_code STRING, cca3 STRING")
    names = spark.createDataFrame([("ada", "?"), ("BOL", "Ada (old)"), ("XXX", "caldora, Republic of"), ("", "Bo (the)"), (None, "World"), ("", None)],
                                  "code STRING, name STRING")
    got = {(r.code, r.name): (r.country_id, r.matched_by) for r in CO.match_aliases(names, tables["countries"], codes).select(
        "code", names["name"], "country_id", "matched_by").collect()}
    assert got == {("ada", "?"): (2, "iso3"), ("BOL", "Ada (old)"): (3, "iso3"), ("XXX", "caldora, Republic of"): (4, "base_name"),
                   ("", "Bo (the)"): (3, "base_name"), (None, "World"): (None, None), ("", None): (None, None)}


def test_net_migration_of_three_sources(spark, tables):
    api = spark.createDataFrame([("AD", "?", 2015, 10), ("AD", "?", 2015, 10), ("AD", "?", 2015, 20), ("BO", "", 2015, 1)],
                                "iso STRING, pais STRING, anio INT, migracion_neta BIGINT")
    sheet = spark.createDataFrame([("ADA", "x", 2015, -5), ("ZZZ", "World", 2015, 9)], "iso STRING, pais STRING, anio INT, migracion_neta BIGINT")
    series = spark.createDataFrame([("Bo", 2015, None), ("Bo (the)", 2015, 4.5)], "country STRING, year INT, netMigration DOUBLE")
    codes = spark.createDataFrame([("AD", "ADA")], "request_code STRING, cca3 STRING")
    got = rows(CO.reconcile_net_migration(api, sheet, series, tables["countries"], codes))
    assert sorted(got) == [(2, 2015, "Ada", 15.0, -5.0, None, 20.0, True), (3, 2015, "Bo", 1.0, None, 4.5, 3.5, False)]


def test_stock_balance_and_profiles(spark, tables):
    stock = spark.createDataFrame([(" meridia", "Ada", 2015, 5.0), ("Meridia", "ADA ", 2015, 5.0), ("Bo", "Bo", 2020, 2.0), ("World", "Ada", 2020, 9.0)],
                                  "Destination STRING, Origin STRING, Year INT, Total DOUBLE")
    balance = CO.stock_balance(stock, tables["countries"])
    assert sorted(rows(balance)) == [(2015, 1, "Meridia", 10.0, 0.0, 10.0), (2015, 2, "Ada", 0.0, 10.0, -10.0), (2020, 3, "Bo", 2.0, 2.0, 0.0)]
    assert rows(CO.stock_names_left_out(stock, tables["countries"])) == [("World", 1)]
    population = spark.createDataFrame([("Bo", 2019, 5), ("bo", 2020, 7), ("Bo", 2020, 8), ("Bo", 2021, None)], "country STRING, year INT, population BIGINT")
    incidents = spark.createDataFrame([("ada", 3), ("Ada, Bo", 4), ("Ada", 1)], "country_of_origin STRING, total_dead_and_missing BIGINT")

    def profile(search):
        return sorted(rows(CO.country_profile(tables["countries"], tables["regions"], tables["global_statistics"], balance, population,
                                              tables["migrations"], incidents, search)))
    assert profile("") == [
        (1, "Meridia", "MX", "North", 99, 0.0, 0.0, None, 4, 0), (2, "Ada", "AD", "South", 15, 0.0, 0.0, None, 1, 4),
        (3, "Bo", "BO", "Unknown", 7, 2.0, 2.0, 8, 0, 0), (4, "Caldora", "CU", "North", 0, 0.0, 0.0, None, 0, 0)]
    assert [p[1] for p in profile("DA")] == ["Ada"] and profile("%") == []


def test_patched_views_replace_the_originals(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    for variant, region in (("original", "region"), ("patched", "iso_code")):
        assert V.register_views(wh, variant) == list(V.PUBLISHED)
        assert spark.table("vw_origin_countries").columns[1] == region
