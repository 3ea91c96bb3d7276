"""Ages, return curves, rates, hotspots and the indicator panel against results worked out by hand or by brute force; all rows are made up."""

import math
import random

import pytest

from atlasflow.plans.countries import migration_rates
from atlasflow.plans.extract import indicator_panel
from atlasflow.plans import hotspots
from atlasflow.plans.hotspots import incident_hotspots, with_place
from atlasflow.plans.insights import refugee_age_profile, return_curves


def test_age_profile(spark):
    columns = [f"{sex}_{group}" for sex in "fm" for group in ("0_4", "5_11", "12_17", "18_59", "60")]
    rows = [(2020, "AA", *range(10)), (2021, "AA", *[0] * 10)]
    got = refugee_age_profile(spark.createDataFrame(rows, "anio INT, iso_origen STRING, " + ", ".join(f"{c} BIGINT" for c in columns))).collect()
    assert len(got) == 20 and {r.share for r in got if r.anio == 2021} == {0.0}
    assert {(r.sex, r.age_group): (r.people, round(r.share, 6)) for r in got if r.anio == 2020}["Male", "60+"] == (9, 20.0)


def test_return_curves(spark):
    codebook = spark.createDataFrame([("p4_7c", 1, "Ada")], "variable STRING, code INT, label STRING")
    answers = [(1, 10, 12, 2), (1, 10, 12, 1), (1, 10, None, 1), (1, 20, 24, None), (1, 23, None, None), (9, 5, 5, 2),
               (1, 99, 10, 2), (1, 12, 10, 2), (1, 10, 999, 1), (1, 10, None, 2), (1, None, 5, 1)]  # the last five can't be used
    table = spark.createDataFrame(answers, "p4_7c INT, p4_8 INT, p4_10_2 INT, cond_resid INT")
    got = sorted(tuple(r) for r in return_curves(table, codebook).collect())
    assert [r[:4] for r in got] == [("Ada", 2, 4, 2), ("Ada", 4, 2, 1), ("Other", 0, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([0.5, 0.25, 0.0])


def test_migration_rates(spark):
    balance = spark.createDataFrame([(2020, 1, "Ada", 10.0, 5.0), (2020, 2, "Bel", 30.0, 0.0), (2020, 3, "Cor", 0.0, 2.0), (2024, 1, "Ada", 0.0, 0.0)],
                                    "year INT, country_id BIGINT, country STRING, immigrants DOUBLE, emigrants DOUBLE")
    people = spark.createDataFrame([(" ADA", 2020, 100), ("Ada", 2020, 50), ("Bel", 2020, 300), ("Cor", 2020, 0), ("Ada", 2024, None)],
                                   "country STRING, year INT, population BIGINT")
    countries = spark.createDataFrame([(1, "Ada"), (2, "Bel"), (3, "Cor")], "country_id BIGINT, name STRING")
    assert sorted(tuple(r) for r in migration_rates(balance, people, countries).collect()) == [
        (2020, 1, "Ada", 10.0, 5.0, 25.0, 100, 10.0, 5.0, 1), (2020, 2, "Bel", 30.0, 0.0, 75.0, 300, 10.0, 0.0, 1),
        (2020, 3, "Cor", 0.0, 2.0, 0.0, None, None, None, None), (2024, 1, "Ada", 0.0, 0.0, None, None, None, None, None)]


@pytest.mark.parametrize("radius", [100.0, 2500.0])
def test_hotspots_like_all_pairs(spark, radius):
    rng = random.Random(2)
    centres = [(0, 179.9), (89.7, 10), (-89.9, 0), (35, 14), (35.5, 14.5)]
    places = [(min(max(a + rng.gauss(0, 0.8), -90), 90), (b + rng.gauss(0, 0.8) + 180) % 360 - 180) for a, b in rng.choices(centres, k=250)]
    places += places[:40]
    rows = [(i, rng.randrange(5), f" {a:.4f} ,{b:.4f}\n") for i, (a, b) in enumerate(places)]
    odd = ["1;2", "", None, "91, 0", "0, 181", "1, 2, 3", "N 1, 2", "1e1, 2"]
    table = spark.createDataFrame(rows + [(1000 + i, 1, t) for i, t in enumerate(odd)], "first_line_id BIGINT, total_dead_and_missing BIGINT, text STRING")
    got = {r.first_line_id: (r.nearby, r.victims) for r in incident_hotspots(with_place(table, "text"), radius).collect()}

    def distance(p, q):
        a, b, c, d = map(math.radians, (*p, *q))
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    points = [tuple(map(float, t.split(","))) for _, _, t in rows]
    near = {i: [j for j, q in enumerate(points) if distance(p, q) <= radius] for i, p in enumerate(points)}
    assert got == {i: (len(js) - 1, sum(rows[j][1] for j in js)) for i, js in near.items()}


def test_crowded_blocks_are_divided(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(i, rng.randrange(4), 35 + rng.gauss(0, 0.9), 14 + rng.gauss(0, 0.9)) for i in range(200)]
    table = spark.createDataFrame(rows, "first_line_id BIGINT, total_dead_and_missing BIGINT, latitude DOUBLE, longitude DOUBLE")
    whole = sorted(tuple(r) for r in incident_hotspots(table).collect())
    monkeypatch.setattr(hotspots, "_TOGETHER", 60)
    assert sorted(tuple(r) for r in incident_hotspots(table).collect()) == whole
    assert len(whole) == 200 and sum(r[3] for r in whole) > 0


def test_indicator_panel_finds_its_columns(spark):
    rows = [("1", " Ada ", "x", "AA", "SM.POP.NETM", "..", "3"), ("2", "Ada", "x", " AA", "SM.POP.NETM", "-1.5", "5"), ("2", "Ada", "x", " AA", "SM.POP.NETM", "-1.5", None),
            ("7", "Ada", "x", "AA", "SP.POP.MIDY", "nan", "9"), ("7", "Bel", "x", "", "SP.POP.MIDY", "1", "9"), ("7", "Bel", "x", "BB", "OTHER", "1", "9")]
    headers = ["[yr2014]  2014", " COUNTRY  Name", "Series Name", "The Country Code ", "series code", "2013 [YR2013]", "2015"]
    sheet = spark.createDataFrame(rows, ", ".join(f"`{h}` STRING" for h in headers))
    got = sorted(tuple(r) for r in indicator_panel(sheet, {"Ada": "Adaland"}).collect())
    assert got == [("AA", 2013, "Adaland", -1.5, None, None, None), ("AA", 2014, "Adaland", 1.5, None, None, 7.0), ("AA", 2015, "Adaland", 4.0, None, None, 9.0)]
    assert indicator_panel(sheet.drop("series code")).count() == 0
    assert indicator_panel(sheet.select(*headers[1:5])).count() == 0
