"""Analyses over small made-up comparison, origin, motive and risk tables, with results worked out by hand."""

import math

import pytest

from atlasflow.plans import analyses as A

COMPARISON = "destination_country STRING, iso_code STRING, year INT, total_migrants BIGINT, world_percentage DECIMAL(5,2), source STRING"
FIGURES = [("Meridia", 2015, 10), ("Meridia", 2016, 0), ("Meridia", 2018, 30), ("Caldora", 2015, 10), ("Caldora", 2017, 5),
           ("Ada", 2015, 20), ("Ada", 2018, 30), ("Ada", 2019, 4), ("Bo", 2018, 50)]
INF = math.inf


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def best(spark):
    data = [(c, y, n, n / 10 if n else None, "s") for c, y, n in FIGURES]
    return spark.createDataFrame(data, "destination_country STRING, year INT, total_migrants BIGINT, world_percentage DOUBLE, source STRING")


@pytest.fixture(scope="module")
def pair(best):
    return A.pair_frame(best)


def test_best_figure_keeps_the_largest_of_each_year(spark):
    from decimal import Decimal as D
    data = [("A", "a", 2015, 5, D(1), "x"), ("A", "a", 2015, 9, None, "y"), ("A", "a", 2015, None, D(9), "z"), ("A", "a", None, 99, D(9), "z"),
            ("A", "a", 2016, 0, D(2), "x"), ("B", "b", 2015, 9, D(3), "x")]
    assert sorted(rows(A.best_figure_per_year(spark.createDataFrame(data, COMPARISON)))) == [
        ("A", 2015, 9, None, "y"), ("A", 2016, 0, D(2), "x"), ("B", 2015, 9, D(3), "x")]


def test_focus(best):
    assert rows(A.focus_overview(best)) == [(2015, 2019, 4, 2018, 30 / 110 * 100, 40)]
    assert rows(A.focus_overview(best, "Nowhere")) == [(2015, 2019, 4, 2019, 0.0, 0)]
    assert rows(A.focus_snapshot(best)) == [(2018, 3, 3, 30, 30 / 110 * 100)]
    assert rows(A.focus_snapshot(best, year=2015)) == [(2015, 3, 3, 10, 25.0)]
    assert rows(A.focus_snapshot(best, year=2016)) == []
    assert sorted(rows(A.focus_trend(best))) == [(2015, 10), (2018, 30)]
    assert rows(A.focus_trend(best, y0=2016)) == [(2018, 30)]


def test_peers(best):
    assert rows(A.top_peers(best)) == [(1, "Ada", 54), (2, "Bo", 50), (3, "Caldora", 15)]
    assert rows(A.top_peers(best, "Ada", 1)) == [(1, "Bo", 50)]
    assert sorted(rows(A.peer_series(best, peers=["Bo", "Meridia"]))) == [("Bo", 2018, 50), ("Meridia", 2015, 10), ("Meridia", 2016, 0), ("Meridia", 2018, 30)]
    assert rows(A.peer_series(best, peers=[])) == []
    assert A.peer_series(best).count() == 9 and A.peer_series(best, y0=2016, y1=2017).count() == 2
    assert sorted(rows(A.year_leaders(best, n=2))) == [("Ada", 30, math.log1p(30), 2), ("Bo", 50, math.log1p(50), 1), ("Meridia", 30, math.log1p(30), None)]


def test_pair(spark, best, pair):
    ps, span = pair
    assert sorted(rows(ps)) == [("Caldora", 2015, 10, 1.0), ("Caldora", 2017, 5, 0.5), ("Meridia", 2015, 10, 1.0), ("Meridia", 2016, 0, 0.0), ("Meridia", 2018, 30, 3.0)]
    assert rows(A.pair_series(best, y0=2018)) == [] and rows(A.pair_series(best, rival="Nowhere")) == []
    origins = spark.createDataFrame([("CALDORA", 7), ("Ada", 9)], "origin_country STRING, total_migrants BIGINT")
    headline = A.pair_headline(ps, span, origins)
    assert rows(headline) == [(40, 15, pytest.approx(4 / 3), 0.75, 200.0, -50.0, 40 / 15, "Meridia", 7, 2015, 2018)]
    assert sorted(rows(A.pair_summary(ps))) == [("Caldora", 15, 7, 10, 2015, 0.75, -50.0), ("Meridia", 40, 13, 30, 2018, pytest.approx(4 / 3), 200.0)]
    tags = spark.createDataFrame([("Drowning", 4), ("Violence", 20), ("None", 0)], "tag STRING, cases BIGINT")
    assert rows(A.pair_scaled_risks(tags, headline)) == [("Drowning", 4, 2), ("Violence", 20, 8), ("None", 0, 0)]
    assert rows(A.pair_scaled_risks(tags, headline, scaled=False)) == [("Drowning", 4, 4), ("Violence", 20, 20), ("None", 0, 0)]
    assert rows(A.pair_scaled_risks(tags, headline.limit(0))) == [("Drowning", 4, 4), ("Violence", 20, 20), ("None", 0, 0)]


def test_pair_over_the_years(pair):
    ps, span = pair
    assert rows(A.pair_yearly_table(ps)) == [(2015, 10, 10), (2016, 0, 0), (2017, 0, 5), (2018, 30, 0)]
    assert rows(A.pair_gap(ps, span)) == [(2015, 0, "Meridia"), (2016, 0, "Meridia"), (2017, -5, "Caldora"), (2018, 30, "Meridia")]
    assert rows(A.pair_heatmap(ps, span)) == [(c, y, n) for c, all_ in [("Meridia", [10, 0, 0, 30]), ("Caldora", [10, 0, 5, 0])]
                                              for y, n in zip(range(2015, 2019), all_)]
    assert rows(A.pair_share(ps, span)) == [("Meridia", 40, 40 / 55 * 100), ("Caldora", 15, 15 / 55 * 100)]
    assert rows(A.pair_share(ps, span, scope="last")) == [("Meridia", 30, 100.0), ("Caldora", 0, 0.0)]
    assert sorted(rows(A.pair_yoy(ps))) == [("Caldora", 2015, 0.0), ("Caldora", 2017, -50.0), ("Meridia", 2015, 0.0), ("Meridia", 2016, -100.0), ("Meridia", 2018, INF)]
    assert sorted(rows(A.pair_evolution(ps)))[-2:] == [("Meridia", 2016, 0.0, 0.01), ("Meridia", 2018, 30.0, 30.0)]
    assert sorted(rows(A.pair_evolution(ps, "share", cumulative=True))) == [
        ("Caldora", 2015, 1.0, 1.0), ("Caldora", 2017, 1.5, 1.5), ("Meridia", 2015, 1.0, 1.0), ("Meridia", 2016, 1.0, 1.0), ("Meridia", 2018, 4.0, 4.0)]


def test_pair_without_one_side_is_empty(spark, best):
    ps, span = A.pair_frame(best, rival="Nowhere")
    origins = spark.createDataFrame([], "origin_country STRING, total_migrants BIGINT")
    for out in (A.pair_headline(ps, span, origins, rival="Nowhere"), A.pair_share(ps, span), A.pair_gap(ps, span), A.pair_heatmap(ps, span), A.pair_summary(ps)):
        assert rows(out) == []


def test_motives(spark):
    view = spark.createDataFrame([("Social", "B", 5), ("Economic", "B", 5), ("Economic", "A", 1), ("Social", "C", 1989)],
                                 "category STRING, motive STRING, total_migrations BIGINT")
    assert rows(A.motive_summary(view)) == [(2000, "C", 99.45, "Social", 99.7, 3, 2)]
    assert rows(A.motive_summary(view.limit(0))) == []
    assert rows(A.motives_ranked(view)) == [(1, "Social", "C", 1989, 99.4, "1,989 (99.4%)"), (2, "Economic", "B", 5, 0.2, "5 (0.2%)"),
                                            (3, "Social", "B", 5, 0.2, "5 (0.2%)"), (4, "Economic", "A", 1, 0.0, "1 (0.0%)")]
    assert [r[2] for r in rows(A.motives_ranked(view, "Economic", ascending=True))] == ["A", "B"] and rows(A.motives_ranked(view, "None")) == []


def test_origins(spark, best):
    view = spark.createDataFrame([("Bo", "BO", "R", 10), ("Ada", "AD", "R", 10), ("Caldora", "CU", "R", 0)],
                                 "origin_country STRING, iso_code STRING, region STRING, total_migrants BIGINT")
    assert rows(A.origin_summary(view)) == [("Ada", 50.0, 3, 20)] and rows(A.origin_summary(view, 11)) == []
    assert rows(A.origin_summary(view, 10)) == [("Ada", 50.0, 2, 20)]
    assert rows(A.origins_ranked(view, ["Bo", "Caldora", "?"])) == [(1, "Bo", "BO", "R", 10, math.log1p(10)), (2, "Caldora", "CU", "R", 0, 0.0)]
    assert rows(A.origins_ranked(view, [])) == []
    assert rows(A.top_origins_flagged(view)) == [(1, "Ada", 10, False), (2, "Bo", 10, False), (3, "Caldora", 0, True)]
    assert A.top_origins_flagged(view, n=2).count() == 2
    twice = best.union(best)
    assert A.origin_evolution(view, twice).count() == 12 and A.origin_evolution(view, twice, ["Bo"], 2018, 2018).count() == 2


def test_risk_rows(spark):
    long = "Violence, " + "x" * 60
    view = spark.createDataFrame([("Physical", "Drowning", 3), ("Physical", "Drowning,Violence", 5), ("Legal", long, 1), ("Legal", "Arrest", 1)],
                                 "risk_type STRING, risk STRING, cases BIGINT")
    got = rows(A.risk_rows(view))
    assert [(r[0], r[2], r[5], r[7], r[8]) for r in got] == [
        (1, "Drowning,Violence", 50.0, "5 (50.0%)", "Combined"), (2, "Drowning", 30.0, "3 (30.0%)", "Single"),
        (3, "Arrest", 10.0, "1 (10.0%)", "Single"), (4, long, 10.0, "1 (10.0%)", "Single")]
    assert got[3][6] == long[:55] + "..." and got[0][4] == ["Drowning", "Violence"]
    assert [r[2] for r in rows(A.risk_rows(view, "Single", ["Violence"]))] == [long]
    assert [r[2] for r in rows(A.risk_rows(view, "Combined"))] == ["Drowning,Violence"]
