"""Field splitting against sequential Python, and builds after new input; all rows are made up."""

import csv

from pyspark.sql import functions as F

from atlasflow import jobs
from atlasflow.plans.analyses import focus_rank_history
from atlasflow.sources.delimited import split_fields
from atlasflow.sources.tables import source_state


def test_split_fields_like_csv(spark):
    lines = [",a,b", "a,,b", "a,b,", ",", "", ",,", '"x, y",z', '"say ""hi""",', ',"",q', '"",a', 'a b,"c"', '"open, field']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.fields for r in rows.select("i", split_fields(F.col("line")).alias("fields")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == (next(csv.reader([line])) or [""]), line


def test_new_rows_change_the_state_of_a_source(spark, tmp_path):
    table = str(tmp_path / "stock.parquet")
    spark.range(3).write.parquet(table)
    before = source_state(spark, str(tmp_path), ["stock"])
    assert source_state(spark, str(tmp_path), ["stock"]) == before
    spark.range(2).write.mode("append").parquet(table)
    assert source_state(spark, str(tmp_path), ["stock"]) != before


def test_rank_history_agrees_with_snapshots(spark):
    rows = [(2015, "Meridia", 5), (2015, "A", 5), (2015, "B", 10), (2016, "A", 1), (2017, "Meridia", 0), (2017, "A", 0)]
    best = spark.createDataFrame(rows, "year int, destination_country string, total_migrants long")
    got = {r.year: tuple(r)[1:] for r in focus_rank_history(best).collect()}
    assert got == {2015: (3, 3, 5, 25.0), 2016: (None, 1, None, None), 2017: (None, 2, None, None)}


def test_incident_routes_cover_all_incidents(spark, sf0001):
    routes = jobs.incident_route_totals(spark, sf0001)
    assert routes.agg(F.sum("incidents")).first()[0] == jobs.clean_incidents(spark, sf0001).count()
    assert routes.where("dead < 0 OR missing IS NULL").isEmpty()


def test_audit_summary_counts_both_logs(spark, sf0001):
    rows = jobs.vw_audit_summary_after_edits(spark, sf0001).collect()
    edits = jobs.audit_record_edits(spark, sf0001).count()
    assert sum(r.edit_acciones for r in rows) == edits
    assert sum(r.total_acciones for r in rows) == edits + sum(r.total_acciones for r in jobs.vw_audit_summary(spark, sf0001).collect())
    assert all((r.last_edit is None) == (r.edit_acciones == 0) for r in rows)


def test_cleaning_report_follows_the_rows(spark, sf0001):
    steps = {}
    for r in jobs.cleaning_report(spark, sf0001).collect():
        assert r.removed == r.rows_in - r.rows_out >= 0
        steps.setdefault(r.dataset, []).append(r)
    wanted = {"countries": (jobs.extract_country_catalog, jobs.clean_countries), "survey": (jobs.decode_survey, jobs.clean_survey),
              "incidents": (jobs.extract_incidents, jobs.clean_incidents), "stock": (jobs.extract_migrant_stock, jobs.clean_stock),
              "demographics": (jobs.extract_demographics_api, jobs.clean_demographics)}
    for dataset, (extract, clean) in wanted.items():
        rows = steps[dataset]
        assert (rows[0].step, rows[-1].step) == ("raw", "clean")
        assert (rows[0].rows_in, rows[-1].rows_out) == (extract(spark, sf0001).count(), clean(spark, sf0001).count())
        assert all(a.rows_out == b.rows_in for a, b in zip(rows, rows[1:]))
    assert steps["statistics"][-1].rows_out == jobs.harmonize_statistics(spark, sf0001).count()
