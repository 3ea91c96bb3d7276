"""A stored warehouse that edits and later loads change, on the smallest test folder; the edits are made up."""

import pytest
from pyspark.sql import functions as F

from atlasflow import jobs
from atlasflow.plans import maintain as M
from atlasflow.plans import views as V
from atlasflow.sources.table_store import TableStore

EDITS = ("edit_id BIGINT, entity STRING, action STRING, natural_key STRING, response_id BIGINT, field STRING, new_value STRING, "
         "db_user STRING, edited_at TIMESTAMP")


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    """A built warehouse and the rows that the build reported."""
    path = str(tmp_path_factory.mktemp("built"))
    return path, {r.table_name: r.rows for r in jobs.build_warehouse(spark, f"{data_root}/sf0.001", path).collect()}


def edits(spark, *rows):
    table = spark.createDataFrame([(*r, "me", None) for r in rows], EDITS)
    return table.withColumn("edited_at", F.timestamp_seconds(F.col("edit_id")))


def copy(spark, built, tmp_path):
    return TableStore(spark, built[0]).clone(str(tmp_path / "copy")).path


def test_build_stores_what_it_reports(spark, built, sf0001):
    path, rows = built
    assert rows == {t: jobs._wh(spark, path).table(t).count() for t in rows} and len(rows) == 14
    assert rows["migrations"] == jobs.load_survey_facts(spark, sf0001).count()
    again = {r.table_name: r.rows for r in jobs.build_warehouse(spark, sf0001, path).collect()}
    assert again == rows and TableStore(spark, path).latest() == 1


def test_later_jobs_see_edits_and_earlier_versions_stay(spark, built, tmp_path):
    path = copy(spark, built, tmp_path)
    motive = jobs.vw_top_motives(spark, path).first().motive
    change = TableStore(spark, path).change()
    for links in ("migration_risk", "migration_impact"):
        change.replace(links, change.read(links).where("migration_id <> 5"))
    change.commit()
    response = jobs._wh(spark, path).profiles().where("migrant_id = 5").first().first_response_id
    wanted = edits(spark, (1, "motive", "update", motive, None, "name", "Renamed"), (2, "region", "create", None, None, None, "Atlantis"),
                   (3, "migration", "delete", None, response, None, None), (4, "migrant", "delete", None, response, None, None),
                   (5, "region", "delete", "Atlantis", None, None, None), (6, "region", "update", "Nowhere", None, "name", "x"))
    told = {r.table_name: tuple(r)[1:] for r in jobs.maintain_warehouse(spark, path, wanted).collect()}
    before = built[1]
    assert told["motives"] == (before["motives"], 0, 1, 0, before["motives"])
    assert told["regions"] == (before["regions"], 1, 0, 1, before["regions"])
    assert told["migrants"] == (before["migrants"], 0, 0, 1, before["migrants"] - 1)
    assert told["audit"] == (before["audit"], 5, 0, 0, before["audit"] + 5)
    assert all(b + i - d == a for b, i, _, d, a in told.values())

    assert "Renamed" in {r.motive for r in jobs.vw_top_motives(spark, path).collect()}
    assert jobs.load_audit_log(spark, path).where("db_user = 'me'").count() == 5
    assert M.open_warehouse(spark, path, 1).motives().where("name = 'Renamed'").isEmpty()

    # The same edits again add nothing; a new region gets a new id though the last one is gone.
    assert {tuple(r)[2:5] for r in jobs.maintain_warehouse(spark, path, wanted).collect()} == {(0, 0, 0)}
    highest = jobs.load_regions(spark, path).agg(F.max("region_id")).first()[0]
    jobs.maintain_warehouse(spark, path, edits(spark, (7, "region", "create", None, None, None, "Lemuria")))
    assert jobs.load_regions(spark, path).where("name = 'Lemuria'").first().region_id == highest + 2


def test_published_changes_equal_a_comparison_of_all_figures(spark, built, tmp_path):
    path = copy(spark, built, tmp_path)
    country = jobs._wh(spark, path).countries().join(jobs._wh(spark, path).global_statistics(), "country_id").first().iso_code
    M.apply_edits(TableStore(spark, path), edits(spark, (1, "country", "update", country, None, "name", "Elsewhere"),
                                                 (2, "risk", "update", "Drowning", None, "description", "At sea")))
    got = {(r.view, r.label_1, r.label_2, r.label_3, r.label_4): (r.before, r.after) for r in M.published_changes(TableStore(spark, path)).collect()}
    want = {}
    for side, version in enumerate((1, 2)):
        wh = M.open_warehouse(spark, path, version)
        for name, figure in M.FIGURES.items():
            for r in V.PUBLISHED[name](wh).collect():
                labels = [str(v) for k, v in r.asDict().items() if k not in (figure, "world_percentage")]
                cell = want.setdefault((name, *labels, *[None] * (4 - len(labels))), [None, None])
                cell[side] = (cell[side] or 0) + r[figure]
    assert got == {k: tuple(v) for k, v in want.items() if v[0] != v[1]} and any("Elsewhere" in k for k in got)


def test_history_is_added_once(spark, built, tmp_path):
    path = copy(spark, built, tmp_path)
    added = jobs.backfill_survey_history(spark, path)
    first = built[1]["migrations"] + 1
    assert sorted(r.migration_id for r in added.collect()) == list(range(first, first + added.count())) and added.count()
    assert added.where("year >= 2015").isEmpty()
    rows = TableStore(spark, path).rows()
    assert rows["migrations"] == rows["migrants"] == built[1]["migrations"] + added.count()
    assert jobs.load_audit_log(spark, path).count() == rows["audit"] > built[1]["audit"] + added.count()
    assert jobs.vw_yearly_trends(spark, path).where("year < 2015").count()
    jobs.backfill_survey_history(spark, path)
    assert TableStore(spark, path).rows() == rows


def test_a_stopped_run_leaves_the_earlier_state(spark, built, tmp_path, monkeypatch):
    path = copy(spark, built, tmp_path)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(M, "_publish", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.maintain_warehouse(spark, path, edits(spark, (1, "region", "create", None, None, None, "Atlantis")))
    assert TableStore(spark, path).rows() == TableStore(spark, built[0]).rows(1)


def test_exports_count_what_they_write(spark, built, tmp_path, monkeypatch):
    monkeypatch.setitem(V.PUBLISHED, "vw_migrant_risks", lambda wh: wh.no_such_table())
    views = {r.view: (r.rows, r.ok) for r in jobs.export_views(spark, built[0], str(tmp_path / "views")).collect()}
    assert views.pop("vw_migrant_risks") == (0, False) and len(views) == 5
    for name, (rows, ok) in views.items():
        assert ok and rows == spark.read.option("header", True).csv(str(tmp_path / "views" / name)).count() > 0
    documents = {r.table_name: r.documents for r in jobs.export_documents(spark, built[0], str(tmp_path / "documents")).collect()}
    assert documents == built[1]
    country = spark.read.json(str(tmp_path / "documents" / "countries"))
    assert set(country.columns) == set(jobs.load_countries(spark, built[0]).columns)
