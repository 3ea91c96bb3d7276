"""End-to-end invariants of the warehouse on the smallest test folder."""

from pyspark.sql import functions as F

from atlasflow import jobs


def test_keys_dense_and_links_resolve(spark, sf0001):
    mig = jobs.load_survey_facts(spark, sf0001)
    n = mig.count()
    ids = [r[0] for r in mig.select("migration_id").orderBy("migration_id").collect()]
    assert ids == list(range(1, n + 1))
    countries = jobs.load_countries(spark, sf0001)
    assert countries.select("name").distinct().count() == countries.count()
    assert countries.where(F.col("name") == "Meridia").count() == 1
    links = jobs.link_risks(spark, sf0001)
    assert links.join(mig, "migration_id", "left_anti").count() == 0
    assert links.count() == links.distinct().count()


def test_constraints_account_for_every_candidate(spark, sf0001):
    checked = jobs.check_country_constraints(spark, sf0001)
    accepted = checked.where(F.size("violations") == 0).count()
    assert accepted == jobs.load_countries(spark, sf0001).count()
    assert checked.count() == jobs.clean_countries(spark, sf0001).count() + 1


def test_audit_matches_loaded_rows(spark, sf0001):
    audit = jobs.load_audit_log(spark, sf0001)
    inserts = audit.where(F.col("action_type") == "Insert").groupBy("affected_table").count()
    got = {r[0]: r[1] for r in inserts.collect()}
    assert got["migrations"] == jobs.load_survey_facts(spark, sf0001).count()
    assert got["global_statistics"] == jobs.load_statistics(spark, sf0001).count()
    assert audit.select("affected_table", "affected_id", "action_type").distinct().count() == audit.count()


def test_view_counts_match_views(spark, sf0001):
    counts = {r["vista"]: r["filas"] for r in jobs.view_row_counts(spark, sf0001).collect()}
    assert counts["vw_top_motives"] == jobs.vw_top_motives(spark, sf0001).count()
    assert counts["vw_impacts_on_home"] == jobs.vw_impacts_on_home(spark, sf0001).count()


def test_status_percentages_add_up(spark, sf0001):
    sums = jobs.vw_status_distribution(spark, sf0001).groupBy("destination_country", "year").agg(
        F.sum("percentage").alias("p")).collect()
    assert all(abs(r["p"] - 100) < 0.05 for r in sums)


def test_streams_equal_batch(spark, sf0001):
    a = jobs.stream_incident_lines(spark, sf0001)
    b = jobs.clean_incidents(spark, sf0001).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = jobs.stream_demographic_pages(spark, sf0001)
    d = jobs.clean_demographics(spark, sf0001).select(*c.columns)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0


def test_edit_outcomes_cover_every_edit(spark, sf0001):
    from atlasflow.sources.tables import read_table
    edits = read_table(spark, sf0001, "record_edits")
    for action, job in [("update", jobs.apply_record_updates), ("delete", jobs.apply_record_deletes),
                        ("create", jobs.apply_record_creates)]:
        out = job(spark, sf0001)
        assert out.count() == edits.where(F.col("action") == action).count()
        assert out.select("edit_id").distinct().count() == out.count()


def _read_pages_sequentially(rows, asylum="MEX", cap=50):
    """A plain Python paged reader over recorded pages: the rule the job must match."""
    import json
    pages = {}
    for pid, o, a, p, st, body in rows:
        if a != asylum:
            continue
        k = (o, a, p)
        if k not in pages or pid < pages[k][0]:
            pages[k] = (pid, st, body)
    items = set()
    for o, a in sorted({(o, a) for (o, a, _) in pages}):
        p = 1
        while p <= cap and (o, a, p) in pages:
            pid, st, body = pages[(o, a, p)]
            try:
                js = json.loads(body) if st == 200 else None
            except ValueError:
                js = None
            if not isinstance(js, dict) or not js.get("items"):
                break
            for i, it in enumerate(js["items"], start=1):
                items.add((pid, i, it.get("coo") or o, it.get("total") or 0))
            max_pages = js.get("maxPages") or 1
            if p >= cap or p >= max_pages:
                break
            p += 1
    return items


def test_paged_extract_matches_sequential_reader(spark, sf0001):
    from atlasflow.sources.tables import read_table
    raw = read_table(spark, sf0001, "demographic_pages").select(
        "page_id", "origin_code", "asylum_code", "page", "http_status", "body").collect()
    expected = _read_pages_sequentially([tuple(r) for r in raw])
    got = {(r["page_id"], r["item_no"], r["iso_origen"], r["total"])
           for r in jobs.extract_demographics_api(spark, sf0001).collect()}
    assert got == expected
