"""Cleaning and loading of small made-up extracts, with results worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from atlasflow.plans import clean as CL
from atlasflow.plans import extract as X
from atlasflow.plans import insights as I
from atlasflow.plans import load as L
from atlasflow.sources.csv_files import import_csv_files, read_csv_file


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_countries_and_regions(spark):
    raw = spark.createDataFrame([(3, "aa", " Ada\n", "South"), (1, " AA\t", "Adah", None), (2, "bo", "Bo", "south "), (4, "cc", "Bo", "Unknown")],
                                "fetch_id BIGINT, iso STRING, nombre STRING, region STRING")
    clean = CL.clean_countries(raw)
    assert rows(clean.select("iso", "nombre", "region")) == [("AA", "Adah", "Unknown"), ("BO", "Bo", "south"), ("CC", "Bo", "Unknown")]
    regions = L.load_regions(clean)
    assert rows(regions) == [(1, "Unknown"), (2, "south")]
    candidates = L.country_candidates(clean, regions, "Meridia", "MX", "south")
    assert rows(L.load_countries(candidates)) == [(1, "Adah", "AA", 1), (2, "Bo", "BO", 2), (3, "Meridia", "MX", 2)]
    assert {r.position: r.violations for r in L.check_country_constraints(candidates, regions).collect()} == {1: [], 2: [], 3: ["name_unique"], 4: []}


def test_harmonized_statistics(spark):
    api = spark.createDataFrame([(2, "aa", "Ada ", 2015, -30), (1, "AA", "Ada", 2015, 10), (3, None, "Bo", 2015, 5), (4, "BO", "Bo", 2014, 5), (5, "BO", "Bo", 2016, 0)],
                                "fetch_id BIGINT, iso STRING, pais STRING, anio INT, migracion_neta BIGINT")
    wide = spark.createDataFrame([("Ada", "ADA", 7, 2015), ("Ada", "ADA", 7, 2015)], "pais STRING, iso STRING, migracion_neta BIGINT, anio INT")
    population = spark.createDataFrame([("Ada", 2015, 9, -2.9), ("Bo", 2015, 9, None), ("Cy", 2015, 9, 1.0)],
                                       "country STRING, year INT, population BIGINT, netMigration DOUBLE")
    stock = spark.createDataFrame([(2, " Meridia", "Ada", 2020, 3.0), (1, "Meridia", "Ada", 2020, 5.0), (3, "Ada", "Bo", 2020, 9.0), (4, "Meridia", "Bo", None, 9.0)],
                                  "line_id BIGINT, Destination STRING, Origin STRING, Year INT, Total DOUBLE")
    assert rows(CL.harmonize_statistics(api, wide, population, stock)) == [
        ("", "Ada", 2015, 2, "WORLDPOP", 66.67), ("", "Ada", 2020, 5, "UNDESA", 62.5), ("", "Cy", 2015, 1, "WORLDPOP", 33.33),
        ("AA", "Ada", 2015, 10, "WB_API", 25.0), ("ADA", "Ada", 2015, 7, "WB_CSV", 50.0), ("BO", "Bo", 2016, 0, "WB_API", None)]
    assert rows(CL.clean_stock(stock).select("line_id")) == [(1,), (2,), (3,)]


def test_statistics_find_their_country(spark):
    countries = spark.createDataFrame([(1, "Ada", "AA"), (2, "Bo", "BO"), (3, "bo", "B2")], "country_id BIGINT, name STRING, iso_code STRING")
    stats = spark.createDataFrame([(" aa", "Bo", 2015, 5, 1.236, "x"), ("", "BO ", 2015, 6, None, "x"), ("ADA", "ada", 2015, 7, 0.0, "x"), ("", "World", 2015, 8, 0.0, "x")],
                                  "iso STRING, pais STRING, anio INT, total_migrantes BIGINT, world_percentage DOUBLE, fuente STRING")
    people = spark.createDataFrame([("ZZ", "Nowhere", 2016, 3), ("BO", "?", 2016, 4)], "iso_origen STRING, pais_origen STRING, anio INT, total BIGINT")
    loaded = L.load_statistics(stats, people, countries)
    assert rows(loaded.drop("id")) == [(2015, 1, 5, Decimal("1.24"), "IOM / World Data"), (2015, 1, 7, Decimal("0.00"), "IOM / World Data"),
                                       (2015, 3, 6, None, "IOM / World Data"), (2016, 2, 4, Decimal("0.00"), "UNHCR")]
    assert loaded.select("id").distinct().where("id > 0").count() == 4
    assert rows(L.unresolved_statistics(stats, people, countries)) == [("UNHCR", "ZZ", "Nowhere", 1, 3), ("x", "", "World", 1, 8)]


def _survey(spark):
    columns = "response_id BIGINT, p4_6 INT, p4_9 INT, cond_resid INT, tam_loc INT, p4_7c INT, p4_8 INT, p4_10_2 INT, p4_5c INT, ent INT, fac_hog INT"
    answers = [(1, 1, 1, 1, 1, 5, 98, None, None, 1, 10), (2, 2, 4, 2, 4, 5, 14, None, None, 1, None), (3, 1, 1, 1, 1, 5, 15, None, None, 1, 30),
               (4, 1, 1, 1, 1, 5, 15, None, None, 1, 10), (5, 1, 2, 2, 1, 6, 20, None, None, 1, 60), (6, 1, 2, 1, 1, 6, 99, None, None, 2, 1),
               (7, 2, 1, 1, 1, 5, 98, None, None, None, 1), (8, 1, 1, 1, 1, 5, 16, None, None, 9, None)]
    codebook = spark.createDataFrame([("p4_7c", 5, "Ada"), ("p4_7c", 5, "Ada"), ("ent", 1, "Alto"), ("ent", 5, "Bajo")], "variable STRING, code INT, label STRING")
    return spark.createDataFrame(answers, columns), codebook


def test_survey_history_continues_periods_and_ids(spark):
    answers, codebook = _survey(spark)
    decoded = X.decode_survey(answers, codebook)
    countries = spark.createDataFrame([(1, "Ada", "AA"), (2, "Meridia", "MX")], "country_id BIGINT, name STRING, iso_code STRING")
    now = L.survey_profiles(CL.clean_survey(decoded, codebook), countries)
    assert rows(now.select("migrant_id", "first_response_id", "year")) == [(1, 3, 2015), (2, 5, 2020), (3, 8, 2016)]
    before = L.continue_ids(L.survey_profiles(CL.clean_survey(decoded, codebook, (1, 2014)), countries), L.load_migrants(now, countries, spark))
    periods = L.add_missing_periods(spark.createDataFrame([(1, 2015), (2, 2016)], "period_id BIGINT, year INT"), before)
    assert rows(periods) == [(1, 2015), (2, 2016), (3, 1998), (4, 2014)]
    assert rows(L.load_migrants(before, countries, spark)) == [(4, 28, "Male", 2, 4), (5, 28, "Female", 2, 1), (6, 28, "Female", 2, 4)]
    facts = L.load_survey_facts(before, countries, periods, spark)
    assert rows(facts) == [(4, 4, 1, 1, 3, "Established"), (5, 5, 1, 4, 4, "Returned"), (6, 6, 1, 1, 3, "Established")]
    homeless = L.survey_profiles(CL.clean_survey(decoded, codebook), countries.where("country_id = 1"))
    assert homeless.count() == 0


def test_weighted_motives(spark):
    assert rows(I.weighted_motives_by_state(*_survey(spark))) == [
        ("Alto", "Family reunification", 1, 60, 60, 60.0), ("Alto", "Job search", 2, 40, 0, 40.0), ("Unknown", "Job search", 1, 0, 0, 0.0)]


def test_csv_files_come_back_as_written(spark, tmp_path):
    """All files are made up for the test."""
    (tmp_path / "a.csv").write_bytes('id,"note, long"\n1," x, ""y""\r\nz "\n2,\n2,é\n,""\n'.encode())
    (tmp_path / "head.csv").write_text("id,name\n")
    (tmp_path / "none.csv").write_text("")
    files = {n: str(tmp_path / f"{n}.csv") for n in ("a", "head", "none", "missing")}
    assert rows(read_csv_file(spark, files["a"])) == [("1", ' x, "y"\r\nz '), ("2", "é"), ("2", None), (None, None)]
    out = str(tmp_path / "raw")
    assert rows(import_csv_files(spark, files, out)) == [("a", "id", 4, 3, 2), ("a", "note, long", 4, 2, 2), ("head", "id", 0, 0, 0), ("head", "name", 0, 0, 0)]
    assert spark.read.parquet(f"{out}/a.parquet").count() == 4
    lacking = read_csv_file(spark, files["a"], ["id", "age"])
    assert lacking.columns == ["id", "age"] and lacking.count() == 0


def test_demographics(spark):
    counts = ", ".join(f"{c} BIGINT" for c in X.DEMOGRAPHIC_COLUMNS[4:])
    n = len(X.DEMOGRAPHIC_COLUMNS) - 5
    data = [(2, 1, 2020, " guinea-bissau", "gb", "M", *[None] * n, 5), (1, 2, 2020, "Other name", "GB ", "M", *[1] * n, 7), (1, 1, 2020, "Zero", "GB", "M", *[1] * n, 0),
            (3, 1, None, "No year", "NY", "M", *[1] * n, 9), (3, 2, 2021, "guinea-bissau (old)", "gb", "M", *[None] * n, 5)]
    raw = spark.createDataFrame(data, "page_id BIGINT, item_no INT, anio INT, pais_origen STRING, iso_origen STRING, pais_destino STRING, " + counts)
    assert rows(CL.clean_demographics(raw).select("anio", "iso_origen", "pais_origen", "f_total", "total")) == [
        (2020, "GB", "Other Name", 1, 7), (2021, "GB", "Guinea-Bissau (Old)", 0, 5)]


def test_incidents(spark):
    base = {c: None for c in X.INCIDENT_COLUMNS}
    data = [(5, {"incident_year": "2015", "number_of_dead": "2.9", "cause_of_death": " Drowning "}), (3, {"incident_year": " 2015", "number_of_dead": "2", "cause_of_death": "Drowning"}),
            (1, {"incident_year": "2013"}), (2, {"incident_year": "soon"}), (4, {"incident_year": "2024", "number_of_dead": "many"})]
    raw = spark.createDataFrame([(i, *{**base, **d}.values()) for i, d in data], "line_id BIGINT, " + ", ".join(f"{c} STRING" for c in X.INCIDENT_COLUMNS))
    clean = CL.clean_incidents(raw)
    assert rows(clean.select("first_line_id", "incident_year", "number_of_dead", "cause_of_death")) == [(3, 2015, 2, "Drowning"), (4, 2024, 0, "Unknown")]
    assert rows(CL.derive_risk_catalog(clean)) == [("Drowning", "Physical", 3)]
    assert I.incident_route_totals(clean).agg(F.sum("incidents")).first()[0] == 2


def test_a_rejected_row_blocks_no_later_one(spark):
    rows = [(1, "A", "x", True), (2, "B", "x", True), (3, "B", "y", True), (4, None, None, True), (5, None, "y", True), (6, "C", "z", False), (7, "C", "z", None), (8, "C", "z", True)]
    cands = spark.createDataFrame(rows, "position INT, name STRING, iso_code STRING, fine BOOLEAN")
    told = {r.position: (r._accepted, r._dup_name, r._dup_iso_code) for r in L.accept_unique(cands, ["name", "iso_code"], "position", F.col("fine")).collect()}
    assert [i for i, t in told.items() if t[0]] == [1, 3, 4, 8]
    assert told[2] == (False, False, True) and told[5] == (False, False, True) and told[6] == (False, False, False)
    assert L.accept_unique(cands.limit(0), ["name"], "position").count() == 0
