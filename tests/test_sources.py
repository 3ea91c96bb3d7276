"""Sources on made-up inputs: incident CSV lines, JSON payloads, paged pages."""

import csv

from pyspark.sql import functions as F

from atlasflow.plans import extract as X
from atlasflow.sources.paging import pages_read
from atlasflow.sources.payloads import parse_demographic_page

HEADER = ("Record Key,Incident Type,Incident year,Reported Month,Region of Origin,Region of Incident,"
          "Country of Origin,Number of Dead,Minimum Estimated Number of Missing,"
          "Total Number of Dead and Missing,Number of Survivors,Number of Females,Number of Males,"
          "Number of Children,Cause of Death,Migration route,Location of death,Information Source,"
          "Coordinates,UNSD Geographical Grouping,Source Quality")


def _lines(spark, files):
    rows, lid = [], 0
    for name, lines in files.items():
        for i, raw in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, i, bytearray(raw)))
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no INT, raw BINARY")


# Made-up incident records for the test.
REC_OK = 'K1,Incident,2019,Jan,A,B,Cé,1,2,3,,,,,"Drowning,Violence",Route,"Near X, 3 km",Src,"1.0, 2.0",G,5'
REC_LONG = 'K2,Incident,2019,Jan,A,B,C,1,2,3,,,,,Drowning,Route,Loc,Src,1.0,2.0,G,5,extra'
REC_SHORT = 'K3,Incident,2020,Feb,A,B,C,1'
REC_QUOTE = 'K4,Incident,2021,Mar,A,B,"He said ""hi""",1,2,3,,,,,"unclosed, cause'


def test_encodings_and_fields(spark):
    files = {
        "bom.csv": [b"\xef\xbb\xbf" + HEADER.encode(), REC_OK.encode("utf-8")],
        "latin.csv": [HEADER.encode(), REC_OK.encode("latin-1"), REC_LONG.encode()],
        "utf8.csv": [HEADER.encode(), REC_SHORT.encode(), REC_QUOTE.encode()],
    }
    df = _lines(spark, files)
    enc = {r["file_name"]: (r["encoding"], r["lines"]) for r in X.detect_incident_encodings(df).collect()}
    assert enc == {"bom.csv": ("utf-8-sig", 2), "latin.csv": ("latin-1", 3), "utf8.csv": ("utf-8", 3)}

    out = {r["line_id"]: r for r in X.extract_incidents(df).collect()}
    assert set(out) == {2, 4, 7, 8}
    assert out[2]["country_of_origin"] == "Cé" and out[4]["country_of_origin"] == "Cé"
    assert out[2]["cause_of_death"] == "Drowning,Violence"
    assert out[7]["reported_month"] == "Feb" and out[7]["cause_of_death"] is None
    expected = next(csv.reader([REC_QUOTE]))
    assert out[8]["country_of_origin"] == expected[6] == 'He said "hi"'
    assert out[8]["cause_of_death"] == expected[14] == "unclosed, cause"
    q = X.quarantine_malformed_incident_lines(df).collect()
    assert [(r["line_id"], r["n_fields"], r["expected"]) for r in q] == [(5, 23, 21)]


def test_country_payloads(spark):
    # Made-up service answers, good and broken.
    rows = [
        (1, "MX", 200, '[{"name": {"common": " Meridia\\t"}, "region": "Northreach"}]'),
        (2, "cu", 200, '[{"name": {"common": "Caldora"}}]'),
        (3, "ZZ", 404, '{"message": "Not Found"}'),
        (4, "YY", 503, "Service Unavailable"),
        (5, "XX", 200, '{"name": {"common": "Object body"}}'),
        (6, "WW", 200, '[{"name": {"common": "Nullreg"}, "region": null}]'),
    ]
    df = spark.createDataFrame(rows, "fetch_id BIGINT, request_code STRING, http_status INT, body STRING")
    got = [tuple(r) for r in X.extract_country_catalog(df).orderBy("fetch_id").collect()]
    assert got == [(1, "MX", " Meridia\t", "Northreach"), (2, "cu", "Caldora", "Unknown"),
                   (6, "WW", "Nullreg", "Unknown")]


def test_indicator_pages(spark):
    body = ('[{"page": 1}, [{"country": {"value": "A"}, "date": "2023", "value": 2.5},'
            '{"country": {"value": "A"}, "date": "2016", "value": -3.5},'
            '{"country": {"value": "A"}, "date": "2024", "value": null},'
            '{"country": {"value": "A"}, "date": "2010", "value": 9}]]')
    rows = [(1, "AA", 1, 200, body), (2, "BB", 1, 200, '[{"page": 1}, null]'),
            (3, "CC", 1, 502, ""), (4, "DD", 1, 200, '[{"message": "Invalid value"}]')]
    df = spark.createDataFrame(rows, "fetch_id BIGINT, request_code STRING, page INT, http_status INT, body STRING")
    got = sorted(tuple(r) for r in X.extract_net_migration_api(df).collect())
    assert got == [(1, "AA", "A", 2016, -4), (1, "AA", "A", 2023, 2)]


def test_paging_rules(spark):
    def page(n, mx, items=1, status=200):
        its = ",".join('{"year": 2020, "total": 1}' for _ in range(items))
        return f'{{"page": {n}, "maxPages": {mx}, "items": [{its}]}}', status
    rows = []
    pid = 0
    # key a: pages 1..3 of 3 -> all read; key b: page 2 fails -> only page 1;
    # key c: page 2 missing -> only page 1; key d: page 1 re-recorded later as an error
    # (the first recording wins); key e: page 1 says maxPages 1 -> page 2 not read.
    layout = {"a": [(1, 3), (2, 3), (3, 3)], "b": [(1, 3), (2, 3, 1, 503), (3, 3)],
              "c": [(1, 3), (3, 3)], "d": [(1, 2), (2, 2)], "e": [(1, 1), (2, 2)]}
    for key, pages in layout.items():
        for p in pages:
            pid += 1
            body, status = page(p[0], p[1], *(p[2:3] or [1]), *(p[3:4] or [200]))
            rows.append((pid, key, "MEX", p[0], status, body))
    pid += 1
    rows.append((pid, "d", "MEX", 1, 503, "oops"))
    df = spark.createDataFrame(rows, "page_id BIGINT, origin_code STRING, asylum_code STRING, page INT, "
                                     "http_status INT, body STRING")
    read = pages_read(parse_demographic_page(df).drop("body"), ["origin_code", "asylum_code"])
    got = sorted((r["origin_code"], r["page"]) for r in read.collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1), ("d", 1), ("d", 2), ("e", 1)]


def test_places_of_headers_are_found_once_a_file(spark):
    from atlasflow.sources.delimited import decoded_lines, with_named_fields
    lines = spark.createDataFrame([("f", 1, b"a, b,c"), ("f", 2, b'1,"2,x",'), ("g", 1, b"b,a"), ("g", 2, b"3")], "file_name STRING, line_no INT, raw BINARY")
    found = with_named_fields(decoded_lines(lines, ["b", "none", "c"]), ["x", "y", "z"]).where("line_no = 2").orderBy("file_name")
    assert [tuple(r) for r in found.select("places", "x", "y", "z").collect()] == [([2, 0, 3], "2,x", None, None), ([1, 0, 0], "3", None, None)]
