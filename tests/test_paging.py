"""Reading a paged service through an injected fetch, against the jobs over recorded pages; odd pages are made up."""

import json

from atlasflow.plans import extract as X
from atlasflow.sources.paging import fetch_pages


def test_fetched_pages_equal_recorded_ones(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/demographic_pages.parquet")
    recorded = {}
    for r in table.orderBy("page_id").collect():
        recorded.setdefault((r.origin_code, r.asylum_code, r.page), (r.http_status, r.body))

    def fetch(key, page):
        return recorded[key["origin_code"], key["asylum_code"], page]  # raises where nothing was recorded

    keys = table.where("asylum_code = 'MEX'").select("origin_code", "asylum_code")
    pages = fetch_pages(keys, fetch, attempts=2)
    columns = X.DEMOGRAPHIC_COLUMNS
    want = X.extract_demographics_api(table).select(columns)
    got = X.extract_demographics_api(pages).select(columns)
    assert want.count() == got.count() and want.exceptAll(got).isEmpty()
