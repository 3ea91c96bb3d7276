"""URL rules against a direct search for the longest rule that fits; the URLs are made up."""

import re

import numpy as np

from atlasflow.llm.url_rules import FilterCascade, UrlRule, judge_urls

RULES = [UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"), UrlRule("example.com", "/de/", "block"),
         UrlRule("org", "/fr/", "allow"), UrlRule("a.example.com", "", "block")]


def expected(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_matches_direct_search(spark):
    hosts = ["net", "x.net", "xnet", "EXAMPLE.net", "a.b.example.net", "example.com", "a.example.com", "aexample.com", "w.org", "",
             "a..net", "net.", "Éa.org"]
    paths = ["", "/", "/en/", "/en", "/en/x", "/de/1?x=/fr/", "/fr/#a", "/fr/\n/", "?/en/", "//"]
    urls = [f"{s}://{h}{p}" for s in ("http", "") for h in hosts for p in paths] + [None, "", "x.net/en/", "a://b://net/", "http:/net/"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls[:3]])], "page_id long, url string, host string")
    got = judge_urls(table, RULES).collect()
    assert len(got) == len(urls) + 3
    for r in got:
        assert tuple(r)[1:] == expected([*urls, *urls[:3]][r.page_id])


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.net/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert judge_urls(pages, []).first().verdict == "allow"


def test_cascade_is_exact_over_its_universe(spark):
    keys = np.unique(np.random.default_rng(2).integers(-1 << 63, 1 << 63, 20_000))
    listed = keys[::7].view(np.uint64)
    universe = spark.createDataFrame([(int(k),) for k in keys], "key long")
    held = FilterCascade.over(listed, universe).holds(keys.view(np.uint64))
    assert (held == np.isin(keys.view(np.uint64), listed)).all()
