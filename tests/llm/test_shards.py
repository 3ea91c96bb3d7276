"""Shards against their promises: equal sizes, the same mixture everywhere, no row lost; the rows are made up."""

import zlib
from collections import Counter

from atlasflow.llm.queries import document_shards
from atlasflow.llm.shards import assign_shards, write_shards


def test_every_shard_has_the_mixture(spark):
    sources = ["big"] * 300 + ["mid"] * 90 + [None] * 45 + ["small"] * 3
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string").repartition(5)
    rows = assign_shards(docs, 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
        found = Counter(r.source for r in rows if r.shard == shard)
        assert all(abs(found[s] - n / 10) <= 2 for s, n in Counter(sources).items())
    assert rows != sorted(rows, key=lambda r: r.doc_id)
    again = {r.doc_id: (r.shard, r.slot) for r in assign_shards(docs.repartition(2), 10).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}


def test_odd_rows(spark, tmp_path):
    odd = [(None, None, 1, None)] * 7 + [(5, "a", 2, "x")] * 6 + [(6, "a", 3, "")]
    docs = spark.createDataFrame(odd, "doc_id long, source string, shard int, rank string")
    got = assign_shards(docs, 4)
    assert got.columns == ["doc_id", "source", "rank", "shard", "slot"]
    assert sorted(Counter(r.shard for r in got.collect()).values()) == [3, 3, 4, 4]
    assert assign_shards(docs.limit(2), 4).count() == 2
    assert assign_shards(docs.limit(0), 4).count() == 0
    write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == len(odd) and back.where("shard = 3").count() in (3, 4)


def test_query_reports_sizes_and_checksums(spark, tmp_path):
    texts = [None, "", "é", "abc"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "'a' AS source").write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.size, r.text_crc32) for r in rows] == [(1, 0), (1, 0), (3, zlib.crc32("é".encode())), (4, zlib.crc32(b"abc"))]
    assert {r.law for r in rows} == {"rows"} and len({r.shard for r in rows}) == 4
