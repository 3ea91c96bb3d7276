"""The corpus pipeline over the small tables, and its stages over rows with nulls; the odd rows are made up."""

import corpus_pipeline


def test_stages_keep_columns_and_mix(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = docs.limit(30).unionByName(spark.createDataFrame(
        [(90001, None, None, None, None), (90002, "", "en", "a", 0), (None, "no id", "en", None, 5)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, odd, sf0001)
        assert left.columns[:5] == docs.columns, name
        assert left.count() <= odd.count()
        assert stage(spark, odd.limit(0), sf0001).count() == 0, name
    mixed = corpus_pipeline.run(spark, sf0001)
    assert 0 < mixed.count() < docs.count()
    assert mixed.selectExpr("min(copies) > 0 AND max(copies) <= 3").first()[0]


def test_one_row_of_each_group_of_near_copies(spark, sf0001):
    a, b, c = (" ".join(f"{part}{i}" for i in range(40)) for part in "abc")
    rows = [(None, a), (None, a), (None, f"{a} more"), (3, a), (4, b), (4, b), (4, f"{b} more"), (5, b), (6, c), (None, ""), (None, ""), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.keep_one_of_similar(spark, docs, sf0001).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:2]) for r in left) == [(0, ""), (0, ""), (0, "a0"), (4, "b0"), (6, "c0"), (7, "")]


def test_rows_without_an_id_of_their_own_keep_the_targets(spark, sf0001):
    # Sources a, b and c have as many words each and get 1, 2 and 3 parts; made-up rows, most of them with a missing or repeated id.
    rows = [(i % 4 or None if i % 3 else i, f"{s} {i} " * 5, "en", s, 0) for s in "abc" for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, sf0001).groupBy("source").sum("copies").collect()
    assert {r[0]: round(r[1] / 200) for r in mixed} == {"a": 1, "b": 2, "c": 3}
    assert abs(sum(r[1] for r in mixed) - 1200) <= 1
