"""Streams over part files that arrive out of order, with a stop in between, against the batch result."""

import pytest
from pyspark.sql import functions as F

from atlasflow import jobs
from atlasflow.streaming import incremental, ingest


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _part(table, out, part):
    """One of three parts of the rows, later parts first."""
    table.where(F.pmod(F.xxhash64(table.columns[0]), F.lit(3)) == 2 - part).coalesce(1).write.mode("append").parquet(out)


@pytest.mark.parametrize("name", ["demographic_pages", "incident_lines"])
def test_stream_goes_on_after_a_stop(spark, sf0001, tmp_path, monkeypatch, name):
    table = spark.read.parquet(f"{sf0001}/{name}.parquet")
    source, work = str(tmp_path / "raw"), str(tmp_path / "work")
    run = {"demographic_pages": ingest.stream_demographic_pages, "incident_lines": ingest.stream_incident_lines}[name]
    for part in range(2):
        _part(table, f"{source}/{name}.parquet", part)
    run(spark, source, work, max_files=1)

    _part(table, f"{source}/{name}.parquet", 2)
    replace = incremental._replace_partitions

    def stop_after_store(rows, path, *columns):
        replace(rows, path, *columns)
        if path.endswith("/store"):
            raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_replace_partitions", stop_after_store)
    with pytest.raises(Exception, match="stopped"):
        run(spark, source, work)
    monkeypatch.undo()

    got = run(spark, source, work)
    if name == "demographic_pages":
        assert _same(got, jobs.clean_demographics(spark, sf0001).select(*got.columns))
    else:
        clean, quarantine = got
        assert _same(clean, jobs.clean_incidents(spark, sf0001).select(*clean.columns))
        assert _same(quarantine.drop("raw"), jobs.quarantine_malformed_incident_lines(spark, sf0001))
        assert quarantine.where("raw IS NULL").isEmpty() and not quarantine.isEmpty()


def test_a_key_without_rows_left_loses_its_old_ones(spark, tmp_path):
    source = str(tmp_path / "t.parquet")

    def run():
        return incremental.run_incremental(spark, incremental.stream_table(spark, str(tmp_path), "t"), str(tmp_path / "work"), ["k"],
                                           lambda landed: landed.groupBy("k").agg(F.sum("v").alias("v")).where("v > 0"))
    spark.createDataFrame([("a", 1), ("b", 2)], "k STRING, v INT").write.parquet(source)
    assert {tuple(r) for r in run().collect()} == {("a", 1), ("b", 2)}
    spark.createDataFrame([("a", -1)], "k STRING, v INT").write.mode("append").parquet(source)
    assert {tuple(r) for r in run().collect()} == {("b", 2)}
