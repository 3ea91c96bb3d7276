"""Header CSV files read in many splits against Python's reader; all fields are made up."""

import csv
import random

import pytest

from atlasflow.sources.csv_files import csv_records, read_csv_file


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_splits_like_one_reader(spark, tmp_path, end):
    rng = random.Random(4)
    parts = ["a", "b c", ",", '"', "\n", "\r\n", "é", " ", "", "\n\n\n", '""', "x" * 40]
    rows = [["".join(rng.choices(parts, k=rng.randrange(5))) for _ in range(4)] for _ in range(400)] + [["", "", "", "end\n"]]
    rows[200][1] = "long, with breaks\n" * 60  # spans several splits
    path = tmp_path / "table.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([["one", "two, too", "th`ree", " four"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
        table = read_csv_file(spark, str(path))
        got = sorted(tuple(r) for r in table.na.fill("").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert table.columns == ["one", "two, too", "th`ree", " four"]
    assert got == sorted(map(tuple, rows))


def test_part_files_and_odd_files(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    (folder / "1.csv").write_text('a,b\n1,"x\ny"\n\n2,\n')
    (folder / "2.csv").write_text("a,b\n3,z")
    assert sorted(tuple(r) for r in read_csv_file(spark, str(folder)).collect()) == [("1", "x\ny"), ("2", None), ("3", "z")]
    assert csv_records(spark, str(folder)).count() == 3
    assert read_csv_file(spark, str(folder), ["a", "c"]).count() == 0
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "header.csv").write_text("a,b\n")
    assert read_csv_file(spark, str(tmp_path / "none.csv")) is None and read_csv_file(spark, str(tmp_path / "missing.csv")) is None
    assert read_csv_file(spark, str(tmp_path / "header.csv")).count() == 0


def test_lines_are_not_shuffled_to_find_records(spark, tmp_path):
    (tmp_path / "table.csv").write_text('a,b\n1,2\n3,"4\n5"\n')
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the file were large
    try:
        records = csv_records(spark, str(tmp_path / "table.csv"))
        assert sorted(r.record for r in records.collect()) == ["1,2", '3,"4\n5"']
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
