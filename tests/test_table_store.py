"""Versions of tables that change together; all rows are made up."""

import pytest

from atlasflow.sources.table_store import StaleVersionError, TableStore


def values(df):
    return sorted(r[0] for r in df.collect())


def committed(store, replace=(), append=(), base=None, **notes):
    change = store.change(base)
    for name, df in dict(replace).items():
        change.replace(name, df)
    for name, df in dict(append).items():
        change.append(name, df)
    return change.commit(**notes)


def test_commits_change_all_tables_or_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.latest() == 0 and store.rows() == {}
    assert committed(store, {"a": spark.range(3), "b": spark.range(2)}, by="load") == 1
    assert committed(store, {"a": spark.range(5, 6)}, {"b": spark.range(7, 9), "c": spark.range(1)}) == 2
    assert values(store.read("a")) == [5] and values(store.read("b")) == [0, 1, 7, 8]
    assert values(store.read("a", 1)) == [0, 1, 2] and values(store.read("b", 1)) == [0, 1]
    assert store.rows() == {"a": 1, "b": 4, "c": 1} and store.rows(1) == {"a": 3, "b": 2}
    assert store.manifest()["notes"] == {"by": "load"}

    change = store.change()
    change.replace("a", spark.range(9))
    assert change.read("a").count() == 9 and store.read("a").count() == 1
    with pytest.raises(Exception, match="stopped"):
        change.append("b", spark.range(3).selectExpr("raise_error('stopped') AS id"))
    assert store.latest() == 2 and values(store.read("a")) == [5]


def test_a_commit_on_an_old_version_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    committed(store, {"a": spark.range(1)})
    committed(store, append={"a": spark.range(1)}, base=1)
    with pytest.raises(StaleVersionError):
        committed(store, append={"a": spark.range(1)}, base=1)
    assert store.latest() == 2 and store.rows() == {"a": 2}


def test_empty_tables_adopted_folders_and_clones(spark, tmp_path):
    spark.range(6).write.parquet(str(tmp_path / "there"))
    store = TableStore(spark, str(tmp_path / "one"))
    change = store.change()
    change.replace("a", spark.range(0))
    change.adopt("b", str(tmp_path / "there"))
    change.commit()
    assert store.rows() == {"a": 0, "b": 6} and store.read("a").columns == ["id"]
    other = store.clone(str(tmp_path / "two"), {"kind": "copy"})
    committed(other, append={"a": spark.range(4)})
    committed(store, append={"a": spark.range(0)})
    assert store.rows() == {"a": 0, "b": 6} and other.rows() == {"a": 4, "b": 6}
    assert other.manifest()["notes"] == {"kind": "copy"}
