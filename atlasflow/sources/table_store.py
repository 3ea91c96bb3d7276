"""Parquet tables that change together, as versions of one folder.

Every commit writes its new data first and then puts one small manifest in
place, which lists the data of all tables.  Readers see either the version
before or the one after, and a commit that stops half-way changes nothing.  Data
is never overwritten, so earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from atlasflow.sources.sinks import counted


class StaleVersionError(RuntimeError):
    """Another commit came first."""


def _read(spark: SparkSession, table: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(table["schema"])).parquet(*[p["path"] for p in table["parts"]])


class TableStore:
    """The tables below ``path``; version 1 is the first commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def latest(self) -> int:
        """Number of the latest version, 0 before the first commit."""
        folder = self._hadoop.Path(f"{self.path}/versions")
        files = folder.getFileSystem(self._conf)
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)

    def manifest(self, version: int | None = None) -> dict:
        """``notes`` of a version and, for each table, its schema and data folders with their row counts."""
        version = version or self.latest()
        if not version:
            return {"notes": {}, "tables": {}}
        return json.loads(self.spark.read.text(self._manifest_path(version), wholetext=True).first()[0])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as it is in a version (default: the latest)."""
        return _read(self.spark, self.manifest(version)["tables"][name])

    def rows(self, version: int | None = None) -> dict[str, int]:
        """Rows of every table, as counted when they were written."""
        return {name: sum(p["rows"] for p in table["parts"]) for name, table in self.manifest(version)["tables"].items()}

    def change(self, base: int | None = None) -> "Change":
        """Start the version after ``base`` (default: the latest)."""
        return Change(self, self.latest() if base is None else base)

    def clone(self, path: str, notes: dict | None = None, version: int | None = None) -> "TableStore":
        """A store at ``path`` that starts from this one's tables, without copying their data."""
        other = TableStore(self.spark, path)
        state = self.manifest(version)
        other._put(1, {"notes": state["notes"] | (notes or {}), "tables": state["tables"]})
        return other

    def _put(self, version: int, state: dict) -> int:
        """Write the manifest under a passing name and rename it, which fails if the version exists."""
        target = self._hadoop.Path(self._manifest_path(version))
        draft = self._hadoop.Path(f"{self.path}/versions/{uuid.uuid4().hex}.draft")
        out = draft.getFileSystem(self._conf).create(draft)
        out.write(json.dumps(state).encode())
        out.close()
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.Options.Rename, 0)
        try:
            self._hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(draft, target, options)
        except Exception as error:
            if "FileAlreadyExistsException" in str(error):
                raise StaleVersionError(f"version {version} of {self.path} exists already") from error
            raise
        return version


class Change:
    """The next version in the making: nobody else sees it before ``commit``."""

    def __init__(self, store: TableStore, base: int):
        self.store, self.base = store, base
        self._state = store.manifest(base) if base else {"notes": {}, "tables": {}}

    def _written(self, name: str, df: DataFrame) -> dict:
        path = f"{self.store.path}/data/{name}/{uuid.uuid4().hex}"
        return {"path": path, "rows": counted(df, lambda rows: rows.write.parquet(path))}

    def read(self, name: str) -> DataFrame:
        """A table with the changes so far."""
        return _read(self.store.spark, self._state["tables"][name])

    def replace(self, name: str, df: DataFrame) -> None:
        self._state["tables"][name] = {"schema": df.schema.jsonValue(), "parts": [self._written(name, df)]}

    def adopt(self, name: str, path: str) -> None:
        """Make the Parquet folder ``path``, which must never change again, a table without copying it."""
        df = self.store.spark.read.parquet(path)
        self._state["tables"][name] = {"schema": df.schema.jsonValue(), "parts": [{"path": path, "rows": df.count()}]}

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table, in its columns; a table that isn't there yet is made."""
        if name not in self._state["tables"]:
            return self.replace(name, df)
        table = self._state["tables"][name]
        part = self._written(name, df.select(*[F.col(c.name).cast(c.dataType) for c in StructType.fromJson(table["schema"])]))
        if part["rows"]:
            table["parts"].append(part)

    def commit(self, **notes) -> int:
        """Make the changes visible, all at once; returns the new version.

        Fails and changes nothing if another commit followed ``base`` first.
        """
        self._state["notes"] |= notes
        return self.store._put(self.base + 1, self._state)
