"""Reading the raw input tables (one Parquet dataset per table)."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw input table; Catalyst prunes columns and pushes filters into the scan.

    ``spark.sql.files.maxPartitionBytes`` sets how finely the scan is split.
    """
    return spark.read.parquet(table_path(source_dir, name))


def source_state(spark: SparkSession, source_dir: str, names: Sequence[str]) -> str:
    """A digest of the tables' files (paths, sizes and times), which changes when rows are added."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load([table_path(source_dir, name) for name in names]))
    found = files.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("path", "length", "modificationTime"), F.lit(1 << 40)))).first()
    return f"{found[0]}-{found[1] or 0:x}"


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """Project the required columns; an absent required column gives an empty table."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        filler = [F.lit(None).cast("string").alias(c) if c in missing else F.col(c) for c in required]
        return df.select(*filler).where("false")
    return df.select(*required)


def find_columns(df: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """The first column whose header contains each phrase, whatever its case and padding, under a name of its own.

    ``phrases`` maps new names to phrases.  If a phrase isn't found, the result
    is empty.  Columns whose header holds four digits in a row come along as
    ``y`` and that year; the first of several counts.
    """
    headers = [(c, " ".join(c.lower().split())) for c in df.columns]
    found = {name: next((c for c, header in headers if phrase.lower() in header), None) for name, phrase in phrases.items()}
    years = {}
    for column, header in headers:
        year = re.search(r"\d{4}", header)
        if year and column not in found.values():
            years.setdefault(f"y{year[0]}", column)
    columns = [(F.col(f"`{c}`") if c else F.lit(None).cast("string")).alias(name) for name, c in {**found, **years}.items()]
    return df.select(*columns).where(F.lit(None not in found.values()))


def replace_values(df: DataFrame, column: str, values: Mapping[str, str]) -> DataFrame:
    """Replace listed values of a column; all others pass."""
    return df.replace(dict(values), subset=[column]) if values else df
