"""Sinks: header CSV folders, JSON Lines documents and Parquet tables.

Every writer replaces its target folder, is partition-parallel and returns the
rows written, which Spark counts on the way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote, without reading them again."""
    rows = Observation()
    write(df.observe(rows, F.count(F.lit(1)).alias("rows")))
    return rows.get.get("rows", 0)


def csv_sink(df: DataFrame, path: str) -> int:
    """UTF-8 CSV with a header."""
    return counted(df, lambda rows: rows.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(path))


def flat_documents(df: DataFrame) -> DataFrame:
    """Columns as JSON-friendly types: decimals as doubles, timestamps and dates as text."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def json_sink(df: DataFrame, path: str) -> int:
    """JSON Lines, one flat object per row, nulls written as null."""
    return counted(flat_documents(df), lambda rows: rows.write.mode("overwrite").option("ignoreNullFields", False).json(path))
