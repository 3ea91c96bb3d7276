"""Packed shuffles: many small entries travel as a few rows of binary arrays.

Task outputs are cut into buckets by hash, and each row carries all entries
of one bucket as byte planes (all first bytes, then all second bytes, ...).
Planes that hardly change compress to nothing, so an entry costs few bytes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow.session import fresh_work_path

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PRIME, _FACTOR = (1 << 31) - 1, 1_103_515_245
#: Stands for a missing id: it is below all others.
NO_ID = -(1 << 63)


def to_planes(values: np.ndarray) -> bytes:
    """64-bit values as eight byte planes."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(packed: bytes, dtype=np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket 0 to ``buckets`` - 1 of each 64-bit hash, rising with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def text_size(docs: DataFrame, text_col: str) -> int:
    """Characters in all texts, by which the number of buckets grows."""
    return docs.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0


def buckets_for(total: int, each: int) -> int:
    """Buckets that keep about ``each`` units together; at least 16, for parallel work on small inputs."""
    return max(16, math.ceil(total / each))


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    This cuts the lineage, survives lost executors, and lets Spark drop the
    shuffle files of the finished job at once.
    """
    path = fresh_work_path(spark, name)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def id_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each row id, the same as ``id_bucket_column`` gives; ids in regular steps spread evenly too."""
    return ids % _PRIME * _FACTOR % _PRIME % buckets


def id_bucket_column(id_col: str, buckets: int):
    column = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    return F.pmod(F.pmod(F.pmod(column, F.lit(_PRIME)) * _FACTOR, F.lit(_PRIME)), F.lit(buckets)).cast("int")


def spread(lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``lows[i]`` to ``highs[i]``, and the range each belongs to."""
    counts = highs - lows
    of = np.repeat(np.arange(len(lows)), counts)
    return np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts - lows, counts), of


def cuts(sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin, and the end."""
    if not len(sorted_keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1, [len(sorted_keys)]])


def packed_rows(buckets: np.ndarray, schema: pa.Schema, *columns: np.ndarray | None) -> pa.RecordBatch:
    """One row of packed columns for each run of equal buckets.

    Columns that are None, or that ``schema`` has beyond those given, are null.
    """
    at = cuts(buckets)
    rows = [[int(buckets[low]), *(None if c is None else to_planes(c[low:high]) for c in columns)] for low, high in zip(at[:-1], at[1:])]
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def unpacked(column: pa.ChunkedArray, dtype=np.int64) -> np.ndarray:
    """All entries of a packed column, without its nulls."""
    parts = [from_planes(x, dtype) for x in column.to_pylist() if x is not None]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)
