"""Approximate nearest neighbours by counting collisions along single projections.

Each shard of vectors is projected on random lines, and each line's values are
kept as a sorted array.  A query opens a window around its own value on every
line; a vector that falls into enough of the windows is verified exactly.  The
windows grow (virtual rehashing) until the neighbours found are nearer than what
the windows are sure to have covered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow.llm.packing import written

_LINES = 48
_ENOUGH = 24  # collisions that call for verification
_FIRST_RADIUS = 0.2
_GROWTH = 1.25
_SHARD_ROWS = 1 << 13
_QUERY_BLOCK = 4096
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray


def _vectors(ids: pa.Array, column: pa.Array, width: int) -> Vectors:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return Vectors(ids.to_numpy(zero_copy_only=False), values, np.sqrt((values * values).sum(axis=1)))


class Shard:
    """Sorted projections of some vectors."""

    def __init__(self, vectors: Vectors, lines: np.ndarray):
        self.vectors = vectors
        projected = (vectors.values / vectors.norms[:, None]) @ lines
        self.order = np.ascontiguousarray(np.argsort(projected, axis=0).T)
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def nearest(self, query: int, values: np.ndarray, norm: float, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest vectors to the query, whose projections are ``at``."""
        n = len(self.vectors.ids)
        hits, open_ = np.zeros(n, np.int64), self.vectors.ids != query
        low = high = np.array([np.searchsorted(line, x) for line, x in zip(self.sorted, at)])
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        radius = _FIRST_RADIUS
        while True:
            # A vector at the distance of the radius falls into each window with a chance of 68 %.
            wider = [(np.searchsorted(line, x - radius), np.searchsorted(line, x + radius, "right")) for line, x in zip(self.sorted, at)]
            new = [part for order, a, b, (c, d) in zip(self.order, low, high, wider) for part in (order[c:a], order[b:d])]
            low, high = np.array(wider).T
            hits += np.bincount(np.concatenate(new), minlength=n)
            likely = np.flatnonzero(open_ & (hits >= (_ENOUGH if radius < 2 else 0)))
            open_[likely] = False
            exact = (self.vectors.values[likely] * values).sum(axis=1) / (self.vectors.norms[likely] * norm)
            found, cosines = np.concatenate([found, likely]), np.concatenate([cosines, exact])
            best = np.lexsort((self.vectors.ids[found], -cosines))[:k]
            found, cosines = found[best], cosines[best]
            # Beyond a radius of 2 lies nothing: by then, every vector has been verified.
            if radius >= 2 or len(found) == k and 2 - 2 * cosines[-1] <= radius ** 2:
                return found, cosines
            radius *= _GROWTH


def _search(k: int, seed: int):
    """The ``k`` nearest vectors of one shard to each query of one block."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return _FOUND.empty_table()
        width = len(queries["vector"][0])
        shard_vectors, asked = (_vectors(t["id"].combine_chunks(), t["vector"].combine_chunks(), width) for t in (vectors, queries))
        lines = np.random.default_rng(seed).standard_normal((width, _LINES))
        shard, projected = Shard(shard_vectors, lines), (asked.values / asked.norms[:, None]) @ lines
        parts = []
        for i, values, norm, at in zip(asked.ids, asked.values, asked.norms, projected):
            found, cosines = shard.nearest(i, values, norm, at, k)
            parts.append((np.full(len(found), i), shard_vectors.ids[found], cosines))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], schema=_FOUND)

    return run


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors that have a direction: not null, not all zero, and all components finite."""
    value = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 5, seed: int = 1) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, as far as the search finds them.

    Each block of queries meets each shard of vectors in a task of its own.  Null, zero and non-finite
    vectors take no part, nor do rows without an id or vectors of another length
    than the query's.  A row with the query's own id is no neighbour; a query id
    that occurs again is asked once.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    cosine; ties go to the smaller id.  Other input columns are ignored.
    """
    spark = vectors.sparkSession
    rows = written(spark, usable_vectors(vectors, id_col, vector_col).withColumn("read", F.monotonically_increasing_id()), "vectors")
    asked = written(spark, usable_vectors(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    shards, blocks = rows.count() // _SHARD_ROWS + 1, asked.count() // _QUERY_BLOCK + 1

    def dealt(df: DataFrame, by: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows spread over their own parts, with a copy for each part of the other side."""
        return df.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64(by), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["width", "shard", "block"]
    found = (dealt(rows, "read", "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(asked, "id", "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(_search(k, seed), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
