"""Hard negatives for contrastive training: vectors of another label that score almost as high as a positive.

Anchors and vectors meet in blocks.  The anchors of a block form a minimum
spanning tree.  A vector's score with an anchor differs from its score with the
parent anchor by at most the length of the edge between them times the vector's
norm, so the parent's scores bound the child's, and only vectors whose bounds
reach into the window asked for are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow.llm.packing import written

_ANCHORS = 1024
_VECTORS = 1 << 13
_EXACT = 2.0 ** 53  # doubles hold all whole numbers up to here
_LARGEST = 2.0 ** 56  # and a hundred times this still fits 64 bits
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                    ("vec_id", pa.int64()), ("score", pa.int64())])


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Each point after its parent, with the distance between them; the first has the parent -1."""
    squares = (points * points).sum(axis=1)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    open_ = np.ones(len(points), bool)
    for _ in range(len(points)):
        at = int(np.argmin(np.where(open_, nearest, np.inf))) if not open_.all() else 0
        if not open_[at]:  # all distances left are beyond the numbers' range
            at = int(np.flatnonzero(open_)[0])
        open_[at] = False
        yield at, int(parent[at]), float(np.linalg.norm(points[at] - points[parent[at]])) if parent[at] >= 0 else 0.0
        distance = squares + squares[at] - 2 * (points @ points[at])
        closer = open_ & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at


def window_scores(anchors: np.ndarray, vectors: np.ndarray, allowed, windows, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the places and exact scores of the vectors that its windows may hold.

    ``allowed(i)`` marks the vectors that anchor i may find at all.  ``windows(i)``
    has a row (lowest, highest score) for each window; None asks for the ``k``
    highest scores.
    """
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    # Up to 2**53, doubles hold every whole number, and sums of them are exact.
    if norms.max() * np.sqrt((anchors * anchors).sum(axis=1).max()) < _EXACT:
        exact, own = vectors, anchors
    else:
        exact, own = vectors.astype(np.int64), anchors.astype(np.int64)
    tree = list(spanning_tree(anchors))
    children = np.bincount([parent for _, parent, _ in tree if parent >= 0], minlength=len(anchors))
    bounds = {}
    for at, parent, edge in tree:
        if parent < 0:
            low, high = np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf)
        else:
            slack = edge * norms * (1 + 1e-9) + 1
            low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        open_, asked = allowed(at), windows(at)
        if asked is None:
            sure = low[open_]
            asked = [(np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) > k else -np.inf, np.inf)]
        reach = np.zeros(len(vectors), bool)
        for lowest, highest in asked:
            reach |= (high >= lowest) & (low <= highest)
        places = np.flatnonzero(reach & open_)
        scores = exact[places] @ own[at]
        low[places] = high[places] = scores
        if children[at]:
            bounds[at] = low, high
        yield at, places, scores.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(ids) > k:
        # All that tie with the last one stay for the comparison by id.
        last = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= last)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _mine(k: int, lowest_percent: int | None):
    """The best ``k`` vectors of one block for each anchor: of its label, or below each positive if a percentage is given."""
    def run(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(vectors) or not len(anchors):
            return _FOUND.empty_table()
        ids, labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()
        asked, asked_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()

        def allowed(at):
            same = labels == asked_labels[at]
            return same & (ids != asked[at]) if lowest_percent is None else ~same

        def windows(at):
            # A little too wide is fine: the test in whole numbers below is exact.
            return None if lowest_percent is None else [(p["score"] * lowest_percent / 100 - 1, p["score"] + 1) for p in positives[at]]

        found = []
        for at, places, scores in window_scores(_matrix(anchors["vector"]), _matrix(vectors["vector"]), allowed, windows, k):
            if lowest_percent is None:
                fits = [(None, None, np.arange(len(places)))]
            else:
                fits = [(p["id"], p["score"], np.flatnonzero((lowest_percent * p["score"] <= 100 * scores) & (scores <= p["score"])))
                        for p in positives[at]]
            for positive, score, fit in fits:
                best = fit[_best(ids[places[fit]], scores[fit], k)]
                found.extend((asked[at], positive, score, i, s) for i, s in zip(ids[places[best]].tolist(), scores[best].tolist()))
        return pa.Table.from_pylist([dict(zip(_FOUND.names, row)) for row in found], _FOUND)

    return run


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """One row for each id with its label and its vector on a grid of 1 / ``scale``; unusable rows are left out."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(finite)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = rows.withColumn("vector", whole).where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) < _LARGEST)
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels that don't beat the positive.

    ``anchors`` names rows of ``vectors`` by ``id_col``.  Scores are inner
    products of the vectors' components, multiplied by ``scale`` and rounded
    down, so they are whole numbers and exact.  Higher scores come first, ties go
    to the smaller id.  An anchor's positives are its best ``positives`` other
    rows of the same label.  A negative has another label and scores from
    ``lowest_percent`` % to 100 % of the positive; a positive below zero has none.

    Rows without an id or label, and null, empty or non-finite vectors, take no
    part.  Of rows that share an id, the one with the smallest label and vector
    counts.  Vectors meet only those of the same length.  Vectors that score 2**56
    or more with themselves are left out, as scores with them may not fit 64 bits.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Other input columns are ignored.
    """
    spark = vectors.sparkSession
    rows = written(spark, whole_vectors(vectors, id_col, vector_col, label_col, scale), "whole-vectors")
    asked = written(spark, rows.join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi"), "anchors")
    shards, blocks = rows.count() // _VECTORS + 1, asked.count() // _ANCHORS + 1
    length = F.size("vector").alias("length")
    numbers = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards)]
    # Every block of anchors meets every block of vectors in a task of its own.  Both sides need keys of the same type.
    left = rows.select("*", length, F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), numbers[0].alias("block"))

    def search(asked: DataFrame, k: int, percent: int | None) -> DataFrame:
        right = asked.select("*", length, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), numbers[1].alias("shard"))
        keys = ["length", "shard", "block"]
        found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            _mine(k, percent), "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    own = written(spark, search(asked.withColumn("positives", none), positives, None).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")), "positives")
    return search(asked.join(own, "id"), negatives, lowest_percent).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
