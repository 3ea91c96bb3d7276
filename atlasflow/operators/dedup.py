"""De-duplication that keeps a defined row (input order, not arrival order)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """First row per key by ``order``; null keys compare equal.

    A grouped ``min_by`` is partially aggregated before the shuffle, so a key
    holding a large share of the rows costs one small record per map task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]),
                      F.struct(*[F.col(c) for c in order])).alias("_kept")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_kept")[c].alias(c) for c in rest])


def distinct_rows(df: DataFrame, cols: Sequence[str], first_col: str | None = None,
                  order_col: str | None = None) -> DataFrame:
    """Whole-row de-duplication over ``cols``; optionally the smallest ``order_col``
    of each distinct row as ``first_col``."""
    if first_col is None:
        return df.select(*cols).distinct()
    return df.groupBy(*cols).agg(F.min(order_col).alias(first_col))
