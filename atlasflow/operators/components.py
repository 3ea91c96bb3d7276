"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint()) -> DataFrame:
    """The smallest member of the component of every id in ``links`` (columns ``a`` and ``b``).

    Each step ties an id's neighbours to the smallest of them, in turn those
    above it and those below, until every component is one star.  ``keep``
    stores a step's links and cuts their lineage.  Returns ``id`` and
    ``component``, without the components' smallest members themselves.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = keep(joined.select("b", "least").union(joined.select("a", "least")).toDF("a", "b").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
