"""Splitting a corpus into shards that all have the corpus's mixture of sources.

The rows of each source are shuffled and ranked, and all sources are merged by
fractional rank: a row in the middle of its source comes in the middle of the
corpus.  Any stretch of the merged order then holds every source in proportion,
and the shards are equal stretches of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasflow.llm.packing import written
from atlasflow.operators.keys import assign_keys


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", source_col: str = "source", seed: int = 1) -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard`` (from 0) and ``slot``, the place in it (from 0, without gaps).

    Shards differ by one row at most.  Rows without a source are a source of
    their own.  The order depends on the ids and the seed; rows that share an id,
    or have none, follow each other in the order in which they are read.  With
    fewer rows than shards, some shards are empty.  Columns of the input that are
    called ``shard`` or ``slot`` are replaced.  All columns are moved twice, so
    leave out texts where only the assignment is wanted.
    """
    spark = docs.sparkSession
    kept = F.struct(*[c for c in docs.columns if c not in ("shard", "slot")], F.lit(0).alias("__"))
    rows = written(spark, docs.select(
        kept.alias("row"), F.col(source_col).alias("source"), F.xxhash64(F.lit(seed), id_col).alias("turn"),
        F.monotonically_increasing_id().alias("read")), "shard-rows")
    # A range sort spreads a large source over tasks, and the reading order a repeated id.
    ranked = assign_keys(rows, ["source", "turn", "read"], "rank")
    sources = written(spark, ranked.groupBy(F.col("source").alias("of")).agg(
        F.min("rank").alias("first"), F.count(F.lit(1)).alias("rows")), "shard-sources")
    total = sources.agg(F.sum("rows")).first()[0] or 1
    merged = (ranked.join(sources, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("fraction", (2 * (F.col("rank") - F.col("first")) + 1) / (2 * F.col("rows"))))
    placed = assign_keys(merged, ["fraction", "source", "turn", "read"], "place", start=0)
    shard = F.expr(f"place * {shards} div {total}")
    return (placed.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("row.*", "shard", "slot").drop("__"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", source_col: str = "source", seed: int = 1) -> None:
    """Write ``docs`` as Parquet below ``path``, a folder for each shard, each file in the order of ``slot``."""
    (assign_shards(docs, shards, id_col, source_col, seed).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
