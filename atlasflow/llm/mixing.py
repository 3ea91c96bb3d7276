"""Mixing sources to target weights by weighted fair queueing.

Each source's documents wait in a shuffled queue, up to three times over.  A
document's virtual finish time is the words of its source up to and including
it, divided by the source's target.  All queues are then served in order of
finish time until the total budget is used up, so that every source has its
share at any point.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow.llm.packing import written

_ROWS_A_RANGE = 20_000
_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Each source's target from its size; ``sizes`` has one row per source.

    Sources in order of their names, missing names last, take the ``weights`` in
    turn and share the sum of all sizes by them.  A source can't give more than
    ``max_repeats`` times its size; the others share the rest by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # The tighter a source's cap is for its weight, the earlier it is reached.
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    rows = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_cap.rowsBetween(*_BEFORE)), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap.rowsBetween(*_BEFORE)), F.lit(0))))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap_level"), F.col("level"))).over(everything)))
    return rows.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, row_col: str | None = None) -> DataFrame:
    """Choose how often each document enters a mix in which every source has its target share of words.

    A document's size is its number of words (runs of characters other than
    ASCII white space).  See ``source_targets`` for the targets; the mix is as
    large as the corpus.

    Returns, for each row, the id, ``size``, ``source_size``, ``target`` (of its
    source) and ``taken``: its words times the number of copies in the mix, from
    0 to ``max_repeats``.  Null and empty texts have no words; rows without a
    source are a source of their own.  The order within a source depends on the
    ids alone, so reruns agree; rows with the same id stand side by side.  Where ids
    may repeat or be missing, name a unique column by ``row_col``: it comes back in
    place of the id, so that each row can be told its own number of copies.  Other
    input columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(row_col or id_col).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, F.lit("mix")).alias("turn"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    rows = written(spark, rows, "sizes")
    ranges = 1 << max(4, math.ceil(math.log2(max(rows.count(), 1) / _ROWS_A_RANGE)) if rows.count() else 0)
    rows = rows.withColumn("part", F.shiftright("turn", 65 - ranges.bit_length()))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_repeats)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(*_BEFORE)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("earlier"))
    parts = parts.join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
    upto = (Window.partitionBy("source", "part").orderBy("turn", "id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = written(spark, (
        rows.withColumn("upto", F.sum("size").over(upto))
        .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .select("row", "id", "turn", "size", "source_size", "target", (F.col("upto") + F.col("earlier")).alias("upto"))), "queues")

    def finish(copy):
        # A source without words has no target and is never served.
        return F.when(F.col("target") > 0, (F.col("upto") + copy * F.col("source_size")) / F.col("target"))

    copies = (queued.select("id", "turn", "size", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy"),
                            "upto", "source_size", "target")
              .select(finish(F.col("copy")).alias("finish"), "turn", "id", "size").where("finish IS NOT NULL"))
    copies = copies.withColumn("part", F.least(F.floor(F.col("finish") * ranges), F.lit(2 * ranges)))
    served = copies.groupBy("part").agg(F.sum("size").alias("part_size"))  # one row per time range
    served = served.select(F.col("part").alias("p"), F.coalesce(F.sum("part_size").over(
        Window.orderBy("part").rowsBetween(*_BEFORE)), F.lit(0)).alias("earlier"))
    budget = rows.agg(F.sum("size")).first()[0] or 0
    # Only the time range in which the budget runs out has to be sorted to find the last copy served.
    last = served.where(F.col("earlier") < budget).agg(F.max_by("p", "earlier").alias("p"), F.max("earlier").alias("earlier")).first()
    in_order = (Window.partitionBy("part").orderBy("finish", "turn", "id", "size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edge = (copies.where(F.col("part") == F.lit(last.p)).withColumn("upto", F.sum("size").over(in_order) + F.lit(last.earlier))
            .where(F.col("upto") <= budget).agg(F.max(F.struct("finish", "turn")).alias("edge")).first()[0])
    end, turn = edge or ((last.p or 0) / ranges, -(1 << 63))

    taken = sum((F.when((finish(F.lit(copy)) < end) | ((finish(F.lit(copy)) == end) & (F.col("turn") <= turn)), F.col("size"))
                 .otherwise(0) for copy in range(max_repeats)), F.lit(0).cast("long"))
    return queued.select(F.col("row").alias(row_col or id_col), "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                         taken.alias("taken"))
