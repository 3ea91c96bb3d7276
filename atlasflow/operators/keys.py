"""Dense, ordered surrogate keys (auto-increment ids) without one-partition sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
_ROW_MASK = (1 << _PART_BITS) - 1


def _order(cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_keys(df: DataFrame, order: Sequence, id_col: str, start: int = 1,
                small: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (which must be total).

    ``small=True`` is for inputs with a known small bound (catalogs, country
    lists): one window over all rows.  Otherwise the rows are range
    partitioned on the order, numbered within each partition, and shifted by
    the running count of the partitions before; only the per-partition counts
    (one row per partition) meet in one place.  The numbered rows are
    checkpointed so the ids are fixed and survive executor loss.
    """
    cols = _order(order)
    if small:
        w = Window.orderBy(*cols)
        return df.withColumn(id_col, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = (tagged.groupBy(F.shiftright("_mid", _PART_BITS).alias("_pid"))
                    .agg(F.count(F.lit(1)).alias("_n")))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))
    # offsets has one row per partition: bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets),
                         F.shiftright(tagged["_mid"], _PART_BITS) == offsets["_pid"])
    ids = F.lit(start) + F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))
    return joined.withColumn(id_col, ids.cast("long")).drop("_mid", "_pid", "_off")
