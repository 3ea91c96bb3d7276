"""Per-key recomputation from an append-only landing table.

A micro-batch lands its raw rows, then the derived rows of the key buckets
it touched are recomputed from all landed rows of those buckets.  Landing
and store are partitioned by bucket, and a batch replaces whole partitions:
its own in the landing, the touched ones in the store.  The result depends
on the rows' ids, not on arrival order, and a batch that runs again after a
stop writes the same partitions again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow.session import path_exists
from atlasflow.sources.tables import table_path


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` over the partitions that they belong to; large buckets are split into several files."""
    (rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(path))


def run_incremental(spark: SparkSession, source: DataFrame, work: str, key_cols: Sequence[str],
                    derive: Callable[[DataFrame], DataFrame], buckets: int = 64) -> DataFrame | None:
    """Process what has arrived since the last run in ``work``; returns all derived rows (None before any input).

    ``derive`` maps all landed rows of some keys to derived rows that keep
    the key columns.  ``buckets`` must stay the same for one ``work`` folder.
    """
    landing, store = f"{work}/landing", f"{work}/store"
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(buckets)).cast("int")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        _replace_partitions(batch.withColumn("bucket", bucket).withColumn("batch", F.lit(batch_id)), landing, "bucket", "batch")
        landed = spark.read.parquet(landing)
        touched = [r.bucket for r in landed.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]  # at most ``buckets``
        rows = derive(landed.where(F.col("bucket").isin(touched)).drop("bucket", "batch"))
        # A row that only marks its bucket replaces the old rows of one that has none left.
        marks = spark.createDataFrame([(b, False) for b in touched], "bucket INT, derived BOOLEAN")
        rows = rows.withColumn("bucket", bucket).withColumn("derived", F.lit(True))
        _replace_partitions(rows.unionByName(marks, allowMissingColumns=True), store, "bucket")

    query = (source.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(store).where("derived").drop("derived", "bucket") if path_exists(spark, store) else None


def stream_table(spark: SparkSession, source_dir: str, table: str, max_files: int = 1000) -> DataFrame:
    """A raw input table, one file or a folder of part files, read as a stream; new files are picked up as they land."""
    path = table_path(source_dir, table)
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(table_path(source_dir, f"{{{table}}}")))  # a stream takes a single file only as a pattern
