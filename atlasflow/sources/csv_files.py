"""Header CSV files imported as raw tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasflow.session import path_exists, written
from atlasflow.sources.tables import require_columns, table_path


_FORMAT = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _record_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line whether it is its file's first, and the line at which its record began.

    ``start0`` holds if the split began outside of quotes, ``start1`` if inside.
    A task reads the lines of a split in order, so they needn't be sorted.
    """
    split_of, quotes, starts = None, 0, [-1, -1]
    for batch in batches:
        size = batch.num_rows
        files, splits, n, own = (batch.column(c) for c in ("file", "split", "n", "quotes"))
        n, own, header, found = n.to_numpy(), own.to_numpy(), np.zeros(size, bool), np.full((2, size), -1)
        other = pc.or_(*[pc.not_equal(c.slice(1), c.slice(0, max(size - 1, 0))) for c in (files, splits)])
        bounds = [0, *(np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1), size] if size else []
        for a, b in pairwise(bounds):
            here = files[a].as_py(), splits[a].as_py()
            if here != split_of:
                split_of, quotes, starts, header[a] = here, 0, [-1, -1], here[1] == 0
            total = quotes + np.cumsum(own[a:b])
            odd, quotes = (total - own[a:b]) % 2, total[-1]
            for k in (0, 1):
                found[k, a:b] = np.maximum(np.maximum.accumulate(np.where(odd == k, n[a:b], -1)), starts[k])
                starts[k] = found[k, b - 1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(header), *[pa.array(f, mask=f < 0) for f in found]],
                                         names=[*batch.schema.names, "header", "start0", "start1"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record after the header, read by as many tasks as the file has splits.

    A line begins a record where the quotes before it in the file are even in
    number.  Each split counts its own quotes; sums over the splits then tell
    every split whether it begins inside a quoted field.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("n"), F.regexp_count("value", F.lit('"')).alias("quotes"))
    schema = T.StructType([*lines.schema, T.StructField("header", T.BooleanType()), *[T.StructField(f"start{k}", T.LongType()) for k in (0, 1)]])
    lines = written(spark, lines.mapInArrow(_record_starts, schema), "csv-lines")

    # One row per split from here on.
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"), F.max("start0").alias("last0"), F.max("start1").alias("last1"))
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    splits = splits.withColumn("last", F.when(F.col("inside") == 0, F.col("last0")).otherwise(F.col("last1")))
    splits = splits.select("file", "split", "inside", F.last("last", ignorenulls=True).over(earlier).alias("open"))

    lines = lines.join(F.broadcast(splits), ["file", "split"])
    record = F.coalesce(F.when(F.col("inside") == 0, F.col("start0")).otherwise(F.col("start1")), F.col("open"))
    lines = lines.select("file", "n", "value", "quotes", "header", record.alias("record"))
    alone = (F.col("record") == F.col("n")) & (F.col("quotes") % 2 == 0)
    # Only records with line breaks have to be put together.
    several = lines.where(~alone).groupBy("file", "record").agg(F.max("header").alias("header"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("n", "value"))), lambda line: line.value), "\n").alias("value"))
    records = lines.where(alone).select("header", "value").unionByName(several.select("header", "value")).where("NOT header")
    return records.select(F.regexp_replace("value", "\r$", "").alias("record")).where("record <> ''")


def read_csv_file(spark: SparkSession, path: str, required: Sequence[str] = ()) -> DataFrame | None:
    """A UTF-8 file with a header (or a folder of such parts), all columns as text; empty fields are null.

    Quoted fields may hold commas, quotes and line breaks.  Lines end with a
    newline, with or without a carriage return.  A large file is read by many
    tasks.  None where the file is missing or has no bytes; without a required
    column the table is empty.
    """
    if not path_exists(spark, path):
        return None
    columns = spark.read.option("header", True).options(**_FORMAT).csv(path).columns
    if not columns:
        return None
    fields = ", ".join(f"f{i} STRING" for i in range(len(columns)))
    rows = csv_records(spark, path).select(F.from_csv("record", fields, _FORMAT).alias("r"))
    rows = rows.select(*[F.nullif(F.col(f"r.f{i}"), F.lit("")).alias(c) for i, c in enumerate(columns)])
    return require_columns(rows, list(required)) if set(required) - set(rows.columns) else rows


def import_csv_files(spark: SparkSession, files: Mapping[str, str], out_dir: str,
                     required: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Write each file (table name to path) as a raw table below ``out_dir``; a missing file stops nothing.

    Returns (file, column_name, rows, filled, distinct_values) for every column.
    """
    reports = [spark.createDataFrame([], "file STRING, column_name STRING, rows BIGINT, filled BIGINT, distinct_values BIGINT")]
    for name, path in files.items():
        table = read_csv_file(spark, path, (required or {}).get(name, ()))
        if table is not None:
            table.write.mode("errorifexists").parquet(table_path(out_dir, name))
            reports.append(column_report(spark.read.parquet(table_path(out_dir, name)), name))
    return reduce(DataFrame.unionByName, reports)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """How many records a table of texts has, and how many filled and distinct values each column."""
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name STRING")
    cells = table.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in table.columns])))
    per_value = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    counts = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.count("value").alias("distinct_values"))
    return columns.join(counts, "column_name", "left").select(
        F.lit(name).alias("file"), "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "filled", "distinct_values")])
