"""Streaming ingestion of demographics pages and incident files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.plans import clean as CL
from atlasflow.plans import extract as X
from atlasflow.sources.delimited import with_named_fields
from atlasflow.streaming.incremental import run_incremental, stream_table


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The current state of a clean table, replacing the one before."""
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_demographic_pages(spark: SparkSession, source_dir: str, work: str,
                             asylum: str = C.HOME_ASYLUM_CODE, max_files: int = 1000) -> DataFrame:
    """Bring the clean demographics in ``work``/clean up to date with the pages that arrived, in any order.

    The paging rules depend on page ids, not on arrival, so each touched
    request key is read anew from all its landed pages; the clean table is
    the keep-first de-duplication over all keys' items.
    """
    pages = stream_table(spark, source_dir, "demographic_pages", max_files)

    def derive(landed: DataFrame) -> DataFrame:
        keys = landed.select("page_id", "origin_code").distinct()
        return X.extract_demographics(landed, asylum=asylum).join(keys, "page_id")

    items = run_incremental(spark, pages.where(F.col("asylum_code") == asylum), work, ["origin_code"], derive)
    if items is None:
        items = derive(spark.read.parquet(f"{source_dir.rstrip('/')}/demographic_pages.parquet").limit(0))
    clean = CL.clean_demographics(items.drop("origin_code", "asylum_code"))
    return _written(spark, clean.select("anio", "iso_origen", "pais_origen", "pais_destino", "total"), f"{work}/clean")


def stream_incident_lines(spark: SparkSession, source_dir: str, work: str, max_files: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Bring the clean incidents and the quarantine in ``work`` up to date with the lines that arrived.

    A file's encoding and header depend on all of its lines, so each touched
    file is decoded anew from all its landed lines.  Returns (clean rows,
    quarantined lines with their raw bytes).
    """
    def derive(landed: DataFrame) -> DataFrame:
        rec = with_named_fields(X.incident_records(landed, [h for h, _ in X.INCIDENT_FIELDS]), X.INCIDENT_COLUMNS)
        return rec.select("file_name", "line_id", "line_no", "raw", F.col("n_fields").cast("int").alias("n_fields"),
                          F.col("expected").cast("int").alias("expected"), *X.INCIDENT_COLUMNS)

    rows = run_incremental(spark, stream_table(spark, source_dir, "incident_lines", max_files), work, ["file_name"], derive)
    if rows is None:
        rows = derive(spark.read.parquet(f"{source_dir.rstrip('/')}/incident_lines.parquet").limit(0))
    over = F.col("n_fields") > F.col("expected")
    clean = CL.clean_incidents(rows.where(~over).select("line_id", *X.INCIDENT_COLUMNS))
    quarantine = rows.where(over).select("line_id", "file_name", "line_no", "n_fields", "expected", "raw")
    return (_written(spark, clean.select("first_line_id", "incident_year", "cause_of_death", "total_dead_and_missing"), f"{work}/clean"),
            _written(spark, quarantine, f"{work}/quarantine"))
