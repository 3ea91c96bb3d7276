"""The full job: extract, clean, load, publish views and export them.

Every phase writes its outputs to a build folder.  A table whose folder
already holds a completed write is not written again, so a build that
stopped can be rerun (from the start or from the failed phase) and gives
the same tables without duplicates.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from atlasflow import catalogs as C
from atlasflow.plans import views as V
from atlasflow.plans.maintain import store_warehouse
from atlasflow.plans.warehouse import Warehouse
from atlasflow.session import path_exists
from atlasflow.sources.sinks import csv_sink, json_sink
from atlasflow.sources.table_store import TableStore

LOG = logging.getLogger(__name__)
MANIFEST_VIEWS = "view STRING, rows BIGINT, ok BOOLEAN"
MANIFEST_DOCS = "table_name STRING, documents BIGINT"


def _once(spark: SparkSession, path: str, write) -> None:
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write(path)


def export_views(wh: Warehouse, out_dir: str, views: dict | None = None) -> DataFrame:
    """Write each published view to its own CSV folder; a failure only marks that view."""
    spark = wh.spark
    chosen = views or V.PUBLISHED
    manifest = []
    for name, fn in chosen.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            manifest.append((name, csv_sink(fn(wh), path), True))
        except Exception:  # one view's failure must not stop the others
            LOG.exception("view %s was not exported", name)
            manifest.append((name, 0, False))
    return spark.createDataFrame(manifest, MANIFEST_VIEWS)


def export_documents(wh: Warehouse, out_dir: str) -> DataFrame:
    """Every non-empty warehouse table as JSON Lines; a failure only skips that table."""
    spark = wh.spark
    manifest = []
    for name in C.WAREHOUSE_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}"
        try:
            df = wh.table(name)
            if df.isEmpty():
                continue
            manifest.append((name, json_sink(df, path)))
        except Exception:  # one table's failure must not stop the others
            LOG.exception("table %s was not exported", name)
    return spark.createDataFrame(manifest, MANIFEST_DOCS)


def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str, log=print) -> DataFrame:
    """Run every phase into ``out_dir``; returns (table_name, rows) per warehouse table.

    ``out_dir`` then holds a stored warehouse, which record edits and later loads
    can change.  Building it again only repeats what a stop had left out.
    """
    out_dir = out_dir.rstrip("/")
    wh = Warehouse(spark, source_dir, out_dir=f"{out_dir}/warehouse", keep_steps=True)
    timings = {}

    start = time.time()
    raw = {
        "raw_countries": wh.country_extract(), "raw_net_migration": wh.api_extract(),
        "raw_wide_indicator": wh.wide_extract(), "raw_population": wh.population_extract(),
        "raw_stock": wh.stock_extract(), "raw_demographics": wh.demographics_extract(),
        "raw_incidents": wh.incident_extract(), "raw_survey": wh.survey_extract(),
    }
    for name, df in raw.items():
        _once(spark, f"{out_dir}/raw/{name}", lambda p, d=df: csv_sink(d, p))
    timings["extract"] = time.time() - start

    start = time.time()
    for clean in (wh.clean_countries, wh.harmonized, wh.clean_stock, wh.clean_demographics, wh.clean_survey,
                  wh.clean_incidents, wh.risk_catalog):
        clean()  # each is written once and read by the load
    timings["clean"] = time.time() - start

    start = time.time()
    wh.tables()  # parents first; each keyed table is written once
    timings["load"] = time.time() - start

    start = time.time()
    store = TableStore(spark, out_dir)
    if not store.latest():
        store_warehouse(wh, store)
    V.register_views(wh, "patched")
    timings["publish"] = time.time() - start

    start = time.time()
    failed = [r.view for r in export_views(wh, f"{out_dir}/export").collect() if not r.ok]
    timings["export"] = time.time() - start
    if failed:
        log(f"not exported: {', '.join(failed)}")

    for phase, secs in timings.items():
        log(f"phase {phase}: {secs:.2f}s")
    rows = store.rows(1)
    return spark.createDataFrame([(t, rows[t]) for t in C.WAREHOUSE_TABLES], "table_name STRING, rows BIGINT")
