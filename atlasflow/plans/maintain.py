"""A warehouse that lives on: later loads and record edits change the tables that everybody reads.

The tables are versions of one ``TableStore``.  Each job below adds one
version: its rows, their audit entries and the published views come together,
or not at all if it stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.plans import edits as ED
from atlasflow.plans import views as V
from atlasflow.plans.warehouse import Warehouse
from atlasflow.session import path_exists
from atlasflow.sources.table_store import Change, TableStore

PROFILES = "survey_profiles"
OUTCOMES = "edit_outcomes"
EDIT_LOG = "audit_of_edits"
_OPENED: dict[tuple, "StoredWarehouse"] = {}
#: The figure of each published view; its labels are the other columns, but for shares.
FIGURES = {"vw_top_motives": "total_migrations", "vw_origin_countries": "total_migrants", "vw_international_comparison": "total_migrants",
           "vw_migrant_risks": "cases", "vw_impacts_on_home": "frequency", "vw_demographic_profile": "total"}
_SHARES = ("world_percentage",)


class StoredWarehouse(Warehouse):
    """One version of a stored warehouse.

    Everything that is worked out before the tables still comes from the folder
    of raw inputs that they were loaded from.
    """

    def __init__(self, spark: SparkSession, store: TableStore | Change, source_dir: str, version: int | None = None):
        super().__init__(spark, source_dir)
        read = store.read if isinstance(store, Change) else lambda name: store.read(name, version)
        self._stored = lambda name: self._memo(f"stored_{name}", lambda: read(name))

    def profiles(self) -> DataFrame:
        return self._stored(PROFILES)


def _stored_table(name: str):
    return lambda self: self._stored(name)


for _table in C.WAREHOUSE_TABLES:
    setattr(StoredWarehouse, _table, _stored_table(_table))


def open_warehouse(spark: SparkSession, path: str, version: int | None = None) -> StoredWarehouse | None:
    """The warehouse stored at ``path`` (default: its latest version), or None if there is none."""
    store = TableStore(spark, path)
    version = version or store.latest()
    key = (id(spark._jsparkSession), store.path, version)
    if version and key not in _OPENED:
        _OPENED[key] = StoredWarehouse(spark, store, store.manifest(version)["notes"]["source"], version)
    return _OPENED.get(key)


def _publish(spark: SparkSession, change: Change, source_dir: str) -> None:
    """Put the results of the published views into the version, and register them for SQL."""
    wh = StoredWarehouse(spark, change, source_dir)
    for name, view in V.PUBLISHED.items():
        change.replace(name, view(wh))
        change.read(name).createOrReplaceTempView(name)


def store_warehouse(wh: Warehouse, store: TableStore) -> None:
    """Make the tables of a loaded warehouse the first version of ``store``; their files stay where they are."""
    change = store.change(0)
    for name in (*C.WAREHOUSE_TABLES, PROFILES):
        df = wh.profiles() if name == PROFILES else wh.table(name)
        path = f"{wh.out_dir}/{name}"
        if path_exists(wh.spark, f"{path}/_SUCCESS"):
            change.adopt(name, path)
        else:
            change.replace(name, df)
    _publish(wh.spark, change, wh.source_dir)
    change.commit(source=wh.source_dir, last_ids={})


def _report(store: TableStore, before: int, touched: dict[tuple[str, str], int]) -> DataFrame:
    """Rows of each table before and after, and how many the edits inserted, updated and deleted."""
    old, new = store.rows(before), store.rows()
    rows = [(t, old[t], *(touched.get((t, a), 0) for a in ("Insert", "Update", "Delete")), new[t]) for t in C.WAREHOUSE_TABLES]
    return store.spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, inserted BIGINT, updated BIGINT, deleted BIGINT, rows_after BIGINT")


def log_edits(change: Change, touched: DataFrame) -> None:
    """Append entries to the audit table, and with the edit that caused each of them to a log of their own."""
    change.append(EDIT_LOG, touched)
    change.append("audit", touched)


def apply_edits(store: TableStore, edits: DataFrame) -> DataFrame:
    """Replay the record edits that the warehouse hasn't dealt with yet, in time order, as one new version.

    Each touched row gets an audit entry.  Rejected edits count as dealt with,
    and the id of a deleted row is never given again.  Returns a row for each
    table: table_name, rows_before, inserted, updated, deleted and rows_after.
    """
    spark, base = store.spark, store.latest()
    notes, change = store.manifest(base)["notes"], store.change(base)
    if OUTCOMES in store.rows(base):
        edits = edits.join(store.read(OUTCOMES, base).select("edit_id"), "edit_id", "left_anti")
    edits = ED.sequence_edits(edits)
    if edits.isEmpty():
        return _report(store, base, {})
    tables = {t: change.read(t) for t in C.WAREHOUSE_TABLES if t != "audit"}
    done = ED.replay_edits(spark, tables, change.read(PROFILES), edits, notes["last_ids"])
    change.append(OUTCOMES, done.outcomes)
    # A row for each table and kind of change.
    touched = {(r.affected_table, r.action_type): r.n for r in done.touched.groupBy("affected_table", "action_type").agg(F.count("*").alias("n")).collect()}
    ids = {d.table: d.id_col for d in ED.DIMENSIONS.values()} | dict(ED.FACT_TABLES.values())
    last = reduce(DataFrame.unionByName, [tables[t].agg(F.max(c).alias("id")).select(F.lit(t).alias("table"), "id") for t, c in ids.items()]).unionByName(
        done.touched.where("action_type = 'Insert'").groupBy(F.col("affected_table").alias("table")).agg(F.max("affected_id").alias("id")))
    last_ids = {r.table: max(r.id or 0, notes["last_ids"].get(r.table, 0)) for r in last.groupBy("table").agg(F.max("id").alias("id")).collect()}
    for name in {table for table, _ in touched}:
        change.replace(name, done.tables[name])
    log_edits(change, done.touched)
    touched["audit", "Insert"] = sum(touched.values())
    _publish(spark, change, notes["source"])
    change.commit(last_ids=last_ids)
    return _report(store, base, touched)


def add_history(store: TableStore) -> DataFrame:
    """Load the survey's earlier years into the warehouse, once; returns their migrations with the year."""
    spark, base = store.spark, store.latest()
    notes = store.manifest(base)["notes"]
    if "history_after" not in notes:
        change, wh = store.change(base), open_warehouse(spark, store.path, base)
        last = wh.migrations().agg(F.max("migration_id")).first()[0] or 0
        notes = {"history_after": max(last, notes["last_ids"].get("migrations", 0), notes["last_ids"].get("migrants", 0))}
        for name, rows in wh.history(notes["history_after"]).items():
            change.append(name, rows)
        change.append(PROFILES, wh.earlier_profiles(notes["history_after"]))
        _publish(spark, change, wh.source_dir)
        change.commit(**notes)
    added = store.read("migrations").where(F.col("migration_id") > notes["history_after"])
    return added.join(F.broadcast(store.read("periods")), "period_id").select(
        "migration_id", "migrant_id", "destination_country_id", "motive_id", "period_id", "year", "migration_status")


def published_changes(store: TableStore, before: int = 1, after: int | None = None) -> DataFrame:
    """Every published figure that differs between two versions: view, label_1 to label_4, before and after.

    Figures of equal labels are added up; nulls are equal.  A figure that only
    one version has is null on the other side.
    """
    def figures(version: int | None, sign: int) -> list[DataFrame]:
        out = []
        for name, figure in FIGURES.items():
            rows = store.read(name, version)
            labels = [c for c in rows.columns if c != figure and c not in _SHARES]
            out.append(rows.select(
                F.lit(name).alias("view"), *[(F.col(labels[i]).cast("string") if i < len(labels) else F.lit(None).cast("string")).alias(f"label_{i + 1}")
                                             for i in range(4)],
                *[(F.col(figure) if side == sign else F.lit(None)).cast("long").alias(column) for side, column in ((0, "before"), (1, "after"))]))
        return out

    # Both versions go into one grouping, which also finds labels that only one of them has.
    both = reduce(DataFrame.unionByName, figures(before, 0) + figures(after, 1))
    return (both.groupBy("view", "label_1", "label_2", "label_3", "label_4").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
            .where("NOT before <=> after"))
