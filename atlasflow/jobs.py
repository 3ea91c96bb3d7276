"""Runnable jobs: each takes a SparkSession and the folder of raw input tables.

These are the entry points a scheduler or notebook calls.  Each returns a
lazy DataFrame; nothing is collected to the driver.  Jobs over the same
folder in one session share one warehouse, whose keyed tables are written
once to the session's checkpoint folder.  In place of raw tables, the folder
may hold a warehouse that ``build_warehouse`` stored: jobs then read its tables
as later edits and loads have left them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.plans import clean as CL
from atlasflow.plans import countries as CO
from atlasflow.plans import edits as ED
from atlasflow.plans import extract as X
from atlasflow.plans import hotspots as H
from atlasflow.plans import views as V
from atlasflow.plans import analyses as A
from atlasflow.plans import insights as I
from atlasflow.plans import load as L
from atlasflow.plans import maintain as M
from atlasflow.plans import publish as P
from atlasflow.plans import reports as R
from atlasflow.plans.lookup import lookup_records as look_up
from atlasflow.plans.warehouse import build_digest, warehouse_for
from atlasflow.session import fresh_work_path, work_path
from atlasflow.sources.table_store import TableStore
from atlasflow.sources.tables import read_table


def _wh(spark: SparkSession, source_dir: str):
    """The warehouse stored at ``source_dir``, or else the one loaded from the raw tables there."""
    return M.open_warehouse(spark, source_dir) or warehouse_for(spark, source_dir)


# -- extract -----------------------------------------------------------------

def extract_country_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).country_extract()


def extract_net_migration_api(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).api_extract()


def extract_demographics_api(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).demographics_extract().select("page_id", "item_no", *X.DEMOGRAPHIC_COLUMNS)


def extract_migrant_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).stock_extract()


def extract_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).population_extract()


def extract_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).incident_extract()


def extract_wide_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).wide_extract()


def decode_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).survey_extract()


def detect_incident_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.detect_incident_encodings(read_table(spark, source_dir, "incident_lines"))


def quarantine_malformed_incident_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).quarantined_lines().drop("raw")


# -- clean ---------------------------------------------------------------------

def clean_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean_countries().select("iso", "nombre", "region")


def harmonize_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).harmonized()


def clean_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean_stock()


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean_demographics().select(
        "anio", "iso_origen", "pais_origen", "pais_destino", *X.DEMOGRAPHIC_COLUMNS[4:])


def clean_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean_survey()


def clean_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).clean_incidents()


def derive_risk_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).risk_catalog()


# -- load ------------------------------------------------------------------------

def load_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).regions()


def load_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).countries()


def load_risks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).risks()


def load_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).global_statistics()


def load_migrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).migrants()


def load_survey_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).migrations()


def link_risks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).migration_risk().select("migration_id", "risk_id")


def link_impacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).migration_impact().select("migration_id", "impact_id")


def load_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).audit()


def latest_migration_per_migrant(spark: SparkSession, source_dir: str) -> DataFrame:
    mig = _wh(spark, source_dir).migrations()
    latest = F.max_by(F.struct("migration_id", "migration_status"), F.col("migration_id"))
    return mig.groupBy("migrant_id").agg(latest.alias("_m")).select(
        "migrant_id", F.col("_m.migration_id").alias("migration_id"),
        F.col("_m.migration_status").alias("migration_status"))


def read_migrations_capped(spark: SparkSession, source_dir: str, n: int | None = C.MIGRATION_READ_CAP) -> DataFrame:
    mig = _wh(spark, source_dir).migrations()
    if n is None:
        return mig
    # A top-n read: each task keeps its n smallest ids, then one merge.
    return mig.orderBy("migration_id").limit(n)


# -- views -------------------------------------------------------------------------

def vw_top_motives(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_top_motives(_wh(spark, source_dir))


def vw_origin_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_origin_countries(_wh(spark, source_dir))


def vw_international_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_international_comparison(_wh(spark, source_dir))


def vw_migrant_risks(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_migrant_risks(_wh(spark, source_dir))


def vw_impacts_on_home(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_impacts_on_home(_wh(spark, source_dir))


def vw_demographic_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_demographic_profile(_wh(spark, source_dir))


def vw_audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_audit_summary(_wh(spark, source_dir))


def vw_yearly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_yearly_trends(_wh(spark, source_dir))


def vw_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_status_distribution(_wh(spark, source_dir))


def view_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.view_row_counts(_wh(spark, source_dir))


def vw_top_motives_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_top_motives_base(_wh(spark, source_dir))


def vw_origin_countries_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_origin_countries_base(_wh(spark, source_dir))


def vw_international_comparison_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_international_comparison_base(_wh(spark, source_dir))


def vw_migrant_risks_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_migrant_risks_base(_wh(spark, source_dir))


def vw_impacts_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_impacts_base(_wh(spark, source_dir))


def vw_demographic_profile_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.vw_demographic_profile_base(_wh(spark, source_dir))


# -- analyses ------------------------------------------------------------------------



def _best(spark, source_dir):
    return A.best_figure_per_year(V.comparison_rows(_wh(spark, source_dir)))


def _pair(spark, source_dir, focus=C.HOME_NAME, rival=C.RIVAL_NAME, y0=None, y1=None):
    return A.pair_frame(_best(spark, source_dir), focus, rival, y0, y1)


def headline_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return A.headline_indicators(V.vw_top_motives(wh), V.vw_origin_countries(wh),
                                 V.vw_international_comparison(wh), V.vw_migrant_risks(wh),
                                 V.vw_impacts_on_home(wh))


def motive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.motive_summary(V.vw_top_motives(_wh(spark, source_dir)))


def motives_ranked(spark: SparkSession, source_dir: str, category: str = "All", ascending: bool = False) -> DataFrame:
    return A.motives_ranked(V.vw_top_motives(_wh(spark, source_dir)), category, ascending)


def best_figure_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _best(spark, source_dir)


def focus_overview(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME) -> DataFrame:
    return A.focus_overview(_best(spark, source_dir), focus)


def focus_snapshot(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME, year: int | None = None) -> DataFrame:
    return A.focus_snapshot(_best(spark, source_dir), focus, year)


def top_peers(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME, k: int = 3) -> DataFrame:
    return A.top_peers(_best(spark, source_dir), focus, k)


def peer_series(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME, peers=None,
                y0: int | None = None, y1: int | None = None) -> DataFrame:
    return A.peer_series(_best(spark, source_dir), focus, peers, y0, y1)


def year_leaders(spark: SparkSession, source_dir: str, year: int | None = None, n: int = 10) -> DataFrame:
    return A.year_leaders(_best(spark, source_dir), year, n)


def focus_trend(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME,
                y0: int | None = None, y1: int | None = None) -> DataFrame:
    return A.focus_trend(_best(spark, source_dir), focus, y0, y1)


def origin_summary(spark: SparkSession, source_dir: str, minimum: int | None = None) -> DataFrame:
    return A.origin_summary(V.vw_origin_countries(_wh(spark, source_dir)), minimum)


def origins_ranked(spark: SparkSession, source_dir: str, countries=None) -> DataFrame:
    return A.origins_ranked(V.vw_origin_countries(_wh(spark, source_dir)), countries)


def origin_evolution(spark: SparkSession, source_dir: str, countries=None,
                     y0: int | None = None, y1: int | None = None) -> DataFrame:
    wh = _wh(spark, source_dir)
    return A.origin_evolution(V.vw_origin_countries(wh), V.vw_international_comparison(wh), countries, y0, y1)


def top_origins_flagged(spark: SparkSession, source_dir: str, n: int = 6, rival: str = C.RIVAL_NAME) -> DataFrame:
    return A.top_origins_flagged(V.vw_origin_countries(_wh(spark, source_dir)), n, rival)


def risk_tag_totals(spark: SparkSession, source_dir: str, wanted=None) -> DataFrame:
    return A.risk_tag_totals(V.vw_migrant_risks(_wh(spark, source_dir)), wanted)


def risk_combo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.risk_combo_summary(V.vw_migrant_risks(_wh(spark, source_dir)))


def risk_rows(spark: SparkSession, source_dir: str, mode: str = "All", tags=None, ascending: bool = False) -> DataFrame:
    return A.risk_rows(V.vw_migrant_risks(_wh(spark, source_dir)), mode, tags, ascending)


def pair_series(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME,
                y0: int | None = None, y1: int | None = None) -> DataFrame:
    return _pair(spark, source_dir, focus, rival, y0, y1)[0]


def pair_headline(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME, rival: str = C.RIVAL_NAME,
                  y0: int | None = None, y1: int | None = None) -> DataFrame:
    ps, span = _pair(spark, source_dir, focus, rival, y0, y1)
    return A.pair_headline(ps, span, V.vw_origin_countries(_wh(spark, source_dir)), focus, rival)


def pair_evolution(spark: SparkSession, source_dir: str, metric: str = "total", cumulative: bool = False) -> DataFrame:
    return A.pair_evolution(_pair(spark, source_dir)[0], metric, cumulative)


def pair_share(spark: SparkSession, source_dir: str, scope: str = "range") -> DataFrame:
    ps, span = _pair(spark, source_dir)
    return A.pair_share(ps, span, scope=scope)


def pair_yearly_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.pair_yearly_table(_pair(spark, source_dir)[0])


def pair_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    ps, span = _pair(spark, source_dir)
    return A.pair_gap(ps, span)


def pair_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    ps, span = _pair(spark, source_dir)
    return A.pair_heatmap(ps, span)


def pair_scaled_risks(spark: SparkSession, source_dir: str, scaled: bool = True) -> DataFrame:
    tags = A.risk_tag_totals(V.vw_migrant_risks(_wh(spark, source_dir)))
    return A.pair_scaled_risks(tags, pair_headline(spark, source_dir), scaled)


def pair_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.pair_yoy(_pair(spark, source_dir)[0])


def pair_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.pair_summary(_pair(spark, source_dir)[0])


# -- clean-table analyses and reports -------------------------------------------------

def incident_cause_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.incident_cause_tags(_wh(spark, source_dir).clean_incidents())


def incident_route_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.incident_route_totals(_wh(spark, source_dir).clean_incidents())


def incident_hotspots(spark: SparkSession, source_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Incidents and victims within a radius of each incident."""
    raw = X.extract_incidents(_wh(spark, source_dir).raw("incident_lines"), (("Coordinates", "coordinates"),))
    return H.incident_hotspots(H.with_place(CL.clean_incidents(raw, ("coordinates",)), "coordinates"), radius_km)


def refugee_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.refugee_age_profile(_wh(spark, source_dir).clean_demographics())


def return_curves(spark: SparkSession, source_dir: str, survey_year: int = 2024) -> DataFrame:
    wh = _wh(spark, source_dir)
    return I.return_curves(wh.raw("survey_responses"), wh.raw("survey_codebook"), survey_year)


def migration_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return CO.migration_rates(stock_balance(spark, source_dir), wh.population_extract(), wh.countries())


def focus_rank_history(spark: SparkSession, source_dir: str, focus: str = C.HOME_NAME) -> DataFrame:
    return A.focus_rank_history(_best(spark, source_dir), focus)


def stock_top_corridors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return I.stock_top_corridors(_wh(spark, source_dir).clean_stock(), k)


def approx_distinct_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.approx_distinct_origins(_wh(spark, source_dir).clean_stock())


def approx_stock_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.approx_stock_quantiles(_wh(spark, source_dir).clean_stock())


def demographic_flows_all_asylum(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = X.extract_demographics(read_table(spark, source_dir, "demographic_pages"), asylum=None)
    return I.demographic_flows(CL.clean_demographics(raw, per_asylum=True))


def weighted_motives_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return I.weighted_motives_by_state(wh.raw("survey_responses"), wh.raw("survey_codebook"))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.cleaning_report(_wh(spark, source_dir))


def demographic_fetch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per request key of the demographics service: pages and items read, why reading stopped and where to go on."""
    return R.demographic_fetch_report(read_table(spark, source_dir, "demographic_pages"))


def unmatched_statistics_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).unmatched_statistics()


def check_country_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    wh.rejected_countries()
    return L.check_country_constraints(wh.country_candidates(), wh.regions())


# -- countries across sources -----------------------------------------------------------

def recover_unmatched_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alias of every unmatched name; also writes the statistics table with the recovered rows."""
    wh = _wh(spark, source_dir)
    wh.recovered_statistics()
    return wh.country_aliases()


def reconcile_net_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return CO.reconcile_net_migration(wh.api_extract(), wh.wide_extract(), wh.population_extract(), wh.countries(), wh.country_codes())


def stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return CO.stock_balance(wh.clean_stock(), wh.countries())


def stock_names_left_out(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return CO.stock_names_left_out(wh.clean_stock(), wh.countries())


def country_profile(spark: SparkSession, source_dir: str, search: str = "") -> DataFrame:
    wh = _wh(spark, source_dir)
    return CO.country_profile(wh.countries(), wh.regions(), wh.global_statistics(), stock_balance(spark, source_dir),
                              wh.population_extract(), wh.migrations(), wh.clean_incidents(), search)


# -- full job and exports --------------------------------------------------------------



def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job into ``out_dir`` (default: a folder keyed by the source and its files below the checkpoint folder)."""
    target = out_dir or work_path(spark, "builds", build_digest(spark, source_dir))
    return P.build_warehouse(spark, source_dir, target)


def export_views(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return P.export_views(_wh(spark, source_dir), out_dir or fresh_work_path(spark, "views"))


def export_documents(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return P.export_documents(_wh(spark, source_dir), out_dir or fresh_work_path(spark, "documents"))


# -- record edits -------------------------------------------------------------------------

def _edit_inputs(spark: SparkSession, source_dir: str):
    """The loaded tables, the edits in order and the survey profiles that they address."""
    wh = _wh(spark, source_dir)
    return wh._memo("edit_inputs", lambda: (
        {t: wh.table(t) for t in C.WAREHOUSE_TABLES if t != "audit"}, ED.sequence_edits(wh.raw("record_edits")), wh.profiles()))


def _edited(spark: SparkSession, source_dir: str, action: str) -> ED.Replayed:
    """The edits of one action over the loaded tables (deletions: over the updated ones), with a snapshot of the result."""
    def run():
        tables, edits, profiles = _edit_inputs(spark, source_dir)
        if action == "delete":
            tables = _edited(spark, source_dir, "update").tables
        done = ED.replay_edits(spark, tables, profiles, edits.where(F.col("action") == action))
        return done._replace(tables=_write_snapshot(spark, done.tables, tables, action))
    return _wh(spark, source_dir)._memo(f"edited_{action}", run)


def _edit_log(spark: SparkSession, source_dir: str) -> TableStore:
    """A warehouse whose audit table holds the entries of all record edits."""
    if TableStore(spark, source_dir).latest():
        maintain_warehouse(spark, source_dir)
    store = _store(spark, source_dir, "audited")
    if M.EDIT_LOG not in store.rows():
        change = store.change()
        parts = [_edited(spark, source_dir, action).touched for action in ("update", "delete", "create")]
        M.log_edits(change, parts[0].unionByName(parts[1]).unionByName(parts[2]))
        change.commit()
    return store


def _write_snapshot(spark: SparkSession, new: dict, old: dict, label: str) -> dict:
    folder = fresh_work_path(spark, f"snapshot-{label}")
    out = {}
    for name, df in new.items():
        if df is old.get(name):
            out[name] = df
            continue
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def apply_record_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _edited(spark, source_dir, "update").outcomes.select("edit_id", "entity", "outcome", "matched")


def apply_record_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _edited(spark, source_dir, "delete").outcomes.select("edit_id", "entity", "outcome", "matched")


def apply_record_creates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _edited(spark, source_dir, "create").outcomes.select("edit_id", "entity", "outcome", "new_id")


def audit_record_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the entries of the record edits to the audit table of a stored warehouse; returns them with their edit."""
    return _edit_log(spark, source_dir).read(M.EDIT_LOG)


def rejected_record_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Updates that were rejected, with the reason."""
    return _edited(spark, source_dir, "update").outcomes.where("outcome = 'rejected'").select("edit_id", "entity", "reason")


def lookup_records(spark: SparkSession, source_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Records as loaded, by (table_name, key); by default those that the record edits touched."""
    if keys is None:
        keys = audit_record_edits(spark, source_dir).select(F.col("affected_table").alias("table_name"), F.col("affected_id").alias("key"))
    return look_up(_edit_inputs(spark, source_dir)[0], keys)


def vw_audit_summary_after_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _edit_log(spark, source_dir)
    return V.vw_audit_summary_after_edits(store.read("audit"), store.read(M.EDIT_LOG))


# -- warehouses that live on -------------------------------------------------------------------

def _store(spark: SparkSession, source_dir: str, purpose: str) -> TableStore:
    """The warehouse stored at ``source_dir``.

    A folder of raw tables is only read: each job then gets a warehouse of its
    own beside the session's tables, loaded when it runs first.
    """
    store = TableStore(spark, source_dir)
    if not store.latest():
        wh = _wh(spark, source_dir)
        store = TableStore(spark, f"{wh.out_dir}/{purpose}")
        if not store.latest():
            M.store_warehouse(wh, store)
    return store


def maintain_warehouse(spark: SparkSession, source_dir: str, edits: DataFrame | None = None) -> DataFrame:
    """Apply all record edits that are still open to the stored warehouse; returns what changed in each table."""
    store = _store(spark, source_dir, "edited")
    if edits is None:
        edits = read_table(spark, store.manifest()["notes"]["source"], "record_edits")
    return M.apply_edits(store, edits)


def published_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published figures that the record edits have changed since the warehouse was loaded."""
    maintain_warehouse(spark, source_dir)
    return M.published_changes(_store(spark, source_dir, "edited"))


def backfill_survey_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the survey's earlier years into the stored warehouse; returns their migrations, with the year of their period."""
    return M.add_history(_store(spark, source_dir, "history"))


# -- streaming --------------------------------------------------------------------------------

def _stream_work(spark: SparkSession, source_dir: str, name: str) -> str:
    """One folder for each source and stream, so that a later run goes on where the last one stopped."""
    return work_path(spark, "streams", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12], name)


def stream_demographic_pages(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Run the demographics stream over what has arrived; returns the current clean table."""
    from atlasflow.streaming.ingest import stream_demographic_pages as run
    return run(spark, source_dir, work or _stream_work(spark, source_dir, "demographics"))


def stream_incident_lines(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Run the incident stream over what has arrived; returns the current clean incidents."""
    from atlasflow.streaming.ingest import stream_incident_lines as run
    return run(spark, source_dir, work or _stream_work(spark, source_dir, "incidents"))[0]
