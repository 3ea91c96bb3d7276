"""The warehouse of one source folder: extracts, clean tables and loaded tables.

Extract and clean results are lazy DataFrames.  Tables that carry assigned
keys are written once to the work folder (under ``spark.checkpoint.dir``)
and read back, so every later job sees the same ids, lineage stays short
and AQE sees real sizes.  A build pointed at an existing output folder
skips the tables already written, so a stopped build restarts without
duplicates.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.plans import clean as CL
from atlasflow.plans import extract as X
from atlasflow.plans import load as L
from atlasflow.plans.countries import match_aliases, recovered_statistics
from atlasflow.session import path_exists, work_path
from atlasflow.sources.payloads import country_codes
from atlasflow.sources.tables import read_table, source_state

_REGISTRY: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Lazy access to every stage of the job for one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 home: str = C.HOME_NAME, home_iso: str = C.HOME_ISO, home_region: str = C.HOME_REGION,
                 asylum: str = C.HOME_ASYLUM_CODE, link_target_cap: int | None = None,
                 keep_steps: bool = False):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.home, self.home_iso, self.home_region = home, home_iso, home_region
        self.asylum = asylum
        self.link_target_cap = link_target_cap
        self.keep_steps = keep_steps  # write extracts and clean tables too, so that each input is parsed once
        if out_dir is None:
            out_dir = work_path(spark, "warehouse", uuid.uuid4().hex[:12])
        self.out_dir = out_dir.rstrip("/")
        self._lazy: dict[str, DataFrame] = {}
        self.timings: dict[str, float] = {}

    # -- inputs -------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def _memo(self, key: str, build) -> DataFrame:
        step = {"x_": "extracts", "c_": "cleaned"}.get(key[:2])
        if self.keep_steps and step:
            return self._written(f"{step}/{key[2:]}", build)
        if key not in self._lazy:
            self._lazy[key] = build()
        return self._lazy[key]

    # -- extracts -----------------------------------------------------------
    def country_extract(self) -> DataFrame:
        return self._memo("x_countries", lambda: X.extract_country_catalog(self.raw("country_payloads")))

    def api_extract(self) -> DataFrame:
        return self._memo("x_api", lambda: X.extract_net_migration_api(self.raw("indicator_pages")))

    def wide_extract(self) -> DataFrame:
        return self._memo("x_wide", lambda: X.extract_wide_indicator(self.raw("indicator_wide")))

    def population_extract(self) -> DataFrame:
        return self._memo("x_pop", lambda: X.extract_population(self.raw("population_series")))

    def stock_extract(self) -> DataFrame:
        return self._memo("x_stock", lambda: X.extract_migrant_stock(self.raw("migrant_stock")))

    def demographics_extract(self) -> DataFrame:
        return self._memo("x_demo", lambda: X.extract_demographics(self.raw("demographic_pages"), self.asylum))

    def incident_extract(self) -> DataFrame:
        return self._memo("x_inc", lambda: X.extract_incidents(self.raw("incident_lines")))

    def survey_extract(self) -> DataFrame:
        return self._memo("x_survey", lambda: X.decode_survey(
            self.raw("survey_responses"), self.raw("survey_codebook"), self.home))

    # -- clean tables -------------------------------------------------------
    def clean_countries(self) -> DataFrame:
        return self._memo("c_countries", lambda: CL.clean_countries(self.country_extract()))

    def harmonized(self) -> DataFrame:
        return self._memo("c_stats", lambda: CL.harmonize_statistics(
            self.api_extract(), self.wide_extract(), self.population_extract(), self.stock_extract(), self.home))

    def clean_stock(self) -> DataFrame:
        return self._memo("c_stock", lambda: CL.clean_stock(self.stock_extract()))

    def clean_demographics(self) -> DataFrame:
        return self._memo("c_demo", lambda: CL.clean_demographics(self.demographics_extract()))

    def clean_survey(self) -> DataFrame:
        return self._memo("c_survey", lambda: CL.clean_survey(self.survey_extract(), self.raw("survey_codebook")))

    def clean_incidents(self) -> DataFrame:
        return self._memo("c_inc", lambda: CL.clean_incidents(self.incident_extract()))

    def risk_catalog(self) -> DataFrame:
        # Read by the risks dimension and by the risk links: written once.
        return self._written("risk_catalog", lambda: CL.derive_risk_catalog(self.clean_incidents()))

    # -- written tables -------------------------------------------------------
    def _written(self, name: str, build) -> DataFrame:
        key = f"w_{name}"
        if key in self._lazy:
            return self._lazy[key]
        path = f"{self.out_dir}/{name}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            start = time.time()
            build().write.mode("overwrite").parquet(path)
            self.timings[name] = time.time() - start
        df = self.spark.read.parquet(path)
        self._lazy[key] = df
        return df

    def regions(self) -> DataFrame:
        return self._written("regions", lambda: L.load_regions(self.clean_countries()))

    def country_candidates(self) -> DataFrame:
        return L.country_candidates(self.clean_countries(), self.regions(), self.home, self.home_iso,
                                    self.home_region)

    def countries(self) -> DataFrame:
        return self._written("countries", lambda: L.load_countries(self.country_candidates()))

    def risks(self) -> DataFrame:
        return self._written("risks", lambda: L.load_risks(self.spark, self.risk_catalog()))

    def profiles(self) -> DataFrame:
        return self._written("survey_profiles", lambda: L.survey_profiles(
            self.clean_survey(), self.countries(), self.home))

    def migrants(self) -> DataFrame:
        return self._written("migrants", lambda: L.load_migrants(self.profiles(), self.countries(), self.spark))

    def migrations(self) -> DataFrame:
        return self._written("migrations", lambda: L.load_survey_facts(
            self.profiles(), self.countries(), self.periods(), self.spark))

    def targets(self) -> DataFrame:
        return self._written("link_targets", lambda: L.target_positions(self.migrations(), self.link_target_cap))

    def migration_risk(self) -> DataFrame:
        return self._written("migration_risk", lambda: L.with_link_ids(
            L.link_risks(self.risk_catalog(), self.risks(), self.targets())))

    def migration_impact(self) -> DataFrame:
        return self._written("migration_impact", lambda: L.with_link_ids(
            L.link_impacts(self.impacts(), self.targets())))

    def global_statistics(self) -> DataFrame:
        return self._written("global_statistics", lambda: L.load_statistics(
            self.harmonized(), self.clean_demographics(), self.countries()))

    def periods(self) -> DataFrame:
        return self._written("periods", lambda: L.add_missing_periods(C.periods(self.spark), self.profiles()))

    def socioeconomic_levels(self) -> DataFrame:
        return C.socioeconomic_levels(self.spark)

    def motive_categories(self) -> DataFrame:
        return C.motive_categories(self.spark)

    def motives(self) -> DataFrame:
        return C.motives(self.spark)

    def impacts(self) -> DataFrame:
        return C.impacts(self.spark)

    def audit(self) -> DataFrame:
        return self._written("audit", lambda: L.load_audit_log(
            {t: self.table(t) for t in C.WAREHOUSE_TABLES if t != "audit"}))

    # -- written beside the tables ---------------------------------------------
    def rejected_countries(self) -> DataFrame:
        """Country candidates that break a rule, with the rules."""
        return self._written("rejected_countries", lambda: L.check_country_constraints(
            self.country_candidates(), self.regions()).where("size(violations) > 0"))

    def quarantined_lines(self) -> DataFrame:
        """Over-long incident lines with their raw bytes."""
        return self._written("quarantined_lines", lambda: X.quarantine_malformed_incident_lines(
            self.raw("incident_lines"), keep_raw=True))

    def country_codes(self) -> DataFrame:
        return self._memo("x_codes", lambda: country_codes(self.raw("country_payloads")))

    def unmatched_statistics(self) -> DataFrame:
        return self._memo("unmatched", lambda: L.unresolved_statistics(
            self.harmonized(), self.clean_demographics(), self.countries()))

    def country_aliases(self) -> DataFrame:
        """Unmatched statistics names with the country that their code or base name finds, if any."""
        return self._written("country_aliases", lambda: match_aliases(
            self.unmatched_statistics(), self.countries(), self.country_codes()))

    def recovered_statistics(self) -> DataFrame:
        """The statistics table with the rows that aliases recover, under new ids."""
        def build():
            loaded = self.global_statistics()
            found = recovered_statistics(self.harmonized(), self.clean_demographics(), self.countries(), self.country_codes())
            last = F.broadcast(loaded.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"), F.lit(1).alias("_one")))
            found = found.withColumn("_one", F.lit(1)).join(last, "_one").withColumn(
                "id", F.col("_last") + 1 + F.monotonically_increasing_id())
            return loaded.unionByName(found.select(loaded.columns))
        return self._written("recovered_statistics", build)

    # -- survey history -----------------------------------------------------------
    def earlier_profiles(self, last_id: int) -> DataFrame:
        """Profiles that left before the warehouse's first survey year; their ids follow ``last_id``."""
        before = (1, C.SURVEY_YEARS[0] - 1)
        return self._written("earlier_profiles", lambda: L.continue_ids(L.survey_profiles(
            CL.clean_survey(self.survey_extract(), self.raw("survey_codebook"), before), self.countries(), self.home), self.migrants(), last_id))

    def history(self, last_id: int) -> dict[str, DataFrame]:
        """The rows that the earlier survey years add to each table."""
        profiles = self.earlier_profiles(last_id)
        periods = self._written("history/all_periods", lambda: L.add_missing_periods(self.periods(), profiles))
        migrants = self._written("history/migrants", lambda: L.load_migrants(profiles, self.countries(), self.spark))
        migrations = self._written("history/migrations", lambda: L.load_survey_facts(profiles, self.countries(), periods, self.spark))
        added = {"periods": periods.join(self.periods(), "period_id", "left_anti"), "migrants": migrants, "migrations": migrations}
        return {**added, "audit": L.load_audit_log(added)}

    def table(self, name: str) -> DataFrame:
        """A warehouse table by name."""
        return getattr(self, name)()

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in C.WAREHOUSE_TABLES}


def warehouse_for(spark: SparkSession, source_dir: str, **params) -> Warehouse:
    """The session's warehouse of ``source_dir``, built once for each state of its files."""
    state = source_state(spark, source_dir, C.RAW_TABLES)
    key = (id(spark._jsparkSession), source_dir.rstrip("/"), state, tuple(sorted(params.items())))
    wh = _REGISTRY.get(key)
    if wh is None:
        wh = Warehouse(spark, source_dir, **params)
        _REGISTRY[key] = wh
    return wh


def build_digest(spark: SparkSession, source_dir: str, **params) -> str:
    """Names a build by its source, the state of the source's files and the parameters."""
    text = source_dir.rstrip("/") + source_state(spark, source_dir, C.RAW_TABLES) + repr(sorted(params.items()))
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def clear_registry() -> None:
    _REGISTRY.clear()
