"""Published views of the warehouse and their original (per-destination) forms.

Each view is a function of the warehouse tables returning a DataFrame.
Dimension tables are small, bounded catalogs (countries, motives, periods,
levels, impacts) and are broadcast; fact-to-fact joins are left to the
planner and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow import catalogs as C


def enum_order(col: str, order: list[str]) -> F.Column:
    """Sort key of an enumerated column in its declared order (unknown values last)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return F.when(pos == 0, F.lit(len(order) + 1)).otherwise(pos)


def dim(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size is bounded by its catalog."""
    return F.broadcast(df)


def _dest_filter(wh, migrations: DataFrame, dest_iso: str) -> DataFrame:
    dest = dim(wh.countries().where(F.col("iso_code") == dest_iso).select(
        F.col("country_id").alias("destination_country_id")))
    return migrations.join(dest, "destination_country_id", "left_semi")


def _motive_counts(wh, migrations: DataFrame) -> DataFrame:
    mot = dim(wh.motives().select("motive_id", F.col("name").alias("motive"), "category_id"))
    cat = dim(wh.motive_categories().select("category_id", F.col("name").alias("category")))
    return (migrations.join(mot, "motive_id").join(cat, "category_id")
            .groupBy("category", "motive").agg(F.count(F.lit(1)).alias("total_migrations"))
            .orderBy(F.desc("total_migrations"), "category", "motive"))


def vw_top_motives(wh) -> DataFrame:
    return _motive_counts(wh, wh.migrations())


def vw_top_motives_base(wh, dest_iso: str = C.HOME_ISO) -> DataFrame:
    return _motive_counts(wh, _dest_filter(wh, wh.migrations(), dest_iso))


def vw_origin_countries(wh, home: str = C.HOME_NAME) -> DataFrame:
    stats = wh.global_statistics().where(F.col("source") == C.LOAD_SOURCE_DEMOGRAPHICS)
    ctry = dim(wh.countries().where(F.col("name") != home).select(
        "country_id", F.col("name").alias("origin_country"), "iso_code", "region_id"))
    reg = dim(wh.regions().select("region_id", F.col("name").alias("_region")))
    grouped = (stats.join(ctry, "country_id").join(reg, "region_id", "left")
               .groupBy("origin_country", "iso_code", "_region")
               .agg(F.sum("total_migrants").cast("long").alias("total_migrants")))
    return grouped.select("origin_country", "iso_code",
                          F.coalesce("_region", F.lit("Unknown")).alias("region"),
                          "total_migrants").orderBy(F.desc("total_migrants"), "origin_country", "iso_code")


def _comparison(wh) -> DataFrame:
    ctry = dim(wh.countries().select("country_id", F.col("name").alias("destination_country"), "iso_code"))
    return wh.global_statistics().join(ctry, "country_id")


def comparison_rows(wh) -> DataFrame:
    """Every statistics row with its country, in no order: the input of the comparison analyses."""
    return _comparison(wh).select("destination_country", "iso_code", "year", "total_migrants",
                                  "world_percentage", "source")


def vw_international_comparison(wh) -> DataFrame:
    return comparison_rows(wh).orderBy(
        F.desc("year"), F.desc("total_migrants"), "destination_country", "source")


def vw_international_comparison_base(wh) -> DataFrame:
    return _comparison(wh).select("destination_country", "year", "total_migrants",
                                  "world_percentage", "source").orderBy(
        F.desc("year"), F.desc("total_migrants"), "destination_country", "source")


def _risk_counts(wh, links: DataFrame) -> DataFrame:
    risks = wh.risks().select("risk_id", F.col("type").alias("risk_type"), F.col("description").alias("risk"))
    return (links.join(risks, "risk_id").groupBy("risk_type", "risk")
            .agg(F.count(F.lit(1)).alias("cases"))
            .orderBy(F.desc("cases"), "risk_type", "risk"))


def vw_migrant_risks(wh) -> DataFrame:
    return _risk_counts(wh, wh.migration_risk())


def vw_migrant_risks_base(wh, dest_iso: str = C.HOME_ISO) -> DataFrame:
    mig = _dest_filter(wh, wh.migrations(), dest_iso).select("migration_id")
    return _risk_counts(wh, wh.migration_risk().join(mig, "migration_id", "left_semi"))


def _impact_counts(wh, links: DataFrame) -> DataFrame:
    imp = dim(wh.impacts().select("impact_id", F.col("type").alias("impact_type"),
                                  F.col("description").alias("impact")))
    return (links.join(imp, "impact_id").groupBy("impact_type", "impact")
            .agg(F.count(F.lit(1)).alias("frequency"))
            .orderBy(enum_order("impact_type", C.IMPACT_TYPES), F.desc("frequency"), "impact"))


def vw_impacts_on_home(wh) -> DataFrame:
    return _impact_counts(wh, wh.migration_impact())


def vw_impacts_base(wh, dest_iso: str = C.HOME_ISO) -> DataFrame:
    mig = _dest_filter(wh, wh.migrations(), dest_iso).select("migration_id")
    return _impact_counts(wh, wh.migration_impact().join(mig, "migration_id", "left_semi"))


def _profile_rows(wh, migrations: DataFrame) -> DataFrame:
    mig = wh.migrants().select("migrant_id", "sex", "age", "socioeconomic_level_id")
    lvl = dim(wh.socioeconomic_levels().select(F.col("level_id").alias("socioeconomic_level_id"),
                                               F.col("description").alias("socioeconomic_level")))
    return migrations.select("migrant_id").join(mig, "migrant_id").join(lvl, "socioeconomic_level_id")


def vw_demographic_profile(wh) -> DataFrame:
    return (_profile_rows(wh, wh.migrations()).groupBy("sex", "socioeconomic_level")
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), "sex", "socioeconomic_level"))


def vw_demographic_profile_base(wh, dest_iso: str = C.HOME_ISO) -> DataFrame:
    rows = _profile_rows(wh, _dest_filter(wh, wh.migrations(), dest_iso))
    return rows.groupBy("sex", "socioeconomic_level").agg(
        F.round(F.avg(F.col("age").cast("decimal(10,0)")), 1).cast("double").alias("average_age"),
        F.count(F.lit(1)).alias("total"))


def vw_audit_summary(wh) -> DataFrame:
    return (wh.audit().groupBy("affected_table", "action_type")
            .agg(F.count(F.lit(1)).alias("total_acciones"), F.max("action_timestamp").alias("ultima_vez"))
            .orderBy("affected_table", enum_order("action_type", C.AUDIT_ACTIONS)))


def vw_audit_summary_after_edits(audit: DataFrame, edits: DataFrame) -> DataFrame:
    """Audit entries per table and action, and how many of them record edits caused; ``audit`` holds those of ``edits`` too."""
    columns = ["affected_table", "action_type", "action_timestamp"]
    entries = audit.select(*columns, F.lit(False).alias("edit")).unionByName(edits.select(*columns, F.lit(True).alias("edit")))
    return (entries.groupBy("affected_table", "action_type")
            .agg(F.count_if(~F.col("edit")).alias("total_acciones"), F.max("action_timestamp").alias("ultima_vez"),
                 F.count_if("edit").alias("edit_acciones"), F.max(F.when(F.col("edit"), F.col("action_timestamp"))).alias("last_edit"))
            .orderBy("affected_table", enum_order("action_type", C.AUDIT_ACTIONS)))


def _with_destination_year(wh) -> DataFrame:
    ctry = dim(wh.countries().select(F.col("country_id").alias("destination_country_id"),
                                     F.col("name").alias("destination_country")))
    per = dim(wh.periods().select("period_id", "year"))
    return wh.migrations().join(ctry, "destination_country_id").join(per, "period_id")


def vw_yearly_trends(wh) -> DataFrame:
    return (_with_destination_year(wh).groupBy("year", "destination_country")
            .agg(F.count(F.lit(1)).alias("total_migrations"))
            .orderBy(F.desc("year"), F.desc("total_migrations"), "destination_country"))


def vw_status_distribution(wh) -> DataFrame:
    counts = (_with_destination_year(wh).groupBy("destination_country", "year", "migration_status")
              .agg(F.count(F.lit(1)).alias("total")))
    # The window runs over the grouped counts: one row per status, destination and year.
    group_total = F.sum("total").over(Window.partitionBy("destination_country", "year"))
    pct = F.round((F.col("total").cast("decimal(20,0)") * F.lit(100)) / group_total.cast("decimal(20,0)"), 2)
    return counts.select("destination_country", "year", "migration_status", "total",
                         pct.cast("double").alias("percentage")).orderBy(
        "destination_country", "year", enum_order("migration_status", C.STATUSES))


def vw_origin_countries_base(wh, dest_iso: str = C.HOME_ISO) -> DataFrame:
    mig = _dest_filter(wh, wh.migrations(), dest_iso).select("migrant_id")
    migrants = wh.migrants().select("migrant_id", F.col("origin_country_id").alias("country_id"))
    ctry = dim(wh.countries().select("country_id", F.col("name").alias("origin_country"), "region_id"))
    reg = dim(wh.regions().select("region_id", F.col("name").alias("region")))
    return (mig.join(migrants, "migrant_id").join(ctry, "country_id").join(reg, "region_id")
            .groupBy("origin_country", "region").agg(F.count(F.lit(1)).alias("total_migrants"))
            .orderBy(F.desc("total_migrants"), "origin_country", "region"))


PUBLISHED = {
    "vw_top_motives": vw_top_motives,
    "vw_origin_countries": vw_origin_countries,
    "vw_international_comparison": vw_international_comparison,
    "vw_migrant_risks": vw_migrant_risks,
    "vw_impacts_on_home": vw_impacts_on_home,
    "vw_demographic_profile": vw_demographic_profile,
}

ORIGINAL = {
    "vw_top_motives": vw_top_motives_base,
    "vw_origin_countries": vw_origin_countries_base,
    "vw_international_comparison": vw_international_comparison_base,
    "vw_migrant_risks": vw_migrant_risks_base,
    "vw_impacts_on_home": vw_impacts_base,
    "vw_demographic_profile": vw_demographic_profile_base,
}


def register_views(wh, variant: str = "patched") -> list[str]:
    """Publish the patched views (or the originals) as temp views under the published names."""
    chosen = PUBLISHED if variant == "patched" else ORIGINAL
    for name, fn in chosen.items():
        fn(wh).createOrReplaceTempView(name)
    return list(chosen)


def view_row_counts(wh) -> DataFrame:
    """(vista, filas): row counts of the six published views, in one job."""
    parts = [fn(wh).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("vista"), "filas")
             for name, fn in PUBLISHED.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
