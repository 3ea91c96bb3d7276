"""Analyses over the clean tables themselves (stock, incidents, demographics)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.functions.numbers import expand_two_digit_year, safe_ratio
from atlasflow.functions.tags import extract_tags
from atlasflow.functions.text import strip_ws
from atlasflow.plans.extract import decoded, destination_labels


def incident_cause_tags(clean_incident_rows: DataFrame, vocabulary: Sequence[str] = C.RISK_TAGS) -> DataFrame:
    """Incidents, dead and missing, and multi-tag incidents per (year, tag).

    The vocabulary is a short literal list: each incident's tags are found
    in place (no join), exploded and aggregated with a partial aggregate.
    """
    t = clean_incident_rows.select("incident_year", "total_dead_and_missing",
                                   extract_tags("cause_of_death", vocabulary).alias("_tags"))
    ex = t.select("incident_year", "total_dead_and_missing", (F.size("_tags") >= 2).alias("_combo"),
                  F.explode("_tags").alias("tag"))
    return ex.groupBy("incident_year", "tag").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("total_dead_and_missing").cast("long").alias("dead_and_missing"),
        F.sum(F.when(F.col("_combo"), 1).otherwise(0)).cast("long").alias("combined"))


def stock_top_corridors(stock: DataFrame, k: int = 10) -> DataFrame:
    """Per stock year, the k largest (destination, origin) corridors and their share.

    Corridors are summed with a partial aggregate; the per-year top k uses a
    ranking window that Spark limits per partition before the shuffle.
    Year totals (one row per year) are broadcast back.
    """
    rows = stock.select(F.col("Year").alias("year"), strip_ws("Destination").alias("destination"),
                        strip_ws("Origin").alias("origin"), F.col("Total").alias("total"))
    corridors = rows.groupBy("year", "destination", "origin").agg(F.sum("total").alias("total"))
    year_totals = rows.groupBy("year").agg(F.sum("total").alias("_year_total"))
    w = Window.partitionBy("year").orderBy(F.desc("total"), F.asc("destination"), F.asc("origin"))
    top = corridors.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    out = top.join(F.broadcast(year_totals), "year")
    share = F.when(F.col("_year_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col("total") / F.col("_year_total") * 100)
    return out.select(F.col("year").cast("int"), F.col("rank").cast("int"), "destination", "origin",
                      F.col("total").cast("double"), share.alias("share"))


def approx_distinct_origins(stock: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct origins per destination (mergeable sketches)."""
    return (stock.where(F.col("Destination").isNotNull())
                 .groupBy(F.col("Destination").alias("destination"))
                 .agg(F.approx_count_distinct("Origin", rsd).cast("double").alias("origins_estimate"),
                      F.count(F.lit(1)).alias("rows")))


def approx_stock_quantiles(stock: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of totals per destination (mergeable summaries)."""
    rows = stock.where(F.col("Total").isNotNull() & F.col("Destination").isNotNull())
    return rows.groupBy(F.col("Destination").alias("destination")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Total", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q")).select(
        "destination", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def demographic_flows(clean_per_asylum: DataFrame) -> DataFrame:
    return clean_per_asylum.select(F.col("asylum_code").alias("asylum"), "iso_origen",
                                   F.col("anio").cast("int").alias("anio"), "f_total", "m_total", "total")


# Reference SQL (DuckDB) for the stock analyses that plain SQL states exactly.
CLEAN_STOCK_SQL_BODY = """
  SELECT line_id, destination AS "Destination", origin AS "Origin", year AS "Year",
         CASE WHEN regexp_full_match(regexp_replace(total, '[ ,]', '', 'g'),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(regexp_replace(total, '[ ,]', '', 'g') AS DOUBLE) END AS "Total"
  FROM migrant_stock
"""

STOCK_TOP_CORRIDORS_SQL = """
WITH s AS (""" + CLEAN_STOCK_SQL_BODY + """),
c AS (SELECT * FROM s WHERE "Year" IS NOT NULL AND "Total" IS NOT NULL AND "Destination" IS NOT NULL
        AND "Year" >= 2015),
r AS (SELECT "Year" AS year, trim("Destination", ' \t\n\r') AS destination,
             trim("Origin", ' \t\n\r') AS origin, "Total" AS total FROM c),
k AS (SELECT year, destination, origin, sum(total) AS total FROM r GROUP BY ALL),
y AS (SELECT year, sum(total) AS yt FROM r GROUP BY year),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, destination, origin) AS rank FROM k)
SELECT ranked.year, CAST(rank AS INTEGER) AS rank, destination, origin, total, total / yt * 100 AS share
FROM ranked JOIN y USING (year) WHERE rank <= 10
"""


def incident_route_totals(incidents: DataFrame) -> DataFrame:
    """Incidents, dead and missing per migration route and year."""
    return incidents.groupBy("migration_route", F.col("incident_year").cast("int").alias("incident_year")).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("number_of_dead").cast("long").alias("dead"),
        F.sum("minimum_missing").cast("long").alias("missing"),
        F.sum("total_dead_and_missing").cast("long").alias("dead_and_missing"))


def weighted_motives_by_state(responses: DataFrame, codebook: DataFrame, years: tuple[int, int] = C.SURVEY_YEARS) -> DataFrame:
    """People who left per home state and motive, estimated by the survey's household weights."""
    labels = F.broadcast(destination_labels(codebook, "ent")).withColumnRenamed("code", "ent")
    rows = responses.where(expand_two_digit_year("p4_8").between(*years)).join(labels, "ent", "left").select(
        F.coalesce("label", F.lit("Unknown")).alias("state"), decoded("p4_9", C.MOTIVE_CODES, C.DEFAULT_MOTIVE).alias("motive"),
        F.coalesce("fac_hog", F.lit(0)).cast("long").alias("weight"),
        decoded("cond_resid", C.STATUS_CODES, C.DEFAULT_STATUS).alias("status"))
    sums = rows.groupBy("state", "motive").agg(
        F.count("*").alias("responses"), F.sum("weight").alias("people"),
        F.coalesce(F.sum(F.when(F.col("status") == "Returned", F.col("weight"))), F.lit(0)).alias("returned"))
    # The window runs over the grouped sums: one row per state and motive.
    whole = F.sum("people").over(Window.partitionBy("state"))
    return sums.withColumn("pct", F.when(whole == 0, 0.0).otherwise(F.col("people") / whole * 100))


AGE_GROUPS = {"0-4": "0_4", "5-11": "5_11", "12-17": "12_17", "18-59": "18_59", "60+": "60"}


def refugee_age_profile(clean: DataFrame) -> DataFrame:
    """People of each sex and age group per year and origin, and their share of all of them."""
    cells = [(sex, group, f"{sex[0].lower()}_{column}") for sex in ("Female", "Male") for group, column in AGE_GROUPS.items()]
    everybody = sum(F.col(c) for _, _, c in cells)
    rows = clean.withColumn("_all", everybody).select("anio", "iso_origen", "_all", F.inline(F.array(*[
        F.struct(F.lit(sex).alias("sex"), F.lit(group).alias("age_group"), F.col(c).cast("long").alias("people")) for sex, group, c in cells])))
    return rows.select(F.col("anio").cast("int").alias("anio"), "iso_origen", "sex", "age_group", "people",
                       safe_ratio(F.col("people") * 100.0, "_all").alias("share"))


def return_curves(responses: DataFrame, codebook: DataFrame, survey_year: int = 2024) -> DataFrame:
    """Share of emigrants still abroad after each number of years, per destination (Kaplan-Meier estimate).

    Those who haven't returned count as at risk up to ``survey_year``.
    Responses without a usable departure or return year are left out.
    """
    labels = F.broadcast(destination_labels(codebook)).withColumnRenamed("code", "p4_7c")
    left, back = expand_two_digit_year("p4_8"), expand_two_digit_year("p4_10_2")
    rows = responses.join(labels, "p4_7c", "left").select(
        F.coalesce("label", F.lit(C.DEFAULT_DESTINATION)).alias("destination"), left.alias("left"), back.alias("back"), "p4_10_2", "cond_resid")
    usable = rows.where("left IS NOT NULL AND (back >= left OR p4_10_2 IS NULL AND NOT cond_resid <=> 2)")
    counts = usable.groupBy("destination", (F.coalesce("back", F.lit(survey_year)) - F.col("left")).alias("years")).agg(
        F.count("back").alias("returned"), F.count(F.lit(1)).alias("_ended"))
    # The windows run over one row per destination and number of years.
    by_years = Window.partitionBy("destination").orderBy("years")
    at_risk = F.sum("_ended").over(by_years.rowsBetween(0, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", at_risk).where("returned > 0")
    return rows.select("destination", F.col("years").cast("int").alias("years"), "at_risk", "returned",
                       F.product(1 - F.col("returned") / F.col("at_risk")).over(by_years).alias("still_abroad"))
