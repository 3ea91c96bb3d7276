"""Clean phase: raw extracts to clean tables.

Keep-first rules always name their order column (fetch, line or page ids),
so results do not depend on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.functions.numbers import magnitude, parse_number, round_half_even, expand_two_digit_year
from atlasflow.functions.text import strip_ws, title_case
from atlasflow.operators.dedup import dedup_keep_first, distinct_rows
from atlasflow.plans.extract import INCIDENT_COLUMNS, INCIDENT_COUNT_COLUMNS, destination_labels
from atlasflow.sources.payloads import DEMOGRAPHIC_COUNTS

INCIDENT_TEXT_COLUMNS = ["cause_of_death", "migration_route", "region_of_incident",
                         "country_of_origin", "region_of_origin", "unsd_geographical_grouping"]
SURVEY_PROFILE = ["sex", "origin_country", "destination_country", "motive", "category",
                  "year", "socioeconomic_level", "status"]

# What a row must meet to stay, for each cleaning step that filters.
STATISTICS_KEYED = "anio IS NOT NULL AND value IS NOT NULL AND _keyed"
STATISTICS_YEARS = f"anio >= {C.STATISTICS_FIRST_YEAR}"
DEMOGRAPHICS_KEYED = "anio IS NOT NULL AND pais_origen IS NOT NULL"
DEMOGRAPHICS_POSITIVE = "total > 0"
SURVEY_IN_RANGE = "year BETWEEN {} AND {}".format(*C.SURVEY_YEARS)
INCIDENTS_IN_RANGE = "incident_year BETWEEN {} AND {}".format(*C.INCIDENT_YEARS)
STOCK_KEYED = "Year IS NOT NULL AND Total IS NOT NULL AND Destination IS NOT NULL"
STOCK_YEARS = f"Year >= {C.STATISTICS_FIRST_YEAR}"


def coerce_enum(c, allowed, default) -> F.Column:
    """Values outside the domain become the default (null included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isin(list(allowed)), col).otherwise(F.lit(default))


def normalize_countries(raw: DataFrame) -> DataFrame:
    """Trimmed names and regions, upper-case codes; keeps fetch_id."""
    return raw.select(
        "fetch_id",
        F.upper(strip_ws("iso")).alias("iso"),
        strip_ws("nombre").alias("nombre"),
        F.coalesce(strip_ws("region"), F.lit("Unknown")).alias("region"))


def clean_countries(raw: DataFrame) -> DataFrame:
    """One row per code, the first by fetch_id: (iso, nombre, region, fetch_id)."""
    return dedup_keep_first(normalize_countries(raw), ["iso"], ["fetch_id"])


def statistics_sources(api: DataFrame, wide: DataFrame, population: DataFrame, stock: DataFrame,
                       home: str = C.HOME_NAME) -> DataFrame:
    """The four sources in one shape (iso, pais, anio, value, fuente, _src, _ord), unfiltered."""
    def shape(df, iso, pais, year, value, source, rank, order):
        return df.select(iso.alias("iso"), pais.alias("pais"), year.cast("int").alias("anio"),
                         value.cast("double").alias("value"), F.lit(source).alias("fuente"),
                         F.lit(rank).alias("_src"), order.cast("long").alias("_ord"),
                         F.lit(True).alias("_keyed"))
    a = shape(api, F.col("iso"), F.col("pais"), F.col("anio"), F.col("migracion_neta"),
              C.SOURCE_WB_API, 0, F.col("fetch_id"))
    b = shape(wide, F.col("iso"), F.col("pais"), F.col("anio"), F.col("migracion_neta"),
              C.SOURCE_WB_CSV, 1, F.lit(0))
    p = shape(population, F.lit(""), F.col("country"), F.col("year"), F.col("netMigration"),
              C.SOURCE_WORLDPOP, 2, F.lit(0))
    home_rows = stock.where(strip_ws("Destination") == home)
    s = shape(home_rows, F.lit(""), F.col("Origin"), F.col("Year"), F.col("Total"),
              C.SOURCE_UNDESA, 3, F.col("line_id"))
    a = a.withColumn("_keyed", F.col("iso").isNotNull())
    b = b.withColumn("_keyed", F.col("iso").isNotNull())
    p = p.withColumn("_keyed", F.col("pais").isNotNull())
    s = s.withColumn("_keyed", F.lit(True))
    return a.unionByName(b).unionByName(p).unionByName(s)


def statistics_shaped(df: DataFrame) -> DataFrame:
    """Codes and names in one form, and totals without their sign."""
    return df.select(F.upper(strip_ws("iso")).alias("iso"), strip_ws("pais").alias("pais"),
                     "anio", magnitude("value").alias("total_migrantes"), "fuente", "_src", "_ord")


def first_statistics(shaped: DataFrame) -> DataFrame:
    """The first row of each country, year and source."""
    return dedup_keep_first(shaped, ["iso", "pais", "anio", "fuente"], ["_src", "_ord"])


def statistics_with_shares(df: DataFrame) -> DataFrame:
    """Absolute totals and each row's share of its (year, source) total.

    The (year, source) sums are a grouped, partially aggregated job; their
    table has one row per year and source, a small bounded set, so it is
    broadcast back instead of a window that would put a whole source-year
    in one task.
    """
    shaped = statistics_shaped(df)
    sums = shaped.groupBy("anio", "fuente").agg(F.sum("total_migrantes").alias("_sum"))
    joined = shaped.join(F.broadcast(sums), ["anio", "fuente"])
    share = F.when(F.col("_sum") == 0, F.lit(None).cast("double")).otherwise(
        round_half_even(F.col("total_migrantes") / F.col("_sum") * 100, 2))
    return joined.withColumn("world_percentage", share).drop("_sum")


def harmonize_statistics(api: DataFrame, wide: DataFrame, population: DataFrame, stock: DataFrame,
                         home: str = C.HOME_NAME) -> DataFrame:
    """(iso, pais, anio, total_migrantes, fuente, world_percentage) from four sources."""
    sources = statistics_sources(api, wide, population, stock, home)
    rows = statistics_with_shares(sources.where(STATISTICS_KEYED).where(STATISTICS_YEARS))
    return first_statistics(rows).select("iso", "pais", "anio", "total_migrantes", "fuente", "world_percentage")


def clean_stock(stock: DataFrame) -> DataFrame:
    """Stock rows of every destination with year, total and destination, from 2015."""
    return stock.where(STOCK_KEYED).where(STOCK_YEARS)


def demographics_normalized(df: DataFrame) -> DataFrame:
    out = df.withColumn("pais_origen", title_case(strip_ws("pais_origen"))) \
            .withColumn("iso_origen", F.upper(strip_ws("iso_origen")))
    for c in DEMOGRAPHIC_COUNTS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out


def clean_demographics(raw: DataFrame, per_asylum: bool = False) -> DataFrame:
    """One row per (anio, iso_origen) (and asylum), the first by (page_id, item_no)."""
    df = demographics_normalized(raw.where(DEMOGRAPHICS_KEYED)).where(DEMOGRAPHICS_POSITIVE)
    keys = ["anio", "iso_origen"] + (["asylum_code"] if per_asylum else [])
    return dedup_keep_first(df, keys, ["page_id", "item_no"])


def survey_with_years(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("year", expand_two_digit_year(F.col("year")))


def survey_in_range(df: DataFrame, years: tuple[int, int] = C.SURVEY_YEARS) -> DataFrame:
    return df.where(F.col("year").between(*years))


def survey_validated(df: DataFrame, codebook: DataFrame) -> DataFrame:
    labels = F.broadcast(destination_labels(codebook)).withColumnRenamed("code", "_code")
    out = df
    for c in ["sex", "motive", "category", "status", "socioeconomic_level", "origin_country"]:
        out = out.withColumn(c, strip_ws(c))
    out = (out.withColumn("sex", coerce_enum("sex", C.SEXES, C.DEFAULT_SEX))
              .withColumn("category", coerce_enum("category", C.SURVEY_CATEGORIES, C.DEFAULT_CATEGORY))
              .withColumn("status", coerce_enum("status", C.STATUSES, C.DEFAULT_STATUS))
              .withColumn("socioeconomic_level", coerce_enum("socioeconomic_level", C.LEVELS, C.DEFAULT_LEVEL)))
    out = out.join(labels, out["destination_country_code"] == labels["_code"], "left")
    return out.withColumn("destination_country", F.coalesce("label", F.lit(C.DEFAULT_DESTINATION))) \
              .drop("label", "_code")


def clean_survey(decoded: DataFrame, codebook: DataFrame, years: tuple[int, int] = C.SURVEY_YEARS) -> DataFrame:
    """Distinct emigrant profiles of some departure years with the smallest response id of each."""
    return distinct_profiles(survey_with_years(decoded), codebook, years)


def distinct_profiles(responses: DataFrame, codebook: DataFrame, years: tuple[int, int] = C.SURVEY_YEARS) -> DataFrame:
    df = survey_validated(survey_in_range(responses, years), codebook)
    return distinct_rows(df, SURVEY_PROFILE, "first_response_id", "response_id")


def incidents_typed(raw: DataFrame) -> DataFrame:
    out = raw.withColumn("incident_year", parse_number("incident_year").try_cast("int"))
    for c in INCIDENT_COUNT_COLUMNS:
        out = out.withColumn(c, F.coalesce(parse_number(c), F.lit(0.0)).try_cast("long"))
    for c in INCIDENT_TEXT_COLUMNS:
        out = out.withColumn(c, F.coalesce(strip_ws(c), F.lit("Unknown")))
    return out


def clean_incidents(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Distinct incident rows over the sixteen columns, and ``more`` as they are, with their first line id."""
    return distinct_incidents(incidents_typed(raw), more)


def distinct_incidents(typed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    return distinct_rows(typed.where(INCIDENTS_IN_RANGE), [*INCIDENT_COLUMNS, *more], "first_line_id", "line_id")


def classify_keywords(c, rules, default) -> F.Column:
    """First rule with a keyword inside the lower-cased text wins."""
    text = F.lower(F.col(c) if isinstance(c, str) else c)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = text.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def derive_risk_catalog(clean_incident_rows: DataFrame) -> DataFrame:
    """(description, type, first_seen) for each distinct known cause."""
    causes = (clean_incident_rows
              .where(~F.col("cause_of_death").isin("Unknown", "") & F.col("cause_of_death").isNotNull())
              .groupBy(F.col("cause_of_death").alias("description"))
              .agg(F.min("first_line_id").alias("first_seen")))
    return causes.select("description",
                         classify_keywords("description", C.RISK_KEYWORD_RULES, C.DEFAULT_RISK_TYPE).alias("type"),
                         "first_seen")


# Reference SQL (DuckDB) for the survey profiles, built on the decoding SQL.
def _clean_survey_sql() -> str:
    from atlasflow.plans.extract import SURVEY_DECODE_SQL
    return """
WITH d AS (""" + SURVEY_DECODE_SQL + """),
y AS (SELECT *, CASE WHEN year BETWEEN 1 AND 24 THEN year + 2000
                     WHEN year BETWEEN 25 AND 98 THEN year + 1900 END AS y2 FROM d),
v AS (SELECT response_id,
        CASE WHEN trim(sex) IN ('Male', 'Female', 'Other') THEN trim(sex) ELSE 'Other' END AS sex,
        trim(origin_country) AS origin_country, destination_country, trim(motive) AS motive,
        CASE WHEN trim(category) IN ('Economic', 'Political', 'Security', 'Social', 'Other')
             THEN trim(category) ELSE 'Social' END AS category,
        y2 AS year,
        CASE WHEN trim(socioeconomic_level) IN ('Low', 'Lower-Middle', 'Middle', 'Upper-Middle', 'High')
             THEN trim(socioeconomic_level) ELSE 'Middle' END AS socioeconomic_level,
        CASE WHEN trim(status) IN ('In transit', 'Established', 'Returned', 'Deported')
             THEN trim(status) ELSE 'Established' END AS status
      FROM y WHERE y2 BETWEEN 2015 AND 2024)
SELECT sex, origin_country, destination_country, motive, category, year, socioeconomic_level, status,
       min(response_id) AS first_response_id
FROM v GROUP BY ALL
"""


CLEAN_SURVEY_SQL = _clean_survey_sql()
