"""Extract phase: recorded service calls and raw files to raw extracts.

Each function takes the raw input DataFrame and returns the raw extract the
cleaning phase reads.  Nothing is cleaned here beyond what is needed to read
the source: JSON is parsed with declared schemas, CSV lines are decoded and
split, formatted counts are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.functions.numbers import extract_year, nan_to_null, parse_number, round_half_even
from atlasflow.sources.delimited import decoded_lines, file_encodings, with_named_fields
from atlasflow.sources.paging import pages_read
from atlasflow.sources.payloads import (
    DEMOGRAPHIC_COUNTS, flatten_country_json, flatten_demographic_items,
    flatten_indicator_json, parse_demographic_page,
)
from atlasflow.sources.tables import find_columns, replace_values, require_columns

# Incident columns kept by the warehouse: (header name, output column).
INCIDENT_FIELDS = [
    ("Incident Type", "incident_type"),
    ("Incident year", "incident_year"),
    ("Reported Month", "reported_month"),
    ("Region of Origin", "region_of_origin"),
    ("Region of Incident", "region_of_incident"),
    ("Country of Origin", "country_of_origin"),
    ("Number of Dead", "number_of_dead"),
    ("Minimum Estimated Number of Missing", "minimum_missing"),
    ("Total Number of Dead and Missing", "total_dead_and_missing"),
    ("Number of Survivors", "number_of_survivors"),
    ("Number of Females", "number_of_females"),
    ("Number of Males", "number_of_males"),
    ("Number of Children", "number_of_children"),
    ("Cause of Death", "cause_of_death"),
    ("Migration route", "migration_route"),
    ("UNSD Geographical Grouping", "unsd_geographical_grouping"),
]
INCIDENT_COLUMNS = [c for _, c in INCIDENT_FIELDS]
INCIDENT_COUNT_COLUMNS = INCIDENT_COLUMNS[6:13]

DEMOGRAPHIC_COLUMNS = ["anio", "pais_origen", "iso_origen", "pais_destino"] + DEMOGRAPHIC_COUNTS


def extract_country_catalog(country_payloads: DataFrame) -> DataFrame:
    """(fetch_id, iso, nombre, region): one row per successful country call."""
    return flatten_country_json(country_payloads)


def extract_net_migration_api(indicator_pages: DataFrame,
                              years: tuple[int, int] = C.INDICATOR_YEARS) -> DataFrame:
    """(fetch_id, iso, pais, anio, migracion_neta) from the indicator pages."""
    return flatten_indicator_json(indicator_pages, *years)


def extract_demographics(demographic_pages: DataFrame, asylum: str | None = C.HOME_ASYLUM_CODE,
                         max_pages: int = C.MAX_PAGES) -> DataFrame:
    """Raw demographic items of the pages a paged reader consumes.

    ``asylum`` selects one asylum country's request keys; None reads every
    key.  The work is partitioned by request key, and a failed page ends
    only its own key's reading.  The result keeps ``asylum_code``.
    """
    pages = demographic_pages
    if asylum is not None:
        pages = pages.where(F.col("asylum_code") == asylum)
    pages = parse_demographic_page(pages.select(
        "page_id", "origin_code", "asylum_code", "page", "http_status", "body"))
    read = pages_read(pages.drop("body"), keys=["origin_code", "asylum_code"], cap=max_pages)
    return flatten_demographic_items(read)


def extract_demographics_api(demographic_pages: DataFrame,
                             asylum: str = C.HOME_ASYLUM_CODE) -> DataFrame:
    out = extract_demographics(demographic_pages, asylum)
    return out.select("page_id", "item_no", *DEMOGRAPHIC_COLUMNS)


def extract_migrant_stock(migrant_stock: DataFrame) -> DataFrame:
    """Six needed columns with counts parsed ('12 345', '12,345' -> 12345)."""
    src = require_columns(migrant_stock, ["line_id", "destination", "origin", "year",
                                          "total", "male", "female"])
    return src.select(
        "line_id",
        F.col("destination").alias("Destination"),
        F.col("origin").alias("Origin"),
        F.col("year").cast("int").alias("Year"),
        parse_number("total", strip=" ,").alias("Total"),
        parse_number("male", strip=" ,").alias("Male"),
        parse_number("female", strip=" ,").alias("Female"))


def extract_population(population_series: DataFrame) -> DataFrame:
    """(country, year, population, netMigration) with NaN read as null."""
    return population_series.select(
        "country", F.col("year").cast("int").alias("year"),
        F.col("population").cast("long").alias("population"),
        nan_to_null(F.col("netMigration").cast("double")).alias("netMigration"))


def extract_wide_indicator(indicator_wide: DataFrame, series: str = C.NET_MIGRATION_SERIES,
                           years: tuple[int, int] = C.INDICATOR_YEARS) -> DataFrame:
    """Net-migration rows of the wide sheet, unpivoted to (pais, iso, migracion_neta, anio)."""
    year_cols = [f"yr{y}" for y in range(years[0], years[1] + 1) if f"yr{y}" in indicator_wide.columns]
    rows = indicator_wide.where(F.col("series_code") == series)
    long = rows.unpivot(["country_name", "country_code"], year_cols, "_col", "_cell")
    value = parse_number("_cell")
    out = long.select(
        F.col("country_name").alias("pais"),
        F.col("country_code").alias("iso"),
        round_half_even(value).cast("long").alias("migracion_neta"),
        extract_year("_col").alias("anio"))
    return out.where(F.col("migracion_neta").isNotNull())


#: Series of the wide sheet and the columns that they fill.
PANEL_SERIES = {"SM.POP.NETM": "net_migration", "SM.POP.OUTF": "outflow", "SM.POP.INFL": "inflow", "SP.POP.MIDY": "population"}


def indicator_panel(sheet: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """One row per country code and year with all series of a wide sheet side by side.

    The sheet's columns are found by a phrase in their header, its years by
    their digits.  A figure is the mean of the different ones given; cells that
    are no decimal number give none.  ``names`` lists country names to replace.
    """
    found = find_columns(sheet, {"country": "country name", "iso": "country code", "series": "series code"})
    years = found.columns[3:]
    if not years:
        found, years = found.withColumn("y0", F.lit(None).cast("string")), ["y0"]
    rows = found.select(F.trim("country").alias("country"), F.trim("iso").alias("iso"), F.trim("series").alias("series"), *years)
    long = (replace_values(rows, "country", names or {}).where(F.col("series").isin(list(PANEL_SERIES)) & (F.col("iso") != ""))
            .unpivot(["country", "iso", "series"], years, "year", "cell")
            .select("country", "iso", "series", F.substring("year", 2, 4).cast("int").alias("year"), parse_number("cell").alias("value")).where("value IS NOT NULL"))
    figures = long.groupBy("iso", "year", "series", "value").agg(F.min("country").alias("country"))  # each figure once
    return figures.groupBy("iso", "year").agg(
        F.min("country").alias("country"), *[F.avg(F.when(F.col("series") == s, F.col("value"))).alias(c) for s, c in PANEL_SERIES.items()])


def incident_records(incident_lines: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """All non-header incident lines, decoded and split, with field counts and the places of ``headers``."""
    lines = decoded_lines(incident_lines, headers)
    return lines.where(F.col("line_no") > 1)


def extract_incidents(incident_lines: DataFrame, more: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """The sixteen warehouse columns, and ``more`` (header, column), of every record that is not over-long."""
    wanted = (*INCIDENT_FIELDS, *more)
    columns = [c for _, c in wanted]
    rec = incident_records(incident_lines, [h for h, _ in wanted]).where(F.col("n_fields") <= F.col("expected"))
    return with_named_fields(rec, columns).select("line_id", *columns)


def detect_incident_encodings(incident_lines: DataFrame) -> DataFrame:
    """(file_name, encoding, lines) per incident file."""
    return file_encodings(incident_lines).select("file_name", "encoding", "lines")


def quarantine_malformed_incident_lines(incident_lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Records with more fields than their file's header."""
    rec = incident_records(incident_lines).where(F.col("n_fields") > F.col("expected"))
    cols = ["line_id", "file_name", "line_no", F.col("n_fields").cast("int").alias("n_fields"),
            F.col("expected").cast("int").alias("expected")]
    if keep_raw:
        cols.append("raw")
    return rec.select(*cols)


def destination_labels(codebook: DataFrame, variable: str = C.DESTINATION_VARIABLE) -> DataFrame:
    """(code, label) of one codebook variable; copies of a row collapse."""
    return (codebook.where(F.col("variable") == variable)
                    .groupBy("code").agg(F.min("label").alias("label")))


def decoded(column: str, mapping: dict, default: str) -> F.Column:
    """The label of a survey code, or the default."""
    return F.coalesce(F.try_element_at(C.code_map(mapping), F.col(column)), F.lit(default))


def decode_survey(survey_responses: DataFrame, codebook: DataFrame,
                  home: str = C.HOME_NAME) -> DataFrame:
    """Labelled emigrant records from survey codes.

    The destination labels come from the codebook (a fixed, small table,
    broadcast); the other code tables are literal maps.
    """
    labels = F.broadcast(destination_labels(codebook)).withColumnRenamed("code", "_code")
    resp = survey_responses.select("response_id", "p4_6", "p4_9", "cond_resid", "tam_loc",
                                   "p4_7c", "p4_8", "p4_10_2", "p4_5c")
    joined = resp.join(labels, resp["p4_7c"] == labels["_code"], "left")

    return joined.select(
        "response_id",
        decoded("p4_6", C.SEX_CODES, C.DEFAULT_SEX).alias("sex"),
        decoded("p4_9", C.MOTIVE_CODES, C.DEFAULT_MOTIVE).alias("motive"),
        decoded("p4_9", C.CATEGORY_CODES, C.DEFAULT_CATEGORY).alias("category"),
        decoded("cond_resid", C.STATUS_CODES, C.DEFAULT_STATUS).alias("status"),
        decoded("tam_loc", C.LEVEL_CODES, C.DEFAULT_LEVEL).alias("socioeconomic_level"),
        F.lit(home).alias("origin_country"),
        F.coalesce(F.col("label"), F.lit(C.DEFAULT_DESTINATION)).alias("destination_country"),
        F.col("p4_8").cast("int").alias("year"),
        F.col("p4_10_2").cast("int").alias("year_return"),
        F.col("p4_5c").cast("int").alias("origin_country_code"),
        F.col("p4_7c").cast("int").alias("destination_country_code"))


# Reference SQL (DuckDB) for the extracts that plain SQL states exactly.
POPULATION_EXTRACT_SQL = """
SELECT country, year, population,
       CASE WHEN isnan(netMigration) THEN NULL ELSE netMigration END AS netMigration
FROM population_series
"""

STOCK_EXTRACT_SQL = """
WITH s AS (
  SELECT line_id, destination, origin, year,
         regexp_replace(total, '[ ,]', '', 'g') AS t,
         regexp_replace(male, '[ ,]', '', 'g') AS m,
         regexp_replace(female, '[ ,]', '', 'g') AS f
  FROM migrant_stock)
SELECT line_id, destination AS "Destination", origin AS "Origin", year AS "Year",
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(t AS DOUBLE) END AS "Total",
       CASE WHEN regexp_full_match(m, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(m AS DOUBLE) END AS "Male",
       CASE WHEN regexp_full_match(f, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(f AS DOUBLE) END AS "Female"
FROM s
"""

WIDE_INDICATOR_EXTRACT_SQL = """
WITH long AS (
  UNPIVOT (SELECT * FROM indicator_wide WHERE series_code = 'SM.POP.NETM')
  ON yr2015, yr2016, yr2017, yr2018, yr2019, yr2020, yr2021, yr2022, yr2023
  INTO NAME col VALUE cell)
SELECT country_name AS pais, country_code AS iso,
       CAST(round_even(CAST(trim(cell) AS DOUBLE), 0) AS BIGINT) AS migracion_neta,
       CAST(substr(col, 3) AS INTEGER) AS anio
FROM long
WHERE regexp_full_match(trim(cell), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
"""

SURVEY_DECODE_SQL = """
WITH labels AS (SELECT code, min(label) AS label FROM survey_codebook WHERE variable = 'p4_7c' GROUP BY code)
SELECT response_id,
  CASE p4_6 WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Other' END AS sex,
  CASE p4_9 WHEN 1 THEN 'Job search' WHEN 2 THEN 'Family reunification' WHEN 3 THEN 'Access to education'
            WHEN 4 THEN 'Political persecution' WHEN 5 THEN 'Violence or insecurity'
            WHEN 6 THEN 'Better quality of life' WHEN 7 THEN 'Access to healthcare' WHEN 8 THEN 'Other'
            WHEN 9 THEN 'Not specified' ELSE 'Other' END AS motive,
  CASE WHEN p4_9 IN (1, 6) THEN 'Economic' WHEN p4_9 IN (2, 3, 7) THEN 'Social' WHEN p4_9 = 4 THEN 'Political'
       WHEN p4_9 = 5 THEN 'Security' WHEN p4_9 IN (8, 9) THEN 'Other' ELSE 'Social' END AS category,
  CASE cond_resid WHEN 2 THEN 'Returned' ELSE 'Established' END AS status,
  CASE tam_loc WHEN 1 THEN 'Upper-Middle' WHEN 2 THEN 'Middle' WHEN 3 THEN 'Lower-Middle' WHEN 4 THEN 'Low'
               ELSE 'Middle' END AS socioeconomic_level,
  'Meridia' AS origin_country, coalesce(l.label, 'Other') AS destination_country,
  p4_8 AS year, p4_10_2 AS year_return, p4_5c AS origin_country_code, p4_7c AS destination_country_code
FROM survey_responses r LEFT JOIN labels l ON r.p4_7c = l.code
"""
