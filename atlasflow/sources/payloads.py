"""Flattening recorded JSON service responses with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasflow.functions.numbers import round_half_even

COUNTRY_PAYLOAD = T.ArrayType(T.StructType([
    T.StructField("name", T.StructType([T.StructField("common", T.StringType())])),
    T.StructField("region", T.StringType()),
    T.StructField("cca3", T.StringType()),
]))

INDICATOR_ROWS = T.ArrayType(T.StructType([
    T.StructField("country", T.StructType([T.StructField("value", T.StringType())])),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
]))

DEMOGRAPHIC_COUNTS = ["f_0_4", "f_5_11", "f_12_17", "f_18_59", "f_60", "f_total",
                      "m_0_4", "m_5_11", "m_12_17", "m_18_59", "m_60", "m_total", "total"]

DEMOGRAPHIC_ITEM = T.StructType(
    [T.StructField("year", T.StringType()),
     T.StructField("coo", T.StringType()),
     T.StructField("coo_name", T.StringType()),
     T.StructField("coa", T.StringType()),
     T.StructField("coa_name", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in DEMOGRAPHIC_COUNTS])

DEMOGRAPHIC_PAGE = T.StructType([
    T.StructField("maxPages", T.StringType()),
    T.StructField("items", T.ArrayType(DEMOGRAPHIC_ITEM)),
])


def is_json_array(c) -> F.Column:
    """True when the text is a valid JSON array."""
    return F.json_array_length(c).isNotNull()


def is_json_object(c) -> F.Column:
    """True when the text is a valid JSON object."""
    return F.json_object_keys(c).isNotNull()


def json_number(c) -> F.Column:
    """A JSON scalar's text as a double (plain or exponent notation); other text is null."""
    text = F.trim(c)
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def json_integer(c) -> F.Column:
    """JSON scalar text to an integer: whole numbers only, else null."""
    v = json_number(c)
    return F.when(v == F.floor(v), v.try_cast("long"))


def flatten_country_json(payloads: DataFrame, ok_status: int = 200) -> DataFrame:
    """(fetch_id, iso, nombre, region) from recorded country-info calls.

    Only successful calls whose body is a JSON array whose element 0 has
    ``name.common`` give a row; an absent or null region reads 'Unknown'.
    """
    parsed = payloads.where(F.col("http_status") == ok_status).select(
        "fetch_id", "request_code", "body",
        F.from_json("body", COUNTRY_PAYLOAD).alias("_arr"))
    first = F.get(F.col("_arr"), 0)
    out = parsed.where(is_json_array(F.col("body"))).select(
        F.col("fetch_id"),
        F.col("request_code").alias("iso"),
        first["name"]["common"].alias("nombre"),
        F.coalesce(first["region"], F.lit("Unknown")).alias("region"))
    return out.where(F.col("nombre").isNotNull())


def country_codes(payloads: DataFrame, ok_status: int = 200) -> DataFrame:
    """(request_code, cca3): the three-letter code in each successful country-info call."""
    code = F.get(F.from_json("body", COUNTRY_PAYLOAD), 0)["cca3"]
    calls = payloads.where((F.col("http_status") == ok_status) & is_json_array(F.col("body")))
    return calls.select("request_code", code.alias("cca3")).where("cca3 IS NOT NULL").distinct()


def flatten_indicator_json(pages: DataFrame, y0: int, y1: int, ok_status: int = 200) -> DataFrame:
    """Yearly rows from ``[meta, rows]`` indicator pages, for years y0..y1.

    Error bodies, ``[meta, null]`` and non-JSON bodies give nothing.  Values
    are rounded to integers, halves to even; signs are kept.
    """
    rows_text = F.get_json_object("body", "$[1]")
    good = pages.where((F.col("http_status") == ok_status)
                       & is_json_array(F.col("body"))
                       & is_json_array(rows_text))
    exploded = good.select(
        "fetch_id", "request_code",
        F.explode(F.from_json(rows_text, INDICATOR_ROWS)).alias("_r"))
    value = json_number(F.col("_r")["value"])
    year = json_integer(F.col("_r")["date"])
    out = exploded.select(
        "fetch_id",
        F.col("request_code").alias("iso"),
        F.col("_r")["country"]["value"].alias("pais"),
        year.cast("int").alias("anio"),
        round_half_even(value).cast("long").alias("migracion_neta"))
    return out.where(F.col("migracion_neta").isNotNull() & F.col("anio").between(y0, y1))


def parse_demographic_page(pages: DataFrame) -> DataFrame:
    """Adds ``_ok`` (a readable page with items), ``_max_pages`` and ``_items``."""
    parsed = F.from_json("body", DEMOGRAPHIC_PAGE)
    items = parsed["items"]
    return pages.withColumn("_items", F.when(is_json_object(F.col("body")), items)).withColumn(
        "_ok", (F.col("http_status") == 200) & is_json_object(F.col("body"))
        & F.coalesce(F.size("_items") > 0, F.lit(False))).withColumn(
        "_max_pages", F.coalesce(json_integer(parsed["maxPages"]), F.lit(1)))


def flatten_demographic_items(pages: DataFrame) -> DataFrame:
    """One row per item of the given (already selected) pages.

    Items are numbered from 1 within their page, like pages and lines.
    Names fall back to the request codes; absent counts are 0.
    """
    exploded = pages.select("page_id", "origin_code", "asylum_code",
                            F.posexplode("_items").alias("item_no", "_it"))
    it = F.col("_it")
    counts = [F.coalesce(json_integer(it[c]), F.lit(0)).cast("long").alias(c) for c in DEMOGRAPHIC_COUNTS]
    return exploded.select(
        "page_id",
        (F.col("item_no") + 1).cast("int").alias("item_no"),
        json_integer(it["year"]).cast("int").alias("anio"),
        F.coalesce(it["coo_name"], F.col("origin_code")).alias("pais_origen"),
        F.coalesce(it["coo"], F.col("origin_code")).alias("iso_origen"),
        F.coalesce(it["coa_name"], F.col("asylum_code")).alias("pais_destino"),
        *counts,
        F.col("asylum_code"))
