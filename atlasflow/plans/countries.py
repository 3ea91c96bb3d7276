"""Country questions across sources: unmatched spellings, stock balances, profiles and conflicting figures.

Country lookups hold one row per country or recorded country call, so they
are broadcast; the sources themselves are only joined to them and grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.functions.text import normalize_text, strip_ws
from atlasflow.plans.load import resolve_country, statistics_rows


def _folded(c) -> F.Column:
    return normalize_text(c, "lower")


def _ids_by_name(countries: DataFrame) -> DataFrame:
    """(_name, country_id): the highest id of every name, without case."""
    return F.broadcast(countries.groupBy(_folded("name").alias("_name")).agg(F.max("country_id").alias("country_id")))


def with_named_country(df: DataFrame, name: str, countries: DataFrame, out: str = "country_id") -> DataFrame:
    """Add the id of the country that ``name`` names exactly, but for case and outer white space; else null."""
    found = _ids_by_name(countries).withColumnRenamed("country_id", out)
    return df.join(found, _folded(name) == F.col("_name"), "left").drop("_name")


def match_aliases(names: DataFrame, countries: DataFrame, codes: DataFrame, code: str = "code", name: str = "name") -> DataFrame:
    """Add ``country_id`` and ``matched_by`` for codes and spellings that the load doesn't know.

    ``codes`` holds (request_code, cca3) of the recorded country calls. A
    three-letter code counts first ('iso3'), then the name up to its first
    ' (' or ',' ('base_name'); both stay null where neither finds a country.
    """
    by_code = countries.select(_folded("iso_code").alias("_code2"), F.col("country_id").alias("_id"))
    by_iso3 = (codes.select(_folded("request_code").alias("_code2"), _folded("cca3").alias("_code3")).where("_code3 <> ''")
               .join(F.broadcast(by_code), "_code2").groupBy("_code3").agg(F.max("_id").alias("_iso3")))
    by_name = _ids_by_name(countries).withColumnRenamed("country_id", "_base")
    base_name = F.regexp_extract(F.col(name), r"(?s)^(.*?)(?: \(|,|$)", 1)
    found = (names.join(F.broadcast(by_iso3), _folded(code) == F.col("_code3"), "left")
             .join(by_name, _folded(base_name) == F.col("_name"), "left"))
    rule = F.when(F.col("_iso3").isNotNull(), "iso3").when(F.col("_base").isNotNull(), "base_name")
    return found.select(*names.columns, F.coalesce("_iso3", "_base").alias("country_id"), rule.alias("matched_by"))


def recovered_statistics(harmonized: DataFrame, demographics: DataFrame, countries: DataFrame, codes: DataFrame) -> DataFrame:
    """Statistics rows that the load leaves out but whose country an alias finds, as the load would write them."""
    rows = resolve_country(statistics_rows(harmonized, demographics), countries, "code", "name").where("country_id IS NULL")
    found = match_aliases(rows.drop("country_id"), countries, codes).where("country_id IS NOT NULL")
    return found.select(F.col("year").cast("int").alias("year"), "country_id", F.col("total").cast("long").alias("total_migrants"),
                        F.col("share").cast("decimal(5,2)").alias("world_percentage"), "source")


def reconcile_net_migration(api: DataFrame, sheet: DataFrame, series: DataFrame, countries: DataFrame, codes: DataFrame) -> DataFrame:
    """Countries and years for which at least two of three sources have a signed net-migration figure."""
    def figures(df, code, name, year, value, source):
        return df.select(code.alias("code"), F.col(name).alias("name"), F.col(year).cast("int").alias("year"),
                         F.col(value).cast("double").alias("value"), F.lit(source).alias("source"))
    rows = (figures(api, F.col("iso"), "pais", "anio", "migracion_neta", "api")
            .unionByName(figures(sheet, F.col("iso"), "pais", "anio", "migracion_neta", "sheet"))
            .unionByName(figures(series, F.lit(""), "country", "year", "netMigration", "series"))
            .where("year IS NOT NULL AND value IS NOT NULL").distinct())
    known = resolve_country(rows, countries, "code", "name", "_known")
    placed = match_aliases(known, countries, codes).withColumn("country_id", F.coalesce("_known", "country_id"))
    placed = placed.where("country_id IS NOT NULL").select("country_id", "year", "source", "value").distinct()
    sources = ["api", "sheet", "series"]
    wide = placed.groupBy("country_id", "year").agg(*[F.avg(F.when(F.col("source") == s, F.col("value"))).alias(s) for s in sources])
    low, high = F.least(*sources), F.greatest(*sources)
    return (wide.where(F.size(F.array_compact(F.array(*sources))) >= 2)
            .join(F.broadcast(countries.select("country_id", F.col("name").alias("country"))), "country_id")
            .select("country_id", "year", "country", *sources, (high - low).alias("spread"), ((low < 0) & (high > 0)).alias("opposite")))


def _stock_ends(stock: DataFrame, countries: DataFrame) -> DataFrame:
    return with_named_country(with_named_country(stock, "Destination", countries, "_to"), "Origin", countries, "_from")


def stock_balance(stock: DataFrame, countries: DataFrame) -> DataFrame:
    """Immigrants, emigrants and their balance per year and country, over lines whose both ends are countries."""
    lines = _stock_ends(stock, countries).where("_to IS NOT NULL AND _from IS NOT NULL")
    ends = lines.select(F.col("Year").alias("year"), F.explode(F.array(
        F.struct(F.col("_to").alias("country_id"), F.col("Total").alias("came"), F.lit(0.0).alias("left")),
        F.struct(F.col("_from").alias("country_id"), F.lit(0.0).alias("came"), F.col("Total").alias("left")))).alias("_end"))
    sums = ends.groupBy("year", "_end.country_id").agg(F.sum("_end.came").alias("immigrants"), F.sum("_end.left").alias("emigrants"))
    return sums.join(F.broadcast(countries.select("country_id", F.col("name").alias("country"))), "country_id").select(
        "year", "country_id", "country", "immigrants", "emigrants", (F.col("immigrants") - F.col("emigrants")).alias("net"))


def migration_rates(balance: DataFrame, population: DataFrame, countries: DataFrame) -> DataFrame:
    """Immigrants as a share of all countries' and of the own population, with the country's rank in each year."""
    people = (with_named_country(population.where("population > 0"), "country", countries).where("country_id IS NOT NULL")
              .groupBy("country_id", "year").agg(F.max("population").cast("long").alias("population")))
    # Both windows run over one row per country and year.
    world = F.sum("immigrants").over(Window.partitionBy("year"))
    rows = balance.join(people, ["country_id", "year"], "left").withColumn("world_share", F.when(world != 0, F.col("immigrants") / world * 100))
    for side in ("immigrants", "emigrants"):
        rows = rows.withColumn(f"{side}_pct", F.col(side) / F.col("population") * 100)
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc_nulls_last("immigrants_pct"))).cast("long")
    return rows.select(F.col("year").cast("int").alias("year"), "country_id", "country", "immigrants", "emigrants", "world_share", "population",
                       "immigrants_pct", "emigrants_pct", F.when(F.col("immigrants_pct").isNotNull(), rank).alias("rank"))


def stock_names_left_out(stock: DataFrame, countries: DataFrame) -> DataFrame:
    """(name, lines): names at either end of a stock line that are no country, such as World."""
    ends = _stock_ends(stock, countries).select(F.explode(F.array(
        F.struct(F.col("Destination").alias("name"), F.col("_to").alias("id")),
        F.struct(F.col("Origin").alias("name"), F.col("_from").alias("id")))).alias("_end"))
    return ends.where("_end.id IS NULL").groupBy(strip_ws("_end.name").alias("name")).agg(F.count("*").alias("lines"))


def country_profile(countries: DataFrame, regions: DataFrame, statistics: DataFrame, balance: DataFrame, population: DataFrame,
                    migrations: DataFrame, incidents: DataFrame, search: str = "") -> DataFrame:
    """What the sources say about each country whose name contains ``search`` (literal text, without case)."""
    shown = countries if search == "" else countries.where(F.lower("name").contains(search.lower()))
    refugees = (statistics.where(F.col("source") == C.LOAD_SOURCE_DEMOGRAPHICS)
                .groupBy("country_id").agg(F.sum("total_migrants").alias("refugees_to_home")))
    latest = balance.agg(F.max("year").alias("year"))
    stock = balance.join(F.broadcast(latest), "year", "left_semi").select("country_id", "immigrants", "emigrants")
    people = (with_named_country(population.where("population IS NOT NULL"), "country", countries)
              .groupBy("country_id").agg(F.max(F.struct("year", "population"))["population"].alias("population")))
    survey = migrations.groupBy(F.col("destination_country_id").alias("country_id")).agg(F.count("*").alias("survey_migrations"))
    dead = (with_named_country(incidents, "country_of_origin", countries)
            .groupBy("country_id").agg(F.sum("total_dead_and_missing").alias("dead_and_missing")))
    out = shown.join(F.broadcast(regions.select("region_id", F.col("name").alias("region"))), "region_id", "left")
    for part in (refugees, stock, people, survey, dead):
        out = out.join(part, "country_id", "left")

    def filled(name, kind="long"):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return out.select("country_id", "name", "iso_code", F.coalesce("region", F.lit("Unknown")).alias("region"), filled("refugees_to_home"),
                      filled("immigrants", "double"), filled("emigrants", "double"), F.col("population").cast("long"),
                      filled("survey_migrations"), filled("dead_and_missing"))
