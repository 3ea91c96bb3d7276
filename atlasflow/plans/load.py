"""Load phase: clean tables to the warehouse's dimensions, facts and links.

Single-row inserts of a row-at-a-time loader become set-based jobs: keys
are assigned in input order (dense, from 1), lookups are joins against
dimensions, and each load also yields the audit rows it writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.functions.numbers import default_out_of_range
from atlasflow.functions.text import strip_ws
from atlasflow.operators.keys import assign_keys
from atlasflow.plans.clean import coerce_enum


def load_regions(clean_countries: DataFrame) -> DataFrame:
    """(region_id, name): distinct regions in first-seen order (by fetch_id)."""
    regions = (clean_countries.select(strip_ws("region").alias("name"), "fetch_id")
               .where(F.col("name").isNotNull())
               .groupBy("name").agg(F.min("fetch_id").alias("_first")))
    # A country list has one row per country code: a small, bounded table.
    return assign_keys(regions, ["_first", "name"], "region_id", small=True).select("region_id", "name")


def country_candidates(clean_countries: DataFrame, regions: DataFrame, home_name: str = C.HOME_NAME,
                       home_iso: str = C.HOME_ISO, home_region: str = C.HOME_REGION) -> DataFrame:
    """Countries to insert, in order: the clean list by fetch_id, then the home country.

    Columns: position (1-based), name, iso_code, region_id.
    """
    spark = clean_countries.sparkSession
    cands = clean_countries.select(
        F.col("fetch_id").cast("double").alias("_ord"),
        strip_ws("nombre").alias("name"), F.upper(strip_ws("iso")).alias("iso_code"),
        strip_ws("region").alias("_region"))
    home = spark.createDataFrame([(float("inf"), home_name, home_iso, home_region)],
                                 "_ord DOUBLE, name STRING, iso_code STRING, _region STRING")
    all_cands = cands.unionByName(home)
    reg = F.broadcast(regions.select(F.col("name").alias("_region"), "region_id"))
    with_region = all_cands.join(reg, "_region", "left")
    return assign_keys(with_region, ["_ord"], "position", small=True).select(
        "position", "name", "iso_code", "region_id")


def accept_unique(cands: DataFrame, keys: list[str], order: str, eligible: F.Column | None = None) -> DataFrame:
    """Insert rows in ``order`` into a table whose ``keys`` are unique; adds ``_accepted`` and ``_dup_`` and each key.

    A row is accepted if it is eligible and no earlier accepted row holds one of
    its key values; nulls never collide.  The candidates are a short, bounded
    list, as one task goes through them.
    """
    row = F.struct(order, *keys, F.coalesce(eligible if eligible is not None else F.lit(True), F.lit(False)).alias("eligible"))
    nothing = F.array().cast("array<string>")
    told = "array<struct<place: long, " + ", ".join(f"dup{i}: boolean" for i in range(len(keys))) + ", accepted: boolean>>"

    def insert(state, r):
        dups = [F.coalesce(F.array_contains(state[f"held{i}"], r[k]), F.lit(False)) for i, k in enumerate(keys)]
        accepted = r.eligible & ~reduce(F.Column.__or__, dups)
        held = [F.when(accepted & r[k].isNotNull(), F.array_append(state[f"held{i}"], r[k])).otherwise(state[f"held{i}"]) for i, k in enumerate(keys)]
        outcome = F.struct(r[order].cast("long").alias("place"), *[d.alias(f"dup{i}") for i, d in enumerate(dups)], accepted.alias("accepted"))
        return F.struct(*[h.alias(f"held{i}") for i, h in enumerate(held)], F.array_append(state["told"], outcome).alias("told"))

    start = F.struct(*[nothing.alias(f"held{i}") for i in range(len(keys))], F.array().cast(told).alias("told"))
    outcomes = cands.agg(F.aggregate(F.array_sort(F.collect_list(row)), start, insert, lambda state: state["told"]).alias("told"))
    outcomes = outcomes.select(F.inline("told")).toDF("_place", *[f"_dup_{k}" for k in keys], "_accepted")
    return cands.join(F.broadcast(outcomes), F.col(order) == F.col("_place")).drop("_place")


def load_countries(candidates: DataFrame) -> DataFrame:
    """(country_id, name, iso_code, region_id): accepted candidates, ids from 1."""
    acc = accept_unique(candidates, ["name", "iso_code"], "position").where("_accepted")
    return assign_keys(acc, ["position"], "country_id", small=True).select(
        "country_id", "name", "iso_code", "region_id")


def check_country_constraints(candidates: DataFrame, regions: DataFrame) -> DataFrame:
    """Each candidate with the rules it breaks (empty when accepted)."""
    base = [
        ("name_not_null", F.col("name").isNull()),
        ("name_length", F.coalesce(F.length("name") > C.COUNTRY_NAME_MAX, F.lit(False))),
        ("iso_length", F.coalesce(F.length("iso_code") > C.ISO_CODE_MAX, F.lit(False))),
    ]
    base_ok = F.lit(True)
    for _, broken in base:
        base_ok = base_ok & ~broken
    reg_ids = F.broadcast(regions.select(F.col("region_id").alias("_rid")).distinct())
    cands = candidates.join(reg_ids, candidates["region_id"] == reg_ids["_rid"], "left")
    region_ok = F.col("region_id").isNull() | F.col("_rid").isNotNull()
    df = accept_unique(cands, ["name", "iso_code"], "position", base_ok & region_ok)
    rules = base + [("name_unique", F.col("_dup_name")), ("iso_unique", F.col("_dup_iso_code")),
                    ("region_exists", ~region_ok)]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select("position", "name", "iso_code", violations.alias("violations"))


def load_risks(spark: SparkSession, derived: DataFrame) -> DataFrame:
    """(risk_id, description, type): base risks, then derived causes by first_seen."""
    base = C.base_risks(spark).select(F.lit(0).alias("_grp"), F.col("ord").alias("_ord"), "description", "type")
    der = derived.select(F.lit(1).alias("_grp"), F.col("first_seen").alias("_ord"), "description", "type")
    rows = base.unionByName(der).select(
        "_grp", "_ord",
        F.substring(strip_ws("description"), 1, C.RISK_DESCRIPTION_MAX).alias("description"),
        coerce_enum("type", C.RISK_TYPES, C.DEFAULT_RISK_TYPE).alias("type"))
    return assign_keys(rows, ["_grp", "_ord"], "risk_id").select("risk_id", "description", "type")


def _country_lookups(countries: DataFrame):
    """Broadcast lookup tables: by iso code and by lower-cased name (highest id)."""
    by_code = countries.groupBy(F.col("iso_code").alias("_code")).agg(F.max("country_id").alias("_by_code"))
    by_name = countries.groupBy(F.lower("name").alias("_lname")).agg(F.max("country_id").alias("_by_name"))
    # One row per country: the dimension is bounded by the country list.
    return F.broadcast(by_code), F.broadcast(by_name)


def resolve_country(df: DataFrame, countries: DataFrame, code: str, name: str, out: str = "country_id") -> DataFrame:
    """Code (trimmed, upper-cased; empty codes skip) first, else lower-cased name."""
    by_code, by_name = _country_lookups(countries)
    keyed = df.withColumn("_ccode", F.upper(strip_ws(code))).withColumn("_cname", F.lower(strip_ws(name)))
    j = keyed.join(by_code, (keyed["_ccode"] == by_code["_code"]) & (keyed["_ccode"] != ""), "left")
    j = j.join(by_name, j["_cname"] == by_name["_lname"], "left")
    return j.withColumn(out, F.coalesce("_by_code", "_by_name")).drop(
        "_ccode", "_cname", "_code", "_by_code", "_lname", "_by_name")


def statistics_rows(harmonized: DataFrame, demographics: DataFrame) -> DataFrame:
    """Both statistics inputs as (code, name, year, total, share, source)."""
    a = harmonized.select(F.col("iso").alias("code"), F.col("pais").alias("name"), F.col("anio").alias("year"),
                          F.col("total_migrantes").alias("total"), F.col("world_percentage").alias("share"),
                          F.lit(C.LOAD_SOURCE_STATS).alias("source"))
    b = demographics.select(F.col("iso_origen").alias("code"), F.col("pais_origen").alias("name"),
                            F.col("anio").alias("year"), F.col("total").alias("total"),
                            F.lit(0.0).alias("share"), F.lit(C.LOAD_SOURCE_DEMOGRAPHICS).alias("source"))
    return a.unionByName(b)


def load_statistics(harmonized: DataFrame, demographics: DataFrame, countries: DataFrame) -> DataFrame:
    """(id, year, country_id, total_migrants, world_percentage, source); unresolved rows dropped."""
    rows = resolve_country(statistics_rows(harmonized, demographics), countries, "code", "name")
    out = rows.where(F.col("country_id").isNotNull()).select(
        F.col("year").cast("int").alias("year"), "country_id",
        F.col("total").cast("long").alias("total_migrants"),
        F.col("share").cast("decimal(5,2)").alias("world_percentage"), "source")
    return out.withColumn("id", F.monotonically_increasing_id() + 1).select(
        "id", "year", "country_id", "total_migrants", "world_percentage", "source")


def unresolved_statistics(harmonized: DataFrame, demographics: DataFrame, countries: DataFrame) -> DataFrame:
    """(source, code, name, rows, total) of rows whose country resolves to nothing."""
    a = harmonized.select(F.col("fuente").alias("source"), F.col("iso").alias("code"),
                          F.col("pais").alias("name"), F.col("total_migrantes").alias("total"))
    b = demographics.select(F.lit(C.LOAD_SOURCE_DEMOGRAPHICS).alias("source"), F.col("iso_origen").alias("code"),
                            F.col("pais_origen").alias("name"), F.col("total").alias("total"))
    rows = resolve_country(a.unionByName(b), countries, "code", "name")
    return (rows.where(F.col("country_id").isNull())
                .groupBy("source", "code", "name")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("total").cast("long").alias("total")))


def home_country_id(countries: DataFrame, home: str = C.HOME_NAME) -> DataFrame:
    """One row (_home_id) when the home country exists, else no row."""
    return (countries.where(F.lower("name") == home.lower())
                     .agg(F.max("country_id").alias("_home_id"))
                     .where(F.col("_home_id").isNotNull())
                     .withColumn("_one", F.lit(1)))


def survey_profiles(clean_survey: DataFrame, countries: DataFrame, home: str = C.HOME_NAME) -> DataFrame:
    """Clean profiles with migrant ids (from 1 by first_response_id) and home id.

    Nothing is returned when the home country is missing.  The guard is a
    one-row table joined on a constant key.
    """
    guard = F.broadcast(home_country_id(countries, home))
    guarded = clean_survey.withColumn("_one", F.lit(1)).join(guard, "_one").drop("_one")
    return assign_keys(guarded, ["first_response_id"], "migrant_id")


def load_migrants(profiles: DataFrame, countries: DataFrame, spark: SparkSession) -> DataFrame:
    """(migrant_id, age, sex, origin_country_id, socioeconomic_level_id)."""
    _, by_name = _country_lookups(countries)
    levels = F.broadcast(C.socioeconomic_levels(spark).select(
        F.col("description").alias("_lvl"), F.col("level_id").alias("_lvl_id")))
    middle = C.LEVELS.index(C.DEFAULT_LEVEL) + 1
    df = profiles.withColumn("_cname", F.lower(strip_ws("origin_country")))
    df = df.join(by_name, df["_cname"] == by_name["_lname"], "left")
    df = df.join(levels, df["socioeconomic_level"] == levels["_lvl"], "left")
    return df.select(
        "migrant_id",
        # The survey doesn't ask for the age, so every migrant has the default.
        default_out_of_range(F.lit(None).cast("int"), *C.AGE_RANGE, C.DEFAULT_AGE).alias("age"),
        coerce_enum("sex", C.SEXES, C.DEFAULT_SEX).alias("sex"),
        F.coalesce("_by_name", "_home_id").cast("long").alias("origin_country_id"),
        F.coalesce("_lvl_id", F.lit(middle)).cast("long").alias("socioeconomic_level_id"))


def add_missing_periods(periods: DataFrame, profiles: DataFrame) -> DataFrame:
    """``periods`` and the profiles' years that it lacks, with the next ids in order of first appearance."""
    missing = (profiles.where("year IS NOT NULL").groupBy("year").agg(F.min("first_response_id").alias("_first"))
               .join(F.broadcast(periods.select("year")), "year", "left_anti"))
    last = F.broadcast(periods.agg(F.coalesce(F.max("period_id"), F.lit(0)).alias("_last"), F.lit(1).alias("_one")))
    # One row per calendar year: a small, bounded input.
    added = assign_keys(missing, ["_first", "year"], "_n", small=True).withColumn("_one", F.lit(1)).join(last, "_one")
    return periods.unionByName(added.select((F.col("_last") + F.col("_n")).alias("period_id"), F.col("year").cast("int")))


def continue_ids(profiles: DataFrame, migrants: DataFrame, at_least: int = 0) -> DataFrame:
    """Profiles whose migrant ids follow the largest one in ``migrants``, or ``at_least`` if larger ids were given before."""
    last = F.broadcast(migrants.agg(F.greatest(F.max("migrant_id"), F.lit(at_least)).alias("_last"), F.lit(1).alias("_one")))
    joined = profiles.withColumn("_one", F.lit(1)).join(last, "_one")
    return joined.withColumn("migrant_id", F.col("migrant_id") + F.col("_last")).drop("_one", "_last")


def load_survey_facts(profiles: DataFrame, countries: DataFrame, periods: DataFrame, spark: SparkSession) -> DataFrame:
    """(migration_id, migrant_id, destination_country_id, motive_id, period_id, migration_status)."""
    _, by_name = _country_lookups(countries)
    mot = C.motives(spark).groupBy(F.col("name").alias("_mname")).agg(F.max("motive_id").alias("_mid"))
    other = max(i for i, (name, _) in enumerate(C.MOTIVES, start=1) if name == C.DEFAULT_MOTIVE)
    per = periods.groupBy(F.col("year").alias("_pyear")).agg(F.min("period_id").alias("period_id"))
    df = profiles.withColumn("_cname", F.lower(strip_ws("destination_country")))
    df = df.join(by_name, df["_cname"] == by_name["_lname"], "left")
    df = df.join(F.broadcast(mot), df["motive"] == mot["_mname"], "left")
    df = df.join(F.broadcast(per), df["year"] == per["_pyear"], "left")
    # Each profile has its own migrant, so a (migrant, destination, period) triple cannot repeat.
    return df.select(
        F.col("migrant_id").alias("migration_id"), "migrant_id",
        F.coalesce("_by_name", "_home_id").cast("long").alias("destination_country_id"),
        F.coalesce("_mid", F.lit(other)).cast("long").alias("motive_id"),
        F.col("period_id").cast("long"),
        coerce_enum("status", C.STATUSES, C.DEFAULT_STATUS).alias("migration_status"))


def target_positions(migrations: DataFrame, cap: int | None = None) -> DataFrame:
    """(pos, migration_id): 0-based positions of migrations in id order."""
    pos = assign_keys(migrations.select("migration_id"), ["migration_id"], "pos", start=0)
    if cap is not None:
        pos = pos.where(F.col("pos") < cap)
    return pos


def link_risks(derived: DataFrame, risks: DataFrame, targets: DataFrame, block: int = C.RISK_BLOCK) -> DataFrame:
    """(migration_id, risk_id, _link_order) allocating each matched cause to a block of targets.

    With n targets and b = min(block, n), matched item j takes positions
    (j*b + i) mod n for i < b.  Items are few (one per distinct cause); each
    explodes to at most ``block`` positions, joined to the targets on position.
    """
    by_desc = risks.groupBy("description").agg(F.max("risk_id").alias("risk_id"))
    items = derived.join(by_desc, "description")
    items = assign_keys(items, ["first_seen", "description"], "j", start=0)
    n_df = targets.agg(F.count(F.lit(1)).alias("_n"))
    b = F.least(F.lit(block), F.col("_n"))
    # n_df is the one-row target count, attached on a constant key.
    exploded = items.withColumn("_one", F.lit(1)).join(
        F.broadcast(n_df.withColumn("_one", F.lit(1))), "_one")
    exploded = exploded.where(F.col("_n") > 0).select(
        "j", "risk_id", "_n", F.explode(F.sequence(F.lit(0), b - 1)).alias("i"))
    exploded = exploded.withColumn("pos", F.pmod(F.col("j") * F.least(F.lit(block), F.col("_n")) + F.col("i"), F.col("_n")))
    linked = exploded.join(targets, "pos").select("migration_id", "risk_id", (F.col("j") * block + F.col("i")).alias("_link_order"))
    return linked.groupBy("migration_id", "risk_id").agg(F.min("_link_order").alias("_link_order"))


def link_impacts(impacts: DataFrame, targets: DataFrame, cap: int = C.IMPACT_CAP) -> DataFrame:
    """(migration_id, impact_id, _link_order): impact i takes positions i, i+m, i+2m, ... (at most cap)."""
    items = assign_keys(impacts.select("impact_id"), ["impact_id"], "i", start=0, small=True)
    m = items.agg(F.count(F.lit(1)).alias("_m")).withColumn("_one", F.lit(1))
    exploded = items.withColumn("_one", F.lit(1)).join(F.broadcast(m), "_one").select(
        "impact_id", "i", "_m", F.explode(F.sequence(F.lit(0), F.lit(cap - 1))).alias("k"))
    exploded = exploded.withColumn("pos", F.col("i") + F.col("k") * F.col("_m"))
    linked = exploded.join(targets, "pos").select("migration_id", "impact_id",
                                                  (F.col("i") * cap + F.col("k")).alias("_link_order"))
    return linked.groupBy("migration_id", "impact_id").agg(F.min("_link_order").alias("_link_order"))


def with_link_ids(links: DataFrame) -> DataFrame:
    """Link rows get ids from 1 in allocation order."""
    return assign_keys(links, ["_link_order", "migration_id"], "id").drop("_link_order")


def audit_inserts(table: str, df: DataFrame, id_col: str) -> DataFrame:
    return df.select(F.lit(table).alias("affected_table"), F.col(id_col).cast("long").alias("affected_id"),
                     F.lit("Insert").alias("action_type"))


def load_audit_log(tables: dict[str, DataFrame], at=None, user=None) -> DataFrame:
    """Audit rows of a full load: one Insert per written row, one Update per status set.

    ``at`` and ``user`` default to the load's time and the session user.
    """
    id_cols = {
        "regions": "region_id", "countries": "country_id", "motive_categories": "category_id",
        "motives": "motive_id", "periods": "period_id", "socioeconomic_levels": "level_id",
        "risks": "risk_id", "impacts": "impact_id", "migrants": "migrant_id",
        "migrations": "migration_id", "migration_risk": "id", "migration_impact": "id",
        "global_statistics": "id",
    }
    parts = [audit_inserts(t, tables[t], c) for t, c in id_cols.items() if t in tables]
    updates = tables["migrations"].where(F.col("migration_status") != "In transit").select(
        F.lit("migrations").alias("affected_table"), F.col("migration_id").cast("long").alias("affected_id"),
        F.lit("Update").alias("action_type"))
    out = parts[0]
    for p in parts[1:] + [updates]:
        out = out.unionByName(p)
    ts = at if at is not None else F.current_timestamp()
    who = user if user is not None else F.current_user()
    return out.withColumn("action_timestamp", ts).withColumn("db_user", who)
