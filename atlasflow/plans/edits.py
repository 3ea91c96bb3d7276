"""Requested record edits, applied to a set of warehouse tables as if one by one.

Edits count in (edited_at, edit_id) order, creations, updates and deletions
mixed, and each sees the results of all earlier ones.  They are settled level by
level along the foreign keys, and each level is written before the next reads
it:

1. migrations and migrants, which survey responses address: their edits don't
   touch other records, so joins and grouped minima settle them;
2. countries, motives, risks and impacts, which the first level refers to;
3. regions and motive categories, which the second level refers to.

A row may go once everything that referred to it has gone.  Renames change the
very names that later edits address, so levels 2 and 3 are replayed in order;
names and codes that edits connect form one group, and groups run in parallel.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.operators.components import connected_components
from atlasflow.operators.keys import assign_keys
from atlasflow.session import written

NEVER = 1 << 62  # the position after which a row that stays referred to may go


@dataclass(frozen=True)
class Dimension:
    entity: str
    table: str
    id_col: str
    key: str                # column a natural key addresses
    fields: tuple           # updatable columns
    unique: tuple           # columns whose values must stay unique
    not_null: tuple
    referrers: tuple        # (table, its id, its column) of the rows that refer to this table
    creatable: bool = True


DIMENSIONS = {
    "country": Dimension("country", "countries", "country_id", "iso_code", ("name", "iso_code"), ("name", "iso_code"), ("name",), (
        ("global_statistics", "id", "country_id"), ("migrants", "migrant_id", "origin_country_id"),
        ("migrations", "migration_id", "destination_country_id"))),
    "motive": Dimension("motive", "motives", "motive_id", "name", ("name",), (), ("name",), (("migrations", "migration_id", "motive_id"),)),
    "risk": Dimension("risk", "risks", "risk_id", "description", ("description",), (), ("description",),
                      (("migration_risk", "id", "risk_id"),), creatable=False),
    "impact": Dimension("impact", "impacts", "impact_id", "description", ("description",), (), ("description",),
                        (("migration_impact", "id", "impact_id"),), creatable=False),
    "region": Dimension("region", "regions", "region_id", "name", ("name",), ("name",), ("name",), (("countries", "country_id", "region_id"),)),
    "motive_category": Dimension("motive_category", "motive_categories", "category_id", "name", ("name",), ("name",), ("name",),
                                 (("motives", "motive_id", "category_id"),)),
}
LEVELS = (("country", "motive", "risk", "impact"), ("region", "motive_category"))
FACT_TABLES = {"migration": ("migrations", "migration_id"), "migrant": ("migrants", "migrant_id")}
TABLE_OF = {e: d.table for e, d in DIMENSIONS.items()} | {e: t for e, (t, _) in FACT_TABLES.items()}


class Replayed(NamedTuple):
    """What a replay of edits did.

    ``outcomes``: edit_id, entity, action, outcome, matched, reason, new_id.
    ``touched``: an audit entry for each row that an edit inserted, updated or deleted.
    ``tables``: all tables afterwards.
    """

    outcomes: DataFrame
    touched: DataFrame
    tables: dict[str, DataFrame]


def sequence_edits(edits: DataFrame) -> DataFrame:
    """All edits with ``seq``, their dense position in (edited_at, edit_id) order."""
    return assign_keys(edits, ["edited_at", "edit_id"], "seq")


def _map(values: dict) -> F.Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


# -- migrations and migrants --------------------------------------------------------------

def _allowed_value() -> F.Column:
    """Whether an update may set its value; the columns of migrations and migrants may be null."""
    value, cleared = F.col("new_value"), F.col("new_value").isNull()
    age = value.rlike(r"^[+-]?\d{1,9}$") & (value.try_cast("int") >= 0)
    allowed = (F.when(F.col("entity") == "migration", (F.col("field") == "migration_status") & (cleared | value.isin(C.STATUSES)))
               .when(F.col("field") == "age", cleared | age)
               .when(F.col("field") == "socioeconomic_level", cleared | value.isin(C.LEVELS)))
    return F.coalesce(allowed, F.lit(False))


def replay_facts(tables: dict, profiles: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits of migrations and migrants with their ``target`` (null if none), ``outcome`` and ``reason``.

    A migration can't go while links refer to it, and a migrant not before its migration.
    """
    spark = edits.sparkSession
    facts = edits.where(F.col("entity").isin(list(FACT_TABLES)))
    wanted = facts.select("response_id").distinct()
    own = profiles.select(F.col("first_response_id").alias("response_id"), F.col("migrant_id").alias("target")).join(wanted, "response_id", "left_semi")
    own = written(spark, own, "edited-profiles")
    targets = own.select("target").distinct()

    def held(table: DataFrame, column: str, flag: str) -> DataFrame:
        found = table.select(F.col(column).alias("target")).join(targets, "target", "left_semi").distinct()
        return found.withColumn(flag, F.lit(True))

    links = tables["migration_risk"].select("migration_id").unionByName(tables["migration_impact"].select("migration_id"))
    state = (targets.join(held(tables["migrations"], "migration_id", "is_migration"), "target", "left")
             .join(held(tables["migrants"], "migrant_id", "is_migrant"), "target", "left")
             .join(held(links, "migration_id", "is_linked"), "target", "left").na.fill(False))
    rows = facts.join(own, "response_id", "left").join(state, "target", "left").na.fill(False, ["is_migration", "is_migrant", "is_linked"])
    rows = written(spark, rows, "fact-edits")

    def first_delete(entity: str, of: DataFrame, free: F.Column, name: str) -> DataFrame:
        chosen = of.where((F.col("entity") == entity) & (F.col("action") == "delete") & free)
        return of.join(chosen.groupBy("target").agg(F.min("seq").alias(name)), "target", "left")

    rows = first_delete("migration", rows, F.expr("is_migration AND NOT is_linked"), "migration_gone")
    free_after = F.when(F.col("is_migration"), F.coalesce("migration_gone", F.lit(NEVER))).otherwise(0)
    rows = first_delete("migrant", rows, F.col("is_migrant") & (F.col("seq") > free_after), "migrant_gone")
    is_migration = F.col("entity") == "migration"
    gone = F.when(is_migration, F.col("migration_gone")).otherwise(F.col("migrant_gone"))
    there = F.when(is_migration, F.col("is_migration")).otherwise(F.col("is_migrant")) & (gone.isNull() | (F.col("seq") <= gone))
    known = F.when(is_migration, F.col("field") == "migration_status").otherwise(F.col("field").isin("age", "socioeconomic_level"))
    outcome = (F.when(F.col("action") == "create", "rejected").when(~there, "no_match")
               .when(F.col("action") == "delete", F.when(F.col("seq") == gone, "deleted").otherwise("refused"))
               .when(_allowed_value(), "applied").otherwise("rejected"))
    reason = F.when(F.col("action") == "create", "can't be created by an edit").when(F.coalesce(known, F.lit(False)), "value not allowed").otherwise("unknown field")
    return written(spark, rows.withColumn("outcome", outcome).withColumn("reason", F.when(F.col("outcome") == "rejected", reason)), "fact-outcomes")


def _edited_facts(spark: SparkSession, tables: dict, facts: DataFrame) -> dict[str, DataFrame]:
    """Migrations and migrants without the deleted rows and with the last value of each updated column."""
    def last(field: str, value: F.Column) -> list[F.Column]:
        own = F.col("field") == field
        return [F.max_by(F.when(own, value), F.when(own, F.col("seq"))).alias("new_" + field), F.bool_or(own).alias("set_" + field)]

    def edited(entity: str, changes: DataFrame, new: dict[str, str]) -> DataFrame:
        table, id_col = FACT_TABLES[entity]
        gone = facts.where((F.col("entity") == entity) & (F.col("outcome") == "deleted")).select(F.col("target").alias(id_col))
        rows = tables[table].join(gone, id_col, "left_anti").join(changes.withColumnRenamed("target", id_col), id_col, "left")
        types = {f.name: f.dataType for f in tables[table].schema}
        return rows.select(*[F.when(F.col("set_" + new[c]), F.col("new_" + new[c]).cast(types[c])).otherwise(F.col(c)).alias(c) if c in new else c
                             for c in tables[table].columns])

    applied = facts.where("outcome = 'applied'")
    statuses = applied.where("entity = 'migration'").groupBy("target").agg(*last("migration_status", F.col("new_value")))
    levels = F.broadcast(C.socioeconomic_levels(spark).select(F.col("description").alias("new_value"), "level_id"))
    people = applied.where("entity = 'migrant'").join(levels, "new_value", "left").groupBy("target").agg(
        *last("age", F.col("new_value").try_cast("int")), *last("socioeconomic_level", F.col("level_id")))
    return {"migrations": edited("migration", statuses, {"migration_status": "migration_status"}),
            "migrants": edited("migrant", people, {"age": "age", "socioeconomic_level_id": "socioeconomic_level"})}


# -- dimensions -----------------------------------------------------------------------------

_REPLAY_SCHEMA = ("kind STRING, entity STRING, edit_id BIGINT, seq BIGINT, outcome STRING, matched BIGINT, "
                  "reason STRING, row_id BIGINT, name STRING, code STRING")


class _Rows:
    """The rows of one group of connected names, found by name or code."""

    def __init__(self):
        self.values: dict[int, dict] = {}
        self.free_after: dict[int, int] = {}
        self.holders = {"name": defaultdict(set), "code": defaultdict(set)}

    def add(self, row_id: int, name, code, free_after: int = 0) -> None:
        self.values[row_id], self.free_after[row_id] = {}, free_after
        self.set(row_id, "name", name)
        self.set(row_id, "code", code)

    def set(self, row_id: int, part: str, value) -> None:
        self.holders[part][self.values[row_id].get(part)].discard(row_id)
        self.values[row_id][part] = value
        self.holders[part][value].add(row_id)

    def remove(self, row_id: int) -> None:
        for part, value in self.values.pop(row_id).items():
            self.holders[part][value].discard(row_id)

    def holding(self, part: str, value) -> set[int]:
        return set() if value is None else set(self.holders[part].get(value, ()))


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Apply the edits of one group of connected names in order over its rows.  A created row has the id -seq."""
    dim = DIMENSIONS[pdf["entity"].iloc[0]]
    part_of = {f: ("code" if f == "iso_code" else "name") for f in dim.fields}
    rows, out = _Rows(), []
    for r in pdf[pdf["kind"] == "row"].itertuples():
        rows.add(r.row_id, r.name_val, r.code_val, r.free_after)

    def tell(kind, edit, **told):
        out.append({"kind": kind, "entity": dim.entity, "edit_id": edit and edit.edit_id, "seq": edit and edit.seq, **told})

    for e in pdf[pdf["kind"] == "edit"].sort_values("seq").itertuples():
        touched, reason = [], None
        targets = rows.holding(part_of[dim.key], e.natural_key)
        if e.action == "create":
            code = e.natural_key if dim.entity == "country" else None
            if not dim.creatable or e.new_value is None:
                outcome, reason = "rejected", "must not be null" if dim.creatable else "can't be created by an edit"
            elif ("name" in dim.unique and rows.holding("name", e.new_value)) or rows.holding("code", code):
                outcome = "duplicate"
            else:
                outcome, touched = "inserted", [-e.seq]
                rows.add(-e.seq, e.new_value, code)
        elif not targets:
            outcome = "no_match"
        elif e.action == "delete":
            if any(e.seq <= rows.free_after[i] for i in targets):
                outcome = "refused"
            else:
                outcome, touched = "deleted", sorted(targets)
                for i in touched:
                    rows.remove(i)
                    tell("gone", e, row_id=i)
        elif e.field not in part_of:
            outcome, reason = "rejected", "unknown field"
        elif e.new_value is None and e.field in dim.not_null:
            outcome, reason = "rejected", "must not be null"
        elif e.field in dim.unique and rows.holding(part_of[e.field], e.new_value) - targets:
            outcome, reason = "rejected", "already used by another row"
        else:
            outcome, touched = "applied", sorted(targets)
            for i in touched:
                rows.set(i, part_of[e.field], e.new_value)
        for i in touched:
            tell("touched", e, row_id=i, outcome=outcome)
        tell("outcome", e, outcome=outcome, reason=reason,
             matched=len(touched) if outcome in ("inserted", "applied", "deleted") else len(targets) if outcome == "refused" else 0)
    for i, value in rows.values.items():
        tell("final", None, row_id=i, **value)
    # As objects, whole numbers beside nulls stay whole.
    return pd.DataFrame(out, columns=[c.split()[0] for c in _REPLAY_SCHEMA.split(", ")], dtype=object)


def _dimension_rows(tables: dict, dim: Dimension) -> DataFrame:
    t = tables[dim.table]
    code = F.col("iso_code") if dim.entity == "country" else F.lit(None).cast("string")
    return t.select(F.lit(dim.entity).alias("entity"), F.lit("row").alias("kind"), F.col(dim.id_col).cast("long").alias("row_id"),
                    F.col("name" if "name" in t.columns else "description").alias("name_val"), code.alias("code_val"))


def group_by_names(tables: dict, edits: DataFrame) -> DataFrame:
    """Edits of dimensions and the rows that they can reach, with the group in which they have to be replayed.

    An edit ties the name or code it addresses to the one it sets, and a
    country ties its name to its code.  Edits of different groups can't affect
    each other.
    """
    def token(part, value):
        return F.concat_ws("\n", "entity", part, value)  # null only where the caller says so

    creates, country = F.col("action") == "create", F.col("entity") == "country"
    key = F.when(country, "code").otherwise("name")
    # A creation addresses its new name, and a new country is tied to its code as well.
    addressed = F.when(creates, token(F.lit("name"), F.col("new_value"))).otherwise(token(key, F.col("natural_key")))
    nothing = F.when(creates, F.col("new_value")).otherwise(F.col("natural_key")).isNull()
    tied = (F.when(creates, F.when(country & F.col("natural_key").isNotNull(), token(F.lit("code"), F.col("natural_key"))))
            .when(F.col("new_value").isNotNull(), token(F.when(F.col("field") == "iso_code", "code").otherwise("name"), F.col("new_value"))))
    edits = edits.where(F.col("entity").isin(list(DIMENSIONS))).select(
        "entity", F.lit("edit").alias("kind"), "edit_id", "seq", "action", "field", "new_value", "natural_key", tied.alias("_tied"),
        F.when(nothing, token(F.lit("none"), F.col("edit_id").cast("string"))).otherwise(addressed).alias("_token"))
    rows = reduce(DataFrame.unionByName, [_dimension_rows(tables, dim) for dim in DIMENSIONS.values()])
    rows = rows.withColumn("_token", token(F.lit("name"), F.col("name_val")))
    groups = connected_components(edits.where("_tied IS NOT NULL").select(F.col("_token").alias("a"), F.col("_tied").alias("b")).union(
        rows.where("code_val IS NOT NULL").select("_token", token(F.lit("code"), F.col("code_val")))))

    def grouped(df):
        return df.join(groups, df["_token"] == groups["id"], "left").withColumn(
            "_group", F.coalesce("component", "_token")).drop("id", "component", "_token", "_tied")

    edits = grouped(edits)
    reached = grouped(rows).join(edits.select("_group").distinct(), "_group", "left_semi")
    both = reached.unionByName(edits, allowMissingColumns=True).na.fill(0, ["row_id", "edit_id", "seq"])
    return written(edits.sparkSession, both, "edited-names")


def _free_after(tables: dict, gone: dict[str, DataFrame], entities: tuple) -> DataFrame:
    """(entity, row_id, free_after): the position in the edits after which no row refers to a row any more.

    ``gone`` has row_id and seq of each deleted row by table.  References are
    counted, so that only the few deleted rows have to be looked up.
    """
    parts = []
    for entity in entities:
        for table, id_col, column in DIMENSIONS[entity].referrers:
            rows = tables[table].where(F.col(column).isNotNull())
            parts.append(rows.groupBy(F.col(column).alias("row_id")).agg(F.count(F.lit(1)).alias("left")).select(
                F.lit(entity).alias("entity"), "row_id", "left", F.lit(0).cast("long").alias("seq")))
            if table in gone:
                deleted = gone[table].select(F.col("row_id").alias(id_col), "seq")
                parts.append(rows.select(id_col, F.col(column).alias("row_id")).join(deleted, id_col).select(
                    F.lit(entity).alias("entity"), "row_id", F.lit(-1).cast("long").alias("left"), "seq"))
    return reduce(DataFrame.unionByName, parts).groupBy("entity", "row_id").agg(
        F.when(F.sum("left") > 0, NEVER).otherwise(F.max("seq")).alias("free_after"))


def replay_dimensions(tables: dict, named: DataFrame, gone: dict[str, DataFrame]) -> DataFrame:
    """What the edits of ``group_by_names`` do, level by level; adds the deleted rows to ``gone``."""
    spark, levels = named.sparkSession, []
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for entities in LEVELS:
        own = named.where(F.col("entity").isin(*entities)).join(_free_after(tables, gone, entities), ["entity", "row_id"], "left")
        # The rows are few bytes but slow to replay: a fixed number of partitions keeps Spark from merging them into one task.
        own = own.na.fill(0, ["free_after"]).repartition(tasks, "entity", "_group")
        level = written(spark, own.groupBy("entity", "_group").applyInPandas(_replay, _REPLAY_SCHEMA), "replayed-names")
        for entity in entities:
            gone[DIMENSIONS[entity].table] = level.where((F.col("kind") == "gone") & (F.col("entity") == entity)).select("row_id", "seq")
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def _new_ids(tables: dict, replayed: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """(entity, row_id, new_id) of the created rows: each table's ids go on in the order of the edits."""
    inserted = replayed.where("kind = 'outcome' AND outcome = 'inserted'").select("entity", "seq")
    ranked = assign_keys(inserted, ["entity", "seq"], "rank")
    first = ranked.groupBy("entity").agg(F.min("rank").alias("first"))
    last = reduce(DataFrame.unionByName, [tables[d.table].agg(F.greatest(F.max(d.id_col), F.lit(last_ids.get(d.table, 0))).alias("last")).select(
        F.lit(e).alias("entity"), "last") for e, d in DIMENSIONS.items() if d.creatable])
    # One row per kind of dimension.
    ranked = ranked.join(F.broadcast(first), "entity").join(F.broadcast(last), "entity")
    return ranked.select("entity", (-F.col("seq")).alias("row_id"), (F.col("last") + F.col("rank") - F.col("first") + 1).alias("new_id"))


def _edited_dimension(tables: dict, dim: Dimension, replayed: DataFrame) -> DataFrame:
    """The rows that are left, with their last names and codes, and the new ones."""
    t = tables[dim.table]
    own = replayed.where(F.col("entity") == dim.entity)
    final = own.where("kind = 'final'").select(F.col("row_id").alias(dim.id_col), F.col("name").alias("_name"), F.col("code").alias("_code"),
                                               F.lit(True).alias("_final"))
    gone = own.where("kind = 'gone'").select(F.col("row_id").alias(dim.id_col))
    values = {"name": "_name", "description": "_name"} | ({"iso_code": "_code"} if dim.entity == "country" else {})
    rows = t.join(gone, dim.id_col, "left_anti").join(final, dim.id_col, "left").select(
        *[F.when(F.col("_final"), F.col(values[c])).otherwise(F.col(c)).alias(c) if c in values else c for c in t.columns])
    added = own.where("kind = 'final' AND created").select(
        *[(F.col("row_id") if c == dim.id_col else F.col(values[c][1:]) if c in values else F.lit(None)).cast(t.schema[c].dataType).alias(c)
          for c in t.columns])
    return rows.unionByName(added)


# -- all edits ------------------------------------------------------------------------------------

def replay_edits(spark: SparkSession, tables: dict, profiles: DataFrame, edits: DataFrame, last_ids: dict[str, int] | None = None) -> Replayed:
    """Apply ``edits`` (with ``seq``) to ``tables``; nothing in the tables' own storage changes.

    ``last_ids`` names the largest id that a table ever gave, where it isn't among its rows any more.
    """
    facts = replay_facts(tables, profiles, edits)
    gone = {table: facts.where(f"entity = '{entity}' AND outcome = 'deleted'").select(F.col("target").alias("row_id"), "seq")
            for entity, (table, _) in FACT_TABLES.items()}
    replayed = replay_dimensions(tables, group_by_names(tables, edits), gone)
    ids = _new_ids(tables, replayed, last_ids or {})
    replayed = replayed.join(ids, ["entity", "row_id"], "left").withColumn("created", F.col("row_id") < 0).withColumn(
        "row_id", F.coalesce("new_id", "row_id")).drop("new_id")
    replayed = written(spark, replayed, "replayed")

    found = replayed.where("kind = 'outcome'").select("edit_id", "outcome", "matched", "reason").unionByName(
        facts.select("edit_id", "outcome", F.col("outcome").isin("applied", "deleted", "refused").cast("long").alias("matched"), "reason"))
    rows = replayed.where("kind = 'touched'").select("edit_id", "row_id", "outcome").unionByName(
        facts.where("outcome IN ('applied', 'deleted')").select("edit_id", F.col("target").alias("row_id"), "outcome"))
    new = rows.where("outcome = 'inserted'").select("edit_id", F.col("row_id").alias("new_id"))
    # An entity that the warehouse doesn't have matches nothing.
    outcomes = edits.select("edit_id", "entity", "action").join(found, "edit_id", "left").join(new, "edit_id", "left").na.fill(
        {"outcome": "no_match", "matched": 0})
    actions = _map({"inserted": "Insert", "applied": "Update", "deleted": "Delete"})
    touched = rows.join(edits.select("edit_id", "entity", "edited_at", "db_user"), "edit_id").select(
        "edit_id", _map(TABLE_OF)[F.col("entity")].alias("affected_table"), F.col("row_id").alias("affected_id"),
        actions[F.col("outcome")].alias("action_type"), F.col("edited_at").alias("action_timestamp"), "db_user")
    changed = {d.table: _edited_dimension(tables, d, replayed) for d in DIMENSIONS.values()} | _edited_facts(spark, tables, facts)
    return Replayed(outcomes, touched, tables | changed)
