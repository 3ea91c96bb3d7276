"""Record edits against a plain sequential replay; all records and edits are made up."""

import random

import pytest
from pyspark.sql import functions as F

from atlasflow import catalogs as C
from atlasflow.plans import edits as ED

SCHEMAS = {
    "regions": "region_id BIGINT, name STRING",
    "countries": "country_id BIGINT, name STRING, iso_code STRING, region_id BIGINT",
    "motive_categories": "category_id BIGINT, name STRING",
    "motives": "motive_id BIGINT, name STRING, category_id BIGINT",
    "risks": "risk_id BIGINT, description STRING, type STRING",
    "impacts": "impact_id BIGINT, type STRING, description STRING",
    "migrants": "migrant_id BIGINT, age INT, origin_country_id BIGINT, socioeconomic_level_id BIGINT",
    "migrations": "migration_id BIGINT, migrant_id BIGINT, destination_country_id BIGINT, motive_id BIGINT, migration_status STRING",
    "migration_risk": "id BIGINT, migration_id BIGINT, risk_id BIGINT",
    "migration_impact": "id BIGINT, migration_id BIGINT, impact_id BIGINT",
    "global_statistics": "id BIGINT, country_id BIGINT",
}
REFERENCES = {"region": [("countries", "region_id")], "motive_category": [("motives", "category_id")], "motive": [("migrations", "motive_id")],
              "country": [("migrants", "origin_country_id"), ("migrations", "destination_country_id"), ("global_statistics", "country_id")],
              "risk": [("migration_risk", "risk_id")], "impact": [("migration_impact", "impact_id")],
              "migration": [("migration_risk", "migration_id"), ("migration_impact", "migration_id")], "migrant": [("migrations", "migrant_id")]}
UNIQUE = {"region": ["name"], "motive_category": ["name"], "country": ["name", "iso_code"]}
FIELDS = {"migration": ["migration_status"], "migrant": ["age", "socioeconomic_level"], "country": ["name", "iso_code"], "risk": ["description"],
          "impact": ["description"]}


def columns(table):
    return [c.split()[0] for c in SCHEMAS[table].split(", ")]


def sequential(tables, edits, profiles):
    """Apply the edits one at a time; tables map a name to {id: row as a dict}.  Returns outcomes and touched rows."""
    outcomes, touched = {}, []
    last = {t: max(rows, default=0) for t, rows in tables.items()}
    for edit_id, entity, action, key, response, field, value in edits:
        table, rows = ED.TABLE_OF[entity], tables[ED.TABLE_OF[entity]]
        name = "description" if entity in ("risk", "impact") else "name"
        if action == "create":
            new = {name: value} | ({"iso_code": key} if entity == "country" else {})
            if entity not in ("region", "country", "motive", "motive_category") or value is None:
                outcomes[edit_id] = ("rejected", 0, None)
            elif any(r[c] == new[c] for r in rows.values() for c in UNIQUE.get(entity, []) if new[c] is not None):
                outcomes[edit_id] = ("duplicate", 0, None)
            else:
                last[table] += 1
                rows[last[table]] = dict.fromkeys(columns(table)) | new | {columns(table)[0]: last[table]}
                outcomes[edit_id] = ("inserted", 1, last[table])
                touched.append((edit_id, table, last[table], "Insert"))
            continue
        if entity in ("migration", "migrant"):
            hits = [i for i in rows if i == profiles.get(response)]
        else:
            hits = [i for i, r in rows.items() if key is not None and r["iso_code" if entity == "country" else name] == key]
        if not hits:
            outcomes[edit_id] = ("no_match", 0, None)
        elif action == "delete":
            if any(r[c] in hits for t, c in REFERENCES[entity] for r in tables[t].values()):
                outcomes[edit_id] = ("refused", len(hits), None)
            else:
                outcomes[edit_id] = ("deleted", len(hits), None)
                touched += [(edit_id, table, i, "Delete") for i in hits]
                for i in hits:
                    del rows[i]
        else:
            column, new = field, value
            bad = field not in FIELDS.get(entity, ["name"]) or value is None and field in ("name", "description")
            bad |= field == "migration_status" and value not in (*C.STATUSES, None)
            if field == "age" and value is not None:
                bad |= not value.lstrip("+-").isdigit() or int(value) < 0
                new = None if bad else int(value)
            if field == "socioeconomic_level":
                bad |= value not in (*C.LEVELS, None)
                column, new = "socioeconomic_level_id", None if bad or value is None else C.LEVELS.index(value) + 1
            bad |= value is not None and field in UNIQUE.get(entity, []) and any(r[field] == value for i, r in rows.items() if i not in hits)
            outcomes[edit_id] = ("rejected", 0, None) if bad else ("applied", len(hits), None)
            if not bad:
                touched += [(edit_id, table, i, "Update") for i in hits]
                for i in hits:
                    rows[i][column] = new
    return outcomes, sorted(touched)


def made_up(rng):
    """A small warehouse with rows that nothing refers to, and edits that meet again and again."""
    names, codes = [f"n{i}" for i in range(12)], [f"c{i}" for i in range(12)]
    rows = {
        "regions": [(i, names[i]) for i in range(1, 6)],
        "countries": [(i, names[i], codes[i] if i > 1 else None, rng.choice([1, 2, None])) for i in range(1, 9)],
        "motive_categories": [(i, names[i]) for i in range(1, 5)], "motives": [(i, names[i // 2], rng.choice([1, 2])) for i in range(1, 8)],
        "risks": [(i, names[i // 2], "x") for i in range(1, 8)], "impacts": [(1, "x", "n1"), (2, "x", "n2")],
        "migrants": [(i, 28, rng.choice([1, 2, 7]), 3) for i in range(1, 31)],
        "migrations": [(i, i, rng.choice([1, 3, 8]), rng.choice([1, 2, 6]), "Established") for i in range(1, 31) if i != 9],
        "migration_risk": [(i, rng.randrange(1, 9), rng.choice([1, 2])) for i in range(1, 9)],
        "migration_impact": [(1, 20, 1)], "global_statistics": [(1, 3), (2, 4)]}
    edits = []
    for edit_id in range(900):
        entity = rng.choice([*ED.TABLE_OF, "migration", "migrant"])
        field = rng.choice([*FIELDS.get(entity, ["name"]), rng.choice(["hat", *FIELDS.get(entity, ["name"])])])
        values = {"age": ["-1", "30", "+4", "x"], "migration_status": [*C.STATUSES, "lost"], "socioeconomic_level": [*C.LEVELS, "high"],
                  "iso_code": codes}.get(field, names)
        action = rng.choices(["update", "delete", "create"], [4, 3, 1])[0]
        key = rng.choice([None, *(codes if entity == "country" else names), *(codes if entity == "country" else names)])
        edits.append((edit_id, entity, action, key, rng.randrange(100, 133), field,
                      rng.choice([None, *(names if action == "create" else values), *values])))
    return rows, edits, {100 + i: i for i in range(1, 31)}


def replayed(spark, rows, edits, profiles, **more):
    tables = {t: spark.createDataFrame(rows[t], schema) for t, schema in SCHEMAS.items()}
    table = spark.createDataFrame([(*e, e[0] + 1) for e in edits], "edit_id BIGINT, entity STRING, action STRING, natural_key STRING, "
                                  "response_id BIGINT, field STRING, new_value STRING, seq BIGINT")
    table = table.withColumn("edited_at", F.current_timestamp()).withColumn("db_user", F.lit("me"))
    own = spark.createDataFrame(list(profiles.items()), "first_response_id BIGINT, migrant_id BIGINT")
    return ED.replay_edits(spark, tables, own, table, **more)


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_edits_like_a_sequential_replay(spark, seed):
    rows, edits, profiles = made_up(random.Random(seed))
    want_tables = {t: {r[0]: dict(zip(columns(t), r)) for r in data} for t, data in rows.items()}
    want, touched = sequential(want_tables, edits, profiles)
    done = replayed(spark, rows, edits, profiles)
    assert {r.edit_id: (r.outcome, r.matched, r.new_id) for r in done.outcomes.collect()} == want
    assert {w[0] for w in want.values()} == {"applied", "no_match", "rejected", "deleted", "refused", "inserted", "duplicate"}
    assert sorted((r.edit_id, r.affected_table, r.affected_id, r.action_type) for r in done.touched.collect()) == touched
    for name, left in want_tables.items():
        assert sorted((tuple(r) for r in done.tables[name].collect()), key=str) == sorted((tuple(r.values()) for r in left.values()), key=str), name


def test_reasons_and_ids_that_are_never_given_again(spark):
    rows = {t: [] for t in SCHEMAS} | {"regions": [(3, "a"), (5, "b")], "migrants": [(1, 28, 1, 3)]}
    edits = [(0, "region", "delete", "b", None, None, None), (1, "region", "create", None, None, None, "c"), (2, "region", "update", "a", None, "name", "c"),
             (3, "region", "update", "a", None, "hat", "c"), (4, "region", "update", "a", None, "name", None), (5, "risk", "create", None, None, None, "r"),
             (6, "migrant", "update", None, 7, "age", "old"), (7, "migrant", "update", None, 7, "hat", "x"), (8, "ship", "update", "a", None, "name", "x")]
    done = replayed(spark, rows, edits, {7: 1}, last_ids={"regions": 8})
    assert {r.edit_id: (r.outcome, r.reason, r.new_id) for r in done.outcomes.collect()} == {
        0: ("deleted", None, None), 1: ("inserted", None, 9), 2: ("rejected", "already used by another row", None), 3: ("rejected", "unknown field", None),
        4: ("rejected", "must not be null", None), 5: ("rejected", "can't be created by an edit", None), 6: ("rejected", "value not allowed", None),
        7: ("rejected", "unknown field", None), 8: ("no_match", None, None)}


def test_groups_of_names_are_replayed_by_many_tasks(spark, monkeypatch):
    tasks, write = [], ED.written

    def counted(session, df, name):
        if name == "replayed-names":
            tasks.append(df.rdd.getNumPartitions())
        return write(session, df, name)

    monkeypatch.setattr(ED, "written", counted)
    tables = {t: spark.createDataFrame([], schema) for t, schema in SCHEMAS.items()}
    named = spark.createDataFrame([(("motive", "region")[i % 2], "edit", i, i, "create", f"made up {i}", f"group {i}", 0) for i in range(1, 39)],
                                  "entity STRING, kind STRING, edit_id BIGINT, seq BIGINT, action STRING, new_value STRING, _group STRING, row_id BIGINT")
    named = named.select("*", *[F.lit(None).cast("string").alias(c) for c in ("field", "natural_key", "name_val", "code_val")])
    replayed = ED.replay_dimensions(tables, named, {})
    assert replayed.where("kind = 'outcome' AND outcome = 'inserted'").count() == 38
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))] * 2
