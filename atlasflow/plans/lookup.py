"""Keyed reads of many warehouse records at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The key column of each table; a period is found by its year.
RECORD_KEYS = {
    "regions": "region_id", "countries": "country_id", "motive_categories": "category_id", "motives": "motive_id",
    "periods": "year", "socioeconomic_levels": "level_id", "risks": "risk_id", "impacts": "impact_id",
    "migrants": "migrant_id", "migrations": "migration_id", "migration_risk": "id", "migration_impact": "id",
    "global_statistics": "id",
}


def lookup_records(tables: dict[str, DataFrame], keys: DataFrame) -> DataFrame:
    """(table_name, key, column_name, value) of every record that ``keys`` (table_name, key) names.

    Values come as text; a key without a record gives no row, and a pair that
    comes twice counts once.
    """
    wanted = keys.select("table_name", F.col("key").cast("long").alias("_key")).distinct()

    def cells(name: str, table: DataFrame) -> DataFrame:
        key = RECORD_KEYS[name]
        if name == "periods":
            table = table.groupBy("year").agg(F.min("period_id").alias("period_id")).select("period_id", "year")
        found = table.join(wanted.where(F.col("table_name") == name).select("_key"), F.col(key) == F.col("_key"), "left_semi")
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns]
        return found.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key"), F.inline(F.array(*pairs)))

    return reduce(DataFrame.unionByName, [cells(name, tables[name]) for name in RECORD_KEYS if name in tables])
