"""Incidents near each other on the globe, counted without comparing all pairs.

Places are put into small cubes in space, so neither the 180th meridian nor the
poles need care.  A cube is so small that all its places are near each other, so
the crowd around a hotspot is only added up; places are compared one by one with
those of the cubes around theirs.  A task gets the places of a large block of
cubes and of its margin, so each place is sent to few tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasflow.session import written

EARTH_KM = 6371.0
_PARTS = 2  # cubes along the radius; with two, a cube's diagonal is shorter than the radius
_BLOCK = 16  # cubes along a block
_TOGETHER = 100_000  # places that a block compares at once; a fuller block is divided
_COORDINATES = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*,\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"


def with_place(incidents: DataFrame, text: str) -> DataFrame:
    """Incidents whose text reads 'latitude, longitude' in decimal degrees, with both as numbers."""
    degrees = [F.regexp_extract(text, _COORDINATES, i).try_cast("double") + 0.0 for i in (1, 2)]  # no negative zero
    return incidents.select("*", degrees[0].alias("latitude"), degrees[1].alias("longitude")).where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def _near(scale: float, chord: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that counts, for each place to be judged (``own``), the incidents and victims at the others within ``chord``."""
    def by_cube(cubes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, which = np.unique(cubes[rows], axis=0, return_inverse=True)
        which = which.ravel()
        return keys, np.split(rows[np.argsort(which, kind="stable")], np.cumsum(np.bincount(which))[:-1])

    def near(pdf: pd.DataFrame) -> pd.DataFrame:
        spots, own = pdf[["x", "y", "z"]].to_numpy(), pdf["own"].to_numpy(bool)
        weights = pdf[["n", "dead"]].fillna(0).to_numpy(np.int64)
        if np.abs(weights.astype(float)).sum() < 2 ** 53:
            weights = weights.astype(float)  # as exact, and faster
        found = np.zeros_like(weights)
        if own.any() and not own.all():
            cubes = np.floor(spots * scale).astype(np.int64)
            others, rows_of = by_cube(cubes, np.flatnonzero(~own))
            for cube, here in zip(*by_cube(cubes, np.flatnonzero(own))):
                steps = np.abs(others - cube).max(axis=1)
                for k in np.flatnonzero(steps == 0):
                    found[here] += weights[rows_of[k]].sum(axis=0)
                around = [rows_of[k] for k in np.flatnonzero((steps > 0) & (steps <= _PARTS + 1))]
                if around:
                    there = np.concatenate(around)
                    for part in np.array_split(here, len(here) * len(there) // 1_000_000 + 1):
                        distance = sum((spots[part, None, i] - spots[None, there, i]) ** 2 for i in range(3))
                        found[part] += (distance <= (chord * (1 + 1e-12)) ** 2).astype(weights.dtype) @ weights[there]
        out = pdf.loc[own, ["latitude", "longitude"]]
        return out.assign(n=found[own, 0].astype(np.int64), dead=found[own, 1].astype(np.int64))

    return near


def incident_hotspots(incidents: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """For each incident, the other incidents at most ``radius_km`` away, and the victims of all of them and its own.

    ``incidents`` has first_line_id, total_dead_and_missing, latitude and longitude.
    """
    spark = incidents.sparkSession
    incidents = written(spark, incidents.select("first_line_id", "total_dead_and_missing", "latitude", "longitude"), "placed-incidents")
    chord = 2 * EARTH_KM * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)  # the straight line through the globe
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = incidents.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"), F.sum("total_dead_and_missing").alias("dead")).select(
        "*", (F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"), (F.sin(lat) * EARTH_KM).alias("z"))
    places = written(spark, places, "incident-places")

    def block(axis: str, margin: int) -> F.Column:
        return F.floor((F.floor(F.col(axis) * (_PARTS / chord)) + margin) / _BLOCK)

    keys = ["bx", "by", "bz"]
    homes = [block(axis, 0).alias(key) for axis, key in zip("xyz", keys)]
    reached = F.array_distinct(F.array(*[F.struct(*[block(axis, m).alias(key) for axis, m, key in zip("xyz", margins, keys)])
                                         for margins in product((-_PARTS - 1, _PARTS + 1), repeat=3)]))
    there = places.select("*", F.explode(reached).alias("block")).select("*", "block.*").drop("block")
    # One row per block that has places of its own, with the number of parts into which each side is divided.
    blocks = there.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / _TOGETHER).alias("parts")).join(places.select(*homes).distinct(), keys, "left_semi")
    blocks = written(spark, blocks, "incident-blocks")

    def dealt(rows: DataFrame, own: bool) -> DataFrame:
        """Every part of a block's own places meets every part of all that it reaches."""
        rows = rows.join(blocks, keys).withColumn("part", F.pmod(F.xxhash64("latitude", "longitude"), "parts"))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        pair = ("part", "other") if own else ("other", "part")
        return rows.select(*keys, F.col(pair[0]).alias("i"), F.col(pair[1]).alias("j"), F.lit(own).alias("own"), "x", "y", "z",
                           *[(F.col(c) if own == (c in ("latitude", "longitude")) else F.lit(None).cast(kind)).alias(c)
                             for c, kind in (("latitude", "double"), ("longitude", "double"), ("n", "long"), ("dead", "long"))])

    keyed = [*keys, "i", "j"]
    met = dealt(places.select("*", *homes), True).unionByName(dealt(there, False))
    # A fixed number of partitions, as comparing takes longer than the few bytes suggest.
    near = (met.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keyed).groupBy(keyed)
            .applyInPandas(_near(_PARTS / chord, chord), "latitude DOUBLE, longitude DOUBLE, n BIGINT, dead BIGINT")
            .groupBy("latitude", "longitude").agg(F.sum("n").alias("n"), F.sum("dead").alias("dead")))
    return incidents.join(near, ["latitude", "longitude"]).select(
        "first_line_id", "latitude", "longitude", (F.col("n") - 1).alias("nearby"), F.col("dead").cast("long").alias("victims"))
