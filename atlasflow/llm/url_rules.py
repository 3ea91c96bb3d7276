"""URL block and allow lists as Bloom filter cascades.

A cascade holds a key list exactly with respect to a known universe of keys.
Its first filter encodes the listed keys; the second encodes the keys of the
universe that the first lets pass by mistake; the third, the listed keys that
the second takes for such mistakes; and so on, until no mistake is left.  Pages
are judged by probing these small filters; neither list nor corpus is joined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasflow.llm.packing import written
from atlasflow.llm.text_arrays import mixed


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


class BloomFilter:
    def __init__(self, keys: np.ndarray, error: float, seed: int):
        self.hashes = max(1, round(-math.log2(error)))
        self.seed = np.uint64(seed)
        self.bits = np.zeros(max(8, math.ceil(len(keys) * self.hashes / math.log(2))), bool)
        for cells in self._cells(keys):
            self.bits[cells] = True

    def _cells(self, keys: np.ndarray):
        for k in range(self.hashes):
            yield mixed(keys ^ mixed(self.seed + np.array([k], np.uint64))) % np.uint64(len(self.bits))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), bool)
        for cells in self._cells(keys):
            held &= self.bits[cells]
        return held


class FilterCascade:
    """Exact membership in a list of 64-bit keys, for all keys of a universe."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    @classmethod
    def over(cls, listed: np.ndarray, universe: DataFrame) -> FilterCascade:
        """``universe`` has one column of distinct keys; all its keys are tested in Spark.

        The first filter's error rate falls with the size of the universe, so
        that about as many false positives come back as there are listed keys.
        """
        if not len(listed):
            return cls([])
        first = BloomFilter(listed, min(0.5, len(listed) / max(universe.count(), 1)), 1)
        probe = F.arrow_udf(lambda keys: pa.array(first.holds(keys.to_numpy(zero_copy_only=False).view(np.uint64))), "boolean")
        key = F.col(universe.columns[0])
        wrong = universe.where(probe(key)).toArrow().column(0).to_numpy().view(np.uint64)
        levels, inside, outside = [first], listed, np.setdiff1d(wrong, listed)
        while len(outside):
            levels.append(BloomFilter(outside, 0.5, len(levels) + 1))
            inside, outside = outside, inside[levels[-1].holds(inside)]
        return cls(levels)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """The first level that doesn't hold a key decides."""
        held = np.zeros(len(keys), bool)
        left = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            passed = level.holds(keys[left])
            held[left[~passed]] = depth % 2 == 1
            left = left[passed]
        held[left] = len(self.levels) % 2 == 1
        return held


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_possible_keys(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Add all rules that could fit a URL, longest first: each parent domain with each length of path that a rule has."""
    size = F.size("labels")
    rows = rows.withColumn("labels", F.split("host", r"\.", -1)).withColumn("paths", F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n)))
    hosts = F.transform(F.sequence(F.lit(1), size), lambda k: F.array_join(F.slice("labels", k, size), "."))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform("paths", lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("host"), F.concat(h, p).alias("key")))))
    return rows.withColumn("keys", F.transform(F.array_sort(keys), lambda k: k.key)).drop("labels", "paths")


def _first_listed(cascade: FilterCascade):
    @F.arrow_udf("int")
    def first(keys: pa.Array) -> pa.Array:
        offsets = keys.offsets.to_numpy() - keys.offsets[0].as_py()
        row = np.repeat(np.arange(len(keys)), np.diff(offsets))
        held = np.flatnonzero(cascade.holds(keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64)))
        rows, at = np.unique(row[held], return_index=True)
        out = np.zeros(len(keys), np.int32)
        out[rows] = held[at] - offsets[rows] + 1
        return pa.array(out, mask=out == 0)

    return first


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Each page's verdict by the longest rule that fits its URL.

    A rule's verdict is ``block`` or ``allow``.  The rules are held in memory,
    as hashes of their host and path; so are about as many other keys.

    Returns the id, ``host``, ``path``, ``rule`` (its host and path in one, or
    null) and ``verdict`` (``otherwise`` where no rule fits).  A null URL, or
    one without ``://``, has an empty host and path.  Repeated rows are judged
    alike; other input columns are ignored.
    """
    spark = pages.sparkSession
    lengths = sorted({len(r.path) for r in rules})
    rows = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not rules:
        return rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    rows = _with_possible_keys(rows, lengths).withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    universe = written(spark, rows.select(F.explode("hashes").alias("key")).distinct(), "url-keys")
    for verdict in ("block", "allow"):
        listed = [(r.host + r.path,) for r in rules if r.verdict == verdict]
        hashes = [r[0] for r in spark.createDataFrame(listed, "key string").select(F.xxhash64("key")).collect()] if listed else []
        cascade = FilterCascade.over(np.unique(np.array(hashes, np.int64).view(np.uint64)), universe)
        rows = rows.withColumn(verdict, _first_listed(cascade)(F.col("hashes")))
    at = F.least("block", "allow")
    return rows.select(id_col, "host", "path", F.when(at.isNotNull(), F.element_at("keys", at)).alias("rule"),
                       F.when(at.isNull(), otherwise).when(F.col("block") == at, "block").otherwise("allow").alias("verdict"))
