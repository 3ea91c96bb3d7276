"""Paged services: reading them by request key, and the same reading rule over recorded pages.

A client reads pages 1, 2, ... of a request key and stops at the first missing
or failed page, an empty page, the last page that the service announces, or the
page cap.  ``fetch_pages`` does this against any source of pages and records what
it got; the functions below it apply the rule to recorded pages, for all keys
at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow.session import written

_RECORDED = pa.schema([("page", pa.int32()), ("http_status", pa.int32()), ("body", pa.string()), ("error", pa.string())])


def _last_page(status: int | None, body: str | None, page: int) -> bool:
    """Whether reading ends with this page."""
    try:
        told = json.loads(body) if status == 200 else None
    except (TypeError, ValueError):
        told = None
    if not isinstance(told, dict) or not told.get("items"):
        return True
    try:
        return page >= int(told.get("maxPages") or 1)
    except (TypeError, ValueError):
        return True


def fetch_pages(keys: DataFrame, fetch: Callable[[dict, int], tuple[int, str]], max_pages: int = 50, attempts: int = 3,
                partitions: int | None = None) -> DataFrame:
    """Read the pages of every request key (a row of ``keys``) through ``fetch(key, page) -> (HTTP status, body)``.

    Keys are spread over ``partitions`` tasks, each of which reads one key after
    the other, so that number also limits the calls at one time.  A call that
    raises is tried ``attempts`` times; then its error is recorded, and only this
    key ends.  ``fetch`` runs inside tasks and has to bring its own connection.

    The pages are written once and come back with the key, ``page_id`` (unique),
    ``page``, ``http_status``, ``body`` and ``error``.
    """
    spark, names = keys.sparkSession, keys.columns

    def read(key: dict) -> Iterator[tuple]:
        for page in range(1, max_pages + 1):
            status, body, error = None, None, None
            for _ in range(attempts):
                try:
                    (status, body), error = fetch(key, page), None
                    break
                except Exception as failure:  # a failing key must leave the others whole
                    error = f"{type(failure).__name__}: {failure}"
            yield page, status, body, error
            if error or _last_page(status, body, page):
                return

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, key in enumerate(batch.to_pylist()):
                for row in read(key):
                    page = [pa.array([value], field.type) for value, field in zip(row, _RECORDED)]
                    yield pa.RecordBatch.from_arrays([*(c.slice(i, 1) for c in batch.columns), *page], [*names, *_RECORDED.names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema) + ", page INT, http_status INT, body STRING, error STRING"
    spread = keys.distinct().repartition(partitions or spark.sparkContext.defaultParallelism, *names)
    return written(spark, spread.mapInArrow(run, schema).select(*names, F.monotonically_increasing_id().alias("page_id"), *_RECORDED.names), "fetched-pages")


def pages_reached(pages: DataFrame, keys: Sequence[str], page_col: str = "page", order_col: str = "page_id", ok_col: str = "_ok",
                  max_pages_col: str = "_max_pages", cap: int = 50) -> DataFrame:
    """The recorded pages that a sequential reader would have asked for, per key; only the last of a key may be unreadable.

    ``ok_col`` marks a readable page with items; ``max_pages_col`` is the
    page count the service announced on that page.  A (key, page) recorded
    twice uses the row with the smallest ``order_col``.
    """
    keys = list(keys)
    capped = pages.where(F.col(page_col).between(1, cap))
    rest = [c for c in capped.columns if c not in keys + [page_col]]
    first = (capped.groupBy(*keys, page_col)
                   .agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_p"))
                   .select(*keys, page_col, *[F.col("_p")[c].alias(c) for c in rest]))
    continues = F.col(ok_col) & (F.col(page_col) < F.col(max_pages_col)) & (F.col(page_col) < cap)
    # At most ``cap`` rows per key.
    w = Window.partitionBy(*keys).orderBy(page_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.when(continues, 1).otherwise(0)).over(w), F.lit(0))
    return first.withColumn("_continued_before", before).where(F.col("_continued_before") == F.col(page_col) - 1).drop("_continued_before")


def pages_read(pages: DataFrame, keys: Sequence[str], ok_col: str = "_ok", **columns) -> DataFrame:
    """The recorded pages whose items a sequential reader would have kept; see ``pages_reached``."""
    return pages_reached(pages, keys, ok_col=ok_col, **columns).where(ok_col)
