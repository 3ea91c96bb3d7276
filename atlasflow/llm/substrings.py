"""Removal of word sequences that occur earlier in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  The
hashes are counted by bucket across the corpus, and every occurrence of a
window but the first is marked.  Marked windows of a document merge into
maximal intervals of words, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasflow.llm.packing import (
    NO_ID, bucket_of, buckets_for, from_planes, id_bucket, id_bucket_column, packed_rows, spread, text_size, written,
)
from atlasflow.llm.text_arrays import (
    NOT_SPACE, byte_hashes, flat_texts, kept_parts, slices, split_words, to_arrow, window_hashes, window_starts,
)

_BUCKET_CHARS = 4_000_000
_FLUSH_WINDOWS = 1_000_000


def _order_windows(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of each distinct window's first occurrence, by hash, and of all later occurrences."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    several = same[:-1] | same[1:]
    tied = order[several]
    order[several] = tied[np.lexsort((starts[tied], ids[tied], hashes[tied]))]
    new = np.flatnonzero(~same[:-1])
    firsts = order[new]
    first_of = np.repeat(firsts, np.diff(np.append(new, len(order))))
    later = (ids[order] != ids[first_of]) | (starts[order] != starts[first_of])
    return firsts, order[later]


_WINDOWS = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()), ("hashes", pa.binary())])
_MARKS = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary())])


def _hash_windows(width: int, buckets: int):
    def flush(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, ids, starts = (np.concatenate(c) for c in zip(*parts))
        firsts, later = _order_windows(hashes, ids, starts)
        yield packed_rows(bucket_of(hashes[firsts], buckets), _WINDOWS, ids[firsts], starts[firsts], hashes[firsts])
        # Repeats within the task are settled here, so a very common passage is sent on once a task.
        to = id_bucket(ids[later], buckets)
        later, to = later[order := np.argsort(to, kind="stable")], to[order]
        yield packed_rows(to, _WINDOWS, ids[later], starts[later])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, texts in slices(flat_texts(batch.column(1))):
                words = split_words(texts, NOT_SPACE)
                starts, ends = window_starts(words.first, width)
                if not len(starts):
                    continue
                hashes = window_hashes(byte_hashes(texts.data, words.starts, words.ends), starts, ends)
                row = words.text_of()[starts]
                parts.append((hashes, ids[at + row], starts - words.first[row]))
                held += len(starts)
                if held >= _FLUSH_WINDOWS:
                    yield from flush(parts)
                    parts, held = [], 0
        if parts:
            yield from flush(parts)

    return run


def _mark_later(doc_buckets: int):
    def run(windows: pa.Table) -> pa.Table:
        packed = [[None if x is None else from_planes(x, t) for x in windows[c].to_pylist()]
                  for c, t in (("ids", np.int64), ("starts", np.int64), ("hashes", np.uint64))]
        sent = [row for row in zip(*packed) if row[2] is not None]
        known = [row[:2] for row in zip(*packed) if row[2] is None]
        if sent:
            ids, starts, hashes = (np.concatenate(c) for c in zip(*sent))
            _, later = _order_windows(hashes, ids, starts)
            known.append((ids[later], starts[later]))
        ids, starts = (np.concatenate(c) for c in zip(*known))
        to = id_bucket(ids, doc_buckets)
        order = np.lexsort((starts, ids, to))
        return pa.Table.from_batches([packed_rows(to[order], _MARKS, ids[order], starts[order])])

    return run


def _cut_out(width: int, schema: pa.Schema):
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        ids = docs["id"].to_numpy()
        texts = flat_texts(docs["text"])
        words = split_words(texts, NOT_SPACE)
        counts = np.diff(words.first)
        covered = np.zeros(len(words.starts) + 1, np.int64)
        if len(marks):
            of, starts = (np.concatenate([from_planes(x) for x in marks[c].to_pylist()]) for c in ("ids", "starts"))
            order = np.argsort(of, kind="stable")
            of, starts = of[order], starts[order]
            mark, row = spread(np.searchsorted(of, ids, "left"), np.searchsorted(of, ids, "right"))
            inside = starts[mark] + width <= counts[row]
            at = words.first[row[inside]] + starts[mark[inside]]
            covered += np.bincount(at, minlength=len(covered)) - np.bincount(at + width, minlength=len(covered))
        removed = np.cumsum(covered[:-1]) > 0
        text_of = words.text_of()
        edge = np.ones(len(removed) + 1, bool)  # intervals end where the text or the state changes
        edge[1:-1] = (removed[1:] != removed[:-1]) | (text_of[1:] != text_of[:-1])
        edge = np.flatnonzero(edge)
        begins, ends = edge[:-1], edge[1:]
        begins, ends = begins[removed[begins]], ends[removed[begins]]
        lists = np.searchsorted(text_of[begins], np.arange(len(ids) + 1))
        spans = pa.StructArray.from_arrays(
            [pa.array(begins - words.first[text_of[begins]]), pa.array(ends - begins)], ["first_word", "n_words"])
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        return pa.Table.from_arrays([
            pa.array(ids, mask=ids == NO_ID), to_arrow(kept_parts(texts, words.starts, words.ends, words.first, ~removed, 32)),
            pa.array(counts), pa.array(n_removed), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), spans),
        ], schema=schema)

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 20) -> DataFrame:
    """Cut every passage of ``width`` or more words that starts earlier in the corpus.

    Earlier means in a smaller id, or at an earlier word of the same document;
    windows are judged on the input, not on what is left.  Words are runs of
    characters other than ASCII white space and are compared unchanged.

    Returns the id, ``text`` (kept words joined by one space), ``n_words``,
    ``n_removed`` and ``removed``, the maximal intervals cut out as (first_word,
    n_words).  Null and empty texts have no words.  Rows with the same id count
    as one document, and so do all rows without an id, which come before all
    others: they lose only what another document, or an earlier word, has.
    Other input columns are ignored.  Two different windows count as equal if
    their 64-bit hashes agree.
    """
    chars = text_size(docs, text_col)
    buckets = buckets_for(chars, _BUCKET_CHARS)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text_col).alias("text"))
    marks = written(docs.sparkSession, (
        rows.mapInArrow(_hash_windows(width, buckets), "bucket int, ids binary, starts binary, hashes binary")
        .groupBy("bucket").applyInArrow(_mark_later(buckets), "bucket int, ids binary, starts binary")), "repeats")
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])))])
    return (rows.groupBy(id_bucket_column("id", buckets).alias("bucket"))
            .cogroup(marks.groupBy("bucket"))
            .applyInArrow(_cut_out(width, schema), f"`{id_col}` long, text string, n_words long, n_removed long, "
                                                   "removed array<struct<first_word: long, n_words: long>>"))
