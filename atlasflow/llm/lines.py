"""Removal of lines that several documents share, by probing a sharded minimal perfect hash.

The distinct line hashes of the corpus are cut into shards.  Each shard
numbers its hashes without gaps by a minimal perfect hash of a few bits a key,
and keeps plain arrays by that number: a fingerprint, the number of documents
that hold the line, and the first of them.  The lines of the documents are
then looked up in these arrays; lines themselves are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasflow.llm.packing import (
    NO_ID, bucket_of, buckets_for, cuts, from_planes, id_bucket, id_bucket_column, packed_rows, spread, text_size,
    written,
)
from atlasflow.llm.text_arrays import (
    LOWER_ASCII, NOT_SPACE, byte_hashes, flat_texts, kept_parts, mixed, slices, split_lines, to_arrow,
)

_BUCKET_CHARS = 4_000_000
_FLUSH_LINES = 1_000_000


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1.

    Keys are thrown into as many cells as there are keys; those alone in a cell
    are settled by one bit, the others go on to the next, smaller level.  A
    key's number is the rank of its bit.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - 1 for x in levels]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(cells)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            cells = cls._cells(keys, len(levels), len(keys))
            alone = np.bincount(cells, minlength=len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[cells]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1, or any number, for a key that isn't one of the n."""
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            cells = self._cells(keys[left], level, len(bits))
            settled = bits[cells]
            found[left[settled]] = self.before[level] + self.ranks[level][cells[settled]]
            left = left[~settled]
        return found

    def packed(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8, offset=8), count=int.from_bytes(x[:8], "little")).astype(bool)
                    for x in levels])


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(~keys) >> np.uint64(32)).astype(np.uint32)


def _keyed_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, document id and line number of every line long enough, about _FLUSH_LINES at a time."""
    parts, held = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for at, texts in slices(flat_texts(batch.column(1))):
            lines = split_lines(texts)
            solid = np.flatnonzero(NOT_SPACE[texts.data])
            low, high = np.searchsorted(solid, lines.starts), np.searchsorted(solid, lines.ends)
            some = np.flatnonzero(low < high)
            starts, ends = solid[low[some]], solid[high[some] - 1] + 1
            characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            long = characters[ends] - characters[starts] >= min_chars
            some, starts, ends = some[long], starts[long], ends[long]
            row = lines.text_of()[some]
            parts.append((byte_hashes(LOWER_ASCII[texts.data], starts, ends), ids[at + row], some - lines.first[row]))
            held += len(some)
            if held >= _FLUSH_LINES:
                yield tuple(np.concatenate(c) for c in zip(*parts))
                parts, held = [], 0
    if held:
        yield tuple(np.concatenate(c) for c in zip(*parts))


_COUNTS = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("least", pa.binary()), ("most", pa.binary()),
                     ("documents", pa.binary())])
_INDEX = pa.schema([("bucket", pa.int32()), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()),
                    ("documents", pa.binary()), ("owners", pa.binary())])
_PROBES = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("lines", pa.binary()), ("hashes", pa.binary())])
_MARKS = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("lines", pa.binary())])


def _count_lines(min_chars: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, _ in _keyed_lines(batches, min_chars):
            order = np.lexsort((ids, hashes))
            hashes, ids = hashes[order], ids[order]
            at = cuts(hashes)
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
            documents = np.add.reduceat(new.astype(np.int64), at[:-1])
            hashes = hashes[at[:-1]]
            yield packed_rows(bucket_of(hashes, buckets), _COUNTS, hashes, ids[at[:-1]], ids[at[1:] - 1], documents)

    return run


def _index_shard(counts: pa.Table) -> pa.Table:
    hashes, least, most, documents = (np.concatenate([from_planes(x, t) for x in counts[c].to_pylist()]) for c, t in (
        ("hashes", np.uint64), ("least", np.int64), ("most", np.int64), ("documents", np.int64)))
    order = np.argsort(hashes, kind="stable")
    at = cuts(hashes[order])[:-1]
    keys = hashes[order][at]
    least, most = np.minimum.reduceat(least[order], at), np.maximum.reduceat(most[order], at)
    documents = np.where(least == most, 1, np.add.reduceat(documents[order], at))
    perfect = PerfectHash.of(keys)
    by = np.argsort(perfect.numbers(keys))
    return pa.Table.from_pylist([{
        "bucket": counts["bucket"][0].as_py(), "levels": perfect.packed(), "fingerprints": _fingerprints(keys[by]).tobytes(),
        "documents": documents[by].tobytes(), "owners": least[by].tobytes()}], _INDEX)


def _probe_lines(min_chars: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, lines in _keyed_lines(batches, min_chars):
            order = np.lexsort((lines, ids, hashes))
            hashes, ids, lines = hashes[order], ids[order], lines[order]
            at = cuts(hashes)
            owner = np.repeat(ids[at[:-1]], np.diff(at))
            # A line that a smaller id of this task holds is dropped whatever the index says, so a very common line
            # is looked up for one document a task.
            open_ = ids == owner
            yield packed_rows(bucket_of(hashes[open_], buckets), _PROBES, ids[open_], lines[open_], hashes[open_])
            ids, lines = ids[~open_], lines[~open_]
            order = np.argsort(to := id_bucket(ids, buckets), kind="stable")
            yield packed_rows(to[order], _PROBES, ids[order], lines[order])

    return run


def _look_up(buckets: int):
    def run(probes: pa.Table, index: pa.Table) -> pa.Table:
        found = []
        shard = index.to_pylist()[0] if len(index) else None
        if shard:
            perfect = PerfectHash.unpacked(shard["levels"])
            fingerprints, documents, owners = (np.frombuffer(shard[c], t) for c, t in (
                ("fingerprints", np.uint32), ("documents", np.int64), ("owners", np.int64)))
        for ids, lines, hashes in zip(*(probes[c].to_pylist() for c in ("ids", "lines", "hashes"))):
            ids, lines = from_planes(ids), from_planes(lines)
            if hashes is not None:
                hashes = from_planes(hashes, np.uint64)
                at = perfect.numbers(hashes)
                drop = (fingerprints[at] == _fingerprints(hashes)) & (documents[at] > 1) & (owners[at] != ids)
                ids, lines = ids[drop], lines[drop]
            found.append((ids, lines))
        if not found:
            return _MARKS.empty_table()
        ids, lines = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(to := id_bucket(ids, buckets), kind="stable")
        return pa.Table.from_batches([packed_rows(to[order], _MARKS, ids[order], lines[order])])

    return run


def _drop_marked(docs: pa.Table, marks: pa.Table) -> pa.Table:
    ids = docs.column(0).to_numpy()
    texts = flat_texts(docs.column(1))
    lines = split_lines(texts)
    keep = np.ones(len(lines.starts), bool)
    if len(marks):
        of, at = (np.concatenate([from_planes(x) for x in marks[c].to_pylist()]) for c in ("ids", "lines"))
        order = np.argsort(of, kind="stable")
        of, at = of[order], at[order]
        mark, row = spread(np.searchsorted(of, ids, "left"), np.searchsorted(of, ids, "right"))
        inside = at[mark] < np.diff(lines.first)[row]
        keep[lines.first[row[inside]] + at[mark[inside]]] = False
    dropped = np.diff(np.concatenate([[0], np.cumsum(~keep)])[lines.first])
    kept = kept_parts(texts, lines.starts, lines.ends, lines.first, keep, 10)
    columns = [pa.array(ids, mask=ids == NO_ID), to_arrow(kept), *docs.columns[2:], pa.array(np.diff(lines.first)),
               pa.array(dropped)]
    return pa.Table.from_arrays(columns, [*docs.column_names, "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10) -> DataFrame:
    """Keep a line that several documents hold only in the document with the smallest id.

    Lines are compared without ASCII white space at their ends and with A-Z in
    lower case; those of fewer than ``min_chars`` characters then always stay.
    The document that keeps a line keeps all its repeats.

    Returns the input's columns with the text of the lines that are left, then
    ``n_lines`` (before) and ``n_dropped``; these two replace input columns of
    the same name.  A null or empty text is one empty line.  Rows with the same
    id count as one document, and so do all rows without an id, which come
    before all others.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (id_col, text_col, "n_lines", "n_dropped")]
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("0"), F.col(text_col).alias("1"),
                       *(F.col(f"`{c}`").alias(str(k)) for k, c in enumerate(others, 2)))
    lines = rows.select("0", "1")
    buckets = buckets_for(text_size(docs, text_col), _BUCKET_CHARS)
    index = written(spark, (
        lines.mapInArrow(_count_lines(min_chars, buckets),
                         "bucket int, hashes binary, least binary, most binary, documents binary")
        .groupBy("bucket").applyInArrow(_index_shard, "bucket int, levels array<binary>, fingerprints binary, "
                                                      "documents binary, owners binary")), "line-index")
    marks = written(spark, (
        lines.mapInArrow(_probe_lines(min_chars, buckets), "bucket int, ids binary, lines binary, hashes binary")
        .groupBy("bucket").cogroup(index.groupBy("bucket"))
        .applyInArrow(_look_up(buckets), "bucket int, ids binary, lines binary")), "shared-lines")
    schema = T.StructType([*rows.schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    kept = (rows.groupBy(id_bucket_column("0", buckets).alias("bucket")).cogroup(marks.groupBy("bucket"))
            .applyInArrow(_drop_marked, T.StructType([T.StructField(f.name, f.dataType) for f in schema])))
    names = {id_col: "0", text_col: "1"} | {c: str(k) for k, c in enumerate(others, 2)}
    return kept.select(*(F.col(names[c]).alias(c) for c in docs.columns if c in names), "n_lines", "n_dropped")
