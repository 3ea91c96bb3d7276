"""Texts that share most of their word sequences, joined through a prefix tree.

A text's set holds every run of five words.  One shuffle of the hashed runs
finds those that several texts have; only texts with enough of them can have a
partner.  Runs get one global order, very frequent ones last.  Two similar texts
then share a run among the first ones of both, so every such run gathers its
texts, and a prefix tree over the ordered sets finds the pairs within.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow.llm.packing import (
    NO_ID, bucket_of, buckets_for, cuts, id_bucket, id_bucket_column, packed_rows, text_size, unpacked, written,
)
from atlasflow.llm.prefix_tree import PrefixTree, overlap_needed
from atlasflow.llm.text_arrays import (
    LOWER_ASCII, NOT_SPACE, Texts, byte_hashes, flat_texts, mixed, slices, split_words, window_hashes, window_starts,
)
from atlasflow.operators.components import connected_components

_BUCKET_CHARS = 4_000_000
_FLUSH_RUNS = 1_000_000
_TREE_RUNS = 1_000_000
_LAST = np.uint64(1 << 63)
_ID_SLOTS = 1 << 20

_SENT = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("runs", pa.binary()), ("counts", pa.binary()),
                   ("sizes", pa.binary()), ("prints", pa.binary()), ("keys", pa.binary()), ("marks", pa.binary())])
_SHARED = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("runs", pa.binary()), ("sizes", pa.binary()),
                     ("prints", pa.binary()), ("keys", pa.binary()), ("marks", pa.binary())])
_PREFIX = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("runs", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.name == 'bucket' else 'binary'}" for f in schema)


def _run_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text with their text, each text's number of runs and a fingerprint of them all."""
    data = LOWER_ASCII[texts.data]
    words = split_words(texts, NOT_SPACE)
    starts, ends = window_starts(words.first, width, short_too=True)
    runs = window_hashes(byte_hashes(data, words.starts, words.ends), starts, ends) >> np.uint64(1)
    text = words.text_of()[starts]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[new], text[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(runs))])
    sizes = np.diff(first)
    return runs, text, sizes, mixed((sums[first[1:]] - sums[first[:-1]]) + sizes.astype(np.uint64)).view(np.int64)


def _send_runs(width: int, buckets: int, repeated: np.ndarray):
    def flush(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        runs, texts, ids, slots, marks, sizes, prints = (np.concatenate(x) for x in zip(*parts))
        # An id that may occur again doesn't tell whose runs these are; the set's fingerprint does, but takes more space.
        keys = np.where(repeated[slots], prints, ids)
        to = id_bucket(ids, buckets)
        order = np.argsort(to, kind="stable")
        yield packed_rows(to[order], _SENT, ids[order], None, None, sizes[order], prints[order], keys[order], marks[order])
        # Of texts with the same set, the smallest key stands for all.
        order = np.lexsort((keys, prints))
        speaks = np.zeros(len(ids), bool)
        speaks[order[cuts(prints[order])[:-1]]] = True
        told = speaks[texts]
        runs, owner = runs[told], keys[texts[told]]
        order = np.lexsort((owner, runs))
        runs, owner = runs[order], owner[order]
        at = cuts(runs)
        yield packed_rows(bucket_of(runs[at[:-1]] << np.uint64(1), buckets), _SENT, owner[at[:-1]], runs[at[:-1]], np.diff(at))
        # The other texts of a run that this task has met several times needn't ask whether it is shared.
        sure = np.ones(len(runs), bool)
        sure[at[:-1]] = False
        runs, owner = runs[sure], owner[sure]
        order = np.argsort(to := id_bucket(owner, buckets), kind="stable")
        yield packed_rows(to[order], _SENT, owner[order], runs[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, texts = [], 0, 0
        for batch in batches:
            ids, slots, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2, 3))
            for at, part in slices(flat_texts(batch.column(1))):
                runs, text, sizes, prints = _run_sets(part, width)
                parts.append((runs, text + texts, *(x[at:at + len(part)] for x in (ids, slots, marks)), sizes, prints))
                held, texts = held + len(runs), texts + len(part)
                if held >= _FLUSH_RUNS:
                    yield from flush(parts)
                    parts, held, texts = [], 0, 0
        if parts:
            yield from flush(parts)

    return run


def _keep_shared(buckets: int, frequent: int):
    """Runs that several texts have, for each text; what is known of texts passes through; bucket -1 has frequent runs."""
    def run(sent: pa.Table) -> pa.Table:
        columns = {c: sent[c].to_pylist() for c in _SENT.names}
        out = [{"bucket": b, "ids": i, "runs": r, "sizes": s, "prints": p, "keys": k, "marks": m}
               for b, i, r, n, s, p, k, m in zip(*columns.values()) if n is None]
        asked = sent.filter(pc.is_valid(sent["counts"]))
        ids, runs, counts = unpacked(asked["ids"]), unpacked(asked["runs"], np.uint64), unpacked(asked["counts"])
        order = np.argsort(runs, kind="stable")
        at = cuts(runs[order])
        total = np.add.reduceat(counts[order], at[:-1]) if len(runs) else counts
        often = runs[order][at[:-1]][total >= frequent]
        shared = order[np.repeat(total > 1, np.diff(at))]
        to = id_bucket(ids[shared], buckets)
        shared, to = shared[by := np.argsort(to, kind="stable")], to[by]
        return pa.Table.from_batches([pa.RecordBatch.from_pylist(out, _SHARED), packed_rows(to, _SHARED, ids[shared], runs[shared]),
                                      packed_rows(np.full(len(often), -1), _SHARED, often.view(np.int64), often)])

    return run


def _list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield pa.record_batch([pa.array(unpacked(table[c])) for c in ("ids", "sizes", "prints", "keys", "marks")],
                              ["id", "size", "print", "key", "mark"])


def _repeated_slots(rows: DataFrame) -> np.ndarray:
    """For each slot that ids are hashed to, whether it has an id of several rows."""
    slots = rows.groupBy("id", "slot").count().where("count > 1").select("slot").distinct().toArrow()["slot"].to_numpy()
    repeated = np.zeros(_ID_SLOTS, bool)
    repeated[slots] = True
    return repeated


def _order_sets(often: np.ndarray, percent: int):
    """Each text's shared runs in global order, for texts that can have a partner."""
    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        order = np.argsort(texts["id"].to_numpy())
        ids, sizes = texts["id"].to_numpy()[order], texts["size"].to_numpy()[order]
        owner, runs = unpacked(shared["ids"]), unpacked(shared["runs"], np.uint64)
        place = np.minimum(np.searchsorted(ids, owner), max(len(ids) - 1, 0))
        known = ids[place] == owner if len(ids) else np.zeros(len(owner), bool)
        place, runs = place[known], runs[known]
        runs = np.where(np.isin(runs, often), runs | _LAST, runs)
        order = np.lexsort((runs, place))
        place, runs = place[order], runs[order]
        # A text that several tasks have met comes with its runs from each.
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (place[1:] != place[:-1])
        place, runs = place[new], runs[new]
        first = np.searchsorted(place, np.arange(len(ids) + 1))
        able = np.flatnonzero((np.diff(first) * 100 >= percent * sizes) & (sizes > 0))
        return pa.table({"id": pa.array(ids[able]), "size": pa.array(sizes[able]), "n_runs": pa.array(np.diff(first)[able]),
                         "runs": pa.array([runs[first[i]:first[i + 1]].tobytes() for i in able], pa.binary())})

    return run


def _first_runs(buckets: int, percent: int):
    """The runs of each set of which a similar set must share one; runs that no other set has come first of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, lengths = (batch.column(c).to_numpy() for c in range(3))
            needed = overlap_needed(sizes, -(-percent * sizes // 100), percent)
            runs, owner = [], []
            for i, packed, keep in zip(ids, batch.column(3).to_pylist(), lengths - needed + 1):
                runs.append(np.frombuffer(packed, np.uint64)[:max(keep, 0)])
                owner.append(np.full(len(runs[-1]), i))
            if runs:
                runs, owner = np.concatenate(runs), np.concatenate(owner)
                order = np.argsort(to := bucket_of(mixed(runs), buckets), kind="stable")
                yield packed_rows(to[order], _PREFIX, owner[order], runs[order])

    return run


def _gather(prefixes: pa.Table) -> pa.Table:
    """Ties every text to the smallest id that shares one of its first runs."""
    ids, runs = unpacked(prefixes["ids"]), unpacked(prefixes["runs"], np.uint64)
    order = np.lexsort((ids, runs))
    ids, runs = ids[order], runs[order]
    at = cuts(runs)
    hub = np.repeat(ids[at[:-1]], np.diff(at))
    several = np.repeat(np.diff(at) > 1, np.diff(at))
    order = np.lexsort((ids[several], hub[several]))
    hub, ids = hub[several][order], ids[several][order]
    new = np.ones(len(hub), bool)
    new[1:] = (hub[1:] != hub[:-1]) | (ids[1:] != ids[:-1])
    return pa.table({"hub": pa.array(hub[new]), "id": pa.array(ids[new])})


def _link(percent: int):
    """Links enough to connect all similar texts of each cell."""
    def run(rows: pa.Table) -> pa.Table:
        ids, sizes, lengths, hubs = (rows[c].to_numpy() for c in ("id", "size", "n_runs", "hub"))
        _, group = np.unique(np.column_stack([hubs, rows["low"].to_numpy(), rows["high"].to_numpy()]), axis=0, return_inverse=True)
        tokens = np.concatenate([np.frombuffer(x, np.uint64) for x in rows["runs"].to_pylist()])
        tree = PrefixTree(tokens, np.concatenate([[0], np.cumsum(lengths)]), sizes, group.ravel())
        # All texts similar to a cell's smallest are connected through it, so only the others are compared with the rest.
        a, b = tree.similar(np.flatnonzero(ids == hubs), percent)
        done = ids == hubs
        done[b] = True
        c, d = tree.similar(np.flatnonzero(~done), percent)
        a, b = ids[np.concatenate([a, c])], ids[np.concatenate([b, d])]
        known, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        a, b = place[:len(a)], place[len(a):]
        label, before = np.arange(len(known)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
            label = label[label]
        return pa.table({"a": pa.array(known), "b": pa.array(known[label])})

    return run


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Each row's id, size of its set, hash of its text (``mark``), group and the smallest id in the group.

    Texts without words have no group.
    """
    spark = docs.sparkSession
    chars = text_size(docs, text_col)
    buckets = buckets_for(chars, _BUCKET_CHARS)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(_ID_SLOTS))).withColumn("mark", F.xxhash64("text"))
    # At most chars / 2 runs exist, so at most 2**21 can be as frequent as this.
    frequent = max(32, chars >> 22)
    shared = written(spark, rows.mapInArrow(_send_runs(width, buckets, _repeated_slots(rows)), _ddl(_SENT)).groupBy("bucket")
                     .applyInArrow(_keep_shared(buckets, frequent), _ddl(_SHARED)), "shared-runs")
    often = np.unique(unpacked(shared.where("bucket = -1").select("runs").toArrow()["runs"], np.uint64))

    texts = written(spark, shared.where("prints IS NOT NULL").mapInArrow(
        _list_texts, "id long, size long, print long, key long, mark long"), "texts")
    copies = written(spark, texts.where("size > 0").groupBy("print").agg(
        F.min("key").alias("key"), F.min("id").alias("id"), F.min("size").alias("size")), "copies")
    first = copies.select(F.col("key").alias("id"), "size")
    sets = written(spark, (
        first.groupBy(id_bucket_column("id", buckets).alias("bucket"))
        .cogroup(shared.where("prints IS NULL AND bucket >= 0").select("bucket", "ids", "runs").groupBy("bucket"))
        .applyInArrow(_order_sets(often, percent), "id long, size long, n_runs long, runs binary")), "sets")
    gathered = written(spark, (
        sets.mapInArrow(_first_runs(buckets, percent), _ddl(_PREFIX)).groupBy("bucket")
        .applyInArrow(_gather, "hub long, id long").distinct()), "gathered")

    # A hub with many texts is cut into blocks, and each pair of blocks is a cell that fits in memory.
    members = gathered.join(sets.select("id", "n_runs"), "id")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_runs") / _TREE_RUNS).alias("blocks"))
    total = members.agg(F.sum("n_runs")).first()[0] or 0
    members = gathered.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    own = F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    cells = (members.select("hub", "id", "blocks", F.explode(own).alias("block"))
             .select("hub", "id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
             .select("hub", "id", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")).distinct())
    cell = F.pmod(F.xxhash64("hub", "low", "high"), F.lit(buckets_for(total, _TREE_RUNS)))
    links = cells.join(sets, "id").groupBy(cell.alias("cell")).applyInArrow(_link(percent), "a long, b long")
    component = connected_components(links, lambda df: written(docs.sparkSession, df, "links")).toDF("key", "joined")
    joined = copies.join(component, "key", "left").select("print", "id", F.coalesce("joined", "key").alias("group"))
    known = joined.join(joined.groupBy("group").agg(F.min("id").alias("component")), "group").select("print", "group", "component")
    return texts.join(known, "print", "left").select("id", "size", "mark", "group", F.coalesce("component", "id").alias("component"))


def group_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                        percent: int = 75) -> DataFrame:
    """Groups of texts that are linked, directly or through others, by similar sets of word runs.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A text's set holds its distinct runs of ``width`` words; a shorter text
    is one run.  Two texts are linked if their sets' Jaccard similarity is at
    least ``percent`` / 100.

    Returns, for each row, the id, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id in the group.  A text without words is
    linked with nothing.  Rows that share an id, or have none, are compared each by
    its own words; a missing id counts as the smallest.  Other input columns are
    ignored.
    """
    result = _grouped(docs, id_col, text_col, width, percent)
    return result.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), F.col("size").alias("n_shingles"),
                         F.when(F.col("component") != NO_ID, F.col("component")).alias("component_id"))


def first_of_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                           percent: int = 75) -> DataFrame:
    """One row of each group that ``group_similar_texts`` finds, with all its columns; texts without words all stay.

    The smallest id stays, a missing one before all others; among rows with that
    id, hashes of the text and then of the whole row decide.
    """
    rows = _grouped(docs, id_col, text_col, width, percent)
    first = (rows.where("size > 0").groupBy("group").agg(F.min(F.struct("id", "mark")).alias("first"))
             .select("first.*", F.lit(1).alias("__most")))
    wordless = rows.where("size = 0").select("id", "mark", F.lit(None).cast("int")).distinct()
    named = docs.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)), "__mark": F.xxhash64(text_col)})
    same = Window.partitionBy("__id", "__mark").orderBy(F.xxhash64(*docs.columns))
    return (named.join(first.union(wordless).toDF("__id", "__mark", "__most"), ["__id", "__mark"])
            .withColumn("__place", F.row_number().over(same)).where("__most IS NULL OR __place <= __most").select(docs.columns))
