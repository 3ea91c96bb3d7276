"""Phrases whose words stand together more often than their parts would by chance, for each language.

Running polynomial sums give a Rabin-Karp fingerprint of every run of up to a few
words.  Only fingerprints, counts and pointers to a text with the run are
shuffled.  Runs that turn out to be frequent are then read from the texts they
point to; all others are never turned into strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atlasflow.llm.packing import bucket_of, buckets_for, cuts, from_planes, text_size, to_planes, unpacked, written
from atlasflow.llm.text_arrays import ANY_BYTE, LOWER_ASCII, Texts, byte_hashes, flat_texts, mixed, slices, split_words, window_hashes

_BREAKS = np.isin(ANY_BYTE, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_WORD_BYTES = ~(_BREAKS | np.isin(ANY_BYTE, np.frombuffer(b" \t", np.uint8)))
_FLUSH_WORDS = 1 << 19
_BUCKET_CHARS = 4_000_000
_CHECK_SHIFT = np.uint64(48)
_COUNT = np.uint64((1 << 48) - 1)
_CHECK_BASE = 0xA24BAED4963EE407
_PACKED = "bucket int, prints binary, tallies binary, texts binary, keys binary"


class Runs(NamedTuple):
    """Runs of words: fingerprint, tally (a 16-bit check above a 48-bit count), text, first word and length."""

    prints: np.ndarray
    tallies: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    length: np.ndarray


def word_runs(texts: Texts, languages: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, Runs]:
    """Starts and ends of all words in lower-cased ``texts``, and all runs of up to ``longest`` words within a piece.

    Each text also has one run of no words, which counts its words.
    """
    words = split_words(texts, _WORD_BYTES)
    hashes, of = byte_hashes(texts.data, words.starts, words.ends), words.text_of()
    piece = np.cumsum(_BREAKS[texts.data], dtype=np.int32)[words.starts] if len(of) else np.zeros(0, np.int32)
    everything = np.arange(len(texts))
    found = [Runs(mixed(languages), np.diff(words.first).astype(np.uint64), everything, words.first[:-1], np.zeros(len(texts), np.int8))]
    for length in range(1, longest + 1):
        first = np.arange(max(len(of) - length + 1, 0))
        last = first + length - 1
        first = first[(piece[first] == piece[last]) & (of[first] == of[last])]
        # The check is another sum over the same words: runs with equal fingerprints are still told apart by it.
        check = sum(hashes[first + k] * np.uint64(pow(_CHECK_BASE, k + 1, 1 << 64)) for k in range(length))
        text = of[first]
        found.append(Runs(mixed(window_hashes(hashes, first, first + length) ^ languages[text]),
                          (check >> _CHECK_SHIFT << _CHECK_SHIFT) + np.uint64(1), text, first, np.full(len(first), length, np.int8)))
    return words.starts, words.ends, Runs(*map(np.concatenate, zip(*found)))


def equal_runs(prints: np.ndarray, tallies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal runs stand together, by rising fingerprint, and where each group of them begins, with the end."""
    order = np.argsort(prints)
    checks = tallies[order] >> _CHECK_SHIFT
    same = prints[order][1:] == prints[order][:-1]
    if (same & (checks[1:] != checks[:-1])).any():
        order = np.lexsort((tallies >> _CHECK_SHIFT, prints))
        checks = tallies[order] >> _CHECK_SHIFT
    at = np.flatnonzero((prints[order][1:] != prints[order][:-1]) | (checks[1:] != checks[:-1])) + 1
    return order, np.concatenate([[0], at, [len(order)]]) if len(order) else np.zeros(1, np.int64)


def _summed(tallies: np.ndarray, order: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One tally for each group: its check and the sum of its counts."""
    tallies = tallies[order]
    return (tallies[at[:-1]] & ~_COUNT) + np.add.reduceat(tallies & _COUNT, at[:-1])


def _count_runs(longest: int, buckets: int):
    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("prints", "tallies", "texts", "keys"))])

    def packed(parts: list, keys: list) -> pa.RecordBatch:
        prints, tallies, texts = map(np.concatenate, zip(*parts))
        keys = np.concatenate(keys)
        order, at = equal_runs(prints, tallies)
        tallies, order = _summed(tallies, order, at), order[at[:-1]]
        prints, texts = prints[order], texts[order]
        to, rows = bucket_of(prints, buckets), []
        edges = cuts(to)
        for low, high in zip(edges[:-1], edges[1:]):
            # A row brings the keys of the texts it points to, so that a pointer is a small number.
            used = np.zeros(len(keys), bool)
            used[texts[low:high]] = True
            rows.append({"bucket": int(to[low]), "prints": to_planes(prints[low:high]), "tallies": to_planes(tallies[low:high]),
                         "texts": to_planes((np.cumsum(used) - 1)[texts[low:high]]), "keys": to_planes(keys[used])})
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, keys, held, seen = [], [], 0, 0
        for batch in batches:
            languages, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("language", "key"))
            for at, part in slices(flat_texts(batch["text"])):
                to = at + len(part)
                starts, _, runs = word_runs(Texts(LOWER_ASCII[part.data], part.offsets), languages[at:to].view(np.uint64), longest)
                parts.append((runs.prints, runs.tallies, (runs.texts + seen).astype(np.int32)))
                keys.append(own[at:to])
                held, seen = held + len(starts), seen + len(part)
                if held >= _FLUSH_WORDS:
                    yield packed(parts, keys)
                    parts, keys, held, seen = [], [], 0, 0
        if parts:
            yield packed(parts, keys)

    return run


def _frequent_runs(least: int):
    def run(rows: pa.Table) -> pa.Table:
        prints, tallies = unpacked(rows["prints"], np.uint64), unpacked(rows["tallies"], np.uint64)
        keys = np.concatenate([from_planes(k)[from_planes(t)] for k, t in zip(rows["keys"].to_pylist(), rows["texts"].to_pylist())])
        order, at = equal_runs(prints, tallies)
        total = _summed(tallies, order, at)
        often = (total & _COUNT) >= least
        # Runs choose the text with the smallest key, so that few texts have to be read again.
        key = np.minimum.reduceat(keys[order], at[:-1])[often]
        return pa.table({"key": key, "print": prints[order[at[:-1]]][often].view(np.int64), "tally": total[often].view(np.int64)})

    return run


def _read_runs(longest: int):
    """Each wanted run as a string of words, read from a text that it points to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names = batch["language"].to_numpy(zero_copy_only=False).view(np.uint64), batch["lang"]
            wanted = batch["runs"]
            ends = wanted.offsets.to_numpy()
            prints, tallies = (wanted.values.field(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("print", "tally"))
            for at, part in slices(flat_texts(batch["text"])):
                texts = Texts(LOWER_ASCII[part.data], part.offsets)
                starts, word_ends, runs = word_runs(texts, languages[at:at + len(part)], longest)
                asked = slice(ends[at], ends[at + len(part)])
                order = np.argsort(prints[asked])
                own, own_tallies = prints[asked][order], tallies[asked][order]
                place = np.minimum(np.searchsorted(own, runs.prints), max(len(own) - 1, 0))
                rows = {}
                for i in np.flatnonzero(own[place] == runs.prints) if len(own) else ():
                    for j in range(place[i], len(own)):
                        if own[j] != runs.prints[i]:
                            break
                        if j not in rows and own_tallies[j] >> _CHECK_SHIFT == runs.tallies[i] >> _CHECK_SHIFT:
                            first, length = runs.first[i], int(runs.length[i])
                            phrase = b" ".join(texts.data[starts[w]:word_ends[w]].tobytes() for w in range(first, first + length))
                            rows[j] = (names[at + int(runs.texts[i])].as_py(), phrase.decode(), length, int(own_tallies[j] & _COUNT))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows.values()) if rows else ((), (), (), ()), (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                    ["lang", "phrase", "length", "times"])

    return run


def frequent_phrases(docs: DataFrame, text_col: str = "text", language_col: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """Every run of up to ``longest`` words that a language holds at least ``least`` times: lang, phrase, length, times.

    The empty phrase stands for the words of the language.  Texts are split as in ``collocations``.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(language_col).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text_col).alias("text"), language.alias("lang")).where("text IS NOT NULL").select(
        "*", F.xxhash64("lang").alias("language"), F.xxhash64("text", "lang").alias("key"))
    buckets = buckets_for(text_size(docs, text_col), _BUCKET_CHARS)
    found = written(spark, texts.select("text", "language", "key").mapInArrow(_count_runs(longest, buckets), _PACKED)
                    .groupBy("bucket").applyInArrow(_frequent_runs(least), "key long, print long, tally long"), "frequent-runs")
    wanted = written(spark, found.groupBy("key").agg(F.collect_list(F.struct("print", "tally")).alias("runs")), "run-pointers")
    read = texts.join(wanted, "key").select("text", "lang", "language", "runs").mapInArrow(
        _read_runs(longest), "lang string, phrase string, length int, times long")
    return written(spark, read.distinct(), "phrases")  # copies of a text bring the same phrases


def _words(first: str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def collocations(docs: DataFrame, text_col: str = "text", language_col: str = "lang", longest: int = 3, least: int = 10,
                 covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how firmly they hold together.

    Texts are lower-cased (A-Z), split into pieces at ``. , ; : ! ?`` and line
    breaks, and pieces into words at blanks and tabs.  A phrase that occurs
    ``a`` times, at least ``least``, can be cut into two parts that occur ``l``
    and ``r`` times.  Its score is 1000000 * a * a / (l * r), rounded down, at the
    cut with the lowest one (the first of equal ones).  A phrase is left out if a
    longer one holds it and makes up ``covered_percent`` of its occurrences.

    Null and empty texts have no words, and rows without a language are put under
    ``und``.  Repeated rows count each time.  Counts are exact, unless two
    different runs agree in all 80 bits of fingerprint and check.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score.  Other input columns are ignored.
    """
    phrases = frequent_phrases(docs, text_col, language_col, longest, least)
    counts = phrases.select(F.col("lang").alias("in"), F.col("phrase").alias("part"), F.col("times"))
    candidates = phrases.where("length > 1").select("lang", "phrase", "length", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    inner = F.expr("flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1), "
                   f"at -> {_words('at', 'size')})))")
    covers = (candidates.where("length > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = candidates.join(covers, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {covered_percent} * a")
    parts = kept.select("lang", "phrase", "a", "words", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr(_words("1", "cut")).alias("left"), F.expr(_words("cut + 1", "length - cut")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.withColumnRenamed("times", count), (F.col("in") == F.col("lang")) & (F.col("part") == F.col(side))).drop("in", "part")
    large = "CAST({} AS DECIMAL(19, 0))".format
    score = f"CAST(1000000 AS DECIMAL(38, 0)) * {large('a')} * {large('a')} DIV ({large('l')} * {large('r')})"
    scored = (parts.select("lang", "phrase", "a", F.struct(F.expr(score).alias("score"), "cut", "l", "r").alias("at"))
              .groupBy("lang", "phrase", "a").agg(F.min("at").alias("at")).select("lang", "phrase", "a", "at.l", "at.r", "at.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = phrases.where("length = 0").select("lang", F.col("times").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
