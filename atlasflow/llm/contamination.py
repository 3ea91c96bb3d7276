"""Finding benchmark texts in a corpus with suffix arrays.

Every task builds suffix arrays over shards of its documents.  The suffixes of
all benchmark items are then narrowed down in each array word by word, which
yields how far each matches verbatim and where.  Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasflow.llm.packing import spread
from atlasflow.llm.text_arrays import (
    ALPHANUMERIC, LOWER_ASCII, Texts, byte_hashes, flat_texts, slices, split_words, window_starts,
)

_SHARD_BYTES = 3 << 20
_FOUND = ("struct<n_words: long, longest: long, spans: array<struct<first_word: long, n_words: long>>, "
          "items: array<string>>")
_SPAN = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])


class Items(NamedTuple):
    """A block of benchmark items: their words' hashes end to end, and the windows to look for."""

    names: list[str | None]
    words: np.ndarray
    item_of: np.ndarray
    ends: np.ndarray
    window: np.ndarray  # words of the window that begins at each word; 0 for none


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, never 0, and each text's first."""
    lowered = Texts(LOWER_ASCII[texts.data], texts.offsets)
    words = split_words(lowered, ALPHANUMERIC)
    return np.maximum(byte_hashes(lowered.data, words.starts, words.ends), np.uint64(1)), words.first


def items_of(names: list[str | None], texts: pa.Array, width: int) -> Items:
    words, first = _word_hashes(flat_texts(texts))
    starts, ends = window_starts(first, width, short_too=True)
    window = np.zeros(len(words), np.int64)
    window[starts] = ends - starts
    counts = np.diff(first)
    return Items(names, words, np.repeat(np.arange(len(names)), counts), np.repeat(first[1:], counts), window)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` ordered by the ``depth`` words that follow, or more."""
    _, ranks = np.unique(words, return_inverse=True)
    order, reach = None, 1
    while order is None or reach < depth:
        ranks = ranks + 1
        bits = int(ranks.max()).bit_length()
        key = np.zeros(len(words), np.int64)
        parts = min(63 // bits, -(-depth // reach))
        for part in range(parts):
            shift = part * reach
            key <<= bits
            if shift < len(words):
                key[:len(words) - shift] |= ranks[shift:]
        order = np.argsort(key)
        ranked = key[order]
        new = np.ones(len(order), np.int64)
        new[0] = 0
        new[1:] = ranked[1:] != ranked[:-1]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(new)
        reach *= max(parts, 1)
        if ranks[order[-1]] == len(order) - 1:
            break
    return order


def _narrowed(column, low: np.ndarray, high: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search in each range for the part whose next word is the given one."""
    bounds = []
    for right in (False, True):
        a, b = low.copy(), high.copy()
        while len(left := np.flatnonzero(a < b)):
            middle = (a[left] + b[left]) >> 1
            seen = column(middle)
            below = seen <= words[left] if right else seen < words[left]
            a[left[below]] = middle[below] + 1
            b[left[~below]] = middle[~below]
        bounds.append(a)
    return bounds[0], bounds[1]


def _matches(words: np.ndarray, first: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Positions, lengths and items of all windows found, and each text's longest match."""
    texts = len(first) - 1
    longest = np.zeros(texts, np.int64)
    nothing = np.zeros(0, np.int64)
    if not len(words) or not len(items.words):
        return nothing, nothing, nothing, longest
    text_of = np.repeat(np.arange(texts), np.diff(first))
    # A 0 after each text keeps matches from running on into the next.
    at = np.arange(len(words)) + text_of
    depth = int((items.ends - np.arange(len(items.ends))).max())
    laid = np.zeros(len(words) + texts + depth, np.uint64)
    laid[at] = words
    text_at = np.repeat(np.arange(texts), np.diff(first) + 1)
    order = suffix_array(laid[:len(words) + texts], depth)
    alive = np.arange(len(items.words))
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(order))
    found = []
    for reach in range(depth):
        inside = alive + reach < items.ends[alive]
        alive, low, high = alive[inside], low[inside], high[inside]
        low, high = _narrowed(lambda i: laid[order[i] + reach], low, high, items.words[alive + reach])
        some = low < high
        alive, low, high = alive[some], low[some], high[some]
        if not len(alive):
            break
        deep = (items.window[alive] > 0) & (items.window[alive] <= reach + 1)
        complete = items.window[alive] == reach + 1
        if deep.any():
            place, _ = spread(low[deep], high[deep])
            np.maximum.at(longest, text_at[order[place]], reach + 1)
        if complete.any():
            place, of = spread(low[complete], high[complete])
            position = order[place]
            found.append((position - text_at[position], np.full(len(place), reach + 1),
                          items.item_of[alive[complete]][of]))
    if not found:
        return nothing, nothing, nothing, longest
    return *(np.concatenate(c) for c in zip(*found)), longest


def _reported(words: np.ndarray, first: np.ndarray, items: Items) -> pa.StructArray:
    texts = len(first) - 1
    starts, lengths, of, longest = _matches(words, first, items)
    text_of = np.searchsorted(first, starts, "right") - 1
    steps = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + lengths, minlength=len(words) + 1)
    hit = np.zeros(len(words) + 2, bool)
    hit[1:-1] = np.cumsum(steps)[:-1] > 0
    edges = first[1:-1] + 1
    begins = hit[1:] & ~hit[:-1]
    begins[edges - 1] |= hit[edges]  # spans don't run on into the next text
    ends = hit[:-1] & ~hit[1:]
    ends[edges - 1] |= hit[edges - 1]
    begins, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
    span_text = np.searchsorted(first, begins, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begins - first[span_text]), pa.array(ends - begins)], fields=list(_SPAN))
    pairs = np.unique(text_of * len(items.names) + of)
    pair_text = pairs // max(len(items.names), 1)
    names = pa.array(items.names, pa.string()).take(pa.array(pairs % max(len(items.names), 1)))
    upto = np.arange(texts + 1)
    return pa.StructArray.from_arrays([
        pa.array(np.diff(first)), pa.array(longest),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(span_text, upto), pa.int32()), spans),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(pair_text, upto), pa.int32()), names),
    ], ["n_words", "longest", "spans", "items"])


def _finder(items: Items):
    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shards = [_reported(*_word_hashes(texts), items) for _, texts in slices(flat_texts(batch), _SHARD_BYTES)]
            yield pa.concat_arrays(shards) if shards else _reported(np.zeros(0, np.uint64), np.zeros(1, np.int64), items)

    return find


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, width: int, block_chars: int) -> list[Items]:
    """The benchmark in blocks of about ``block_chars`` characters, small enough to send to every task."""
    total = benchmark.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    out = []
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        out.append(items_of(part["id"].to_pylist(), part["text"].combine_chunks(), width))
    return out


def _covered(spans: Column) -> Column:
    """Words that sorted, perhaps overlapping spans cover."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("reach")),
        lambda a, s: F.struct(
            (a.words + F.greatest(F.lit(0), s.first_word + s.n_words - F.greatest(a.reach, s.first_word))).alias("words"),
            F.greatest(a.reach, s.first_word + s.n_words).alias("reach")), lambda a: a.words)


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                           item_text_col: str = "text", width: int = 10, block_chars: int = 16_000_000,
                           result: str = "leak") -> DataFrame:
    """Add a column that tells where each document repeats the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    in lower case.  Every ``width`` consecutive words of an item are a window;
    a shorter item, if it has words, is one window.  The benchmark is searched
    for in blocks of ``block_chars`` characters, each of which is sent to all
    tasks, however large it is as a whole.

    The struct column ``result`` (which replaces one of the same name) holds
    ``n_words``; ``n_hit``, the words inside any window found; ``longest``, the
    words of the longest verbatim match that has a window's length; ``spans``,
    where the hits are, as sorted (first_word, n_words); and ``items``, the
    sorted distinct ids, as strings, of the items found.  A null text has no
    words; an item without an id counts for the hits but isn't listed.
    """
    blocks = benchmark_blocks(benchmark, item_id_col, item_text_col, width, block_chars)
    found = [f"__found_{k}" for k in range(len(blocks))]
    out = docs.withColumns({c: _finder(items)(F.col(text_col)) for c, items in zip(found, blocks)})
    spans = F.array_sort(F.flatten(F.array(*(F.col(c).spans for c in found))))
    items = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*(F.col(c)["items"] for c in found))))))
    return out.withColumn(result, F.struct(
        F.col(found[0]).n_words.alias("n_words"), _covered(spans).alias("n_hit"),
        (F.greatest(*(F.col(c).longest for c in found)) if len(found) > 1 else F.col(found[0]).longest).alias("longest"),
        spans.alias("spans"), items.alias("items"))).drop(*found)
