"""Arrow text columns as flat arrays: splitting into words and hashing words and word windows.

Everything works on whole slices of documents at once.  A polynomial
(Rabin-Karp) hash modulo 2**64 is taken from running sums, so the hash of any
word, line or window costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 19
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ANY_BYTE = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((ANY_BYTE >= 65) & (ANY_BYTE <= 90), ANY_BYTE + 32, ANY_BYTE).astype(np.uint8)
#: Bytes of words that white space separates.
NOT_SPACE = ~np.isin(ANY_BYTE, np.frombuffer(WHITE_SPACE, np.uint8))
#: Bytes of words of letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = ((ANY_BYTE >= 48) & (ANY_BYTE <= 57)) | ((ANY_BYTE >= 97) & (ANY_BYTE <= 122)) | (ANY_BYTE >= 128)


class Texts(NamedTuple):
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of some texts in order; text i has the words ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def flat_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """An Arrow string column as flat bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(texts: Texts, max_bytes: int = _SLICE_BYTES, max_texts: int = 4096) -> Iterator[tuple[int, Texts]]:
    """Up to ``max_texts`` consecutive texts of ``max_bytes`` together, or one longer text, with the first one's index."""
    at, n = 0, len(texts)
    while at < n:
        to = int(np.searchsorted(texts.offsets, texts.offsets[at] + max_bytes, "right")) - 1
        to = min(max(to, at + 1), at + max_texts, n)
        low, high = texts.offsets[at], texts.offsets[to]
        yield at, Texts(texts.data[low:high], texts.offsets[at:to + 1] - low)
        at = to


def split_words(texts: Texts, word_bytes: np.ndarray) -> Words:
    """Longest runs of bytes that ``word_bytes`` (256 booleans) allows, none across two texts."""
    inside = np.zeros(len(texts.data) + 1, bool)
    np.take(word_bytes, texts.data, out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edges = texts.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def split_lines(texts: Texts) -> Words:
    """Every text's lines without their newlines; a text without any is one line."""
    newlines = np.flatnonzero(texts.data == 10)
    first = np.searchsorted(newlines, texts.offsets) + np.arange(len(texts.offsets))
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    inner = np.ones(first[-1], bool)
    inner[first[:-1]] = False
    starts[first[:-1]], starts[inner] = texts.offsets[:-1], newlines + 1
    inner[:] = True
    inner[first[1:] - 1] = False
    ends[first[1:] - 1], ends[inner] = texts.offsets[1:], newlines
    return Words(starts, ends, first)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended when a longer input comes."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, int(n - 1).bit_length())
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans from ``starts`` to ``ends``."""
    return _span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_POWERS)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences of word hashes from ``starts`` to ``ends``."""
    return _span_hashes(hashes, starts, ends, _WORD_POWERS)


def window_starts(first: np.ndarray, width: int, short_too: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every run of ``width`` words within one text.

    With ``short_too``, a text of fewer words, but not none, is one window.
    """
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)
    starts = np.arange(len(ends))
    whole = starts + width <= ends
    if short_too:
        whole |= (starts == np.repeat(first[:-1], counts)) & (np.repeat(counts, counts) < width)
    starts = starts[whole]
    return starts, np.minimum(starts + width, ends[whole])


def kept_parts(texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray,
               joint: int) -> Texts:
    """Each text's parts marked in ``keep``, joined by the byte ``joint``.

    Part i is ``data[starts[i]:ends[i]]``; text t has the parts ``first[t]`` to
    ``first[t + 1]``, which at least one byte separates.
    """
    seen = np.concatenate([[0], np.cumsum(keep)])
    kept = np.flatnonzero(keep)
    more = seen[kept + 1] < np.repeat(seen[first[1:]], np.diff(first))[kept]  # another kept part follows in the text
    steps = np.zeros(len(texts.data) + 2, np.int8)
    np.add.at(steps, starts[kept], 1)  # an empty part may begin where the next text does
    np.subtract.at(steps, ends[kept] + more, 1)
    data = texts.data.copy()
    data[ends[kept][more]] = joint
    taken = np.cumsum(steps[:len(data)], dtype=np.int8) > 0
    lengths = np.concatenate([[0], np.cumsum(taken)])
    return Texts(data[taken], lengths[texts.offsets])


def to_arrow(texts: Texts) -> pa.Array:
    """Flat bytes as an Arrow string column."""
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(texts.offsets.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(texts.data)))
