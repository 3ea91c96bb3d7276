"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled.  A document counts as toxic if any sentence
is: its score is the noisy-or of its sentences' scores, and the weights of words
are fitted to the document labels through it.  The same weights then tell which
sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasflow.llm.text_arrays import ANY_BYTE, LOWER_ASCII, Texts, byte_hashes, flat_texts, slices, split_words

_BITS = 18
_STEMS = (4, 5)
_LETTERS = ((ANY_BYTE >= 97) & (ANY_BYTE <= 122)) | (ANY_BYTE >= 128) | (ANY_BYTE == ord("'"))
_ENDS = np.isin(ANY_BYTE, np.frombuffer(b".!?\n", np.uint8))


class ToxicWords(NamedTuple):
    """Weights by the hash of a word or stem, and what a sentence without any starts from."""

    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Sentences that hold words; ``terms`` has a row for each word: the word and its stems."""

    terms: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _sentences(texts: Texts) -> Sentences:
    data = LOWER_ASCII[texts.data]
    words = split_words(Texts(data, texts.offsets), _LETTERS)
    stems = [byte_hashes(data, words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n) for n in _STEMS]
    terms = np.column_stack([byte_hashes(data, words.starts, words.ends), *stems]) >> np.uint64(64 - _BITS)
    ends_before, text = np.cumsum(_ENDS[data])[words.starts], words.text_of()
    new = np.ones(len(text), bool)
    new[1:] = (ends_before[1:] != ends_before[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1 if len(first) else first
    return Sentences(terms.astype(np.int64), np.cumsum(new) - 1, text[first], words.starts[first], words.ends[last])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _noisy_or(chances: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(of, np.log1p(-np.minimum(chances, 1 - 1e-12)), minlength=n))


def fit_toxicity(sample: DataFrame, steps: int = 100, evidence: float = 0.4) -> ToxicWords:
    """Fit the weights to a bounded labelled sample with the columns ``text`` and ``label`` (0 or 1).

    A word or stem takes part if, by a cautious estimate, at least the share
    ``evidence`` of the documents that hold it are toxic.
    """
    rows = sample.toArrow()
    texts, labels = flat_texts(rows["text"]), rows["label"].to_numpy().astype(float)
    size, bias = 1 << _BITS, -7.0
    held, toxic = np.zeros(size), np.zeros(size)
    for at, part in slices(texts):
        found = _sentences(part)
        pairs = np.unique((at + found.text[found.sentence])[:, None] * size + found.terms)
        held += np.bincount(pairs % size, minlength=size)
        toxic += np.bincount(pairs % size, labels[pairs // size], minlength=size)
    share = (toxic + 4 * labels.mean()) / (held + 4) if len(labels) else np.zeros(size)
    cautious = np.clip(share - np.sqrt(share * (1 - share) / (held + 4)), 1e-6, 1 - 1e-6)
    known = (cautious > evidence) & (held >= 3)
    weights = np.where(known, np.log(cautious / (1 - cautious)) - bias, 0.0)

    terms, sentence, text, n = [], [], [], 0
    for at, part in slices(texts):
        found = _sentences(part)
        word, which = np.nonzero(known[found.terms])
        terms.append(found.terms[word, which])
        sentence.append(found.sentence[word] + n)
        text.append(found.text + at)
        n += len(found.text)
    if not n or not known.any():
        return ToxicWords(weights.astype(np.float32), bias)
    terms, sentence, text = (np.concatenate(x) for x in (terms, sentence, text))
    seen, seen_bias = np.zeros(size), 0.0
    for _ in range(steps):  # AdaGrad on the noisy-or likelihood
        chances = _sigmoid(np.bincount(sentence, weights[terms], minlength=n) + bias)
        whole = np.clip(_noisy_or(chances, text, len(labels)), 1e-9, 1 - 1e-9)
        push = np.where(labels == 1, 1 - 1 / whole, 1.0)[text] * chances
        slope = np.bincount(terms, push[sentence], minlength=size) + 0.01 * weights
        seen += slope ** 2
        seen_bias += push.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(seen + 1e-8)
        bias -= 0.5 * push.sum() / np.sqrt(seen_bias + 1e-8)
    return ToxicWords(weights.astype(np.float32), float(bias))


def _scored(texts: Texts, model: ToxicWords, threshold: float) -> pa.StructArray:
    found = _sentences(texts)
    chances = _sigmoid(np.bincount(found.sentence, model.weights[found.terms].sum(axis=1), minlength=len(found.text)) + model.bias)
    bad = np.flatnonzero(chances >= threshold)
    quotes = [texts.data[a:b].tobytes().decode(errors="replace") for a, b in zip(found.starts[bad], found.ends[bad])]
    number = bad - np.searchsorted(found.text, found.text[bad])
    sentences = pa.StructArray.from_arrays([pa.array(number), pa.array(chances[bad]), pa.array(quotes, pa.string())],
                                           ["sentence", "score", "text"])
    lists = np.searchsorted(found.text[bad], np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays([pa.array(_noisy_or(chances, found.text, len(texts))),
                                       pa.ListArray.from_arrays(pa.array(lists, pa.int32()), sentences)], ["score", "sentences"])


def toxicity(text: Column | str, model: ToxicWords, threshold: float = 0.3) -> Column:
    """A struct of ``score``, from 0 to 1, and ``sentences``, those that reach ``threshold``.

    Each of these has its number among the text's sentences with words, its own
    score and its words.  Null and empty texts have no sentences and score 0.
    """
    @F.arrow_udf("struct<score: double, sentences: array<struct<sentence: long, score: double, text: string>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [_scored(texts, model, threshold) for _, texts in slices(flat_texts(column))]
            yield pa.concat_arrays(parts) if parts else _scored(flat_texts(column), model, threshold)

    return score(text)
