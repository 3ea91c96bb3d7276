"""Text quality by the votes of the most similar labelled texts.

A text is described by how often each pair of neighbouring bytes occurs, and
how often a word is repeated at once.  A singular value decomposition of a
labelled sample turns this into a short latent-semantic vector.  Every
document's cosine with all labelled vectors is computed exactly, in blocks; the
nearest labels then vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasflow.llm.text_arrays import NOT_SPACE, Texts, byte_hashes, flat_texts, slices, split_words

_TERMS = 1024
_BLOCK_ROWS = 1024


class LabelledVectors(NamedTuple):
    """The sample's latent vectors of length 1, their labels, and how to make such vectors."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _term_rates(texts: Texts) -> np.ndarray:
    n, data = len(texts), texts.data.astype(np.uint32)
    row = np.repeat(np.arange(n), np.diff(texts.offsets))
    pair = (data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(22)
    inside = row[1:] == row[:-1]
    counts = np.bincount(row[:-1][inside] * _TERMS + pair[inside], minlength=n * _TERMS).reshape(n, _TERMS)
    words = split_words(texts, NOT_SPACE)
    hashes, of = byte_hashes(texts.data, words.starts, words.ends), words.text_of()
    again = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=n)
    rates = np.column_stack([counts / np.maximum(np.diff(texts.offsets), 1)[:, None],
                             again / np.maximum(np.diff(words.first), 1)])
    return np.sqrt(rates).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _rates(column: pa.Array) -> pa.Array:
    rates = [_term_rates(texts) for _, texts in slices(flat_texts(column))]
    rates = np.concatenate(rates) if rates else np.zeros((0, _TERMS + 1), np.float32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rates) + 1) * (_TERMS + 1), pa.int32()), pa.array(rates.ravel()))


def fit_quality(sample: DataFrame, dimensions: int = 32) -> LabelledVectors:
    """Latent vectors of a bounded labelled sample with the columns ``text`` and ``label`` (0 or 1)."""
    rows = sample.select(F.arrow_udf(_rates, "array<float>")("text").alias("rates"), "label").toArrow()
    rates = rows["rates"].combine_chunks().flatten().to_numpy().reshape(-1, _TERMS + 1)
    mean = rates.mean(axis=0) if len(rates) else np.zeros(_TERMS + 1, np.float32)
    centred = rates - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :dimensions]
    return LabelledVectors(mean, axes, _unit(centred @ axes), rows["label"].to_numpy().astype(np.float32))


def _votes(vectors: np.ndarray, model: LabelledVectors, neighbours: int) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    scores = []
    for at in range(0, len(vectors), _BLOCK_ROWS):
        cosines = vectors[at:at + _BLOCK_ROWS] @ model.vectors.T
        k = min(neighbours, cosines.shape[1])
        nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
        # A high power lets close neighbours outvote those that merely are the next best.
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3).astype(np.float64) ** 8
        scores.append((weights * model.labels[nearest]).sum(axis=1) / weights.sum(axis=1))
    return np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)


def quality_score(text: Column | str, model: LabelledVectors, neighbours: int = 15) -> Column:
    """From 0 to 1, higher where label 1 is likelier; null and empty texts are scored as empty.

    Without any labelled text, every score is 0.5.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [_votes(_unit((_term_rates(texts) - model.mean) @ model.axes), model, neighbours)
                     for _, texts in slices(flat_texts(column))]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
