"""Identify languages from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of all its three- and four-byte sequences; a
linear softmax turns that into a probability for each language.  Both are trained by
stochastic gradient descent in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.llm.sampling import sample_per_label
from pagegraph.llm.words import Chunk, chunks

#: Binary logarithm of the number of embeddings, and their width.
HASH_BITS, WIDTH = 15, 12
NO_LANGUAGE = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Digits, punctuation and white space all count as one space.
_LOWER[:65] = _LOWER[91:97] = _LOWER[123:128] = 32
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


class LanguageModel(NamedTuple):
    """``scores``: what each subword adds to each language; ``least``: the probability below which an answer is doubtful."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    least: float


def subwords(chunk: Chunk) -> list[np.ndarray]:
    """For each document of a chunk, the embedding numbers of its subwords."""
    data = _LOWER[chunk.data]
    hashed = []
    for size in (3, 4):
        n = max(0, len(data) - size + 1)
        total = np.full(n, size, np.uint32)
        for k in range(size):
            total += data[k : k + n] * _FACTORS[k]
            total ^= total >> np.uint32(15)
        hashed.append((total * _FACTORS[0]) >> np.uint32(32 - HASH_BITS))
    bounds = list(zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()))
    return [np.concatenate([h[a : max(a, b - size + 1)] for size, h in zip((3, 4), hashed)]) for a, b in bounds]


def train(texts: list[str], languages: list[str], epochs: int = 8, rate: float = 0.5, seed: int = 3) -> LanguageModel:
    """Fit the model; every tenth text is left out and calibrates ``least``, which 99 in 100 right answers reach."""
    names = sorted(set(languages))
    features = [np.unique(s, return_counts=True) for chunk in chunks(pa.array(texts, pa.string())) for s in subwords(chunk)]
    features = [(idx, (n / max(1, n.sum())).astype(np.float32)) for idx, n in features]
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << HASH_BITS, WIDTH)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    held = range(0, len(texts), 10) if len(texts) >= 100 else range(0)
    learned = [k for k in range(len(texts)) if k not in held]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(learned):
            idx, share = features[k]
            mean = share @ embeddings[idx]
            slope = softmax(mean @ weights + bias)
            slope[names.index(languages[k])] -= 1
            back = weights @ slope
            weights -= step * np.outer(mean, slope)
            bias -= step * 0.1 * slope
            embeddings[idx] -= step * len(idx) ** 0.5 * np.outer(share, back)
    scores = embeddings @ weights
    sure = [p.max() for k in held if (p := softmax(features[k][1] @ scores[features[k][0]] + bias)).argmax() == names.index(languages[k])]
    return LanguageModel(names, scores, bias, float(np.quantile(sure, 0.01)) if sure else 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 400) -> LanguageModel:
    """Train on at most about ``per_language`` labelled documents of each language.

    Rows with a null label or text take no part.  Without any labelled row the model
    knows no language and answers ``und``.
    """
    sample = sample_per_label(docs, text_col, label_col, per_language)
    return train([r[0] for r in sample], [r[1] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability) and ``doubtful`` (below the calibrated least).

    Texts that are null or have no letter are ``und`` with score 0, and doubtful.  All
    columns are kept, or only ``columns``; those with the names of results are replaced.
    Rows may repeat.
    """
    docs = docs.drop("lang_pred", "score", "doubtful")
    kept = [c for c in docs.columns if columns is None or c in columns]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("doubtful")).schema

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, scores, bias, least = shared.value
        for batch in batches:
            texts, languages, sure = batch.column(text_col), [], []
            for chunk in chunks(texts):
                letter = np.isin(chunk.data | 32, np.arange(97, 123, dtype=np.uint8))
                for row, idx in enumerate(subwords(chunk)):
                    part = letter[chunk.offsets[row] : chunk.offsets[row + 1]]
                    if not names or not part.any() and not any(map(str.isalpha, texts[chunk.first + row].as_py() or "")):
                        languages.append(NO_LANGUAGE)
                        sure.append(0.0)
                        continue
                    p = softmax(scores[idx].mean(axis=0) + bias if len(idx) else bias)
                    languages.append(names[p.argmax()])
                    sure.append(float(p.max()))
            added = [pa.array(languages, pa.string()), pa.array(sure, pa.float64()), pa.array([s < least or s == 0 for s in sure], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *added], names=schema.names)

    return docs.mapInArrow(answer, schema)
