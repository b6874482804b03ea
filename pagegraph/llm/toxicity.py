"""Score documents for toxicity from the sentences that make them toxic.

Only whole documents are labelled.  Every sentence gets a probability of its own from
the words in it, and a document is toxic unless all its sentences are harmless
(noisy-or).  Training on the documents' labels thus teaches which sentences offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.llm.sampling import sample_per_label
from pagegraph.llm.words import Chunk, chunks, mix, powers, prefix_sums

#: Binary logarithm of the number of word and word-beginning weights.
HASH_BITS = 18
#: Beginnings of words, in bytes, that have a weight beside the whole word: they carry over to other endings.
BEGINNINGS = (4, 5, 6)
#: Standard errors by which a feature's share of toxic documents must exceed that of clean ones.
LEAST_Z = 4.0

_VALUE = np.random.default_rng(29).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STOP = np.zeros(256, bool)
_STOP[[10, 33, 46, 63]] = True


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """``features`` of all words; those of sentence ``s`` begin at ``firsts[s]``; document ``d`` has sentences ``bounds[d]`` to ``bounds[d + 1]``."""

    features: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray


def sentences(chunk: Chunk) -> Sentences:
    """Sentences with a word, and the weight numbers of their words; ``begins`` has each sentence's first word's byte."""
    data = chunk.data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _LETTER[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[chunk.offsets] = inside[chunk.offsets]
    end = np.zeros(len(inside), bool)
    end[1:] = inside[:-1] & (begin[1:] | ~inside[1:])
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end)
    sums, inverse = prefix_sums(data, _VALUE), powers(len(data) + 1)[1]
    columns = [mix((sums[ends] - sums[begins]) * inverse[begins])]
    columns += [mix((sums[np.minimum(begins + n, ends)] - sums[begins]) * inverse[begins] + np.uint64(n)) for n in BEGINNINGS]
    features = (np.stack(columns, axis=1) >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_STOP[data], out=stops[1:])
    sentence, doc = stops[begins], np.searchsorted(chunk.offsets, begins, side="right")
    first = np.ones(len(begins), bool)
    first[1:] = (sentence[1:] != sentence[:-1]) | (doc[1:] != doc[:-1])
    firsts = np.flatnonzero(first)
    return Sentences(features, firsts, np.searchsorted(begins[firsts], chunk.offsets), begins[firsts])


def sentence_logits(found: Sentences, model: ToxicityModel) -> np.ndarray:
    """Log-odds of each sentence."""
    if not len(found.firsts):
        return np.zeros(0)
    return np.add.reduceat(model.weights[found.features].sum(axis=1, dtype=np.float64), found.firsts) + model.bias


def telling_features(docs: list[np.ndarray], toxic: np.ndarray, least: float = LEAST_Z) -> np.ndarray:
    """Mark the features that occur in toxic documents more often than chance allows, by a test of two shares."""
    counts = np.zeros((2, 1 << HASH_BITS))
    for features, label in zip(docs, toxic):
        counts[label][np.unique(features)] += 1
    n = np.maximum(1, np.bincount(toxic, minlength=2))
    share = counts.sum(axis=0) / n.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n[0] + 1 / n[1]))
    return (counts[1] / n[1] - counts[0] / n[0]) / error >= least


def train(texts: list[str], toxic: list[int], epochs: int = 30, rate: float = 0.2, batch: int = 64, seed: int = 1) -> ToxicityModel:
    """Fit sentence weights to document labels by stochastic gradient descent, with step sizes for each weight.

    Only features that tell toxic documents from others have a weight; equal texts count once.
    """
    once = dict(zip(texts, toxic))
    docs, labels, size = [], np.array(list(once.values()), np.int64), 1 << HASH_BITS
    for chunk in chunks(pa.array(list(once), pa.string())):
        found = sentences(chunk)
        last = np.append(found.firsts, len(found.features))
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            docs.append((found.features[last[a] : last[b]], np.repeat(np.arange(b - a), np.diff(last[a : b + 1])), b - a))
    telling = telling_features([f for f, _, _ in docs], labels) if docs else np.zeros(size, bool)
    docs = [(f[some], sentence[some], n) for f, sentence, n in docs for some in [telling[f].any(axis=1)]]
    weights, bias, seen, rng = telling * 1.0, -5.0, np.full(size, 1e-2), np.random.default_rng(seed)
    usable = [k for k, (_, _, n) in enumerate(docs) if n]
    for _ in range(epochs):
        order = rng.permutation(usable)
        for k in range(0, len(order), batch):
            part = order[k : k + batch]
            counts = np.array([docs[d][2] for d in part])
            features = np.concatenate([docs[d][0] for d in part])
            place = np.concatenate([docs[d][1] + first for d, first in zip(part, np.cumsum(counts) - counts)])
            owners = np.repeat(np.arange(len(part)), counts)
            logits = np.bincount(place, weights[features].sum(axis=1), len(owners)) + bias
            harmless = np.bincount(owners, np.logaddexp(0, logits), len(part))
            # The loss falls with a sentence's log-odds by its own probability, times (1 - p) / p of a toxic document.
            pull = np.where(labels[part] == 1, -np.exp(-harmless) / np.maximum(-np.expm1(-harmless), 1e-9), 1.0)
            slopes = pull[owners] / (1 + np.exp(-np.clip(logits, -50, 50)))
            slope = np.bincount(features.ravel(), np.repeat(slopes[place], features.shape[1]), size) * telling
            seen += slope**2
            weights -= rate * slope / np.sqrt(seen)
            bias -= 0.05 * float(np.clip(slopes.sum() / len(part), -1, 1))
    return ToxicityModel(weights.astype(np.float32), bias)


def fit(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", per_label: int = 2500, labels: DataFrame | None = None, id_col: str = "doc_id") -> ToxicityModel:
    """Train on at most about ``per_label`` toxic and as many clean documents; rows with a null label or text take no part.

    Labels are a column of ``docs``, or of ``labels`` under the same ``id_col``.
    """
    sample = sample_per_label(docs, text_col, label_col, per_label, labels, id_col)
    return train([r[0] for r in sample], [int(r[1]) for r in sample])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``score`` (probability of being toxic), ``predicted`` (1 from one half on) and ``offending``.

    ``offending`` lists the byte positions at which sentences of one half or more begin.
    Null texts and texts without a word score 0.  All columns are kept, or only
    ``columns``; those with the names of results are replaced.  Rows may repeat.
    """
    docs = docs.drop("score", "predicted", "offending")
    kept = [c for c in docs.columns if columns is None or c in columns]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), F.array().cast("array<long>").alias("offending")).schema

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, places = [], []
            for chunk in chunks(batch.column(text_col)):
                found = sentences(chunk)
                logits = sentence_logits(found, shared.value)
                total = np.append(0, np.cumsum(np.logaddexp(0, logits)))
                scores += (-np.expm1(total[found.bounds[:-1]] - total[found.bounds[1:]])).tolist()
                for d, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                    places.append((found.begins[a:b][logits[a:b] >= 0] - chunk.offsets[d]).tolist())
            added = [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(places, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *added], names=schema.names)

    return docs.mapInArrow(rate, schema)
