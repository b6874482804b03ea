"""Vector codes against plain comparisons with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import Row

from pagegraph.llm.queries import compressed_embeddings
from pagegraph.llm.vector_codes import compress, nearest, neighbour_lists


@pytest.mark.parametrize("k, width, spread", [(1, 3, 9), (7, 1, 3), (50, 2, 4), (256, 16, 300)])
def test_search_finds_the_first_nearest(k, width, spread):
    random = np.random.default_rng(k)
    entries, vectors = random.integers(-spread, spread, (k, width)), random.integers(-spread, spread, (900, width))
    every = ((vectors[:, None] - entries) ** 2).sum(axis=2)
    entry, distance = nearest(vectors, neighbour_lists(entries))
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def _plainly(rows, parts, size, rounds):
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    w = len(next(iter(vectors.values()))) // parts
    cut = lambda v, p: v[p * w : (p + 1) * w]
    books = [[cut(vectors[i], p) for i in sorted(vectors)[:size]] for p in range(parts)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in vectors.values():
                members.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            for k, vs in members.items():
                book[k] = [sum(x) // len(vs) for x in zip(*vs)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in vectors.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_query_against_plain_python(spark, tmp_path):
    random = np.random.default_rng(3)
    rows = [(int(i), (random.normal(size=8) / 4).tolist()) for i in random.permutation(400)]
    rows += [(900 + k, v) for k, v in enumerate([None, [], [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.25] * 8, [0.25] * 8])]
    labels = {i: None if i % 5 == 0 else i % 3 for i, _ in rows}
    frame = spark.createDataFrame([Row(vec_id=i, embedding=v, label=labels[i]) for i, v in rows], "vec_id long, embedding array<double>, label int")
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected, books = _plainly(rows, 4, 256, 4)
    whole = {}
    for i, (_, error) in expected.items():
        whole[labels[i]] = whole.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = {r.vec_id: tuple(r)[1:] for r in compressed_embeddings(spark, str(tmp_path)).collect()}
    assert found == {i: (code, error, whole[labels[i]], digest) for i, (code, error) in expected.items()}


def test_repeated_ids_clashing_names_and_no_rows(spark):
    rows = [Row(vec_id=1, embedding=[1.0, 2.0], id="x", code=0), Row(vec_id=1, embedding=[1.0, 2.0], id="x", code=0), Row(vec_id=1, embedding=[3.0, 2.0], id="y", code=0), Row(vec_id=2, embedding=[3.0], id=None, code=None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, code int")
    coded, books = compress(frame, parts=2)
    assert sorted(map(tuple, coded.collect())) == [(1, "0000", (1024 - 1706) ** 2)] * 2 + [(1, "0000", (3072 - 1706) ** 2)]
    assert books.shape == (2, 1, 1)
    coded, books = compress(frame.limit(0), parts=2)
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(Exception, match="lower the scale"):
        compress(spark.createDataFrame([(1, [1e6, 0.0])], "vec_id long, embedding array<double>"), parts=2)[0].collect()
