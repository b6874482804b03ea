"""Compress vectors to a few bytes: one index of a learned codebook for each part of a vector.

The nearest codebook entry is found by Orchard search.  Every entry has a list of all
entries by their distance from it.  From any entry, its list is followed until an entry
lies closer to the vector, and then that entry's list from its start; entries already
compared are skipped.  Once listed entries lie more than twice as far from the current
entry as the vector does, none of the rest can be closer.  All arithmetic is on integers,
so results are exact and the same on any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.session import write_table_once

#: Entries compared in one step, also to find where to start, and vectors searched together.
STEP, TOGETHER = 32, 4096
#: Integer components must stay below this, or squared distances overflow.
LARGEST = 1 << 26


class Neighbours(NamedTuple):
    """For each entry: all entries by distance from it, and those squared distances."""

    entries: np.ndarray
    order: np.ndarray
    gaps: np.ndarray


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def neighbour_lists(entries: np.ndarray) -> Neighbours:
    gaps = np.stack([_squares(entries - e) for e in entries])
    order = np.argsort(gaps, axis=1, kind="stable")
    return Neighbours(entries, order, np.take_along_axis(gaps, order, axis=1))


def nearest(vectors: np.ndarray, lists: Neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest entry, of equally near ones the first, and its squared distance."""
    entries, order, gaps = lists
    n, k = len(vectors), len(entries)
    start = _squares(vectors[:, None] - entries[None, :STEP])
    best, place = start.argmin(axis=1), np.zeros(n, np.int64)
    distance = start[np.arange(n), best]
    visited = np.zeros((n, k), bool)
    visited[:, :STEP] = True
    going = np.arange(n)
    while len(going):
        places = place[going, None] + np.arange(min(STEP, k))
        inside = places < k
        places = np.minimum(places, k - 1)
        at = best[going, None]
        listed = order[at, places]
        inside &= gaps[at, places] <= 4 * distance[going, None]
        row, column = np.nonzero(inside & ~visited[going[:, None], listed])
        vector, entry = going[row], listed[row, column]
        visited[vector, entry] = True
        found = np.full(places.shape, np.iinfo(np.int64).max)
        found[row, column] = _squares(vectors[vector] - entries[entry])
        least = found.min(axis=1)
        first = np.where(found == least[:, None], listed, k).min(axis=1)
        closer = (least < distance[going]) | (least == distance[going]) & (first < best[going])
        moved = going[closer]
        best[moved], distance[moved], place[moved] = first[closer], least[closer], 0
        place[going[~closer]] += places.shape[1]
        going = going[closer | inside.all(axis=1)]
    return best, distance


def whole_numbers(rows: DataFrame, id_col: str, vector_col: str, scale: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``numbers`` (components times ``scale``, rounded down) and the columns to ``keep``, written once.

    Vectors that are null or empty, that hold a null, infinite or undefined component, or
    that are of another length than the vector of the smallest id are left out.
    """
    fit = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    made = write_table_once(rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & ~fit).select(F.col(id_col).cast("long").alias("id"), numbers.alias("numbers"), *keep), "vectors")
    width = made.agg(F.min(F.struct("id", F.size("numbers").alias("width"))).alias("first")).first()["first"]
    return made.where(F.size("numbers") == (width.width if width else 0))


def _matrix(numbers: pa.Array, parts: int) -> np.ndarray:
    """Vectors by part: part, vector, component."""
    flat = numbers.flatten().to_numpy()
    if len(flat) and max(-int(flat.min()), int(flat.max())) >= LARGEST:
        raise ArithmeticError(f"a scaled component is {LARGEST} or more: lower the scale")
    return flat.reshape(len(numbers), parts, -1).transpose(1, 0, 2)


def first_entries(vectors: DataFrame, parts: int, size: int) -> np.ndarray:
    """The vectors of the ``size`` smallest ids, by part; of rows that repeat an id, the smallest."""
    ids = vectors.select("id").distinct().orderBy("id").limit(size)
    chosen = vectors.join(F.broadcast(ids), "id", "left_semi").groupBy("id").agg(F.min("numbers").alias("numbers")).orderBy("id").toArrow()
    return np.ascontiguousarray(_matrix(chosen.column("numbers").combine_chunks(), parts)) if len(chosen) else np.zeros((parts, 0, 0), np.int64)


def fit(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for ``whole_numbers``: part, entry, component.

    They start as the vectors of the smallest ids.  In each round every vector goes to its
    nearest entries, which then become their vectors' mean, rounded down; entries without
    vectors stay.  All vectors count.  Tasks hand over sums, never vectors.
    """
    books = first_entries(vectors, parts, size)
    for _ in range(rounds if books.size else 0):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            lists = [neighbour_lists(b) for b in books]
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for first in range(0, len(batch), TOGETHER):
                    for p, vectors in enumerate(_matrix(batch.column("numbers").slice(first, TOGETHER), parts)):
                        entry = nearest(vectors, lists[p])[0]
                        count[p] += np.bincount(entry, minlength=len(books[p]))
                        total[p] += np.stack([np.bincount(entry, x, len(books[p])) for x in vectors.T], axis=1).astype(np.int64)
            part, entry = np.nonzero(count)
            columns = [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "total"])

        found = vectors.select("numbers").mapInArrow(sums, "part long, entry long, n long, total array<long>")
        added = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(books.shape[2]))).alias("total"))
        books = books.copy()
        for row in added.collect():
            books[row.part, row.entry] = np.array(row.total) // row.n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``code`` (a byte for each part, in hexadecimal) and ``error`` (squared distance to the entries) in place of ``numbers``."""
    kept = [c for c in vectors.columns if c != "numbers"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [neighbour_lists(b) for b in books] if books.size else []
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                part = batch.slice(first, TOGETHER)
                found = [nearest(v, b) for v, b in zip(_matrix(part.column("numbers"), len(books)), lists)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                columns = [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(d for _, d in found))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], names=[*kept, "code", "error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema if f.name != "numbers")
    return vectors.select(*kept, "numbers").mapInArrow(search, f"{schema}, code string, error long")


def compress(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str | None = None, parts: int = 4, size: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``id_col``, ``group_col``, ``code`` and ``error`` of every sound vector, and the codebooks.

    ``size`` is 256 at most.  The vectors' length must be a multiple of ``parts``.  Rows may
    repeat; with fewer different ids than ``size``, codebooks are smaller.  See
    ``whole_numbers`` for vectors that are left out.  Other columns are ignored.
    """
    named = rows.select(F.col(id_col), F.col(vector_col), *([F.col(group_col).alias("group")] if group_col else []))
    vectors = whole_numbers(named, id_col, vector_col, scale, ("group",) if group_col else ())
    books = fit(vectors, parts, size, rounds)
    return encode(vectors, books).withColumnsRenamed({"id": id_col} | ({"group": group_col} if group_col else {})), books
