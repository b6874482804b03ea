"""Remove passages that occur more than once, found with suffix arrays.

A passage is a string of ``length`` bytes.  To sort suffixes without one array for the
whole corpus, passages are grouped by the lowest hash of any sixth of their length in
them: equal passages have the same one, so each group can be sorted by itself.  Texts that
share only a phrase or two rarely meet in a group.  Neighbouring passages mostly share
the hash and travel as one stretch of text, and equal stretches are counted instead of
compared.

A group's suffixes are sorted in two stages: those smaller than their successor
directly, the others by scanning the buckets of first bytes in order.  Passages then
recur exactly where neighbours in that order have ``length`` bytes in common.

A group with very many stretches is divided first: its stretches are cut into short
runs of passages, grouped by the bytes that all passages of a run hold, and each such
part is sorted by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.llm.words import Chunk, chunks, mix, powers, prefix_sums
from pagegraph.session import write_table_once

#: Bytes sorted at a time, and the most distinct stretches of a group that is not divided.
BLOCK, CROWD = 1 << 18, 1000
#: Bytes of text hashed at a time: few, so that their hashes stay in the processor's cache from step to step.
HASHED = 1 << 17
#: Stands between stretches; no UTF-8 text holds it.
_END = 255

_VALUE = np.random.default_rng(53).integers(1, 1 << 63, 256, dtype=np.uint64)


def _gram(length: int) -> int:
    """How many bytes the hashes cover that group passages: more than common phrases have, few enough to form long stretches."""
    return max(1, length // 6)


def _digests(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of a byte array, equal for equal bytes."""
    sums = prefix_sums(text, _VALUE)
    return mix((sums[ends] - sums[begins]) * powers(len(text) + 1)[1][begins])


def suffix_order(text: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Begins of a byte array's suffixes, or of those ``wanted``, sorted by their first ``depth`` bytes.

    A suffix larger than its successor takes its place from it, so beside the wanted
    suffixes only those up to the next directly sorted one are ordered.
    """
    n = len(text)
    rises = np.sign(np.diff(text.astype(np.int16), append=-1))
    turn = np.minimum.accumulate(np.where(rises != 0, np.arange(n), n - 1)[::-1])[::-1]
    smaller = rises[turn] > 0
    wanted = np.ones(n, bool) if wanted is None else wanted
    settled = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1][wanted]
    opened = np.bincount(np.flatnonzero(wanted), minlength=n + 1) - np.bincount(settled + 1, minlength=n + 1)
    needed = np.cumsum(opened)[:n] > 0
    raw = text.tobytes()
    places = np.flatnonzero(smaller & needed)
    _, one, kind = np.unique(_digests(text, places, np.minimum(places + depth, n)), return_index=True, return_inverse=True)
    begins = [raw[i : i + depth] for i in places[one].tolist()]
    rank = np.empty(len(begins), np.int64)
    rank[sorted(range(len(begins)), key=begins.__getitem__)] = np.arange(len(begins))
    direct = places[np.argsort(rank[kind], kind="stable")]
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced = needed & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[induced[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        begins = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        for k, part in zip(begins, np.split(before, begins[1:])):
            waiting[first[k]].append(part)

    induce(np.array([n]))
    found = []
    for byte in range(256):
        while waiting[byte]:
            larger = np.concatenate(waiting[byte])
            waiting[byte] = []
            found.append(larger)
            induce(larger)
        found.append(direct[cuts[byte] : cuts[byte + 1]])
        induce(found[-1])
    order = np.concatenate(found)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` has in common with the one before it, ``most`` at the most.

    Hashes of whole prefixes decide by how much they grow: each step is half as long as the last.
    """
    sums, inverse = prefix_sums(text, _VALUE), powers(len(text) + 1)[1]
    a, b = order[:-1], order[1:]
    before, scale = (sums[a], sums[b]), (inverse[a], inverse[b])
    room = len(text) - np.maximum(a, b)
    common = np.zeros(len(a), np.int64)
    for step in (1 << k for k in reversed(range(most.bit_length()))):
        size = np.minimum(common + step, room)
        same = (sums[a + size] - before[0]) * scale[0] == (sums[b + size] - before[1]) * scale[1]
        common += step * (same & (common + step <= room))
    return np.append(0, np.minimum(common, most))[: len(order)]


def recurring(stretches: list[bytes], length: int) -> list[np.ndarray]:
    """For each stretch, where passages that also begin elsewhere in these stretches begin: rows of first place and number."""
    text = np.frombuffer(b"".join(s + bytes([_END]) for s in stretches), np.uint8)
    sizes = np.array([len(s) + 1 for s in stretches])
    firsts = np.cumsum(sizes) - sizes
    whole = np.zeros(len(text), bool)
    for first, size in zip(firsts.tolist(), sizes.tolist()):
        whole[first : first + max(0, size - length)] = True
    order = suffix_order(text, length, whole)
    same = common_prefixes(text, order, length)[1:] >= length
    again = np.zeros(len(text), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    edges = [np.flatnonzero(np.diff(again[a : a + n].astype(np.int8), prepend=0)).reshape(-1, 2) for a, n in zip(firsts.tolist(), sizes.tolist())]
    return [np.stack([e[:, 0], e[:, 1] - e[:, 0]], axis=1) for e in edges]


def _stretches(chunk: Chunk, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with the same lowest hash: document in the chunk, first begin, number of begins, that hash, digest,
    and whether the hash may occur twice in the run, so that one of its passages may recur within it.
    """
    sums, inverse = prefix_sums(chunk.data, _VALUE), powers(len(chunk.data) + 1)[1]
    if len(chunk.data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    gram = _gram(length)
    grams = low = mix((sums[gram:] - sums[:-gram]) * inverse[:-gram])
    covered, wanted = 1, length - gram + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    first = np.union1d(np.flatnonzero(low[1:] != low[:-1]) + 1, chunk.offsets[:-1])
    first = first[first < len(low)]
    doc = np.searchsorted(chunk.offsets, first, side="right") - 1
    count = np.minimum(np.append(first[1:], len(low)), chunk.offsets[doc + 1] - length + 1) - first
    doc, first, count = (c[count > 0] for c in (doc, first, count))
    digest = mix((sums[first + count + length - 1] - sums[first]) * inverse[first])
    return doc, first - chunk.offsets[doc], count, low[first].view(np.int64), digest.view(np.int64), _comes_twice(grams, low[first], length)


def _comes_twice(grams: np.ndarray, lows: np.ndarray, within: int) -> np.ndarray:
    """Which of some hashes are found at two places of ``grams`` no further apart than ``within``."""
    known = np.zeros(1 << 20, bool)
    known[lows >> np.uint64(44)] = True
    places = np.flatnonzero(known[grams >> np.uint64(44)])
    places = places[np.argsort(grams[places], kind="stable")]
    found = grams[places]
    near = (found[1:] == found[:-1]) & (np.diff(places) <= within)
    return np.isin(lows, found[1:][near])


def _find_stretches(texts: DataFrame, length: int) -> DataFrame:
    names = ["row", "begin", "n", "low", "digest", "twice"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in chunks(batch.column("text"), HASHED):
                doc, *rest = _stretches(chunk, length)
                found.append((doc + chunk.first, *rest))
            if found:
                doc, *rest = (np.concatenate(c) for c in zip(*found))
                rows = batch.column("row").take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([rows, *(pa.array(c.astype(np.int64)) for c in rest[:-1]), pa.array(rest[-1].astype(bool))], names=names)

    return texts.mapInArrow(find, "row long, begin long, n long, low long, digest long, twice boolean")


def _cut_out(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``low``, ``digest``, ``n``, ``crowded`` and ``bytes`` of the ``wanted`` stretches of their rows."""
    by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("begin", "n", "low", "digest", "crowded")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                places = batch.column("places").slice(chunk.first, chunk.last - chunk.first)
                begin, n, low, digest, crowded = places.flatten().flatten()
                begins = np.repeat(chunk.offsets[:-1], places.value_lengths()) + begin.to_numpy()
                ends = begins + n.to_numpy() + length - 1
                data = chunk.data.tobytes()
                parts = [data[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([low, digest, n, crowded, pa.array(parts, pa.binary())], names=["low", "digest", "n", "crowded", "bytes"])

    joined = texts.dropDuplicates(["row"]).join(by_row, "row").select("text", "places")
    return joined.mapInArrow(cut, "low long, digest long, n long, crowded boolean, bytes binary")


def _sorted_groups(stretches: DataFrame, length: int) -> DataFrame:
    """Runs of recurring passages (their first place ``at`` and number ``n``), from the suffix arrays of whole groups.

    Rows are the ``bytes`` from place ``at`` on of the stretch ``low``, ``digest``, and their ``group``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found = recurring([r[4] for r in rows], length)
            low, digest, at = (np.repeat(np.array([r[k] for r in rows], np.int64), [len(f) for f in found]) for k in (1, 2, 3))
            first, n = np.concatenate(found).astype(np.int64).T
            return pa.RecordBatch.from_arrays([pa.array(c) for c in (low, digest, at + first, n)], names=["low", "digest", "at", "n"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK and row[0] != rows[-1][0]:
                    yield flush()
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield flush()

    grouped = stretches.select("group", "low", "digest", "at", "bytes").repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(search, "low long, digest long, at long, n long")


def _pieces(low: int, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut a stretch's passages into short runs: first place, hash of the bytes that all of a run's passages hold,
    hash of all its bytes, number of passages; and the hash of every passage.

    A run ends where the distance from a passage to the first ``low`` hash in it passes a
    multiple of a fixed step, so equal passages lie in runs with equal shared bytes.
    """
    sums, inverse = prefix_sums(data, _VALUE), powers(len(data) + 1)[1]
    digest = lambda begin, end: mix((sums[end] - sums[begin]) * inverse[begin]).view(np.int64)
    step, begins = round(length**0.5), np.arange(len(data) - length + 1)
    grams = np.arange(len(data) - _gram(length) + 1)
    anchors = np.flatnonzero(digest(grams, grams + _gram(length)) == low)
    anchor = anchors[np.searchsorted(anchors, begins)]
    part = (anchor - begins) // step
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(part) != 0)))
    counts = np.diff(np.append(new, len(begins)))
    shared = anchor[new] - part[new] * step
    return new, digest(shared, shared + length - step + 1), digest(new, new + counts + length - 1), counts, digest(begins, begins + length)


def _divided_groups(stretches: DataFrame, length: int) -> DataFrame:
    """The same for groups with very many stretches, which are divided by the shared bytes of short runs.

    A run whose shared bytes are found nowhere else has no recurring passage; one that is
    found again as a whole has no other, and one copy stands for all beside different runs.
    Where even a part has very many different runs, they are divided into single passages,
    which are equal or not, so nothing is left to sort.
    """
    names = ["low", "digest", "at", "shared", "whole", "passages"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = list(zip(*(batch.column(c).slice(k, 500).to_pylist() for c in ("low", "digest", "bytes"))))
                found = [_pieces(low, np.frombuffer(part, np.uint8), length) for low, _, part in rows]
                same = [np.repeat(np.array([r[c] for r in rows], np.int64), [len(f[0]) for f in found]) for c in (0, 1)]
                at, shared, whole, counts, passages = (np.concatenate(c) for c in zip(*found))
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), passages)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*same, at, shared, whole)), lists], names=names)

    def again(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy(column).agg(F.count("*").alias("times")).where("times > 1").select(column)

    schema = "low long, digest long, at long, shared long, whole long, passages array<long>"
    runs = write_table_once(stretches.repartition("digest", "n").mapInArrow(split, schema), "runs")
    runs = write_table_once(runs.join(again(runs, "shared"), "shared", "left_semi"), "shared")
    copied = again(runs, "whole")
    whole = runs.join(copied, "whole", "left_semi").select("low", "digest", "at", F.size("passages").cast("long").alias("n"))

    rest = runs.join(copied, "whole", "left_anti").unionByName(runs.join(copied, "whole", "left_semi").dropDuplicates(["whole"]))
    rest = write_table_once(rest, "parts")
    parts = rest.groupBy("shared").agg(F.count("*").alias("variants")).where("variants > 1")
    small = rest.join(parts.where(F.col("variants") <= CROWD), "shared", "left_semi")
    cut = F.expr(f"substring(bytes, int(at) + 1, size(passages) + {length - 1})").alias("bytes")
    small = small.join(stretches.select("low", "digest", "bytes"), ["low", "digest"]).select(F.col("shared").alias("group"), "low", "digest", "at", cut)

    large = rest.join(parts.where(F.col("variants") > CROWD), "shared", "left_semi")
    passages = large.select("low", "digest", "at", F.posexplode("passages").alias("k", "passage"))
    single = passages.join(again(passages, "passage"), "passage", "left_semi")
    return whole.union(_sorted_groups(small, length)).union(single.select("low", "digest", F.col("at") + F.col("k"), F.lit(1).cast("long")))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte that lies in a string of ``length`` bytes that also begins anywhere else.

    One row for each row of ``docs``: ``id_col``, ``n_bytes``, ``spans`` (``begin`` and
    ``end`` of the removed stretches, in bytes) and ``kept``, the other bytes in order.
    Strings do not cross documents, may overlap, and are judged on the input.  Null texts
    are empty; texts shorter than ``length`` stay whole.  A repeated row repeats its text,
    so both lose it.  Columns other than the two named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("row"))
    stretches = write_table_once(_find_stretches(texts.where(F.octet_length("text") >= length), length), "stretches")

    place = F.min(F.struct("row", "begin")).alias("place")
    kinds = stretches.groupBy("low", "digest", "n").agg(F.count("*").alias("times"), F.bool_or("twice").alias("twice"), place)
    groups = kinds.groupBy("low").agg(F.count("*").alias("variants"))
    kinds = write_table_once(kinds.join(groups, "low").where("times > 1 or variants > 1 or twice"), "kinds")
    various = kinds.where("variants > 1 or times = 1").select("place.*", "low", "digest", "n", (F.col("variants") > CROWD).alias("crowded"))
    parts = write_table_once(_cut_out(texts.select("row", "text"), various, length), "parts")
    plain = parts.where("not crowded").select(F.col("low").alias("group"), "low", "digest", F.lit(0).cast("long").alias("at"), "bytes")
    found = _sorted_groups(plain, length).union(_divided_groups(parts.where("crowded"), length))

    # All runs of one stretch stay in one row; a stretch's own length bounds their number.
    found = found.groupBy("low", "digest").agg(F.collect_list(F.struct("at", "n")).alias("found"))
    once = kinds.where("times = 1").select("low", "digest", "place.*")
    moved = F.transform("found", lambda r: F.struct((F.col("begin") + r["at"]).alias("begin"), r["n"].alias("n")))
    single = found.join(once, ["low", "digest"]).select("row", moved.alias("runs"))
    several = stretches.join(kinds.where("times > 1").select("low", "digest", "n"), ["low", "digest", "n"]).select("row", F.array(F.struct("begin", "n")).alias("runs"))
    runs = single.union(several).groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, sizes, spans, kept = batch.slice(first, 500), [], [], []
                for k, value in enumerate(part.column("text").to_pylist()):
                    data = value.encode()
                    sizes.append(len(data))
                    if not part.column("runs")[k].is_valid:
                        spans.append([])
                        kept.append(data)
                        continue
                    begin, n = (c.to_numpy() for c in part.column("runs").slice(k, 1).flatten().flatten())
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, begin + n + length - 1, -1)
                    gone = np.cumsum(edges) > 0
                    turns = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0)).tolist()
                    spans.append([{"begin": a, "end": b} for a, b in zip(turns[::2], turns[1::2])])
                    kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
                kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    joined = texts.join(runs, "row", "left").select(F.col(id_col).cast("long").alias("id"), "text", "runs")
    return joined.mapInArrow(remove, "id long, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary").withColumnRenamed("id", id_col)
