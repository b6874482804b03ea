"""Find documents that contain benchmark passages, also with some words replaced.

Spaced seeds are masks over neighbouring words: a mask's hash covers only some of its
places, so it survives replacements in the others.  Documents and benchmark share a
seed where they overlap; the words on both sides of that place then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.llm.words import chunks, find_words, mix
from pagegraph.session import write_table_once

#: Places that each mask looks at.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 8), (0, 2, 3, 6, 7, 9), (0, 1, 2, 5, 7, 10))
#: Binary logarithm of the bits of the filter that spares most documents' seeds the join.
FILTER_BITS = 25
#: Words in a row that must agree, and how many of them at least; of items with fewer words, all must.
#: Wherever the others lie, one of the masks looks only at words that agree.
STRETCH, AGREE = 13, 11
#: Words before and after the first word of a seed that a stretch with the seed can reach.
BEFORE, AFTER = STRETCH - 1, MASKS[-1][-1] + STRETCH

_FACTORS = np.random.default_rng(41).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _seeds(hashes: np.ndarray, bounds: np.ndarray, short: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: 0, seed hashes, the word each begins at, and its document in the chunk.

    Then the same for runs of each number of words in ``short``, with that number.
    """
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    masks = [(number, 0, mask) for number, mask in enumerate(MASKS, 1)]
    for number, length, mask in masks + [(len(MASKS) + n, n, tuple(range(n))) for n in short]:
        n = max(0, len(hashes) - mask[-1])
        total = np.full(n, number, np.uint64)
        for k, place in enumerate(mask):
            total += hashes[place : place + n] * _FACTORS[k]
        inside = np.flatnonzero(doc[:n] == doc[mask[-1] : mask[-1] + n])
        yield length, mix(total[inside]), inside - bounds[doc[inside]], doc[inside]


def _short_lengths(items: DataFrame) -> list[int]:
    """Numbers of words, below those of any mask, that items have."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n")
    return sorted(r.n for r in items.select(words).where(F.col("n").between(1, len(MASKS[0]) - 1)).distinct().collect())


def words_around(hashes: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each word ``at``: hashes of the words around it, and 0 where its text, from ``first`` to before ``last``, has none."""
    places = at[:, None] + np.arange(-BEFORE, AFTER)
    inside = (places >= first[:, None]) & (places < last[:, None])
    return np.where(inside, hashes[np.clip(places, 0, max(0, len(hashes) - 1))], np.uint64(0))


def _seed_table(texts: DataFrame, short: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """``id``, ``seed``, ``at`` and the words ``around`` for the seeds of ``id``, ``text`` rows; with ``bits``, only of those in that filter.

    Runs of a ``short`` length are seeds of the items that consist of them, and of
    documents where they first occur.
    """
    shared = None if bits is None else texts.sparkSession.sparkContext.broadcast(bits)

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                ids = batch.column("id").slice(chunk.first, chunk.last - chunk.first)
                words = find_words(chunk)
                for length, seed, at, doc in _seeds(words.hashes, words.bounds, short):
                    if shared is not None:
                        for skipped in (0, FILTER_BITS):
                            slot = seed << np.uint64(skipped) >> np.uint64(64 - FILTER_BITS)
                            hit = np.flatnonzero(shared.value[slot >> np.uint64(5)] >> (slot & np.uint64(31)) & 1)
                            seed, at, doc = seed[hit], at[hit], doc[hit]
                    if length and len(doc):
                        some = np.diff(words.bounds)[doc] == length if shared is None else np.unique(np.stack([doc, seed.view(np.int64)]), axis=1, return_index=True)[1]
                        seed, at, doc = seed[some], at[some], doc[some]
                    around = words_around(words.hashes, words.bounds[doc] + at, words.bounds[doc], words.bounds[doc + 1])
                    rows = pa.array([row.tobytes() for row in around], pa.binary())
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), pa.array(seed.view(np.int64)), pa.array(at.astype(np.int64)), rows], names=["id", "seed", "at", "around"])

    return texts.mapInArrow(seeds, "id long, seed long, at long, around binary")


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """Two bits for each seed that occurs, at its first ``FILTER_BITS`` bits and at the next: 4 MB, whatever the number of seeds."""
    slots = F.array(*(F.shiftrightunsigned(F.shiftleft("seed", skipped), 64 - FILTER_BITS) for skipped in (0, FILTER_BITS)))
    slot = F.col("slot")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))
    words = seeds.select(F.explode(slots).alias("slot")).groupBy(F.shiftright(slot, 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return bits


def agreement(document: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Most words that agree in ``STRETCH`` in a row, for rows of ``words_around`` from both sides of a shared seed.

    Where the passage is shorter than that, all its words must agree; else the result is 0.
    """
    theirs, same = passage != 0, (document == passage) & (passage != 0)
    both = theirs & (document != 0)
    sums = lambda x: np.cumsum(np.pad(x, ((0, 0), (1, 0))), axis=1)
    within = lambda x: sums(x)[:, STRETCH:] - sums(x)[:, :-STRETCH]
    stretch = np.where(within(both) == STRETCH, within(same), 0).max(axis=1)
    words = theirs.sum(axis=1)
    return np.where(words >= STRETCH, np.where(stretch >= AGREE, stretch, 0), np.where(same.sum(axis=1) == words, words, 0))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs ``id_col``, ``item_col`` of documents and the benchmark items they hold a passage of, with ``n_agree``.

    A passage is held where, of 13 words in a row, 11 or more are the same at the same
    distance; an item of fewer words is held where all of it is.  Letter case does not
    count.  Null and empty texts and items, and rows without an id, match nothing.  Rows that repeat an id are searched each, and
    reported once.  Columns other than those named are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("id is not null")
    short = _short_lengths(items)
    item_seeds = write_table_once(_seed_table(items, short).distinct(), "seeds")
    named = item_seeds.select(F.col("id").alias("item"), "seed", F.col("at").alias("item_at"), F.col("around").alias("passage"))
    hits = _seed_table(texts, short, _filter_of(item_seeds)).join(named.drop("passage"), "seed").join(named, ["item", "seed", "item_at"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            document, passage = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in ("around", "passage"))
            agree = agreement(document, passage)
            rows = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(agree.astype(np.int64))], names=["id", "item", "agree"])
            yield rows.filter(pa.array(agree > 0))

    found = hits.select("id", "item", "around", "passage").mapInArrow(verify, "id long, item long, agree long").groupBy("id", "item").agg(F.max("agree").alias("n_agree"))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_agree")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows without an id stay."""
    return docs.join(contaminated(docs, benchmark, id_col, text_col).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
