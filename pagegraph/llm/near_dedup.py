"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

Two random permutations make all coordinates of a signature: the first scatters a
document's shingles over a fixed universe, the second ranks that universe, and
coordinate ``k`` is the lowest rank found ``k`` places further round.  Bands of
coordinates name candidate pairs; only the Jaccard similarity of the full shingle
sets makes a link.

How large groups are handled:

* Rows with equal shingle sets are one class, compared through one of its rows, its node.
* Within a band's bucket, members are first compared with one member, the hub: the one
  that has most in common with the others, as an original has with its copies.
* Members that are still in different components are then compared with each other,
  unless they share no rare shingle and have too few others for a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.llm.components import connected_components
from pagegraph.llm.words import chunks, find_words, mix, shingle_sets
from pagegraph.session import drop_work_tables, write_table_once

#: Places that the permutations cover.
UNIVERSE = 1 << 22
#: With 40 bands of 6 coordinates, a pair at similarity 0.8 is missed once in 190,000 times.
BANDS, BAND_SIZE = 40, 6
#: Shingles that no more documents have than this are joined on directly.
RARE = 10
#: Shingles whose coordinates are looked up at a time.
_BLOCK = 4096


@lru_cache(maxsize=1)
def _ranks(coordinates: int) -> np.ndarray:
    """The ranking permutation, continued round its end, as one window of coordinates for each place."""
    ranks = np.random.default_rng(5).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates)


def circulant_signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash signature of a non-empty set of 64-bit shingle hashes."""
    places = (mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)) & np.uint64(UNIVERSE - 1)).astype(np.int64)
    low = np.full(coordinates, UNIVERSE, np.uint32)
    for k in range(0, len(places), _BLOCK):
        np.minimum(low, _ranks(coordinates)[places[k : k + _BLOCK]].min(axis=0), out=low)
    return low


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    parts = signature.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(parts.shape[1]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return key.view(np.int64)


def signatures(docs: DataFrame, shingle_words: int, bands: int = BANDS, band_size: int = BAND_SIZE) -> DataFrame:
    """``doc``, ``node`` and ``text_id`` of each row, with ``n_shingles``, ``set_id`` (digest of the shingle set) and band ``keys``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                sizes, digests, keys = [], [], []
                for shingles in shingle_sets(find_words(chunk), shingle_words):
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    keys.append(_band_keys(circulant_signature(shingles, bands * band_size), bands) if len(shingles) else np.zeros(0, np.int64))
                own = [batch.column(c).slice(chunk.first, chunk.last - chunk.first) for c in ("doc", "node", "text_id")]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))
                found = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists]
                yield pa.RecordBatch.from_arrays([*own, *found], names=["doc", "node", "text_id", "n_shingles", "set_id", "keys"])

    return docs.mapInArrow(sign, "doc long, node long, text_id long, n_shingles long, set_id binary, keys array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets have ``percent`` of their union in common."""
    left, right = (texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 256
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                sets = [[s for chunk in chunks(part.column(c)) for s in shingle_sets(find_words(chunk), shingle_words)] for c in ("text_a", "text_b")]
                common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)]
                linked = [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(common, *sets)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _rare_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Each ``node``'s shingles that at most ``RARE`` of these documents have, with that number as ``owners``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                sets = list(shingle_sets(find_words(chunk), shingle_words))
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sets)]).astype(np.int32), np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(chunk.first, chunk.last - chunk.first), lists], names=["node", "shingles"])

    shingles = texts.mapInArrow(split, "node long, shingles array<long>").select("node", F.explode("shingles").alias("shingle"))
    owners = shingles.groupBy("shingle").agg(F.count("*").alias("owners")).where(F.col("owners") <= RARE)
    return shingles.join(owners, "shingle")


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of ``node`` and ``other`` whose sizes and reaches leave room for a link."""
    room = F.least("reach", "other_reach") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent
    return pairs.where(room).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """Each bucket's members beside its hub: the member that has most of its shingles in common with others."""
    order = F.struct((-F.col("reach") / F.col("size")).alias("order"), "node", "size", "reach")
    hubs = buckets.groupBy("key").agg(F.min(order).alias("hub"))
    return buckets.join(hubs, "key").where("node != hub.node").select(
        "node", "size", "reach", F.col("hub.node").alias("other"), F.col("hub.size").alias("other_size"), F.col("hub.reach").alias("other_reach")
    )


def _across_components(crowded: DataFrame, rare: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Members of crowded buckets that are still in different components and may link.

    A linked pair either shares a rare shingle, and is found by it, or has at most its
    reach in common: the smaller document must then reach far enough for a partner of
    its own size, and the larger one for a partner of the smaller one's size.  Joining
    on narrow ranges of size beside the bucket leaves out the pairs that fail this, and
    only the lowest of a pair's common buckets yields it.
    """
    now = crowded.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = now.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("key")
    now = now.join(several, "key", "left_semi").withColumn("most", F.floor(F.col("reach") * (100 + percent) / percent) - F.col("size"))
    now = now.join(now.groupBy("node").agg(F.collect_set("key").alias("keys")), "node")
    other = lambda rows, *columns: rows.select(*columns, *(F.col(c).alias("other" if c == "node" else f"other_{c}") for c in ("node", "size", "reach", "component")))
    step = lambda size: F.floor(F.log(size) * 20).cast("int")
    small = now.where("most >= size").withColumns({"step": step(F.col("size")), "other_keys": F.col("keys")})
    least = F.greatest(F.lit(1), F.floor(F.col("size") * percent / 100))
    large = now.where(F.col("most") >= least).withColumn("step", F.explode(F.sequence(step(least), step(F.least("size", "most")))))
    alike = large.join(other(small, "key", "step", "other_keys"), ["key", "step"]).where(
        (F.col("component") != F.col("other_component"))
        & (F.col("size") >= F.col("other_size"))
        & (F.least("reach", "other_reach") * (100 + percent) >= (F.col("size") + F.col("other_size")) * percent)
        & (F.array_min(F.array_intersect("keys", "other_keys")) == F.col("key"))
    )

    nodes = now.select("node", "size", (F.col("size") - F.col("alone")).alias("reach"), "component").distinct()
    shared = rare.where("owners > 1").join(nodes, "node")
    sharing = shared.join(other(shared, "shingle"), "shingle").where("node < other")
    columns = ["node", "size", "reach", "other", "other_size", "other_reach"]
    return _candidates(alike.select(columns), percent).union(
        _candidates(sharing.where("component != other_component").select(columns), percent)
    ).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` of their union or more.

    Returns one row per document: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own id).

    Null, empty and blank texts have no shingles and link with nothing.  Rows that
    repeat an id are one document for linking and share its component.  Rows without an
    id link with nothing and are kept, with a null component.  Columns other than the
    two named are ignored.
    """
    text = F.col(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.monotonically_increasing_id().alias("node"), F.xxhash64(text).alias("text_id"), text.alias("text"))
    signed = write_table_once(signatures(texts, shingle_words), "signatures")
    known = signed.where("doc is not null")
    classes = known.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct("doc", "node")).alias("first"))
    copies = known.join(classes, "set_id").where("doc != first.doc").select(F.col("doc").alias("a"), F.col("first.doc").alias("b"))

    rows = known.join(classes.select("first.node"), "node", "left_semi").select(F.explode(F.array_distinct("keys")).alias("key"), "node", F.col("n_shingles").alias("size"))
    shared = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = write_table_once(rows.join(shared, "key").withColumn("reach", F.col("size")), "buckets")
    wanted = signed.join(buckets.select("node").distinct(), "node", "left_semi").select("doc", "text_id", "node")
    # Repeated rows have one node, so their text is fetched once.
    own = texts.drop("node").join(wanted, ["doc", "text_id"]).dropDuplicates(["doc", "text_id"]).select("node", "text")
    own = write_table_once(own, "texts")

    crowded = buckets.where("members > 2").drop("members", "reach")
    rare = write_table_once(_rare_shingles(own.join(crowded.select("node").distinct(), "node", "left_semi"), shingle_words), "rare")
    reach = rare.groupBy("node").agg(F.count("*").alias("rare"), F.count_if(F.col("owners") == 1).alias("alone"))
    crowded = crowded.join(reach, "node", "left").fillna(0, ["rare", "alone"]).withColumn("reach", F.col("size") - F.col("rare"))
    crowded = write_table_once(crowded, "crowded")
    beside_hub = _with_hubs(buckets.where("members = 2")).union(_with_hubs(crowded))
    tested = write_table_once(_candidates(beside_hub, percent), "pairs")
    links = write_table_once(_verified(tested, own, shingle_words, percent), "near")

    rest = _across_components(crowded, rare, connected_components(links), percent).join(tested, ["a", "b"], "left_anti")
    rest = write_table_once(rest, "pairs")
    finished = [own, rare, crowded, buckets, tested, links, rest]
    links = links.union(_verified(rest, own, shingle_words, percent))
    for end in "ab":
        links = links.join(signed.select(F.col("node").alias(end), F.col("doc").alias(f"doc_{end}")), end)
    links = links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).where("a != b")
    labels = connected_components(links.union(copies)).withColumnRenamed("node", "doc")
    drop_work_tables(*finished)
    found = signed.join(labels, "doc", "left").select(F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows that repeat an id are one document: its smallest row stays.  Rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, percent, id_col, text_col)
    gone = found.where("not kept").select(id_col).distinct()
    rest = docs.join(gone, id_col, "left_anti").select(docs.columns)
    repeated = docs.groupBy(id_col).agg(F.count("*").alias("n")).where(F.col("n") > 1).where(F.col(id_col).isNotNull()).select(id_col)
    once = rest.join(repeated, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col])
    return rest.join(repeated, id_col, "left_anti").select(docs.columns).union(once)
