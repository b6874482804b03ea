"""The trie of what conversations begin with, to see how much of a corpus is shared openings.

Conversations are cut into blocks of a fixed number of turns, and grouped by the digests of
successive blocks.  A block that all conversations before it go on with alike gives its
turns' nodes as they are; only where blocks differ are turns inside them grouped one by one,
and then each different block counts once, however many conversations hold it.

A digest of a conversation's first turns is the exclusive-or of the digests of its turns,
each taken with its place, so that it can be had for any depth without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.session import write_table_once

#: Turns in a block.
BLOCK = 4
_ID = ["depth", "a", "b"]


def _digested_turns(turns: DataFrame) -> DataFrame:
    """``conv``, ``depth``, ``chars``, ``last``, and the digests of the turns up to here (``a``, ``b``) and before (``up_a``, ``up_b``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.select("conv", "turn", F.length(text).cast("long").alias("chars"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("said"))
    whole = Window.partitionBy("conv")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "said")
    placed = narrow.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead("said").over(order).isNull()})
    here = {"a": F.xxhash64("depth", "said"), "b": F.xxhash64("said", "depth")}
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumns(here)
    placed = placed.withColumns({"all_a": F.bit_xor("a").over(so_far), "all_b": F.bit_xor("b").over(so_far)})
    before = {"up_a": F.col("all_a").bitwiseXOR(F.col("a")), "up_b": F.col("all_b").bitwiseXOR(F.col("b"))}
    return placed.select("conv", "depth", "chars", "last", F.col("all_a").alias("a"), F.col("all_b").alias("b"), *(c.alias(n) for n, c in before.items()))


def _nodes(turns: DataFrame) -> DataFrame:
    """One row for each different beginning of one turn or more: its digests, ``conv`` (the smallest with it), ``n`` and ``chars`` of its last turn."""
    step = F.struct("depth", "a", "b", "up_a", "up_b", "chars")
    held = turns.groupBy("conv", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(step)).alias("steps"))
    end, begin = F.element_at("steps", -1), F.element_at("steps", 1)
    blocks = held.groupBy("block", begin.up_a.alias("from_a"), begin.up_b.alias("from_b"), end.a.alias("to_a"), end.b.alias("to_b"))
    blocks = write_table_once(blocks.agg(F.count("*").alias("n"), F.min("conv").alias("conv"), F.first("steps").alias("steps")), "blocks")
    origin = ["block", "from_a", "from_b"]
    parted = write_table_once(blocks.groupBy(*origin).agg((F.count("*") > 1).alias("differ")).where("differ"), "parted")
    rows = blocks.join(parted, origin, "left").select("differ", "conv", "n", F.explode("steps").alias("s")).select("differ", "conv", "n", "s.*")
    same = rows.where("differ is null").select(*_ID, "up_a", "up_b", "conv", "n", "chars")
    refined = rows.where("differ").groupBy(*_ID, "up_a", "up_b").agg(F.min("conv").alias("conv"), F.sum("n").alias("n"), F.min("chars").alias("chars"))
    return same.unionByName(refined)


def _end_digests(ends: DataFrame) -> DataFrame:
    """For each beginning that is all of some conversations: SHA-256 of their ids, ascending, with commas.  Ids stream through."""
    schema = pa.schema([(c, pa.int64()) for c in _ID] + [("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running, done = None, None, []
        for batch in batches:
            for *key, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if key == now:
                    running.update(f",{conv}".encode())
                else:
                    done += [(*now, running.hexdigest())] if now else []
                    now, running = key, hashlib.sha256(str(conv).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*now, running.hexdigest()), schema)], schema=schema)

    return ends.select(*_ID, "conv").repartition(*_ID).sortWithinPartitions(*_ID, "conv").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def _below(tree: DataFrame) -> DataFrame:
    """``conv``, ``depth``, ``leaves`` and ``saved``: what hangs beside ``conv``'s own path from that node, in total.

    Nodes with the same smallest conversation form one path down.  Every path hangs from a
    node of another, with a smaller conversation.  Each round hands all sums one path up, so
    there are as many rounds as paths hang from one another, not as many as turns.
    """
    hangs = write_table_once(tree.where("up_conv != conv").select("conv", "up_conv", (F.col("depth") - 1).alias("at")), "paths")
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    moving, handed = tree.groupBy("conv").agg(*sums), []
    while True:
        handed.append(write_table_once(moving.join(hangs, "conv").groupBy("up_conv", "at").agg(*sums), "handed-up"))
        if handed[-1].isEmpty():
            break
        moving = handed[-1].groupBy(F.col("up_conv").alias("conv")).agg(*sums)
    return reduce(DataFrame.unionByName, handed).groupBy(F.col("up_conv").alias("conv"), F.col("at").alias("depth")).agg(*sums)


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each different sequence of first turns that conversations begin with.

    ``conv_id`` is the smallest conversation with that beginning and ``depth`` its number of
    turns; both name the node.  Then come ``parent_conv_id`` (null at the root, the empty
    beginning), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here
    down), ``saved_tokens`` (characters of turns that sharing saves, from here down) and
    ``ends_sha256`` of the ids of the conversations that end here.

    Turns follow ``order_col``, nulls first, and where that is equal their digests; repeated
    rows are repeated turns.  A null role or text is empty.  Rows without an id are ignored.
    ``ids`` may add conversations without turns.  No conversations give no rows.  Other columns are
    ignored.  Each conversation's turns are put in order in one task, without their texts.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(order_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).where("conv is not null")
    digested = write_table_once(_digested_turns(rows), "turns")
    ends = digested.where("last").select(*_ID, "conv")
    if ids is not None:
        silent = ids.select(F.col(id_col).cast("long").alias("conv")).where("conv is not null").distinct().join(ends, "conv", "left_anti")
        ends = ends.unionByName(silent.select(*(F.lit(0).cast("long").alias(c) for c in _ID), "conv"))
    ends = write_table_once(ends, "ends")
    root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n")).where("n > 0")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = root.select(*(zero.alias(c) for c in _ID), none.alias("up_a"), none.alias("up_b"), "conv", "n", zero.alias("chars"))
    nodes = write_table_once(_nodes(digested).unionByName(root), "nodes")

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("up_conv"))
    tree = nodes.join(above, ["depth", "up_a", "up_b"], "left").select(*_ID, "conv", "up_conv", "n", ((F.col("n") - 1) * F.col("chars")).alias("saved"))
    tree = write_table_once(tree, "tree")
    children = tree.where("up_conv is not null").groupBy(F.col("up_conv").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("children"))
    tree = tree.join(children, ["conv", "depth"], "left").withColumn("leaves", F.when(F.col("children").isNull(), 1).otherwise(0).cast("long"))
    tree = write_table_once(tree, "tree")

    beside = _below(tree).select("conv", "depth", F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    down = Window.partitionBy("conv").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda own, more: F.sum(F.col(own) + F.coalesce(more, F.lit(0))).over(down)
    summed = tree.join(beside, ["conv", "depth"], "left").withColumns({"n_leaves": total("leaves", "more_leaves"), "saved_tokens": total("saved", "more_saved")})
    found = summed.join(_end_digests(ends), _ID, "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", F.col("up_conv").alias("parent_conv_id"), F.col("n").alias("n_convs"), F.coalesce("children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
