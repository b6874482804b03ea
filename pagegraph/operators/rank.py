"""Fixed-round PageRank over the link graph.

Each round computes, for every vertex v,

    r'(v) = alpha / N + (1 - alpha) * sum over edges u -> v of r(u) / degree(u)

``alpha`` is the teleport probability (0.15, not the damping factor).  Rank
held by vertices without outlinks is lost, so ranks need not sum to 1, and
the number of rounds is fixed.

Inside the loop pages go by numbers, 64-bit hashes of their titles that are checked to be
unique, so that a round compares, sorts and moves no text.  The loop never sees a mode:

* ``vertices(id, title, <ranking>...)``: the vertices, and whether each ranking has them;
* ``transitions(src, dst, <ranking>...)``: one row per distinct (src, dst) pair with
  the share of ``src``'s rank that flows to ``dst`` per round.  Repeated links
  are folded into the share, which shrinks the per-round join.

A graph can carry several rankings side by side, such as those of two modes or of two
dumps.  Each has its own vertices and shares, and each round updates them all, so links
that they have in common are read and moved once.  A single ranking is called ``rank``.

Physical plan of a round: ``transitions`` is written once as a table bucketed
by ``src``, ``vertices`` as one bucketed by ``id``, and every round's ranks
as one bucketed by ``id``, all with the same bucket count.  The join of the
transitions with the ranks and the join of the summed mass with the vertex set
are therefore bucket-aligned and need no exchange: a round shuffles only the
partially aggregated contributions, once, and never moves the edge table.
A source with very many targets would fill one bucket, so the transitions of such
hubs are a second table, spread by target, that meets the hubs' few ranks by broadcast.
Writing each round to the shared work folder also cuts the lineage and lets a
job survive the loss of executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagegraph import MULTIGRAPH, PER_RECORD
from pagegraph.operators.graph import build_edges, vertex_names
from pagegraph.operators.parse import check_mode, parse_pages
from pagegraph.session import default_partitions, drop_work_tables, write_bucketed, write_table_once

#: A source with more than this share of all links is a hub; there are fewer than 1 / share of them.
HUB_SHARE = 0.001


def title_number(title: Column | str, seed: int) -> Column:
    """A 64-bit hash of the title; another seed gives unrelated numbers."""
    return F.xxhash64(F.lit(seed), title)


@dataclass
class LinkGraph:
    """The graph as the rank loop sees it."""

    vertices: DataFrame  # (id, title, <ranking>...), bucketed by id
    transitions: DataFrame  # (src, dst, <ranking>...) of all sources but hubs, bucketed by src
    hub_transitions: DataFrame  # the same of hubs, bucketed by dst
    hubs: DataFrame  # (id), fewer than 1 / HUB_SHARE rows
    counts: dict[str, int]  # number of vertices of each ranking
    seed: int  # under which no two titles have the same number
    partitions: int

    def drop(self) -> None:
        """Remove the graph's work tables, once no unwritten result reads them."""
        drop_work_tables(self.vertices, self.transitions, self.hub_transitions, self.hubs)

    def titled(self, numbered: DataFrame) -> DataFrame:
        """``numbered(id, ...)`` with titles in place of numbers."""
        return numbered.join(self.vertices.select("id", "title"), "id").select("title", *[c for c in numbered.columns if c != "id"])


@dataclass
class Links:
    """What one ranking is made from."""

    titles: DataFrame  # (title) of every vertex, repeats allowed
    edges: DataFrame  # (src, dst) by title, and (share) if lines hand out their title's whole rank


def check_alpha(alpha: float) -> None:
    if not 0.0 <= alpha <= 1.0:
        raise ValueError(f"alpha must lie in [0, 1], got {alpha}")


def links_of_pages(parsed: DataFrame, mode: str = MULTIGRAPH) -> Links:
    """Vertices and edges of parsed pages of the given mode."""
    edges = build_edges(parsed, check_mode(mode))
    return Links(vertex_names(parsed).select("title"), edges.select("src", "dst", *(["share"] if mode == PER_RECORD else [])))


def _write_vertices(rankings: dict[str, Links], seed: int, parts: int) -> DataFrame:
    named = [links.titles.select("title", *[F.lit(r == name).alias(r) for r in rankings]) for name, links in rankings.items()]
    once = reduce(DataFrame.union, named).groupBy("title").agg(*[F.max(r).alias(r) for r in rankings])
    # Dealt by the key first, each task writes one bucket instead of a file for every bucket.
    return write_bucketed(once.select(title_number("title", seed).alias("id"), "*").repartition(parts, "id"), "id", parts, "vertices")


def assemble_graph(spark: SparkSession, rankings: dict[str, Links], partitions: int | None = None) -> LinkGraph:
    """Write the graph as bucketed work tables and count it; a ranking without vertices is an error.

    The share of a transition is its number of edges over all lines of ``src`` / degree of
    ``src``, or where edges have shares of their own, the sum of those.
    """
    parts = partitions or default_partitions(spark)
    for seed in count():
        verts = _write_vertices(rankings, seed, parts)
        per_number = verts.groupBy("id").agg(F.count("*").alias("titles"), *[F.count_if(r).alias(r) for r in rankings])
        found = per_number.agg(F.max("titles").alias("titles"), *[F.sum(r).alias(r) for r in rankings]).first().asDict()
        if (found.pop("titles") or 0) <= 1:
            break
        drop_work_tables(verts)
    if not all(found.values()):
        raise ValueError("the graph has no vertices")

    def amounts(name: str, links: Links) -> DataFrame:
        amount = F.col("share") if "share" in links.edges.columns else F.lit(1.0)
        return links.edges.select(
            title_number("src", seed).alias("src"), title_number("dst", seed).alias("dst"),
            *[(amount if r == name else F.lit(None).cast("double")).alias(r) for r in rankings],
        )

    edges = reduce(DataFrame.union, [amounts(name, links) for name, links in rankings.items()])
    degrees = write_table_once(edges.groupBy("src").agg(F.count("*").alias("links"), *[F.sum(r).alias(f"all_{r}") for r in rankings]), "degrees")
    total = degrees.agg(F.sum("links")).first()[0] or 0
    hubs = write_table_once(degrees.where(F.col("links") > total * HUB_SHARE).select(F.col("src").alias("id")), "hubs")
    of_hub = F.broadcast(hubs.withColumnRenamed("id", "src"))
    shares = [(F.col(r) if "share" in links.edges.columns else F.col(r) / F.col(f"all_{r}")).alias(r) for r, links in rankings.items()]

    def write_transitions(some: DataFrame, degrees: DataFrame, key: str, label: str) -> DataFrame:
        pairs = some.repartition(parts, key).groupBy("src", "dst").agg(*[F.sum(r).alias(r) for r in rankings])
        return write_bucketed(pairs.join(degrees, "src").select("src", "dst", *shares), key, parts, label)

    trans = write_transitions(edges.join(of_hub, "src", "left_anti"), degrees, "src", "transitions")
    from_hubs = write_transitions(edges.join(of_hub, "src", "left_semi"), F.broadcast(degrees.join(of_hub, "src", "left_semi")), "dst", "hub_transitions")
    drop_work_tables(degrees)
    return LinkGraph(verts, trans, from_hubs, hubs, found, seed, parts)


def build_graph(
    spark: SparkSession, parsed: DataFrame, mode: str = MULTIGRAPH, partitions: int | None = None
) -> LinkGraph:
    """The rank loop's graph from parsed pages of the given mode."""
    return build_joint_graph(spark, {"rank": (parsed, mode)}, partitions)


def build_joint_graph(
    spark: SparkSession, rankings: dict[str, tuple[DataFrame, str]], partitions: int | None = None
) -> LinkGraph:
    """One graph for several rankings, each named and given as parsed pages and their mode.

    Parsed pages feed both the edge table and the vertex table, so they are kept
    (memory, spilling to disk) while the two are written.
    """
    kept = {name: (parsed.persist(StorageLevel.MEMORY_AND_DISK), mode) for name, (parsed, mode) in rankings.items()}
    try:
        return assemble_graph(spark, {name: links_of_pages(*pages) for name, pages in kept.items()}, partitions)
    finally:
        for parsed, _ in kept.values():
            parsed.unpersist()


def init_ranks(vertices: DataFrame, n: int) -> DataFrame:
    """Every vertex at 1/N."""
    return vertices.select("title", F.lit(1.0 / n).alias("rank"))


def uniform_ranks(graph: LinkGraph) -> DataFrame:
    """``(id, <ranking>...)``: every vertex of a ranking at 1/N, null for the others."""
    return graph.vertices.select("id", *[F.when(F.col(r), F.lit(1.0 / n)).alias(r) for r, n in graph.counts.items()])


def scatter_contributions(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(dst, <ranking>...)``: each source's ranks sent along its transitions."""
    t = transitions.alias("t")
    r = ranks.alias("r")
    sent = [(F.col(f"r.{c}") * F.col(f"t.{c}")).alias(c) for c in transitions.columns if c not in ("src", "dst")]
    return t.join(r, F.col("t.src") == F.col("r.id")).select(F.col("t.dst").alias("dst"), *sent)


def graph_contributions(graph: LinkGraph, ranks: DataFrame) -> DataFrame:
    """``(dst, <ranking>...)`` over all transitions of a graph, those of hubs included."""
    of_hubs = ranks.join(F.broadcast(graph.hubs), "id", "left_semi")
    return scatter_contributions(graph.transitions, ranks).union(scatter_contributions(graph.hub_transitions, F.broadcast(of_hubs)))


def sum_contributions(graph: LinkGraph, contribs: DataFrame) -> DataFrame:
    """``(id, title, <ranking>...)``: incoming mass per vertex, 0 without inlinks, null where a
    ranking lacks the vertex; other targets are dropped."""
    mass = contribs.groupBy("dst").agg(*[F.sum(r).alias(f"to_{r}") for r in graph.counts])
    both = graph.vertices.join(mass, graph.vertices["id"] == mass["dst"], "left")
    return both.select("id", "title", *[F.when(F.col(r), F.coalesce(f"to_{r}", F.lit(0.0))).alias(r) for r in graph.counts])


def rank_step(graph: LinkGraph, ranks: DataFrame, alpha: float) -> DataFrame:
    """One update: ``alpha/N + (1 - alpha) * incoming mass`` for every vertex, as ``(id, title, <ranking>...)``."""
    updated = [(F.lit(alpha / n) + F.lit(1.0 - alpha) * F.col(r)).alias(r) for r, n in graph.counts.items()]
    return sum_contributions(graph, graph_contributions(graph, ranks)).select("id", "title", *updated)


def rank_rounds(
    graph: LinkGraph, iterations: int, alpha: float, start: DataFrame | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(i, ranks(id, <ranking>...) after i rounds)`` for i = 0..iterations, each round written.

    ``start`` replaces the uniform start; it must hold one row per vertex.
    """
    check_alpha(alpha)
    ranks = start if start is not None else uniform_ranks(graph)
    yield 0, ranks
    for i in range(1, iterations + 1):
        ranks = write_bucketed(rank_step(graph, ranks, alpha).drop("title"), "id", graph.partitions, "ranks")
        yield i, ranks


def pagerank_on_graph(graph: LinkGraph, iterations: int | dict[str, int] = 10, alpha: float = 0.15) -> DataFrame:
    """``(title, <ranking>...)`` after ``iterations`` rounds, a number for all rankings or one for each.

    Earlier rounds' tables are removed.  Rankings with fewer rounds stay at their start
    until as many are left.
    """
    check_alpha(alpha)
    rounds = iterations if isinstance(iterations, dict) else dict.fromkeys(graph.counts, iterations)
    ranks, most = uniform_ranks(graph), max(rounds.values())
    if most <= 0:
        return graph.titled(ranks)
    for left in range(most, 0, -1):
        step = rank_step(graph, ranks, alpha)
        waiting = {r: F.when(F.col(r).isNotNull(), F.lit(1.0 / graph.counts[r])) for r in rounds if rounds[r] < left}
        step = step.withColumns(waiting) if waiting else step
        now = write_bucketed(step.drop("title"), "id", graph.partitions, "ranks") if left > 1 else write_table_once(step.drop("id"), "ranks")
        drop_work_tables(ranks)
        ranks = now
    return ranks


def moving_per_round(graph: LinkGraph, alpha: float = 0.15, tolerance: float = 0.001) -> list[tuple[int, int]]:
    """(round, vertices that moved in it) from round 1 to the first in which none moves.

    A vertex moves if its rank changes by more than ``tolerance`` of what it was.  The
    number of rounds is left to the data, and finite because ``alpha`` and ``tolerance``
    are above 0.  Moves are counted while a round is written, against the round before,
    which lies in the same buckets.
    """
    check_alpha(alpha)
    if not (alpha > 0 and tolerance > 0):
        raise ValueError("alpha and tolerance must be above 0, or ranks may never settle")
    ranks, found = uniform_ranks(graph), []
    while not found or found[-1][1]:
        seen = Observation()
        both = rank_step(graph, ranks, alpha).join(ranks.withColumnRenamed("rank", "before"), "id")
        moved = F.abs(F.col("rank") - F.col("before")) > F.col("before") * tolerance
        now = write_bucketed(both.observe(seen, F.count_if(moved).alias("moving")).select("id", "rank"), "id", graph.partitions, "ranks")
        drop_work_tables(ranks)
        ranks = now
        found.append((len(found) + 1, seen.get["moving"]))
    drop_work_tables(ranks)
    return found


def updates_for(mode: str, iterations: int) -> int:
    """Rounds performed for an iteration argument: the per-record variant does max(1, k - 1)."""
    return max(1, iterations - 1) if mode == PER_RECORD else max(0, iterations)


def pagerank(
    spark: SparkSession,
    parsed: DataFrame,
    iterations: int = 10,
    alpha: float = 0.15,
    mode: str = MULTIGRAPH,
    partitions: int | None = None,
) -> DataFrame:
    """``(title, rank)`` of every vertex after ``iterations`` updates in the given mode.

    ``iterations`` always counts updates; pass ``updates_for(mode, k)`` to
    reproduce a variant's own reading of its argument.
    """
    check_alpha(alpha)
    graph = build_graph(spark, parsed, mode, partitions)
    ranks = pagerank_on_graph(graph, iterations, alpha)
    if iterations > 0:  # else the ranks are a view of the vertices
        graph.drop()
    return ranks


def rank_shift(spark: SparkSession, old_lines: DataFrame, new_lines: DataFrame, iterations: int = 10, alpha: float = 0.15) -> DataFrame:
    """``(title, old_rank, new_rank, growth)`` of every vertex of the new dump.

    ``growth`` compares a page's rank with the mean rank of its dump, so that it does not
    fall just because the dump grew.  It and ``old_rank`` are null for new vertices.  An
    old dump without titled lines has no vertices.
    """
    check_alpha(alpha)
    pages = {"new_rank": (parse_pages(new_lines), MULTIGRAPH)}
    old = parse_pages(old_lines)
    if not old.isEmpty():
        pages["old_rank"] = old, MULTIGRAPH
    graph = build_joint_graph(spark, pages)
    ranks = pagerank_on_graph(graph, iterations, alpha)
    if iterations > 0:  # else the ranks are a view of the vertices
        graph.drop()
    if "old_rank" not in pages:
        ranks = ranks.withColumn("old_rank", F.lit(None).cast("double"))
    grown = (F.col("new_rank") * graph.counts["new_rank"]) / (F.col("old_rank") * graph.counts.get("old_rank", 0))
    return ranks.where("new_rank is not null").select("title", "old_rank", "new_rank", grown.alias("growth"))


def rank_history(graph: LinkGraph, iterations: int = 10, alpha: float = 0.15) -> DataFrame:
    """``(iteration, title, rank)`` for rounds 0..iterations."""
    frames = [graph.titled(r).select(F.lit(i).cast("int").alias("iteration"), "title", "rank") for i, r in rank_rounds(graph, iterations, alpha)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rank_mass_per_round(graph: LinkGraph, iterations: int = 10, alpha: float = 0.15) -> DataFrame:
    """``(iteration, total_rank, dangling_rank)`` for rounds 0..iterations."""
    sources = graph.transitions.select(F.col("src").alias("id")).distinct().union(graph.hubs).withColumn("has_out", F.lit(True))
    flagged = graph.vertices.select("id").join(sources, "id", "left").select("id", F.col("has_out").isNull().alias("dangling"))
    flagged = write_bucketed(flagged, "id", graph.partitions, "dangling")
    frames = []
    for i, ranks in rank_rounds(graph, iterations, alpha):
        joined = ranks.join(flagged, "id")
        frames.append(
            joined.agg(
                F.lit(i).cast("int").alias("iteration"),
                F.sum("rank").alias("total_rank"),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("dangling_rank"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rank_change_per_round(graph: LinkGraph, iterations: int = 10, alpha: float = 0.15) -> DataFrame:
    """``(iteration, l1_change, max_change)`` for rounds 1..iterations."""
    frames = []
    prev = None
    for i, ranks in rank_rounds(graph, iterations, alpha):
        if prev is not None:
            diff = ranks.alias("c").join(prev.alias("p"), "id").select(F.abs(F.col("c.rank") - F.col("p.rank")).alias("d"))
            frames.append(
                diff.agg(
                    F.lit(i).cast("int").alias("iteration"),
                    F.sum("d").alias("l1_change"),
                    F.max("d").alias("max_change"),
                )
            )
        prev = ranks
    if not frames:
        spark = graph.vertices.sparkSession
        return spark.createDataFrame([], "iteration int, l1_change double, max_change double")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def attach_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(title, rank, outlinks)``: structure ``(id, title, outlinks)`` joined with rank on the page's number (inner).

    Of two tables with the same buckets, the result has one partition for each bucket, also
    where the ranks are few enough to be broadcast.
    """
    return adjacency.join(ranks.hint("shuffle_hash"), "id", "inner").select("title", "rank", "outlinks")


def sort_ranking(ranks: DataFrame) -> DataFrame:
    """Total order of a ranking: rank descending, then title ascending by code point.

    A global sort: Spark range-partitions on the key, so no task holds all rows.
    """
    return ranks.orderBy(F.col("rank").desc(), F.col("title").asc())


def write_rank_history(history: DataFrame, path: str) -> None:
    """Write ``(iteration, title, rank)`` rounds as Parquet, one folder per iteration."""
    history.write.mode("errorifexists").partitionBy("iteration").parquet(path)
