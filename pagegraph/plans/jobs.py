"""Whole ranking jobs that read a page dump or a written graph state and write text outputs.

Output layout of a ranking run under ``output``:

* ``parse/``      graph state at the uniform start (``title<TAB>{json}``)
* ``rank-<i>/``   graph state after round i
* ``sort/``       the ranking in rank order, over part files in that order
* ``quarantine/`` lines or requests set aside, when the job has any

Command line::

    python -m pagegraph.plans.jobs multigraph <input> <output> <iterations> <alpha> <partitions>
    python -m pagegraph.plans.jobs distinct_links <input> <output> <iterations> <alpha>
    python -m pagegraph.plans.jobs per_record <input> <output> <alpha> <iterations>
    python -m pagegraph.plans.jobs resume <state-folder> <output> <done-rounds> <iterations> <alpha>
    python -m pagegraph.plans.jobs latest <input> <output>
    python -m pagegraph.plans.jobs load-folder <folder> <pool-table>
    python -m pagegraph.plans.jobs export-pool <pool-table> <new-folder>

``<input>`` is a Parquet page-line table, or with ``--text`` anywhere a text dump: a file
or a folder of files, whatever their names.
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph import DISTINCT_LINKS, MULTIGRAPH, PER_RECORD
from pagegraph.operators import graph as G
from pagegraph.operators import parse as P
from pagegraph.operators import rank as R
from pagegraph.operators.objects import read_pool, split_for_export
from pagegraph.operators.ordering import with_positions
from pagegraph.operators.revisions import latest_revisions
from pagegraph.session import default_partitions, drop_work_tables, path_exists, write_bucketed, write_table_once
from pagegraph.sources import state_text as S
from pagegraph.sources.files import read_files, write_files
from pagegraph.sources.pages import open_page_lines


def _state_folder(output: str, round_no: int) -> str:
    """Folder of the state after ``round_no`` rounds: ``parse`` for 0, ``rank-<round_no>`` after."""
    return f"{output}/parse" if round_no == 0 else f"{output}/rank-{round_no}"


def initial_state(
    spark: SparkSession, lines: DataFrame, partitions: int | None = None, as_text: bool = False
) -> tuple[R.LinkGraph, DataFrame]:
    """Multigraph graph and its adjacency ``(id, title, outlinks)``, bucketed by id; the dump is parsed once.

    With ``as_text`` the outlinks are the text that states hold.
    """
    parsed = P.parse_pages(lines, MULTIGRAPH).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        graph = R.assemble_graph(spark, {"rank": R.links_of_pages(parsed)}, partitions)
        adjacency = G.build_adjacency(graph.vertices.select("title"), G.build_edges(parsed))
        if as_text:
            adjacency = adjacency.withColumn("outlinks", S.links_text("outlinks"))
        return graph, _numbered(adjacency, graph, "adjacency")
    finally:
        parsed.unpersist()


def _numbered(pages: DataFrame, graph: R.LinkGraph, label: str) -> DataFrame:
    """``pages(title, ...)`` written in the graph's buckets, with the graph's numbers as ``id``."""
    numbered = pages.select(R.title_number("title", graph.seed).alias("id"), "*")
    return write_bucketed(numbered.repartition(graph.partitions, "id"), "id", graph.partitions, label)


def uniform_state(lines: DataFrame) -> DataFrame:
    """``(title, rank, outlinks)`` before the first round, every vertex at 1/N; N = 0 fails.

    Needs no transitions: the dump is parsed once, and links are merged once.
    """
    parsed = write_table_once(P.parse_pages(lines, MULTIGRAPH), "parsed")
    adjacency = write_table_once(G.build_adjacency(G.build_vertices(parsed), G.build_edges(parsed)), "adjacency")
    drop_work_tables(parsed)
    n = adjacency.count()
    if n == 0:
        raise ValueError("the graph has no vertices")
    return adjacency.select("title", F.lit(1.0 / n).alias("rank"), "outlinks")


def parse_to_state(spark: SparkSession, lines: DataFrame, output: str, partitions: int | None = None) -> DataFrame:
    """Parse phase: write the uniform-start state to ``output/parse``; N = 0 fails."""
    state = uniform_state(lines)
    S.write_graph_state(state, _state_folder(output, 0), partitions or default_partitions(spark))
    return state


def multigraph_job(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    iterations: int = 10,
    alpha: float = 0.15,
    partitions: int | None = None,
) -> DataFrame:
    """Multigraph ranking job: state per round, then ``title<TAB>rank`` lines in rank order.

    Returns the final ``(title, rank)``.
    """
    R.check_alpha(alpha)
    # Links never change, so their text is made once and not in each round.
    graph, adjacency = initial_state(spark, lines, partitions, as_text=True)
    ranks = None
    for i, ranks in R.rank_rounds(graph, iterations, alpha):
        # Both lie in the graph's buckets, and so does the state: a file for each, without a shuffle.
        S.write_graph_state(R.attach_ranks(adjacency, ranks), _state_folder(output, i))
    ranking = write_table_once(graph.titled(ranks), "ranking")
    S.write_ranking_tsv(ranking, f"{output}/sort")
    return ranking


def distinct_links_job(spark: SparkSession, lines: DataFrame, output: str, iterations: int = 10, alpha: float = 0.15) -> DataFrame:
    """Distinct-links ranking job: ``(title,rank)`` lines, rank descending."""
    R.check_alpha(alpha)
    ranks = R.pagerank(spark, P.parse_pages(lines, DISTINCT_LINKS), iterations, alpha, DISTINCT_LINKS)
    S.write_ranking_tuples(ranks, f"{output}/sort")
    return ranks


def per_record_job(spark: SparkSession, lines: DataFrame, output: str, alpha: float = 0.15, iterations: int = 10) -> DataFrame:
    """Per-record ranking job; an iteration argument k performs max(1, k - 1) updates.

    Writes ``('title', rank)`` lines, rank descending.
    """
    updates = R.updates_for(PER_RECORD, iterations)
    R.check_alpha(alpha)
    ranks = R.pagerank(spark, P.parse_pages(lines, PER_RECORD), updates, alpha, PER_RECORD)
    S.write_ranking_python_tuples(ranks, f"{output}/sort")
    return ranks


def graph_from_state(spark: SparkSession, valid: DataFrame, partitions: int | None = None) -> R.LinkGraph:
    """The rank loop's graph from valid state rows; targets without a valid line lose their mass."""
    edges = valid.select(F.col("title").alias("src"), F.explode("outlinks").alias("dst"))
    return R.assemble_graph(spark, {"rank": R.Links(valid.select("title"), edges)}, partitions)


def resume_from_state(
    spark: SparkSession,
    state_lines: DataFrame,
    output: str,
    done_rounds: int,
    iterations: int = 10,
    alpha: float = 0.15,
    partitions: int | None = None,
) -> DataFrame:
    """Finish a stopped multigraph run from its last written state.

    ``state_lines(value, file)`` is the state after ``done_rounds`` rounds.
    Invalid lines go to ``output/quarantine``; rounds ``done_rounds + 1`` to
    ``iterations`` are written as state folders, then the ranking.
    """
    R.check_alpha(alpha)
    valid, invalid = S.parse_state_lines(state_lines)
    invalid.write.parquet(f"{output}/quarantine")
    parts = partitions or default_partitions(spark)
    state = write_table_once(valid, "state")
    graph = graph_from_state(spark, state, parts)
    valid = _numbered(state, graph, "numbered_state")
    drop_work_tables(state)
    start = valid.select("id", "rank")
    structure = valid.select("id", "title", "outlinks")
    ranks = start
    for i, ranks in R.rank_rounds(graph, max(0, iterations - done_rounds), alpha, start=start):
        if i > 0:
            S.write_graph_state(R.attach_ranks(structure, ranks), _state_folder(output, done_rounds + i))
    ranking = graph.titled(ranks)
    S.write_ranking_tsv(ranking, f"{output}/sort")
    return ranking


def rank_round_on_state(spark: SparkSession, state_lines: DataFrame, output: str, alpha: float = 0.15, partitions: int | None = None) -> DataFrame:
    """One round over a written state; writes the next state to ``output/next``.

    Returns ``(title, rank, outlinks)`` with outlinks unchanged.
    """
    valid, invalid = S.parse_state_lines(state_lines)
    invalid.write.parquet(f"{output}/quarantine")
    parts = partitions or default_partitions(spark)
    state = write_table_once(valid, "state")
    graph = graph_from_state(spark, state, parts)
    valid = _numbered(state, graph, "numbered_state")
    drop_work_tables(state)
    ranks = None
    for _, ranks in R.rank_rounds(graph, 1, alpha, start=valid.select("id", "rank")):
        pass
    state = R.attach_ranks(valid.select("id", "title", "outlinks"), ranks)
    S.write_graph_state(state, f"{output}/next")
    return state


def sort_state_to_ranking(spark: SparkSession, state_lines: DataFrame, output: str) -> DataFrame:
    """Sort phase: ``(title, rank, position)`` of the valid state, written as
    ``title<TAB>rank`` lines in position order into one file."""
    valid, invalid = S.parse_state_lines(state_lines)
    invalid.write.parquet(f"{output}/quarantine")
    ranked = with_positions(valid.select("title", "rank"), [F.col("rank").desc(), F.col("title").asc()])
    S.write_ranking_tsv(ranked, f"{output}/sort", single_file=True)
    return ranked


def latest_revision_dump(lines: DataFrame, output: str) -> None:
    """Write each page's newest revision as a page dump, which the ranking jobs read like any other."""
    latest_revisions(lines).select("line_id", "value", "loaded_at").write.parquet(output)


def load_folder(spark: SparkSession, folder: str, output: str) -> None:
    """Write every file below ``folder`` to a new object table ``(name, length, content)``.

    Hidden and empty files count; a file's name is its last path segment as it is.
    """
    name = F.substring_index("path", "/", -1).alias("name")
    read_files(spark, folder).select(name, "length", "content").write.parquet(output)


def export_pool(pool: DataFrame, folder: str) -> DataFrame:
    """Write the objects of ``pool`` as files below the new ``folder``: ``(name, exported, num_bytes, content_md5)``.

    Objects whose name can be no file, or is a folder of another's, are reported and left out.
    The figures are those of the files as read back.
    """
    if path_exists(pool.sparkSession, folder):
        raise FileExistsError(folder)
    judged = split_for_export(pool.select("name", "content"))
    written = write_files(judged.where("fit"), folder)
    return judged.select("name", F.col("fit").alias("exported")).join(written, "name", "left")


def state_report(state_lines: DataFrame) -> DataFrame:
    """One-row profile of a written state before restarting from it.

    ``lines`` counts rows; ``repeated_lines`` rows beyond the first of
    identical lines; the other figures count distinct lines.  A line is valid
    when it is well formed (conflicting titles are not judged here).
    """
    distinct = state_lines.groupBy("value").agg(F.count("*").alias("copies"), F.min("file").alias("file"))
    _, invalid = S.parse_state_lines(distinct.select("value", "file"))
    bad = invalid.where(F.col("reason") != "conflicting_title").select("value").distinct()
    good = distinct.join(bad, "value", "left_anti")
    tab = F.instr(F.col("value"), "\t")
    parsed = good.select(
        F.substring(F.col("value"), 1, tab - 1).alias("title"),
        F.from_json(F.substr(F.col("value"), tab + 1), S.STATE_JSON_SCHEMA).alias("j"),
    ).select("title", F.col("j.pageRank").alias("rank"), F.col("j.outlinks").alias("outlinks"))
    titles = parsed.select(F.col("title").alias("t")).distinct()
    targets = parsed.select(F.explode("outlinks").alias("t"))
    unknown = targets.join(titles, "t", "left_anti").agg(F.count("*").alias("unknown_targets"))
    row_stats = distinct.agg(
        F.sum("copies").alias("lines"), F.sum(F.col("copies") - 1).alias("repeated_lines")
    )
    bad_stats = bad.agg(F.count("*").alias("invalid_lines"))
    good_stats = parsed.agg(
        F.count_distinct("title").alias("titles"),
        F.count(F.when(F.size("outlinks") == 0, 1)).alias("dangling"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
    )
    cols = {
        "lines": "bigint",
        "invalid_lines": "bigint",
        "repeated_lines": "bigint",
        "titles": "bigint",
        "dangling": "bigint",
        "unknown_targets": "bigint",
        "total_rank": "double",
    }
    stacked = None
    for part in (row_stats, bad_stats, good_stats, unknown):
        filled = part.select(*[(F.col(c) if c in part.columns else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in cols.items()])


def main(argv: list[str]) -> int:
    fmt = "text" if "--text" in argv else "parquet"
    argv = [a for a in argv if a != "--text"]
    if len(argv) < 3:
        print(__doc__)
        return 2
    kind, source, output = argv[0], argv[1], argv[2]
    rest = argv[3:]
    spark = SparkSession.builder.appName(f"pagegraph-{kind}").getOrCreate()
    if kind == "resume":
        lines = S.read_state_lines(spark, source)
        done, k, alpha = int(rest[0]), int(rest[1]), float(rest[2])
        resume_from_state(spark, lines, output, done, k, alpha)
        return 0
    if kind == "load-folder":
        load_folder(spark, source, output)
        return 0
    if kind == "export-pool":
        return int(export_pool(read_pool(spark, source), output).where("not exported").count() > 0)
    lines = open_page_lines(spark, source, fmt)
    if kind == MULTIGRAPH:
        k, alpha = int(rest[0]), float(rest[1])
        parts = int(rest[2]) if len(rest) > 2 else None
        if parts:
            spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        multigraph_job(spark, lines, output, k, alpha, parts)
    elif kind == DISTINCT_LINKS:
        distinct_links_job(spark, lines, output, int(rest[0]), float(rest[1]))
    elif kind == PER_RECORD:
        per_record_job(spark, lines, output, float(rest[0]), int(rest[1]))
    elif kind == "latest":
        latest_revision_dump(lines, output)
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
