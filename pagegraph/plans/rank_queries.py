"""Ranking queries over a page dump.

Each takes ``(spark, folder)`` with ``folder`` holding ``wiki_lines`` and
returns a DataFrame.  Defaults follow the ranking jobs: 10 iterations, alpha
0.15 (teleport probability).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph import DISTINCT_LINKS, MULTIGRAPH, PER_RECORD
from pagegraph.operators import graph as G
from pagegraph.operators import rank as R
from pagegraph.operators.parse import pages_of_mode, parse_pages, titles_and_links
from pagegraph.plans.graph_queries import MULTIGRAPH_BASE_SQL, page_lines, parsed_pages
from pagegraph.plans.jobs import initial_state
from pagegraph.session import drop_work_tables, write_table_once

ITERATIONS = 10
ALPHA = 0.15


def multigraph(spark: SparkSession, folder: str) -> R.LinkGraph:
    return R.build_graph(spark, parsed_pages(spark, folder, MULTIGRAPH), MULTIGRAPH)


def ranks_for_mode(spark: SparkSession, folder: str, mode: str, iterations: int = ITERATIONS, alpha: float = ALPHA) -> DataFrame:
    """Final ranks of a mode for an iteration argument, read the way that mode's job reads it."""
    graph = R.build_graph(spark, parsed_pages(spark, folder, mode), mode)
    return R.pagerank_on_graph(graph, R.updates_for(mode, iterations), alpha)


# ---------------------------------------------------------------- DuckDB statements

# PageRank in DuckDB, rounds unrolled as CTEs r0 .. rk over the views ``vertices``
# and ``edges`` of a base statement.
_DEGREE_WEIGHTS_SQL = (
    " d AS (SELECT src, count(*) AS deg FROM edges GROUP BY src),"
    " w AS (SELECT e.src, e.dst, count(*) / any_value(d.deg) AS weight FROM edges e JOIN d ON d.src = e.src GROUP BY e.src, e.dst),"
)


def pagerank_rounds_sql(
    iterations: int = ITERATIONS, alpha: float = ALPHA, base: str = MULTIGRAPH_BASE_SQL, weights: str = _DEGREE_WEIGHTS_SQL
) -> str:
    parts = [
        base,
        ", n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM vertices),",
        weights,
        " r0 AS (SELECT title, 1 / n AS rank FROM vertices, n)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f", r{i} AS (SELECT v.title, {alpha} / n.n + {1.0 - alpha} * coalesce(m.mass, 0) AS rank"
            f" FROM vertices v CROSS JOIN n LEFT JOIN (SELECT w.dst, sum(r.rank * w.weight) AS mass"
            f" FROM w JOIN r{i - 1} r ON r.title = w.src GROUP BY w.dst) m ON m.dst = v.title)"
        )
    return "\n".join(parts)


def multigraph_pagerank_sql(iterations: int = ITERATIONS, alpha: float = ALPHA) -> str:
    return pagerank_rounds_sql(iterations, alpha) + f" SELECT title, rank FROM r{iterations}"


# Distinct-links rules: every line, untitled ones under '', each line's links
# at their first occurrence, empty targets kept as edges.
DISTINCT_LINKS_BASE_SQL = (
    MULTIGRAPH_BASE_SQL.replace(
        "parsed AS (SELECT line_id, title, links FROM titled WHERE title IS NOT NULL)",
        "parsed AS (SELECT line_id, coalesce(title, '') AS title, list_filter(links, lambda x, i: list_position(links, x) = i) AS links FROM titled)",
    ).replace("edges AS (SELECT line_id, pos, src, dst FROM all_links WHERE dst <> '')", "edges AS (SELECT line_id, pos, src, dst FROM all_links)")
)

PAGERANK_SQL = multigraph_pagerank_sql()

INIT_RANKS_SQL = MULTIGRAPH_BASE_SQL + "SELECT title, 1 / (SELECT count(*) FROM vertices) AS rank FROM vertices"

SCATTER_CONTRIBUTIONS_SQL = (
    MULTIGRAPH_BASE_SQL
    + """, d AS (SELECT src, count(*) AS deg FROM edges GROUP BY src)
SELECT e.line_id, CAST(e.pos AS INTEGER) AS pos, e.dst, (1 / (SELECT count(*) FROM vertices)) / d.deg AS mass
FROM edges e JOIN d ON d.src = e.src"""
)

SUM_CONTRIBUTIONS_SQL = (
    MULTIGRAPH_BASE_SQL
    + """, d AS (SELECT src, count(*) AS deg FROM edges GROUP BY src),
m AS (SELECT e.dst, sum((1 / (SELECT count(*) FROM vertices)) / d.deg) AS mass FROM edges e JOIN d ON d.src = e.src GROUP BY e.dst)
SELECT v.title, coalesce(m.mass, 0) AS mass FROM vertices v LEFT JOIN m ON m.dst = v.title"""
)

RANK_STEP_SQL = multigraph_pagerank_sql(1)

# Per-record rules: slice titles (character offsets), links where '.' stops
# only at line feeds, tabs and empty targets kept, each line sharing its
# title's whole rank over its own links.
_START = "(CASE WHEN p > 0 THEN p + 6 ELSE 6 END)"
_END = "(CASE WHEN q > 0 THEN len - q - 7 ELSE len - 1 END)"
PER_RECORD_BASE_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, coalesce(value, '') AS v FROM wiki_lines),
t AS (SELECT line_id, v, strpos(v, '<title>') AS p, strpos(reverse(v), '>eltit/<') AS q, length(v) AS len FROM lines),
parsed AS (SELECT line_id,
  CASE WHEN {_END} > {_START} THEN substr(v, {_START} + 1, {_END} - {_START}) ELSE '' END AS title,
  coalesce(regexp_extract_all(v, '\\[\\[([^\\n]*?)\\]\\]', 1), []) AS links FROM t),
edges AS (SELECT line_id, title AS src, unnest(links) AS dst, CAST(1 AS DOUBLE) / len(links) AS share FROM parsed),
vertices AS (SELECT title FROM parsed UNION SELECT dst FROM edges)
"""
_SHARE_WEIGHTS_SQL = " w AS (SELECT src, dst, sum(share) AS weight FROM edges GROUP BY src, dst),"

PAGERANK_PER_RECORD_SQL = pagerank_rounds_sql(ITERATIONS - 1, ALPHA, PER_RECORD_BASE_SQL, _SHARE_WEIGHTS_SQL) + (
    f" SELECT title, rank FROM r{ITERATIONS - 1}"
)

PAGERANK_DISTINCT_LINKS_SQL = pagerank_rounds_sql(base=DISTINCT_LINKS_BASE_SQL) + f" SELECT title, rank FROM r{ITERATIONS}"

SORT_RANKING_SQL = pagerank_rounds_sql() + f"""
SELECT CAST(row_number() OVER (ORDER BY round(rank, 9) DESC, title) AS INTEGER) AS position, title, rank
FROM r{ITERATIONS} ORDER BY round(rank, 9) DESC, title LIMIT 100"""

RANK_HISTORY_SQL = pagerank_rounds_sql() + " " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS iteration, title, rank FROM r{i}" for i in range(ITERATIONS + 1)
)

RANK_MASS_PER_ROUND_SQL = pagerank_rounds_sql() + " " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS iteration, sum(rank) AS total_rank,"
    f" coalesce(sum(rank) FILTER (WHERE title NOT IN (SELECT src FROM edges)), 0) AS dangling_rank FROM r{i}"
    for i in range(ITERATIONS + 1)
)

RANK_CHANGE_PER_ROUND_SQL = pagerank_rounds_sql() + " " + " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS iteration, sum(abs(a.rank - b.rank)) AS l1_change, max(abs(a.rank - b.rank)) AS max_change"
    f" FROM r{i} a JOIN r{i - 1} b ON a.title = b.title"
    for i in range(1, ITERATIONS + 1)
)

ATTACH_RANKS_SQL = pagerank_rounds_sql(1) + """
SELECT r.title, r.rank, coalesce((SELECT list_sort(list(e.dst)) FROM edges e WHERE e.src = r.title), []) AS outlinks
FROM r1 r"""


# ---------------------------------------------------------------- queries


def pagerank_query(spark: SparkSession, folder: str) -> DataFrame:
    """Multigraph ranks after 10 rounds."""
    return R.pagerank_on_graph(multigraph(spark, folder), ITERATIONS, ALPHA)


def pagerank_distinct_links_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks when each line counts a target once and untitled lines stay under ''."""
    return ranks_for_mode(spark, folder, DISTINCT_LINKS)


def pagerank_per_record_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks when each line hands out its title's whole rank (argument 10, so 9 updates)."""
    return ranks_for_mode(spark, folder, PER_RECORD)


def init_ranks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex at 1/N; no graph is built for it."""
    vertices = write_table_once(G.build_vertices(parsed_pages(spark, folder)), "vertices")
    return R.init_ranks(vertices, max(1, vertices.count()))


def scatter_contributions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per edge occurrence: ``(line_id, pos, dst, mass = (1/N) / degree(src))``."""
    parsed = parsed_pages(spark, folder)
    edges = G.build_edges(parsed)
    n = G.build_vertices(parsed).count()
    deg = edges.groupBy("src").agg(F.count("*").alias("degree"))
    return edges.join(deg, "src").select(
        "line_id", "pos", "dst", (F.lit(1.0 / n) / F.col("degree")).alias("mass")
    )


def sum_contributions_query(spark: SparkSession, folder: str) -> DataFrame:
    g = multigraph(spark, folder)
    contribs = R.graph_contributions(g, R.uniform_ranks(g))
    return R.sum_contributions(g, contribs).select("title", F.col("rank").alias("mass"))


def rank_step_query(spark: SparkSession, folder: str) -> DataFrame:
    g = multigraph(spark, folder)
    return R.rank_step(g, R.uniform_ranks(g), ALPHA).select("title", "rank")


def attach_ranks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's outlinks beside its rank after one round; the dump is parsed once."""
    graph, adjacency = initial_state(spark, page_lines(spark, folder))
    return R.attach_ranks(adjacency, dict(R.rank_rounds(graph, 1, ALPHA))[1])


def rank_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every round's ranks, written partitioned by iteration and read back."""
    from pagegraph.session import new_run_dir

    out = new_run_dir(spark, "rank-history")
    R.write_rank_history(R.rank_history(multigraph(spark, folder), ITERATIONS, ALPHA), out)
    back = spark.read.parquet(out)
    return back.select(F.col("iteration").cast("int").alias("iteration"), "title", "rank")


def rank_mass_per_round_query(spark: SparkSession, folder: str) -> DataFrame:
    return R.rank_mass_per_round(multigraph(spark, folder), ITERATIONS, ALPHA)


def rank_change_per_round_query(spark: SparkSession, folder: str) -> DataFrame:
    return R.rank_change_per_round(multigraph(spark, folder), ITERATIONS, ALPHA)


def sort_ranking_query(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Top ``k`` by rank rounded to 9 places descending, then title; rank itself unrounded."""
    from pyspark.sql import Window

    ranks = pagerank_query(spark, folder).withColumn("r9", F.round("rank", 9))
    order = [F.col("r9").desc(), F.col("title").asc()]
    top = ranks.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "title", "rank"
    )


def mode_rank_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every vertex under the three modes side by side; null where not a vertex."""
    lines = page_lines(spark, folder)
    both = write_table_once(titles_and_links(lines), "pages")
    pages = {mode: pages_of_mode(both, mode) for mode in (MULTIGRAPH, DISTINCT_LINKS)} | {PER_RECORD: parse_pages(lines, PER_RECORD)}
    graph = R.build_joint_graph(spark, {f"rank_{mode}": (parsed, mode) for mode, parsed in pages.items()})
    drop_work_tables(both)
    ranks = R.pagerank_on_graph(graph, {f"rank_{mode}": R.updates_for(mode, ITERATIONS) for mode in pages}, ALPHA)
    graph.drop()
    return ranks


def pagerank_converged_rounds_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices still move by more than a thousandth, round by round, until none does."""
    graph = multigraph(spark, folder)
    rounds = R.moving_per_round(graph, ALPHA, 0.001)
    graph.drop()
    return spark.createDataFrame(rounds, "iteration int, moving bigint")


def rank_shift_between_dumps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of the whole dump beside those of the dump as it was before November 2026."""
    lines = page_lines(spark, folder)
    before = F.to_timestamp(F.lit("2026-11-01T00:00:00Z"))
    return R.rank_shift(spark, lines.where(F.col("loaded_at") < before), lines, ITERATIONS, ALPHA)
