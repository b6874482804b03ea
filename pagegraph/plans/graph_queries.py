"""Graph queries over a page dump: parsing views, vertex and edge views.

Every query takes ``(spark, folder)`` where ``folder`` holds the Parquet table
``wiki_lines``, and returns a DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over a view named ``wiki_lines``; tests compare the two.
Java's '.' stops at \\n, \\r, U+0085, U+2028 and U+2029, so the SQL spells that
class out for DuckDB's RE2 engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pagegraph import DISTINCT_LINKS, MULTIGRAPH, PER_RECORD
from pagegraph.operators import graph as G
from pagegraph.operators import parse as P
from pagegraph.session import new_run_dir, write_table_once
from pagegraph.sources.pages import read_page_lines, scan_page_lines
from pagegraph.sources.tables import table_path


def page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw page dump of a folder (repeated deliveries included)."""
    return read_page_lines(spark, table_path(folder, "wiki_lines"))


def parsed_pages(spark: SparkSession, folder: str, mode: str = MULTIGRAPH) -> DataFrame:
    return P.parse_pages(page_lines(spark, folder), mode)


# ---------------------------------------------------------------- DuckDB statements

_ANY = r"[^\n\r\x{85}\x{2028}\x{2029}]"
TITLE_RE_SQL = "'<title" + _ANY + "*?>(" + _ANY + "*?)</title>'"
LINK_RE_SQL = r"'\[\[(" + _ANY + r"*?)\]\]'"

# Distinct lines, parsed by the multigraph rules, with edges and vertices.
MULTIGRAPH_BASE_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, value FROM wiki_lines),
titled AS (
  SELECT line_id, value,
         CASE WHEN regexp_matches(value, {TITLE_RE_SQL})
              THEN replace(regexp_extract(value, {TITLE_RE_SQL}, 1), chr(9), '') END AS title,
         list_transform(coalesce(regexp_extract_all(value, {LINK_RE_SQL}, 1), []), lambda x: replace(x, chr(9), '')) AS links
  FROM lines),
parsed AS (SELECT line_id, title, links FROM titled WHERE title IS NOT NULL),
all_links AS (
  SELECT line_id, title AS src, unnest(links) AS dst, generate_subscripts(links, 1) AS pos FROM parsed),
edges AS (SELECT line_id, pos, src, dst FROM all_links WHERE dst <> ''),
vertices AS (SELECT title FROM parsed UNION SELECT dst FROM all_links)
"""

SCAN_PAGE_LINES_SQL = "SELECT DISTINCT line_id, value, loaded_at FROM wiki_lines"

LINE_TITLES_SQL = MULTIGRAPH_BASE_SQL + "SELECT line_id, title FROM titled"

LINE_LINKS_SQL = MULTIGRAPH_BASE_SQL + "SELECT line_id, links FROM titled"

PARSED_PAGES_SQL = MULTIGRAPH_BASE_SQL + "SELECT line_id, title, links FROM parsed"

DEDUPED_LINE_LINKS_SQL = MULTIGRAPH_BASE_SQL + "SELECT line_id, list_filter(links, lambda x, i: list_position(links, x) = i) AS links FROM titled"

EDGES_SQL = MULTIGRAPH_BASE_SQL + "SELECT line_id, CAST(pos AS INTEGER) AS pos, src, dst FROM edges"

VERTICES_SQL = MULTIGRAPH_BASE_SQL + "SELECT title FROM vertices"

DISTINCT_TITLES_SQL = MULTIGRAPH_BASE_SQL + "SELECT DISTINCT title FROM parsed"

DISTINCT_TARGETS_SQL = MULTIGRAPH_BASE_SQL + "SELECT DISTINCT dst AS title FROM all_links"

PAGE_COUNTS_SQL = (
    MULTIGRAPH_BASE_SQL
    + "SELECT (SELECT count(DISTINCT title) FROM parsed) AS n_titles, (SELECT count(*) FROM vertices) AS n_vertices"
)

OUT_DEGREES_SQL = (
    MULTIGRAPH_BASE_SQL
    + "SELECT v.title, count(e.src) AS degree FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title"
)

IN_DEGREES_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT v.title, count(e.dst) AS in_degree, count(DISTINCT e.src) AS linking_titles
FROM vertices v LEFT JOIN edges e ON e.dst = v.title GROUP BY v.title"""
)

ADJACENCY_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT v.title, coalesce(list_sort(list(e.dst) FILTER (WHERE e.dst IS NOT NULL)), []) AS outlinks
FROM vertices v LEFT JOIN edges e ON e.src = v.title GROUP BY v.title"""
)

LINK_ONLY_PAGES_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT v.title, count(e.dst) AS in_degree FROM vertices v LEFT JOIN edges e ON e.dst = v.title
WHERE v.title NOT IN (SELECT title FROM parsed) GROUP BY v.title"""
)

REPEATED_TITLES_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT title, count(*) AS num_lines, sum(len(links)) AS num_links, min(line_id) AS first_line_id
FROM parsed GROUP BY title HAVING count(*) >= 2"""
)

DANGLING_PAGES_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT title, title IN (SELECT title FROM parsed) AS has_line FROM vertices
WHERE title NOT IN (SELECT src FROM edges)"""
)

SELF_LOOPS_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT src AS title, count(*) FILTER (WHERE src = dst) AS self_links, count(*) AS degree
FROM edges GROUP BY src HAVING count(*) FILTER (WHERE src = dst) > 0"""
)

TOP_LINKED_SQL = (
    MULTIGRAPH_BASE_SQL
    + """, d AS (SELECT v.title, count(e.dst) AS in_degree FROM vertices v LEFT JOIN edges e ON e.dst = v.title
GROUP BY v.title)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, title) AS INTEGER) AS position, title, in_degree
FROM d ORDER BY in_degree DESC, title LIMIT 100"""
)

UNTITLED_LINES_SQL = (
    MULTIGRAPH_BASE_SQL
    + r"""SELECT line_id, value,
  CASE WHEN value IS NULL THEN 'null'
       WHEN regexp_matches(value, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}]*$') THEN 'blank'
       ELSE 'no_title' END AS reason
FROM titled WHERE title IS NULL"""
)

GRAPH_SUMMARY_SQL = (
    MULTIGRAPH_BASE_SQL
    + """SELECT (SELECT count(*) FROM titled) AS lines,
  (SELECT count(*) FROM titled WHERE title IS NULL) AS untitled_lines,
  (SELECT count(*) - count(DISTINCT title) FROM parsed) AS repeated_title_lines,
  (SELECT count(*) FROM vertices) AS vertices,
  (SELECT count(*) FROM edges) AS edges,
  (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM vertices WHERE title NOT IN (SELECT src FROM edges)) AS dangling,
  (SELECT count(*) FROM vertices WHERE title NOT IN (SELECT dst FROM edges)) AS no_inlinks"""
)

HTML_TITLES_SQL = f"""SELECT page_id,
  CASE WHEN regexp_matches(html, {TITLE_RE_SQL}) THEN replace(regexp_extract(html, {TITLE_RE_SQL}, 1), chr(9), '') END AS title
FROM pages"""

LINK_FORM_VARIANTS_SQL = (
    MULTIGRAPH_BASE_SQL
    + """, t AS (SELECT DISTINCT title FROM parsed),
c AS (SELECT title AS target, trim(regexp_extract(title, '^([^|#]*)', 1), ' ') AS b FROM vertices
      WHERE title NOT IN (SELECT title FROM t)),
b AS (SELECT target, upper(left(b, 1)) || substr(b, 2) AS base FROM c)
SELECT target, base, (SELECT count(*) FROM edges WHERE dst = target) AS uses
FROM b WHERE base <> target AND base IN (SELECT title FROM t)"""
)

# ---------------------------------------------------------------- queries


def scan_page_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """The dump as lines, once per line_id; rejects a table whose schema differs."""
    return scan_page_lines(spark, table_path(folder, "wiki_lines"))


def extract_titles_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, title)`` by the regex rule; null when the line has no title."""
    return P.line_titles(page_lines(spark, folder))


def extract_titles_per_record_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, title)`` by the slice rule of the per-record variant."""
    return P.line_titles_per_record(page_lines(spark, folder))


def extract_links_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, links)``: link targets of each line in order, tabs removed."""
    return P.line_links(page_lines(spark, folder))


def parse_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Titled lines as ``(line_id, title, links)``, written once.

    The number of untitled lines dropped on the way is ``untitled_lines`` in the metadata
    of ``title``.
    """
    seen = Observation("parse_pages")
    parsed = write_table_once(P.parse_pages(page_lines(spark, folder), MULTIGRAPH, seen), "parsed")
    return parsed.withMetadata("title", {"untitled_lines": seen.get["untitled_lines"]})


def parse_pages_distinct_links_query(spark: SparkSession, folder: str) -> DataFrame:
    """All lines, untitled ones under '', each line's links de-duplicated."""
    return parsed_pages(spark, folder, DISTINCT_LINKS)


def dedupe_links_query(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, links)`` with each target kept at its first occurrence only."""
    return P.dedupe_links(P.line_links(page_lines(spark, folder)))


def build_edges_query(spark: SparkSession, folder: str) -> DataFrame:
    """One edge per non-empty link of a titled line: ``(line_id, pos, src, dst)``."""
    return G.build_edges(parsed_pages(spark, folder), MULTIGRAPH)


def build_edges_per_record_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-record edges with the line's out-share: ``(line_id, pos, src, dst, share)``."""
    return G.build_edges(parsed_pages(spark, folder, PER_RECORD), PER_RECORD)


def untitled_lines_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Untitled lines with a reason, written to their own table and read back."""
    out = new_run_dir(spark, "untitled-lines")
    P.untitled_lines(page_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def distinct_titles_query(spark: SparkSession, folder: str) -> DataFrame:
    return G.distinct_titles(parsed_pages(spark, folder))


def distinct_targets_query(spark: SparkSession, folder: str) -> DataFrame:
    return G.distinct_targets(parsed_pages(spark, folder))


def build_vertices_query(spark: SparkSession, folder: str) -> DataFrame:
    return G.build_vertices(parsed_pages(spark, folder))


def count_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    return G.count_pages(parsed_pages(spark, folder))


def build_adjacency_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.build_adjacency(G.build_vertices(parsed), G.build_edges(parsed))


def out_degrees_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.out_degrees(G.build_vertices(parsed), G.build_edges(parsed))


def in_degrees_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.in_degrees(G.build_vertices(parsed), G.build_edges(parsed))


def link_only_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.link_only_pages(parsed, G.build_edges(parsed))


def repeated_title_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    return G.repeated_title_lines(parsed_pages(spark, folder))


def graph_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    lines = P.line_titles(page_lines(spark, folder))
    parsed = parsed_pages(spark, folder)
    return G.graph_summary(lines, parsed, G.vertex_roles(parsed), G.build_edges(parsed))


def dangling_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.dangling_pages(G.vertex_roles(parsed), G.build_edges(parsed))


def self_loop_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.self_loop_pages(G.build_vertices(parsed), G.build_edges(parsed))


def top_linked_pages_query(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    deg = G.in_degrees(G.build_vertices(parsed), G.build_edges(parsed)).select("title", "in_degree")
    return G.top_by(deg, "in_degree", k)


def link_form_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_pages(spark, folder)
    return G.link_form_variants(G.vertex_roles(parsed), G.build_edges(parsed))


def extract_titles_from_html_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Titles of crawled HTML pages by the dump's regex rule."""
    from pagegraph.functions.markup import regex_title

    pages = spark.read.parquet(table_path(folder, "pages"))
    return pages.select("page_id", regex_title("html").alias("title"))
