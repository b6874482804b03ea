"""Queries over the revisions of a page dump and over how its links change.

Each takes ``(spark, folder)`` with ``folder`` holding ``wiki_lines``.  The ``*_SQL``
constants state the same results in DuckDB SQL over a view of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagegraph.functions.markup import regex_title
from pagegraph.operators import graph as G
from pagegraph.operators import revisions as V
from pagegraph.operators.resolve import resolve_links
from pagegraph.operators.search import write_index
from pagegraph.operators.traversal import clicks_from, mutual_groups
from pagegraph.plans import jobs as J
from pagegraph.plans.graph_queries import _ANY, MULTIGRAPH_BASE_SQL, page_lines
from pagegraph.plans.rank_queries import PAGERANK_SQL, multigraph, pagerank_query
from pagegraph.session import new_run_dir, write_table_once
from pagegraph.sources.pages import read_page_lines

PORTAL = "Portal:Index"

_STAMP_SQL = f"CASE WHEN regexp_matches(value, '<timestamp>{_ANY}*?</timestamp>') THEN regexp_extract(value, '<timestamp>({_ANY}*?)</timestamp>', 1) END"

HUB_LINK_SHARE_SQL = MULTIGRAPH_BASE_SQL + """,
dated AS (SELECT DISTINCT line_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day FROM wiki_lines),
hubs AS (SELECT dst FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 20)
SELECT load_day, count(*) AS edges, count(*) FILTER (WHERE dst IN (FROM hubs)) AS hub_edges,
  count(*) FILTER (WHERE dst IN (FROM hubs)) / count(*) AS hub_share
FROM edges JOIN dated USING (line_id) GROUP BY load_day"""

REVISION_LINK_CHANGES_SQL = MULTIGRAPH_BASE_SQL + f""",
sets AS (
  SELECT line_id, title, list_filter(list_distinct(links), lambda x: x <> '') AS now,
    lag(list_filter(list_distinct(links), lambda x: x <> '')) OVER (PARTITION BY title ORDER BY {_STAMP_SQL} NULLS FIRST, line_id) AS before
  FROM titled WHERE title IS NOT NULL),
changes AS (
  SELECT line_id, title, unnest(list_filter(now, lambda x: NOT list_contains(coalesce(before, []), x))) AS target, 'added' AS change FROM sets
  UNION ALL SELECT line_id, title, unnest(list_filter(before, lambda x: NOT list_contains(now, x))), 'removed' FROM sets)
SELECT line_id, title, target, change FROM changes"""

LATEST_REVISION_SQL = MULTIGRAPH_BASE_SQL + f""",
placed AS (
  SELECT title, line_id, value, row_number() OVER (PARTITION BY title ORDER BY {_STAMP_SQL} DESC NULLS LAST, line_id DESC) AS place
  FROM titled WHERE title IS NOT NULL)
SELECT title, line_id, value, loaded_at FROM placed JOIN (SELECT DISTINCT line_id, loaded_at FROM wiki_lines) USING (line_id) WHERE place = 1"""


SEARCH_INDEX_SQL = f"""WITH ranks AS ({PAGERANK_SQL}),
parsed AS ({MULTIGRAPH_BASE_SQL} SELECT title, regexp_extract(value, '<text{_ANY}*?>({_ANY}*?)</text>', 1) AS body FROM titled WHERE title IS NOT NULL),
words AS (SELECT title, lower(unnest(regexp_extract_all(body, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS word FROM parsed)
SELECT word, title, count(*) AS occurrences, any_value(rank) AS rank FROM words JOIN ranks USING (title) GROUP BY word, title"""


def hub_link_share_query(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all links that point to the twenty most linked titles, per load day."""
    return G.hub_link_share(page_lines(spark, folder))


def revision_link_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Links that each revision of a page added or removed."""
    return V.link_changes(page_lines(spark, folder))


def latest_revision_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    """The dump of newest revisions, written as a page dump and read back, with titles."""
    out = new_run_dir(spark, "latest-revisions")
    J.latest_revision_dump(page_lines(spark, folder), out)
    return read_page_lines(spark, out).select(regex_title("value").alias("title"), "line_id", "value", "loaded_at")


def clicks_from_portal_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest link clicks from the portal page to every page."""
    return clicks_from(multigraph(spark, folder), PORTAL)


def ranked_search_index_query(spark: SparkSession, folder: str) -> DataFrame:
    """The word index of the dump with each page's rank, written for searches and read back."""
    out = new_run_dir(spark, "search-index")
    write_index(page_lines(spark, folder), pagerank_query(spark, folder), out)
    return spark.read.parquet(out)


def resolved_links_dump_query(spark: SparkSession, folder: str) -> DataFrame:
    """The dump with near-miss links rewritten, written as a page dump and read back, with the number of rewritten links."""
    out = new_run_dir(spark, "resolved-links")
    resolved = write_table_once(resolve_links(page_lines(spark, folder)), "resolved")
    resolved.select("line_id", "value", "loaded_at").write.parquet(out)
    return read_page_lines(spark, out).join(resolved.select("line_id", "links_rewritten"), "line_id")


def mutual_link_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of pages that can all reach each other, and whether rank that enters one ever leaves."""
    return mutual_groups(multigraph(spark, folder))
