"""Graph queries against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from pagegraph.plans import graph_queries as GQ
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (GQ.scan_page_lines_query, GQ.SCAN_PAGE_LINES_SQL),
    (GQ.extract_titles_query, GQ.LINE_TITLES_SQL),
    (GQ.extract_links_query, GQ.LINE_LINKS_SQL),
    (GQ.parse_pages_query, GQ.PARSED_PAGES_SQL),
    (GQ.dedupe_links_query, GQ.DEDUPED_LINE_LINKS_SQL),
    (GQ.build_edges_query, GQ.EDGES_SQL),
    (GQ.build_vertices_query, GQ.VERTICES_SQL),
    (GQ.distinct_titles_query, GQ.DISTINCT_TITLES_SQL),
    (GQ.distinct_targets_query, GQ.DISTINCT_TARGETS_SQL),
    (GQ.count_pages_query, GQ.PAGE_COUNTS_SQL),
    (GQ.out_degrees_query, GQ.OUT_DEGREES_SQL),
    (GQ.in_degrees_query, GQ.IN_DEGREES_SQL),
    (GQ.build_adjacency_query, GQ.ADJACENCY_SQL),
    (GQ.link_only_pages_query, GQ.LINK_ONLY_PAGES_SQL),
    (GQ.repeated_title_lines_query, GQ.REPEATED_TITLES_SQL),
    (GQ.dangling_pages_query, GQ.DANGLING_PAGES_SQL),
    (GQ.self_loop_pages_query, GQ.SELF_LOOPS_SQL),
    (GQ.top_linked_pages_query, GQ.TOP_LINKED_SQL),
    (GQ.untitled_lines_quarantine_query, GQ.UNTITLED_LINES_SQL),
    (GQ.graph_summary_query, GQ.GRAPH_SUMMARY_SQL),
    (GQ.extract_titles_from_html_pages_query, GQ.HTML_TITLES_SQL),
    (GQ.link_form_variants_query, GQ.LINK_FORM_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(query(spark, folder), duck(folder), sql)


def test_parse_pages_reports_untitled_lines(spark):
    folder = os.path.join(data_root(), "sf0.01")
    untitled = duck(folder).execute(f"SELECT count(*) FROM ({GQ.UNTITLED_LINES_SQL})").fetchone()[0]
    assert GQ.parse_pages_query(spark, folder).schema["title"].metadata == {"untitled_lines": untitled} and untitled
