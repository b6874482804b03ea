"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from pagegraph.plans import approx_queries as AQ
from tests.oracle import duck
from pagegraph.plans import graph_queries as GQ


def test_vertex_count_within_two_percent(spark, sf001):
    est = AQ.approx_vertex_count_query(spark, sf001).first().n_vertices_est
    exact = duck(sf001).execute(GQ.PAGE_COUNTS_SQL).fetchall()[0][1]
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_linked_pages(spark, sf001):
    con = duck(sf001)
    deg = dict(con.execute(GQ.MULTIGRAPH_BASE_SQL + "SELECT dst, count(*) FROM edges GROUP BY dst").fetchall())
    e = sum(deg.values())
    got = {r.title: r.in_degree_est for r in AQ.approx_heavy_linked_pages_query(spark, sf001).collect()}
    for t, d in deg.items():
        if d >= 0.001 * e:
            assert t in got
    for t, est in got.items():
        assert deg[t] >= 0.0005 * e
        assert abs(est - deg[t]) <= 0.0005 * e


def test_object_size_quantiles(spark, sf001):
    sizes = sorted(r[0] for r in duck(sf001).execute("SELECT octet_length(content) FROM drive_objects").fetchall())
    n = len(sizes)
    for r in AQ.approx_object_size_quantiles_query(spark, sf001).collect():
        positions = [i for i, s in enumerate(sizes) if s == r.bytes_q]
        assert positions and any(abs(i - r.q * n) <= 0.01 * n + 1 for i in positions)


def test_daily_distinct_names(spark, sf001):
    exact = dict(
        duck(sf001)
        .execute("SELECT CAST(ts AS DATE), count(DISTINCT name) FROM drive_requests WHERE name IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    got = {r.day: r.names_est for r in AQ.approx_daily_distinct_names_query(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, v in exact.items():
        assert abs(got[d] - v) <= 0.03 * v


def test_rank_quantiles(spark, sf001):
    from pagegraph.plans.rank_queries import pagerank_query

    ranks = sorted(r.rank for r in pagerank_query(spark, sf001).collect())
    n = len(ranks)
    for r in AQ.approx_rank_quantiles_query(spark, sf001).collect():
        positions = [i for i, v in enumerate(ranks) if v == r.rank_q]
        assert positions and any(abs(i - r.q * n) <= 0.01 * n + 1 for i in positions)
