"""Rank loop: hand-computed graphs, modes and DuckDB statements."""

from __future__ import annotations

import pytest

from pagegraph import DISTINCT_LINKS, MULTIGRAPH, PER_RECORD
from pagegraph.operators import parse as P
from pagegraph.operators import rank as R
from pagegraph.plans import rank_queries as RQ
from tests.oracle import assert_same, duck

CLEAN = [
    "<title>A</title><text>[[B]] [[C]]</text>",
    "<title>B</title><text>[[C]]</text>",
    "<title>C</title><text>[[A]]</text>",
    "<title>D</title><text>[[C]] [[E]]</text>",
]

# Messy lines: repeated titles and links, tag attributes, tabs, aliases,
# empty links, an untitled line and an empty line.
MESSY = [
    "<title>A</title> [[B]] [[B]] [[C]]",
    "<title>A</title> [[B]]",
    '<title id="1">B</title> [[A]] [[]]',
    "<title>C</title> [[C]] [[A|x]] [[B\t]]",
    "orphan[[Z]]",
    "",
]

EXPECTED_MESSY = {
    MULTIGRAPH: {"A": 0.212041666667, "B": 0.194097222222, "C": 0.109097222222, "A|x": 0.066597222222, "": 0.03},
    DISTINCT_LINKS: {
        "A": 0.095833333333,
        "B": 0.113148148148,
        "C": 0.085995370370,
        "A|x": 0.058842592593,
        "": 0.095833333333,
        "Z": 0.106458333333,
    },
    PER_RECORD: {
        "A": 0.02375,
        "B": 0.107175925926,
        "C": 0.057330246914,
        "A|x": 0.039228395062,
        "": 0.02375,
        "Z": 0.030833333333,
        ' id="1">B': 0.016666666667,
        "B\t": 0.039228395062,
        "[[Z]": 0.016666666667,
    },
}


def lines_df(spark, values):
    return spark.createDataFrame(
        [(i, v, None) for i, v in enumerate(values)], "line_id bigint, value string, loaded_at timestamp"
    )


def ranks_of(spark, values, mode, iterations):
    parsed = P.parse_pages(lines_df(spark, values), mode)
    return {r.title: r.rank for r in R.pagerank(spark, parsed, iterations, 0.15, mode).collect()}


@pytest.mark.parametrize(
    "k,expected",
    [
        (0, {"A": 0.2, "B": 0.2, "C": 0.2, "D": 0.2, "E": 0.2}),
        (1, {"A": 0.2, "B": 0.115, "C": 0.37, "D": 0.03, "E": 0.115}),
        (2, {"A": 0.3445, "B": 0.115, "C": 0.2255, "D": 0.03, "E": 0.04275}),
        (10, {"A": 0.266695670561, "B": 0.142299764715, "C": 0.276004564723, "D": 0.03, "E": 0.04275}),
    ],
)
def test_clean_graph(spark, k, expected):
    for mode in (MULTIGRAPH, DISTINCT_LINKS, PER_RECORD):
        got = ranks_of(spark, CLEAN, mode, k)
        assert set(got) == set(expected)
        for t, v in expected.items():
            assert got[t] == pytest.approx(v, abs=1e-12), (mode, t)


@pytest.mark.parametrize("mode", [MULTIGRAPH, DISTINCT_LINKS, PER_RECORD])
def test_messy_graph_two_updates(spark, mode):
    got = ranks_of(spark, MESSY, mode, 2)
    expected = EXPECTED_MESSY[mode]
    assert set(got) == set(expected)
    for t, v in expected.items():
        assert got[t] == pytest.approx(v, abs=1e-12), t


def test_iteration_argument_of_per_record_variant():
    assert R.updates_for(PER_RECORD, 10) == 9
    assert R.updates_for(PER_RECORD, 1) == 1
    assert R.updates_for(MULTIGRAPH, 10) == 10
    assert R.updates_for(MULTIGRAPH, -3) == 0


def test_empty_graph_is_an_error(spark):
    with pytest.raises(ValueError):
        ranks_of(spark, ["no title here", ""], MULTIGRAPH, 3)


def test_bad_parameters():
    with pytest.raises(ValueError):
        R.check_alpha(1.5)


@pytest.mark.parametrize(
    "query,sql",
    [
        (RQ.pagerank_query, RQ.PAGERANK_SQL),
        (RQ.init_ranks_query, RQ.INIT_RANKS_SQL),
        (RQ.scatter_contributions_query, RQ.SCATTER_CONTRIBUTIONS_SQL),
        (RQ.sum_contributions_query, RQ.SUM_CONTRIBUTIONS_SQL),
        (RQ.rank_step_query, RQ.RANK_STEP_SQL),
        (RQ.pagerank_distinct_links_query, RQ.PAGERANK_DISTINCT_LINKS_SQL),
        (RQ.pagerank_per_record_query, RQ.PAGERANK_PER_RECORD_SQL),
        (RQ.sort_ranking_query, RQ.SORT_RANKING_SQL),
        (RQ.rank_history_query, RQ.RANK_HISTORY_SQL),
        (RQ.rank_mass_per_round_query, RQ.RANK_MASS_PER_ROUND_SQL),
        (RQ.rank_change_per_round_query, RQ.RANK_CHANGE_PER_ROUND_SQL),
        (RQ.attach_ranks_query, RQ.ATTACH_RANKS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_rank_queries_match_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql, rel=1e-9)


def test_mass_per_round_law(spark, sf001):
    rows = sorted(RQ.rank_mass_per_round_query(spark, sf001).collect())
    assert rows[0].total_rank == pytest.approx(1.0, abs=1e-12)
    for prev, cur in zip(rows, rows[1:]):
        assert cur.total_rank == pytest.approx(0.15 + 0.85 * (prev.total_rank - prev.dangling_rank), rel=1e-9)


def test_sort_ranking_total_order(spark):
    ranks = spark.createDataFrame([("b", 0.5), ("a", 0.5), ("é", 0.1), ("z", 0.7)], "title string, rank double")
    assert [r.title for r in R.sort_ranking(ranks).collect()] == ["z", "a", "b", "é"]


@pytest.mark.parametrize(
    "query,sql",
    [
        (RQ.pagerank_query, RQ.PAGERANK_SQL),
        (RQ.pagerank_distinct_links_query, RQ.PAGERANK_DISTINCT_LINKS_SQL),
        (RQ.pagerank_per_record_query, RQ.PAGERANK_PER_RECORD_SQL),
    ],
    ids=["multigraph", "distinct_links", "per_record"],
)
def test_modes_on_odd_rows(spark, query, sql):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    assert_same(query(spark, folder), duck(folder), sql, rel=1e-9)


@pytest.mark.parametrize("share", [0.0, 0.02, 1.0])
def test_hub_sources_add_up_with_the_others(spark, monkeypatch, share):
    links = "".join(f"[[T{k}]]" for k in range(60))
    lines = [f"<page><title>Hub</title><text>{links}</text></page>"]
    lines += [f"<page><title>T{k}</title><text>[[Hub]]</text></page>" for k in range(30)]
    monkeypatch.setattr(R, "HUB_SHARE", share)
    ranks = ranks_of(spark, lines, "multigraph", 2)
    hub = leaf = 1 / 61
    for _ in range(2):
        hub, leaf = 0.15 / 61 + 0.85 * 30 * leaf, 0.15 / 61 + 0.85 * hub / 60
    assert ranks == pytest.approx({"Hub": hub} | {f"T{k}": leaf for k in range(60)})


def test_rankings_side_by_side_equal_each_alone(spark):
    """Modes differ in vertices, shares and number of rounds, and share one loop."""
    pages = {mode: P.parse_pages(lines_df(spark, MESSY), mode) for mode in EXPECTED_MESSY}
    rounds = {MULTIGRAPH: 2, DISTINCT_LINKS: 3, PER_RECORD: 1}
    graph = R.build_joint_graph(spark, {mode: (parsed, mode) for mode, parsed in pages.items()})
    found = R.pagerank_on_graph(graph, rounds, 0.15).collect()
    for mode in pages:
        assert {r.title: r[mode] for r in found if r[mode] is not None} == pytest.approx(ranks_of(spark, MESSY, mode, rounds[mode]))


def test_titles_with_equal_numbers_are_numbered_anew(spark, monkeypatch):
    right = R.title_number
    monkeypatch.setattr(R, "title_number", lambda title, seed: right(title, seed) % 2 if seed == 0 else right(title, seed))
    graph = R.build_graph(spark, P.parse_pages(lines_df(spark, CLEAN)))
    assert graph.seed == 1 and graph.counts == {"rank": 5}
    assert {r.title: r.rank for r in R.pagerank_on_graph(graph, 0).collect()} == dict.fromkeys("ABCDE", 0.2)


def test_a_round_moves_no_titles(spark):
    graph = R.build_graph(spark, P.parse_pages(lines_df(spark, CLEAN)))
    sent = R.graph_contributions(graph, R.uniform_ranks(graph))
    assert dict(sent.dtypes) == {"dst": "bigint", "rank": "double"}
