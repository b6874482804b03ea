"""Revisions, daily link shares and walks: against DuckDB statements and plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from pagegraph.operators import parse as P
from pagegraph.operators import rank as R
from pagegraph.operators.revisions import link_changes
from pagegraph.operators.search import ranked_bodies, search, write_index
from pagegraph.operators.traversal import clicks_from, mutual_groups
from pagegraph.operators.versions import object_versions
from pagegraph.plans import dump_queries as DQ
from pagegraph.plans import graph_queries as GQ
from pagegraph.plans import rank_queries as RQ
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (DQ.hub_link_share_query, DQ.HUB_LINK_SHARE_SQL),
    (DQ.revision_link_changes_query, DQ.REVISION_LINK_CHANGES_SQL),
    (DQ.latest_revision_dump_query, DQ.LATEST_REVISION_SQL),
    (DQ.ranked_search_index_query, DQ.SEARCH_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same(query(spark, folder), duck(folder), sql)


def _edges(folder):
    con = duck(folder)
    titles = [t for t, in con.execute(GQ.VERTICES_SQL).fetchall()]
    return titles, con.execute(GQ.MULTIGRAPH_BASE_SQL + "SELECT src, dst FROM edges").fetchall()


def test_clicks_from_portal_match_plain_search(spark):
    folder = os.path.join(data_root(), "sf0.01")
    titles, edges = _edges(folder)
    targets = {}
    for src, dst in edges:
        targets.setdefault(src, set()).add(dst)
    clicks, waiting = {DQ.PORTAL: 0}, [DQ.PORTAL]
    for page in waiting:
        for target in targets.get(page, set()) - clicks.keys():
            clicks[target] = clicks[page] + 1
            waiting.append(target)
    assert {r.title: r.clicks for r in DQ.clicks_from_portal_query(spark, folder).collect()} == {t: clicks.get(t) for t in titles}


def _lines(spark, texts):
    return spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "line_id long, value string, loaded_at timestamp")


def test_clicks_along_a_long_path(spark):
    """More rounds than are kept as tables of their own, a way back, and pages out of reach."""
    texts = [f"<title>{k}</title>[[{k + 1}]][[{k // 2}]]" for k in range(15)] + ["<title>x</title>[[3]]"]
    graph = R.build_graph(spark, P.parse_pages(_lines(spark, texts)))
    assert {r.title: r.clicks for r in clicks_from(graph, "0").collect()} == {str(k): k for k in range(16)} | {"x": None}
    assert {r.clicks for r in clicks_from(graph, "no page").collect()} == {None}


def test_converged_rounds_match_plain_ranking(spark):
    titles, edges = _edges(os.path.join(data_root(), "sf0.001"))
    degree, n = Counter(src for src, _ in edges), len(titles)
    ranks, expected = dict.fromkeys(titles, 1 / n), []
    while not expected or expected[-1][1]:
        mass = Counter()
        for src, dst in edges:
            mass[dst] += ranks[src] / degree[src]
        new = {t: 0.15 / n + 0.85 * mass[t] for t in titles}
        expected.append((len(expected) + 1, sum(abs(new[t] - r) > 0.001 * r for t, r in ranks.items())))
        ranks = new
    assert [tuple(r) for r in RQ.pagerank_converged_rounds_query(spark, os.path.join(data_root(), "sf0.001")).collect()] == expected
    with pytest.raises(ValueError, match="above 0"):
        R.moving_per_round(None, alpha=0.0)


def test_rank_shift(spark):
    folder = os.path.join(data_root(), "sf0.001")
    dump = "SELECT * FROM wiki_lines"
    ranked = []
    for rows in (f"{dump} WHERE loaded_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'", dump):
        con = duck(folder)
        con.execute(f"CREATE TABLE part AS {rows}")
        con.execute("CREATE OR REPLACE VIEW wiki_lines AS FROM part")
        ranked.append(dict(con.execute(RQ.PAGERANK_SQL).fetchall()))
    old, new = ranked
    found = {r.title: r for r in RQ.rank_shift_between_dumps_query(spark, folder).collect()}
    assert found.keys() == new.keys() and any(t not in old for t in new)
    for title, row in found.items():
        assert row.new_rank == pytest.approx(new[title])
        assert row.old_rank == (pytest.approx(old[title]) if title in old else None)
        assert row.growth == (pytest.approx(new[title] * len(new) / (old[title] * len(old))) if title in old else None)


def test_one_title_and_one_name_over_many_tasks(spark):
    """Almost all revisions and requests have one key, so it lies in several tasks."""
    texts = [f"<title>hub</title><timestamp>{k % 50:03}</timestamp>[[{k % 7}]][[{k}]]" for k in range(300)] + ["<title>a</title>[[b]]", None]
    order, before, expected = sorted(range(300), key=lambda k: (k % 50, k)), set(), {(300, "a", "b", "added")}
    for k in order:
        now = {str(k % 7), str(k)}
        expected |= {(k, "hub", t, "added") for t in now - before} | {(k, "hub", t, "removed") for t in before - now}
        before = now
    assert {tuple(r) for r in link_changes(_lines(spark, texts)).collect()} == expected

    pool = spark.sql("SELECT 'hot' AS name, X'00' AS content, TIMESTAMP '2026-01-01' AS mtime")
    log = spark.sql("""SELECT id AS req_id, TIMESTAMP '2026-02-01' + make_interval(0, 0, 0, 0, 0, cast(id % 90 AS int)) AS ts, if(id % 3 = 0, 'delete', 'upload') AS op,
        if(id % 100 = 7, 'cold', 'hot') AS name, X'0102' AS content, 'c' AS client, 'b' AS backend FROM range(600)""")
    versions = object_versions(pool, log).where("name = 'hot'").orderBy("version").collect()
    changes = sorted(((k % 90, k) for k in range(600) if k % 100 != 7))
    assert [r.version for r in versions] == list(range(1, len(versions) + 1))
    assert [r.req_id for r in versions] == [None] + [k for _, k in changes if k % 3]
    nexts = dict(zip([None] + [k for _, k in changes], changes + [(None, None)]))
    assert [r.ended_by for r in versions] == [None if (k := nexts[r.req_id][1]) is None else "upload" if k % 3 else "delete" for r in versions]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolved_links(spark, scale):
    """Against the library's own parts: targets of each line by the SQL statements, and no other change."""
    folder = os.path.join(data_root(), scale)
    con = duck(folder)
    titles = {t for t, in con.execute(GQ.DISTINCT_TITLES_SQL).fetchall()}
    before = dict(con.execute("SELECT DISTINCT line_id, value FROM wiki_lines").fetchall())
    found = DQ.resolved_links_dump_query(spark, folder).collect()
    assert len(found) == len(before) and sum(r.links_rewritten for r in found) > 0

    def base(target):
        text = re.split(r"[|#]", target)[0].strip(" ")
        return text[:1].upper() + text[1:]

    any_char = "[^\n\r\x85\u2028\u2029]"
    for row in found:
        old, count, made, at = before[row.line_id], 0, "", 0
        title = re.search(f"<title{any_char}*?>{any_char}*?</title>", old or "")
        for link in re.finditer(rf"\[\[({any_char}*?)\]\]", old or ""):
            target = link[1].replace("\t", "")
            in_title = title and link.start() < title.end() and link.end() > title.start()
            new = not in_title and target not in titles and base(target) != "" and base(target) in titles
            made += old[at : link.start()] + (f"[[{base(target)}]]" if new else link[0])
            at, count = link.end(), count + bool(new)
        assert (row.value, row.links_rewritten) == (None if old is None else made + old[at:], count)


def test_search_reads_one_word(spark, tmp_path):
    lines = _lines(spark, ["<title>A</title><text>Été 42, été!</text>", "<title>B</title><text x=1>[[A]] ete\u0301 \u00e9t\u00e9</text>", "<title>A</title> no body", "<text>untitled</text>"])
    ranks = spark.createDataFrame([("A", 0.1), ("B", 0.3)], "title string, rank double")
    write_index(lines, ranks, str(tmp_path / "index"))
    assert [tuple(r) for r in search(spark, str(tmp_path / "index"), "ÉTÉ").collect()] == [("\u00e9t\u00e9", "B", 1, 0.3), ("\u00e9t\u00e9", "A", 2, 0.1)]
    assert {r.word for r in spark.read.parquet(str(tmp_path / "index")).collect()} == {"\u00e9t\u00e9", "ete\u0301", "42", "a"}


def _reached(targets, start):
    seen, waiting = {start}, [start]
    for page in waiting:
        waiting += (new := targets.get(page, set()) - seen)
        seen |= new
    return seen


@pytest.mark.parametrize("seed", ["sf0.001", 1, 2])
def test_mutual_groups_against_plain_reach(spark, seed):
    """On the small dump, and on a chain, rings, nested rings and chance links."""
    if seed == "sf0.001":
        titles, edges = _edges(os.path.join(data_root(), seed))
        found = DQ.mutual_link_groups_query(spark, os.path.join(data_root(), seed)).collect()
    else:
        chance = random.Random(seed)
        edges = [(f"c{k}", f"c{k + 1}") for k in range(6)] + [(f"r{k}", f"r{(k + 1) % 7}") for k in range(7)] + [("r2", "s1"), ("s1", "s2"), ("s2", "s1"), ("own", "own")]
        edges += [(f"x{chance.randrange(25)}", f"x{chance.randrange(25)}") for _ in range(32)]
        titles = sorted({t for e in edges for t in e})
        graph = R.build_graph(spark, P.parse_pages(_lines(spark, [f"<title>{a}</title>[[{b}]]" for a, b in edges])))
        found = mutual_groups(graph).collect()
    targets = {}
    for src, dst in edges:
        targets.setdefault(src, set()).add(dst)
    reach = {t: _reached(targets, t) for t in titles}
    expected = {}
    for t in titles:
        group = {o for o in reach[t] if t in reach[o]}
        out = [dst for o in group for dst in targets.get(o, ())]
        expected[t] = (min(group), len(group), bool(out) and group.issuperset(out))
    assert {r.title: tuple(r)[1:] for r in found} == expected and len(found) == len(titles)


def test_rank_shift_ranks_both_dumps_in_the_same_rounds(spark, monkeypatch):
    step, rounds = R.rank_step, []
    monkeypatch.setattr(R, "rank_step", lambda graph, *rest: rounds.append(list(graph.counts)) or step(graph, *rest))
    old, new = _lines(spark, ["<title>A</title>[[B]]"]), _lines(spark, ["<title>A</title>[[B]]", "<title>B</title>[[C]]"])
    found = {r.title: (r.old_rank, r.new_rank) for r in R.rank_shift(spark, old, new, 1, 0.15).collect()}
    assert rounds == [["new_rank", "old_rank"]]
    assert found["B"] == pytest.approx((0.5, 0.05 + 0.85 / 3)) and found["C"][0] is None


def test_bodies_have_their_rank_before_words_are_cut(spark):
    """Copies of a line count once, two lines of one title with the same body twice."""
    page = "<title>A</title><text>one two</text>"
    lines = spark.createDataFrame([(1, page), (1, page), (2, page), (3, "<text>untitled</text>")], "line_id long, value string")
    ranks = spark.createDataFrame([("A", 0.5), ("B", 0.25)], "title string, rank double")
    assert [tuple(r) for r in ranked_bodies(lines, ranks).collect()] == [("A", 0.5, "one two")] * 2
