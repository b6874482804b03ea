"""Streaming jobs: restart from the checkpoint after a stop, with late and repeated rows."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pagegraph.operators import objects as O
from pagegraph.plans import graph_queries as GQ
from pagegraph.plans import object_queries as OQ
from pagegraph.plans import rank_queries as RQ
from pagegraph.streaming import pages as SP
from pagegraph.streaming import requests as SR
from pagegraph.streaming.sinks import latest_version


def _land(table_path, folder, stem, key, parts=4, redeliver=5):
    """Split a table into files; the last file re-delivers rows of the first
    and the order is reversed inside the second half, so rows arrive late."""
    t = pq.read_table(table_path).sort_by(key)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    late = chunks[-1].take(list(range(chunks[-1].num_rows - 1, -1, -1)))
    chunks[-1] = pa.concat_tables([late, chunks[0].slice(0, redeliver)])
    names = [os.path.join(folder, f"{stem}-{i:03d}.parquet") for i in range(len(chunks))]
    return chunks, names


def _write(chunks, names, which):
    for i in which:
        pq.write_table(chunks[i], names[i])


@pytest.fixture()
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    return folder


def _two_runs(run, chunks, names):
    _write(chunks, names, [0, 1])
    run()
    _write(chunks, names, range(2, len(chunks)))
    run()


def test_page_streams_restart(spark, sf001, landing, scratch_dir):
    chunks, names = _land(os.path.join(sf001, "wiki_lines.parquet"), landing, "wiki_lines", "line_id")
    out = os.path.join(scratch_dir, "out")

    def run():
        stream = SP.page_line_stream(spark, landing, files_per_batch=1)
        SP.vertex_count(stream, f"{out}/counts", f"{out}/cp-counts")
        SP.in_degree(SP.page_line_stream(spark, landing, files_per_batch=1), f"{out}/deg", f"{out}/cp-deg")
        SP.parse_sink(SP.page_line_stream(spark, landing, files_per_batch=1), f"{out}/parsed", f"{out}/cp-parsed")

    _two_runs(run, chunks, names)
    counts = latest_version(spark, f"{out}/counts", "n_titles bigint, n_vertices bigint").first()
    exact = GQ.count_pages_query(spark, sf001).first()
    assert (counts.n_titles, counts.n_vertices) == (exact.n_titles, exact.n_vertices)
    deg = {r.title: r.in_degree for r in latest_version(spark, f"{out}/deg", "title string, in_degree bigint").collect()}
    want = {r.title: r.in_degree for r in GQ.in_degrees_query(spark, sf001).collect() if r.in_degree > 0}
    assert deg == want
    parsed = spark.read.parquet(f"{out}/parsed")
    assert parsed.count() == parsed.select("line_id").distinct().count() == GQ.extract_titles_query(spark, sf001).count()


def test_request_streams_restart(spark, sf001, landing, scratch_dir):
    chunks, names = _land(os.path.join(sf001, "drive_requests.parquet"), landing, "drive_requests", "req_id")
    out = os.path.join(scratch_dir, "out")
    pool = OQ.pool(spark, sf001)

    def run():
        SR.apply_requests(
            SR.request_stream(spark, landing, files_per_batch=1),
            pool,
            f"{out}/state",
            f"{out}/quarantine",
            f"{out}/cp-apply",
            usage_table=f"{out}/usage",
        )
        SR.request_counts(SR.request_stream(spark, landing, files_per_batch=1), f"{out}/counts", f"{out}/cp-counts")

    _two_runs(run, chunks, names)
    got = {r.name: bytes(r.content) for r in SR.pool_of(latest_version(spark, f"{out}/state", SR.STATE_SCHEMA)).collect()}
    want = {r.name: bytes(r.content) for r in OQ.replay_request_log_query(spark, sf001).collect()}
    assert got == want
    bad = [r.req_id for r in spark.read.parquet(f"{out}/quarantine").select("req_id").collect()]
    assert sorted(bad) == sorted(r.req_id for r in O.invalid_requests(OQ.request_log(spark, sf001)).select("req_id").collect())
    usage = latest_version(spark, f"{out}/usage", "num_objects bigint, num_bytes bigint").first()
    assert (usage.num_objects, usage.num_bytes) == (len(want), sum(len(v) for v in want.values()))
    counts = latest_version(spark, f"{out}/counts", "window_start timestamp, op string, requests bigint")
    assert counts.agg({"requests": "sum"}).first()[0] == OQ.request_log(spark, sf001).select("req_id").distinct().count()


def test_pagerank_refresh_equals_batch(spark, sf0001, landing, scratch_dir):
    chunks, names = _land(os.path.join(sf0001, "wiki_lines.parquet"), landing, "wiki_lines", "line_id", parts=2)
    out = os.path.join(scratch_dir, "out")
    _write(chunks, names, range(len(chunks)))
    SP.pagerank_refresh(SP.page_line_stream(spark, landing, files_per_batch=1), f"{out}/parsed", f"{out}/ranks", f"{out}/cp")
    got = {r.title: r.rank for r in latest_version(spark, f"{out}/ranks", "title string, rank double").collect()}
    want = {r.title: r.rank for r in RQ.pagerank_query(spark, sf0001).collect()}
    assert set(got) == set(want)
    for t, v in want.items():
        assert got[t] == pytest.approx(v, rel=1e-12)
