"""Edge cases of single operators: odd file names, times, states, folders and parameters."""

from __future__ import annotations

import datetime
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagegraph.functions.names import name_from_path
from pagegraph.operators import approx, objects
from pagegraph.operators import rank as R
from pagegraph.operators.parse import parse_pages
from pagegraph.plans import object_queries as OQ
from pagegraph.plans import stream_queries as SQ
from pagegraph.plans.graph_queries import count_pages_query


def test_stray_percent_signs_stay(spark):
    df = spark.createDataFrame([("f:/a/a%20b%.txt",), ("f:/a/50%+%C3%A9",)], "path string")
    assert [r[0] for r in df.select(name_from_path("path")).collect()] == ["a b%.txt", "50%+é"]


def test_hours_and_days_are_utc_in_any_time_zone(spark):
    at = datetime.datetime(2026, 10, 1, 23, 45, tzinfo=datetime.timezone.utc)
    log = spark.createDataFrame([(1, at, "ls", None, None, "c", "b")], "req_id long, ts timestamp, op string, name string, content binary, client string, backend string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hour = objects.backend_load_by_hour(log).select(F.unix_seconds("hour")).first()[0]
        day = approx.daily_distinct_names(log.withColumn("name", F.lit("x"))).first()["day"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hour == int(at.timestamp()) - 45 * 60
    assert day == datetime.date(2026, 10, 1)


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    for name in ("wiki_lines", "drive_requests"):
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
        os.makedirs(os.path.join(scratch_dir, f"{name}.parquet"))
        for k in range(2):
            part = table.slice(k * table.num_rows // 2, table.num_rows - table.num_rows // 2)
            pq.write_table(part, os.path.join(scratch_dir, f"{name}.parquet", f"part-{k}.parquet"))
    shutil.copy(os.path.join(sf0001, "drive_objects.parquet"), scratch_dir)
    assert SQ.streaming_vertex_count_query(spark, scratch_dir).first().n_vertices == count_pages_query(spark, sf0001).first().n_vertices
    got = {r.name for r in SQ.streaming_apply_requests_query(spark, scratch_dir).collect()}
    assert got == {r.name for r in OQ.replay_request_log_query(spark, sf0001).collect()}


def test_pool_starts_as_given_or_empty(spark, sf0001, scratch_dir):
    requests = pq.read_table(os.path.join(sf0001, "drive_requests.parquet"))
    pq.write_table(requests, os.path.join(scratch_dir, "drive_requests.parquet"))
    assert OQ.upsert_objects_query(spark, scratch_dir).count() > 0
    pq.write_table(requests.slice(0, 0), os.path.join(scratch_dir, "drive_requests.parquet"))
    shutil.copy(os.path.join(sf0001, "drive_objects.parquet"), scratch_dir)
    assert SQ.streaming_apply_requests_query(spark, scratch_dir).count() == OQ.pool(spark, sf0001).count()


def test_no_rounds_leave_the_uniform_start(spark):
    lines = spark.createDataFrame([(1, "<title>A</title>[[B]]", None)], "line_id long, value string, loaded_at timestamp")
    ranks = R.pagerank(spark, parse_pages(lines), -1, 0.15)
    assert {r.title: r.rank for r in ranks.collect()} == {"A": 0.5, "B": 0.5}
