"""Streaming queries run to completion over a folder of arriving files.

Each takes ``(spark, folder)``: the stream source is ``folder`` itself, with
files named like the table (``wiki_lines*.parquet``, ``drive_requests*.parquet``).
The stream processes what is there (``availableNow``) through a checkpoint
under the work folder, and the query returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagegraph.plans.object_queries import pool
from pagegraph.session import new_run_dir
from pagegraph.streaming import pages as SP
from pagegraph.streaming import requests as SR
from pagegraph.streaming.sinks import latest_version


def streaming_vertex_count_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-vertex-count")
    SP.vertex_count(SP.page_line_stream(spark, folder), f"{run}/counts", f"{run}/checkpoint")
    return latest_version(spark, f"{run}/counts", "n_titles bigint, n_vertices bigint")


def streaming_in_degree_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-in-degree")
    SP.in_degree(SP.page_line_stream(spark, folder), f"{run}/in-degree", f"{run}/checkpoint")
    return latest_version(spark, f"{run}/in-degree", "title string, in_degree bigint")


def streaming_parse_sink_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-parse")
    SP.parse_sink(SP.page_line_stream(spark, folder), f"{run}/parsed", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/parsed").select("line_id", "title", "links", "loaded_at")


def streaming_pagerank_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-pagerank")
    SP.pagerank_refresh(SP.page_line_stream(spark, folder), f"{run}/parsed", f"{run}/ranks", f"{run}/checkpoint")
    return latest_version(spark, f"{run}/ranks", "title string, rank double")


def streaming_apply_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-apply")
    SR.apply_requests(
        SR.request_stream(spark, folder), pool(spark, folder), f"{run}/state", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return SR.pool_of(latest_version(spark, f"{run}/state", SR.STATE_SCHEMA))


def streaming_pool_usage_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-usage")
    SR.apply_requests(
        SR.request_stream(spark, folder),
        pool(spark, folder),
        f"{run}/state",
        f"{run}/quarantine",
        f"{run}/checkpoint",
        usage_table=f"{run}/usage",
    )
    return latest_version(spark, f"{run}/usage", "num_objects bigint, num_bytes bigint")


def streaming_request_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "stream-request-counts")
    SR.request_counts(SR.request_stream(spark, folder), f"{run}/counts", f"{run}/checkpoint")
    return latest_version(spark, f"{run}/counts", "window_start timestamp, op string, requests bigint")
