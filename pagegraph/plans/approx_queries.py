"""Approximate queries: quick estimates for sizing and monitoring.

Each takes ``(spark, folder)`` and returns a DataFrame.  None of them feeds
the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.markup import links, regex_title
from pagegraph.operators import approx as A
from pagegraph.operators import graph as G
from pagegraph.plans.graph_queries import page_lines, parsed_pages
from pagegraph.plans.object_queries import pool, request_log
from pagegraph.plans.rank_queries import pagerank_query

RANK_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_vertex_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate of N in one pass over the raw lines (no shuffle of lines).

    Repeated deliveries add no new names, so they need not be removed.
    """
    lines = page_lines(spark, folder).select(regex_title("value").alias("title"), links("value").alias("links"))
    titled = lines.where(F.col("title").isNotNull())
    names = titled.select(F.explode(F.concat(F.array("title"), F.col("links"))).alias("name"))
    return A.approx_distinct(names, "name", "n_vertices_est", 0.005)


def approx_rank_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_quantiles(pagerank_query(spark, folder), "rank", list(RANK_QUANTILES), "rank_q")


def approx_heavy_linked_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_targets(G.build_edges(parsed_pages(spark, folder)))


def approx_object_size_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return A.object_size_quantiles(pool(spark, folder))


def approx_daily_distinct_names_query(spark: SparkSession, folder: str) -> DataFrame:
    from pagegraph.operators.objects import distinct_requests

    return A.daily_distinct_names(distinct_requests(request_log(spark, folder)))
