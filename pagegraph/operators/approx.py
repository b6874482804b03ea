"""Approximate profiles for sizing and monitoring.

Counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``), both merged from
per-partition partial states, so neither holds a group in one task.
Accuracy parameters are chosen well inside the error each function promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.names import byte_length
from pagegraph.session import write_table_once


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float) -> DataFrame:
    """One row with an HLL++ estimate of the distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], value_alias: str, accuracy: int = 10_000) -> DataFrame:
    """One row per q: ``(q, value)``; rank error of the value is at most 1/accuracy."""
    est = df.agg(F.percentile_approx(col, [float(q) for q in qs], accuracy).alias("v"))
    return est.select(
        F.posexplode(F.lit([float(q) for q in qs])).alias("i", "q"), "v"
    ).select("q", F.col("v")[F.col("i")].alias(value_alias))


def heavy_targets(edges: DataFrame, share: float = 0.00075) -> DataFrame:
    """Targets receiving at least ``share`` of all edges, with their in-degree.

    In-degrees are aggregated with map-side combining in one pass over the
    edges and written; the edge total comes from the per-target counts.  The counts are
    exact, so any threshold between 0.0005 and 0.001 of the edges separates
    heavy from light targets as required.
    """
    counts = write_table_once(edges.groupBy("dst").agg(F.count("*").alias("in_degree_est")), "in-degrees")
    total = counts.agg(F.coalesce(F.sum("in_degree_est"), F.lit(0)).alias("e")).first()["e"]
    return counts.where(F.col("in_degree_est") >= F.lit(share * total)).select(
        F.col("dst").alias("title"), F.col("in_degree_est").cast("bigint")
    )


def object_size_quantiles(pool: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    sizes = pool.select(byte_length("content").alias("size"))
    out = approx_quantiles(sizes, "size", list(qs), "bytes_q")
    return out.select("q", F.col("bytes_q").cast("bigint"))


def daily_distinct_names(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate of the distinct names requested."""
    named = requests.where(F.col("name").isNotNull())
    return named.groupBy(F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")).alias("day")).agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("names_est")
    )
