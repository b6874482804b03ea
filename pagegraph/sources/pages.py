"""Page-dump sources.

A dump is a table ``(line_id BIGINT, value STRING, loaded_at TIMESTAMP)`` with
one page revision per row, or a plain text folder with one page per line.
Rows delivered twice carry the same ``line_id`` and are identical, so every
consumer works on one row per ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.sources.files import read_text_lines
from pagegraph.sources.tables import PAGE_LINES_SCHEMA, check_schema


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a page-line table and reject it unless its schema is exactly the dump schema.

    Repeated deliveries are kept; :func:`distinct_lines` removes them.
    """
    df = spark.read.parquet(path)
    return check_schema(df, PAGE_LINES_SCHEMA, "page lines")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Rows sharing a ``line_id`` are identical copies, so a hash ``distinct`` over
    the whole row removes them.
    """
    return lines.distinct()


def scan_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """The page dump as lines, once per delivered line, values untouched."""
    return distinct_lines(read_page_lines(spark, path))


def scan_text_dump(spark: SparkSession, path: str) -> DataFrame:
    """A plain text dump, one page per line, as page lines: one file or a folder, whatever the names.

    Text files carry no load sequence, so every line is its own record:
    ``line_id`` is a unique id and ``loaded_at`` is null.
    """
    return read_text_lines(spark, path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )


def open_page_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Page lines from a Parquet table (``fmt='parquet'``) or a text dump (``fmt='text'``)."""
    if fmt == "parquet":
        return read_page_lines(spark, path)
    if fmt == "text":
        return scan_text_dump(spark, path)
    raise ValueError(f"unknown page dump format {fmt!r}")
