"""Streaming jobs over page lines arriving as Parquet files in a landing folder.

Lines may be delivered twice (same ``line_id``, identical row).  Jobs that
count edges or append lines remove repeats with a streaming de-duplication on
``line_id``; its state holds every id seen, with no watermark, because a
repeat may arrive arbitrarily late.  Jobs that only collect distinct names
need no such state: a repeated line brings no new name.

Every job writes through a checkpoint folder, so a stopped query restarts
where it left off, neither losing nor double-counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph import MULTIGRAPH
from pagegraph.functions.markup import links, regex_title
from pagegraph.operators import parse as P
from pagegraph.operators import rank as R
from pagegraph.sources.tables import PAGE_LINES_SCHEMA
from pagegraph.streaming.sinks import VersionedTable, run_to_end, snapshot_sink, upsert_sink


def page_line_stream(spark: SparkSession, folder: str, pattern: str = "wiki_lines*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Page lines of the tables in ``folder`` whose names match ``pattern``, each a file or a folder of files, as a stream."""
    reader = spark.readStream.schema(PAGE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _parsed(stream: DataFrame) -> DataFrame:
    return stream.select(
        "line_id", regex_title("value").alias("title"), links("value").alias("links"), "loaded_at"
    )


def parse_sink(stream: DataFrame, table: str, checkpoint: str):
    """Parse lines as they arrive and append each ``line_id`` once to a Parquet table."""
    once = _parsed(stream).dropDuplicates(["line_id"])
    writer = once.writeStream.format("parquet").outputMode("append").option("path", table)
    return run_to_end(writer, checkpoint)


def vertex_count(stream: DataFrame, table: str, checkpoint: str):
    """Keep ``(n_titles, n_vertices)`` current in a versioned table."""
    titled = _parsed(stream).where(F.col("title").isNotNull())
    names = titled.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("title").alias("kind"), F.col("title").alias("name"))),
                F.array(F.struct(F.lit("vertex").alias("kind"), F.col("title").alias("name"))),
                F.transform("links", lambda x: F.struct(F.lit("vertex").alias("kind"), x.alias("name"))),
            )
        ).alias("n")
    ).select("n.kind", "n.name")
    counts = names.dropDuplicates(["kind", "name"]).groupBy().agg(
        F.count(F.when(F.col("kind") == "title", 1)).cast("bigint").alias("n_titles"),
        F.count(F.when(F.col("kind") == "vertex", 1)).cast("bigint").alias("n_vertices"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_sink(table))
    return run_to_end(writer, checkpoint)


def in_degree(stream: DataFrame, table: str, checkpoint: str):
    """Keep every page's incoming edge count current in a versioned table keyed by title."""
    once = stream.dropDuplicates(["line_id"])
    parsed = _parsed(once).where(F.col("title").isNotNull())
    targets = parsed.select(F.explode("links").alias("title")).where(F.col("title") != "")
    counts = targets.groupBy("title").agg(F.count("*").cast("bigint").alias("in_degree"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["title"]))
    return run_to_end(writer, checkpoint)


def pagerank_refresh(
    stream: DataFrame, parsed_table: str, ranks_table: str, checkpoint: str, iterations: int = 10, alpha: float = 0.15
):
    """After each batch, recompute the multigraph ranking over all lines so far.

    Each batch's parsed lines are written under its batch id (a replayed
    batch rewrites the same folder); the ranking reads the batches up to the
    current one, removes repeated line ids, and is published as a new version.
    """
    parsed_versions = VersionedTable(stream.sparkSession, parsed_table)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed_versions.write(P.parse_pages(batch, MULTIGRAPH), batch_id)
        so_far = spark.read.parquet(parsed_table).where(F.col("batch_id") <= batch_id).drop("batch_id").distinct()
        if so_far.isEmpty():
            return
        graph = R.build_graph(spark, so_far, MULTIGRAPH)
        ranks = R.pagerank_on_graph(graph, iterations, alpha)
        snapshot_sink(ranks_table)(ranks, batch_id)

    writer = stream.writeStream.foreachBatch(refresh)
    return run_to_end(writer, checkpoint)
