"""Streaming jobs over the file manager's request log.

Requests may arrive late or twice.  Applying them to the pool is made
independent of arrival order: the pool state keeps, per name, the order key
``(ts, req_id)`` of the last change applied, and a change only replaces the
state when its key is greater.  Deletes leave a tombstone so that a late,
older upload cannot bring an object back.  Re-delivered requests carry the
same key and change nothing, so no de-duplication state is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.names import byte_length
from pagegraph.operators.objects import invalid_requests, logged_mutations
from pagegraph.sources.tables import REQUESTS_SCHEMA
from pagegraph.streaming.sinks import VersionedTable, run_to_end, upsert_sink

STATE_SCHEMA = "name string, content binary, present boolean, ts timestamp, req_id bigint"


def request_stream(spark: SparkSession, folder: str, pattern: str = "drive_requests*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Requests of the tables in ``folder`` whose names match ``pattern``, each a file or a folder of files, as a stream."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def initial_state(pool: DataFrame) -> DataFrame:
    """The starting pool as state rows; its order key is below every request."""
    return pool.select(
        "name",
        "content",
        F.lit(True).alias("present"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("bigint").alias("req_id"),
    )


def _key(prefix: str = "") -> F.Column:
    ts, rid = F.col(f"{prefix}ts"), F.col(f"{prefix}req_id")
    return F.struct(ts.isNotNull().alias("known"), ts, rid)


def apply_changes(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of requests into the state by last-writer-wins on ``(ts, req_id)``.

    Only names touched by the batch are compared; an anti join keeps the rest of the state.
    """
    latest = (
        logged_mutations(batch)
        .groupBy("name")
        .agg(F.max_by(F.struct("content", "is_upload", "ts", "req_id"), F.struct("ts", "req_id")).alias("c"))
        .select(
            "name",
            F.when(F.col("c.is_upload"), F.col("c.content")).alias("content"),
            F.col("c.is_upload").alias("present"),
            F.col("c.ts").alias("ts"),
            F.col("c.req_id").alias("req_id"),
        )
    )
    touched = latest.select("name")
    untouched = state.join(touched, "name", "left_anti")
    candidates = state.join(touched, "name", "left_semi").unionByName(latest)
    winners = candidates.groupBy("name").agg(
        F.max_by(F.struct("content", "present", "ts", "req_id"), _key()).alias("w")
    ).select("name", "w.content", "w.present", "w.ts", "w.req_id")
    return untouched.unionByName(winners)


def pool_of(state: DataFrame) -> DataFrame:
    return state.where("present").select("name", "content")


def apply_requests(
    stream: DataFrame, pool: DataFrame, state_table: str, quarantine: str, checkpoint: str, usage_table: str | None = None
):
    """Apply the request stream to the pool as an upsert-and-delete merge.

    The starting pool is the first version, so it is there even if no request
    arrives.  Each batch writes a new one; invalid requests go to
    ``quarantine/batch_id=<n>``, once even if delivered again later; with ``usage_table`` the pool's totals are
    published after each batch.
    """
    spark = stream.sparkSession
    versions = VersionedTable(spark, state_table)
    bad = VersionedTable(spark, quarantine)
    usage = VersionedTable(spark, usage_table) if usage_table else None

    if versions.latest() is None:
        versions.write(initial_state(pool), -1)
        if usage is not None:
            usage.write(pool_usage(versions.latest()), -1)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = versions.latest(before=batch_id).drop("batch_id")
        invalid, earlier = invalid_requests(batch), bad.all(before=batch_id)
        bad.write(invalid if earlier is None else invalid.join(earlier, "req_id", "left_anti").select(invalid.columns), batch_id)
        after = apply_changes(state, batch)
        versions.write(after, batch_id)
        if usage is not None:
            written = versions.latest()
            usage.write(pool_usage(written.drop("batch_id")), batch_id)

    return run_to_end(stream.writeStream.foreachBatch(merge), checkpoint)


def pool_usage(state: DataFrame) -> DataFrame:
    live = state.where("present")
    return live.agg(
        F.count("*").cast("bigint").alias("num_objects"),
        F.coalesce(F.sum(byte_length("content")), F.lit(0)).cast("bigint").alias("num_bytes"),
    )


def request_counts(stream: DataFrame, table: str, checkpoint: str):
    """Requests per operation in ten-minute windows of request time.

    Repeats are removed by ``req_id`` (state with no watermark, since a late
    row counts in its own window however late); windows are aligned to the
    epoch; a null op is its own group.
    """
    once = stream.dropDuplicates(["req_id"])
    counts = once.groupBy(F.window("ts", "10 minutes").start.alias("window_start"), F.col("op")).agg(
        F.count("*").cast("bigint").alias("requests")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_sink(table, ["window_start", "op"]))
    return run_to_end(writer, checkpoint)
