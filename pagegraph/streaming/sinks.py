"""Durable, replay-safe sinks for streaming queries.

Aggregating streams emit changed rows (update mode) or a single summary row.
They are kept as a *versioned table*: every micro-batch writes one complete
version under ``<root>/batch_id=<n>``, built from the previous committed
version and the batch's rows.  A batch that is replayed after a restart
rewrites the same version from the same inputs, so output is exactly once.
Readers take the newest version whose write committed (``_SUCCESS``).

With a table format that supports MERGE the per-batch write would touch only
the changed files; plain Parquet folders keep the library free of extra jars.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class VersionedTable:
    """A table with one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def committed_ids(self) -> list[int]:
        fs, root = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("batch_id="):
                n = int(name.split("=", 1)[1])
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder(n)}/_SUCCESS")):
                    ids.append(n)
        return sorted(ids)

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` when given)."""
        ids = [i for i in self.committed_ids() if before is None or i < before]
        if not ids:
            return None
        return self.spark.read.parquet(self.folder(ids[-1]))

    def all(self, before: int) -> DataFrame | None:
        """The rows of every committed version older than ``before``, for tables whose batches add rows."""
        folders = [self.folder(i) for i in self.committed_ids() if i < before]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.folder(batch_id))


def merge_by_keys(previous: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose keys are not updated, plus ``updates`` (null keys match null keys)."""
    if previous is None:
        return updates
    cond = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(updates[k]) for k in keys])
    kept = previous.join(updates, cond, "left_anti")
    return kept.unionByName(updates)


def upsert_sink(root: str, keys: list[str]):
    """``foreachBatch`` function merging update-mode rows into a versioned table by ``keys``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch.sparkSession, root)
        merged = merge_by_keys(table.latest(before=batch_id), batch, keys)
        table.write(merged, batch_id)

    return write_batch


def snapshot_sink(root: str):
    """``foreachBatch`` function storing each complete-mode result as a new version."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, root).write(batch, batch_id)

    return write_batch


def latest_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version of a versioned table, or an empty frame of ``schema``."""
    df = VersionedTable(spark, root).latest()
    return df if df is not None else spark.createDataFrame([], schema)


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


__all__ = [
    "VersionedTable",
    "latest_version",
    "merge_by_keys",
    "run_to_end",
    "snapshot_sink",
    "upsert_sink",
]
