"""Bulk operators on a pool of named binary objects.

A pool is a table ``objects(name STRING, content BINARY)`` with unique,
exact (case-sensitive) names.  The file manager's five operations become
joins and aggregations over whole tables:

* upload   -> :func:`upsert_objects` (latest write of a name wins)
* download -> :func:`fetch_objects` (semi join on name)
* delete   -> :func:`delete_objects` (anti join on name)
* ls       -> :func:`list_objects` (name column only; the blobs are pruned)
* stats    -> :func:`object_stats`

Request logs ``(req_id, ts, op, name, content, client, backend)`` are applied
with :func:`replay_requests`: per name, only the last valid upload or delete
in ``(ts, req_id)`` order matters for the final pool, so the replay is one
aggregation with map-side combining, which keeps hot names cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagegraph.functions.names import byte_length, name_from_path, request_verdict, top_folder
from pagegraph.session import path_exists

POOL_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("content", T.BinaryType())])


def read_pool(spark: SparkSession, path: str) -> DataFrame:
    """The pool stored at ``path``; a missing pool counts as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], POOL_SCHEMA)
    return spark.read.parquet(path).select("name", "content")


def write_pool(pool: DataFrame, path: str) -> None:
    """Save a pool to a new location; refuses to write over an existing one."""
    pool.select("name", "content").write.mode("errorifexists").parquet(path)


def pool_objects(objects: DataFrame) -> DataFrame:
    return objects.select("name", "content")


def upsert_objects(pool: DataFrame, batch: DataFrame, seq: str = "seq") -> DataFrame:
    """Write whole objects by name, with no existence check.

    ``batch(name, content, seq)``: within the batch the highest ``seq`` of a
    name wins (any orderable type, e.g. ``struct(ts, req_id)``).
    """
    latest = batch.groupBy("name").agg(F.max_by("content", seq).alias("content"))
    kept = pool_objects(pool).join(latest.select("name"), "name", "left_anti")
    return kept.unionByName(latest)


def list_objects(pool: DataFrame) -> DataFrame:
    """Every object name, unsorted."""
    return pool.select("name")


def fetch_objects(pool: DataFrame, names: DataFrame) -> DataFrame:
    """Objects whose name equals one of ``names(name)`` exactly; unknown names give no row."""
    return pool_objects(pool).join(names.select("name").distinct(), "name", "left_semi")


def delete_objects(pool: DataFrame, names: DataFrame) -> DataFrame:
    """The pool without the objects named in ``names(name)``; unknown names change nothing."""
    return pool_objects(pool).join(names.select("name").distinct(), "name", "left_anti")


def object_stats(pool: DataFrame) -> DataFrame:
    """One row ``(num_objects, num_bytes)``; an empty pool gives (0, 0)."""
    return pool.agg(
        F.count("*").cast("bigint").alias("num_objects"),
        F.coalesce(F.sum(byte_length("content")), F.lit(0)).cast("bigint").alias("num_bytes"),
    )


def usage_by_folder(pool: DataFrame) -> DataFrame:
    """Per top-level folder: object count, bytes and the largest object."""
    return (
        pool.select(top_folder("name").alias("folder"), byte_length("content").alias("size"))
        .groupBy("folder")
        .agg(
            F.count("*").cast("bigint").alias("num_objects"),
            F.sum("size").cast("bigint").alias("num_bytes"),
            F.max("size").cast("bigint").alias("largest_bytes"),
        )
    )


def duplicate_content_groups(pool: DataFrame) -> DataFrame:
    """Sets of two or more objects with byte-identical content.

    Objects are grouped by (MD5, SHA-256, length) of their content, computed
    where the data lies, so the shuffle carries digests instead of blobs.
    """
    digests = pool.select(
        "name",
        F.md5("content").alias("content_md5"),
        F.sha2("content", 256).alias("sha256"),
        byte_length("content").alias("bytes_each"),
    )
    groups = digests.groupBy("content_md5", "sha256", "bytes_each").agg(
        F.count("*").cast("bigint").alias("num_objects"), F.array_sort(F.collect_list("name")).alias("names")
    )
    return groups.where(F.col("num_objects") >= 2).select("content_md5", "num_objects", "bytes_each", "names")


def case_variant_names(pool: DataFrame) -> DataFrame:
    """Names that collide when lower-cased (no trimming or accent folding)."""
    return (
        pool.select("name", F.lower("name").alias("folded"))
        .groupBy("folded")
        .agg(F.count("*").cast("bigint").alias("num_objects"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("num_objects") >= 2)
    )


# ---------------------------------------------------------------- files


def ingest_files(listing: DataFrame) -> DataFrame:
    """A file listing as named objects ``(path, name, length, content, modificationTime)``, one row per file.

    The name is the last path segment with %XX escapes decoded as UTF-8.
    A row whose ``length`` differs from its content's byte length fails the job.
    """
    checked = F.when(
        F.col("length") != byte_length("content"),
        F.raise_error(F.concat(F.lit("length does not match content: "), F.col("path"))),
    ).otherwise(F.col("length"))
    return listing.select(
        "path", name_from_path("path").alias("name"), checked.alias("length"), "content", "modificationTime"
    )


def ingest_into_pool(pool: DataFrame, listing: DataFrame) -> DataFrame:
    """Upsert a file listing into the pool; per name the newest file wins, then the greatest path."""
    files = ingest_files(listing).select("name", "content", F.struct("modificationTime", "path").alias("seq"))
    return upsert_objects(pool, files)


def documents_as_objects(documents: DataFrame) -> DataFrame:
    """Text documents as objects named ``source-doc_id.txt`` holding the UTF-8 text."""
    docs = documents.where(F.col("source").isNotNull() & F.col("text").isNotNull())
    content = F.encode("text", "UTF-8")
    return docs.select(
        F.concat(F.col("source"), F.lit("-"), F.col("doc_id").cast("string"), F.lit(".txt")).alias("name"),
        content.alias("content"),
        F.octet_length(content).cast("bigint").alias("num_bytes"),
    )


def _path_parts(name: Column) -> Column:
    return F.split(name, "/", -1)


def split_for_export(pool: DataFrame) -> DataFrame:
    """``pool`` with ``fit``: whether an object can be a file named like it, '/' starting subfolders.

    Names are unfit that are over 3,000 bytes long, hold a zero character, or have a part
    that is empty, '.', '..' or over 255 bytes long; and so is a name that is a folder of
    another, fit one.
    """
    bad_part = lambda p: p.isin("", ".", "..") | (F.octet_length(p) > 255)
    fit = (F.octet_length("name") <= 3000) & ~F.contains("name", F.lit("\0")) & ~F.exists(_path_parts(F.col("name")), bad_part)
    parts = _path_parts(F.col("name"))
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = pool.where(fit & (F.size(parts) > 1)).select(F.explode(above).alias("name")).distinct().withColumn("is_folder", F.lit(True))
    return pool.join(folders, "name", "left").withColumn("fit", fit & F.col("is_folder").isNull()).drop("is_folder")


# ---------------------------------------------------------------- request logs


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``req_id``: retries logged twice are identical rows."""
    return requests.distinct()


def with_verdict(requests: DataFrame) -> DataFrame:
    """Add ``verdict``: 'valid', 'bad_op', 'missing_name' or 'missing_content'."""
    return requests.withColumn("verdict", request_verdict("op", "name", "content"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests that are not valid, with their verdict (for a quarantine table)."""
    return with_verdict(requests).where(F.col("verdict") != "valid").distinct()


def valid_reads(requests: DataFrame, op: str) -> DataFrame:
    """Valid requests of one operation, one row each and without contents: ``(req_id, ts, name)``."""
    valid = with_verdict(requests).where((F.col("verdict") == "valid") & (F.col("op") == op))
    return valid.select("req_id", "ts", "name").distinct()


def logged_mutations(requests: DataFrame) -> DataFrame:
    """Valid uploads and deletes as logged: ``(req_id, ts, name, is_upload, content)``, retries included.

    Enough where only the last change of a name counts: no contents are shuffled to remove repeats.
    """
    valid = with_verdict(requests).where((F.col("verdict") == "valid") & F.col("op").isin("upload", "delete"))
    return valid.select("req_id", "ts", "name", (F.col("op") == "upload").alias("is_upload"), "content")


def sized_mutations(requests: DataFrame) -> DataFrame:
    """One row per valid upload or delete, with its content's ``size``, taken before repeats are removed."""
    return logged_mutations(requests).select("req_id", "ts", "name", "is_upload", byte_length("content").alias("size")).distinct()


def order_key() -> Column:
    """Request order: by time, then by id."""
    return F.struct("ts", "req_id")


def replay_requests(pool: DataFrame, requests: DataFrame) -> DataFrame:
    """The pool after applying a request log in ``(ts, req_id)`` order.

    Per name only the last valid upload or delete matters: an upload sets the
    content (creating the object), a delete removes it.
    """
    last = (
        logged_mutations(requests)
        .groupBy("name")
        .agg(F.max_by(F.struct("is_upload", "content"), order_key()).alias("last"))
    )
    kept = pool_objects(pool).join(last.select("name"), "name", "left_anti")
    changed = last.where(F.col("last.is_upload")).select("name", F.col("last.content").alias("content"))
    return kept.unionByName(changed)


def request_counts_by_name(requests: DataFrame) -> DataFrame:
    """Per name: downloads, uploads, deletes and the latest time of any of them."""
    r = distinct_requests(requests.select("req_id", "ts", "op", "name")).where(
        F.col("name").isNotNull() & F.col("op").isin("download", "upload", "delete")
    )
    return r.groupBy("name").agg(
        F.count(F.when(F.col("op") == "download", 1)).cast("bigint").alias("downloads"),
        F.count(F.when(F.col("op") == "upload", 1)).cast("bigint").alias("uploads"),
        F.count(F.when(F.col("op") == "delete", 1)).cast("bigint").alias("deletes"),
        F.max("ts").alias("last_ts"),
    )


def backend_load_by_hour(requests: DataFrame) -> DataFrame:
    """Per backend and UTC hour: requests and bytes uploaded (op exactly 'upload')."""
    r = distinct_requests(requests.select("req_id", "ts", "op", "backend", byte_length("content").alias("bytes")))
    micros = F.unix_micros("ts")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return r.groupBy("backend", hour.alias("hour")).agg(
        F.count("*").cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("op") == "upload", F.col("bytes"))), F.lit(0))
        .cast("bigint")
        .alias("uploaded_bytes"),
    )
