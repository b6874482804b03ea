"""Object-pool queries: the pool, the upload folder and the request log.

Each takes ``(spark, folder)`` where ``folder`` holds the Parquet tables
``drive_objects`` (the pool), ``drive_requests`` (the request log),
``upload_files`` (a folder listing) and ``documents``.  Queries that produce a
new pool write it to a new location under the work folder, never over the
pool being read, and return it read back.  The ``*_SQL`` constants state the
same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.operators import objects as O
from pagegraph.operators import replay as RP
from pagegraph.operators.versions import object_versions
from pagegraph.plans.jobs import export_pool
from pagegraph.session import new_run_dir, path_exists
from pagegraph.sources.tables import FILE_LISTING_SCHEMA, OBJECTS_SCHEMA, REQUESTS_SCHEMA, read_table, table_path


def pool(spark: SparkSession, folder: str) -> DataFrame:
    """The object pool; a missing table is an empty pool."""
    if not path_exists(spark, table_path(folder, "drive_objects")):
        return spark.createDataFrame([], OBJECTS_SCHEMA).select("name", "content")
    return read_table(spark, folder, "drive_objects", OBJECTS_SCHEMA).select("name", "content")


def request_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drive_requests", REQUESTS_SCHEMA)


def upload_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_files", FILE_LISTING_SCHEMA)


def _saved_pool(spark: SparkSession, result: DataFrame, label: str) -> DataFrame:
    out = new_run_dir(spark, label)
    O.write_pool(result, out)
    return O.read_pool(spark, out)


def _quarantine_requests(spark: SparkSession, requests: DataFrame) -> str:
    out = new_run_dir(spark, "request-quarantine")
    O.invalid_requests(requests).write.parquet(out)
    return out


# ---------------------------------------------------------------- DuckDB statements

_VALID = """CASE WHEN op IS NULL OR op NOT IN ('upload', 'download', 'delete', 'ls', 'stats') THEN 'bad_op'
     WHEN op IN ('upload', 'download', 'delete') AND (name IS NULL OR name = '') THEN 'missing_name'
     WHEN op = 'upload' AND content IS NULL THEN 'missing_content' ELSE 'valid' END"""

REQUEST_BASE_SQL = f"""WITH req AS (SELECT DISTINCT * FROM drive_requests),
checked AS (SELECT *, {_VALID} AS verdict FROM req),
valid AS (SELECT * FROM checked WHERE verdict = 'valid'),
changes AS (SELECT req_id, ts, name, op = 'upload' AS is_upload, content FROM valid WHERE op IN ('upload', 'delete'))
"""

LIST_OBJECTS_SQL = "SELECT name FROM drive_objects"

FETCH_OBJECTS_SQL = """SELECT name, content FROM drive_objects
WHERE name IN (SELECT name FROM drive_requests WHERE op = 'download' AND name IS NOT NULL)"""

DELETE_OBJECTS_SQL = """SELECT name, content FROM drive_objects
WHERE name NOT IN (SELECT name FROM drive_requests WHERE op = 'delete' AND name IS NOT NULL)"""

OBJECT_STATS_SQL = "SELECT count(*) AS num_objects, coalesce(sum(octet_length(content)), 0) AS num_bytes FROM drive_objects"

USAGE_BY_FOLDER_SQL = """SELECT split_part(name, '/', 1) AS folder, count(*) AS num_objects,
  sum(octet_length(content)) AS num_bytes, max(octet_length(content)) AS largest_bytes
FROM drive_objects GROUP BY 1"""

DUPLICATE_CONTENT_SQL = """SELECT md5(content) AS content_md5, count(*) AS num_objects,
  any_value(octet_length(content)) AS bytes_each, list_sort(list(name)) AS names
FROM drive_objects GROUP BY content HAVING count(*) >= 2"""

CASE_VARIANTS_SQL = """SELECT lower(name) AS folded, count(*) AS num_objects, list_sort(list(name)) AS names
FROM drive_objects GROUP BY 1 HAVING count(*) >= 2"""

REQUEST_VALIDATION_SQL = REQUEST_BASE_SQL + "SELECT req_id, op, name, verdict FROM checked"

REQUEST_COUNTS_SQL = """SELECT name, count(*) FILTER (WHERE op = 'download') AS downloads,
  count(*) FILTER (WHERE op = 'upload') AS uploads, count(*) FILTER (WHERE op = 'delete') AS deletes, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM drive_requests) WHERE name IS NOT NULL AND op IN ('download', 'upload', 'delete')
GROUP BY name"""

BACKEND_LOAD_SQL = """SELECT backend, date_trunc('hour', ts) AS hour, count(*) AS requests,
  coalesce(sum(octet_length(content)) FILTER (WHERE op = 'upload'), 0) AS uploaded_bytes
FROM (SELECT DISTINCT * FROM drive_requests) GROUP BY 1, 2"""

REPLAY_SQL = (
    REQUEST_BASE_SQL
    + """, last AS (SELECT name, arg_max(is_upload, (ts, req_id)) AS up, arg_max(content, (ts, req_id)) AS content
  FROM changes GROUP BY name)
SELECT name, content FROM drive_objects WHERE name NOT IN (SELECT name FROM last)
UNION ALL SELECT name, content FROM last WHERE up"""
)

UPSERT_SQL = (
    REQUEST_BASE_SQL
    + """, last AS (SELECT name, arg_max(content, (ts, req_id)) AS content FROM changes WHERE is_upload GROUP BY name)
SELECT name, content FROM drive_objects WHERE name NOT IN (SELECT name FROM last)
UNION ALL SELECT name, content FROM last"""
)

DOCUMENTS_AS_OBJECTS_SQL = """SELECT source || '-' || CAST(doc_id AS VARCHAR) || '.txt' AS name, encode(text) AS content,
  octet_length(encode(text)) AS num_bytes FROM documents WHERE source IS NOT NULL AND text IS NOT NULL"""

# The log replayed request by request: the state of a name before r is given
# by its latest earlier change (or the starting pool).
_PRIOR_SQL = (
    REQUEST_BASE_SQL
    + """, prior AS (
  SELECT v.req_id, v.op, v.name, v.ts,
    (SELECT arg_max(c.is_upload, (c.ts, c.req_id)) FROM changes c
      WHERE c.name = v.name AND (c.ts < v.ts OR (c.ts = v.ts AND c.req_id < v.req_id))) AS last_up,
    (SELECT arg_max(c.content, (c.ts, c.req_id)) FROM changes c
      WHERE c.name = v.name AND (c.ts < v.ts OR (c.ts = v.ts AND c.req_id < v.req_id))) AS last_content,
    (SELECT count(*) FROM changes c
      WHERE c.name = v.name AND (c.ts < v.ts OR (c.ts = v.ts AND c.req_id < v.req_id))) AS n_prior
  FROM valid v WHERE v.op IN ('download', 'delete')),
state AS (
  SELECT p.*, CASE WHEN n_prior > 0 THEN last_up ELSE p.name IN (SELECT name FROM drive_objects) END AS present,
    CASE WHEN n_prior > 0 THEN last_content ELSE (SELECT o.content FROM drive_objects o WHERE o.name = p.name) END AS cur
  FROM prior p)
"""
)

REQUEST_OUTCOMES_SQL = (
    _PRIOR_SQL
    + """SELECT c.req_id, CASE WHEN c.verdict <> 'valid' THEN 'invalid'
  WHEN c.op IN ('download', 'delete') AND NOT s.present THEN 'not_found' ELSE 'ok' END AS outcome
FROM checked c LEFT JOIN state s ON s.req_id = c.req_id"""
)

MISSES_BY_HOUR_SQL = (
    _PRIOR_SQL
    + """SELECT c.backend, c.client, date_trunc('hour', c.ts) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE NOT s.present) / count(*) AS not_found_share
FROM checked c LEFT JOIN state s ON s.req_id = c.req_id GROUP BY ALL"""
)

OBJECT_VERSIONS_SQL = (
    REQUEST_BASE_SQL
    + """, events AS (
  SELECT name, mtime AS ts, NULL AS req_id, true AS is_upload, octet_length(content) AS size FROM drive_objects
  UNION ALL SELECT name, ts, req_id, is_upload, octet_length(content) FROM changes),
placed AS (
  SELECT *, count(*) FILTER (WHERE is_upload) OVER w AS version, lead(ts) OVER w AS valid_to, lead(is_upload) OVER w AS by_upload
  FROM events WINDOW w AS (PARTITION BY name ORDER BY req_id IS NOT NULL, ts, req_id))
SELECT name, version, req_id, ts AS valid_from, valid_to,
  CASE WHEN by_upload THEN 'upload' WHEN NOT by_upload THEN 'delete' END AS ended_by, size AS num_bytes
FROM placed WHERE is_upload"""
)

DOWNLOAD_AS_OF_SQL = _PRIOR_SQL + "SELECT req_id, name, cur AS content FROM state WHERE op = 'download' AND present"

STATS_AS_OF_SQL = (
    REQUEST_BASE_SQL
    + """, ev AS (
  SELECT name, ts, req_id, is_upload, octet_length(content) AS size FROM changes
  UNION ALL SELECT name, NULL, NULL, true, octet_length(content) FROM drive_objects),
after AS (
  SELECT s.req_id, e.name, arg_max(e.is_upload, (coalesce(e.ts, TIMESTAMPTZ '1900-01-01'), coalesce(e.req_id, -1))) AS up,
    arg_max(e.size, (coalesce(e.ts, TIMESTAMPTZ '1900-01-01'), coalesce(e.req_id, -1))) AS size
  FROM valid s JOIN ev e ON e.ts IS NULL OR e.ts < s.ts OR (e.ts = s.ts AND e.req_id < s.req_id)
  WHERE s.op = 'stats' GROUP BY s.req_id, e.name)
SELECT s.req_id, count(a.name) FILTER (WHERE a.up) AS num_objects, coalesce(sum(a.size) FILTER (WHERE a.up), 0) AS num_bytes
FROM valid s LEFT JOIN after a ON a.req_id = s.req_id WHERE s.op = 'stats' GROUP BY s.req_id"""
)

LS_AS_OF_SQL = (
    REQUEST_BASE_SQL
    + """, ev AS (
  SELECT name, ts, req_id, is_upload FROM changes
  UNION ALL SELECT name, NULL, NULL, true FROM drive_objects),
after AS (
  SELECT s.req_id, e.name, arg_max(e.is_upload, (coalesce(e.ts, TIMESTAMPTZ '1900-01-01'), coalesce(e.req_id, -1))) AS up
  FROM valid s JOIN ev e ON e.ts IS NULL OR e.ts < s.ts OR (e.ts = s.ts AND e.req_id < s.req_id)
  WHERE s.op = 'ls' GROUP BY s.req_id, e.name)
SELECT s.req_id, coalesce(list_sort(list(a.name) FILTER (WHERE a.up)), []) AS names,
  count(a.name) FILTER (WHERE a.up) AS num_names
FROM valid s LEFT JOIN after a ON a.req_id = s.req_id WHERE s.op = 'ls' GROUP BY s.req_id"""
)

# ---------------------------------------------------------------- queries


def list_objects_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.list_objects(pool(spark, folder))


def fetch_objects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Objects named by any download request (exact names)."""
    wanted = request_log(spark, folder).where((F.col("op") == "download") & F.col("name").isNotNull())
    return O.fetch_objects(pool(spark, folder), wanted)


def delete_objects_query(spark: SparkSession, folder: str) -> DataFrame:
    """The pool without objects named by any delete request, saved to a new location."""
    doomed = request_log(spark, folder).where((F.col("op") == "delete") & F.col("name").isNotNull())
    return _saved_pool(spark, O.delete_objects(pool(spark, folder), doomed), "pool-after-deletes")


def object_stats_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.object_stats(pool(spark, folder))


def usage_by_folder_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.usage_by_folder(pool(spark, folder))


def duplicate_content_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.duplicate_content_groups(pool(spark, folder))


def case_variant_names_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.case_variant_names(pool(spark, folder))


def ingest_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """The upload folder's listing as named objects."""
    return O.ingest_files(upload_listing(spark, folder)).select("path", "name", "length", "content")


def ingest_upload_folder_query(spark: SparkSession, folder: str) -> DataFrame:
    """The pool with the upload folder ingested, saved to a new location."""
    result = O.ingest_into_pool(pool(spark, folder), upload_listing(spark, folder))
    return _saved_pool(spark, result, "pool-after-ingest")


def ingest_documents_as_objects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as named text objects, written as a pool table and read back."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    out = new_run_dir(spark, "document-objects")
    O.documents_as_objects(docs).write.parquet(out)
    return spark.read.parquet(out)


def request_validation_query(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict per distinct request; invalid ones also go to a quarantine table."""
    requests = request_log(spark, folder)
    _quarantine_requests(spark, requests)
    return O.with_verdict(requests).select("req_id", "op", "name", "verdict").distinct()


def request_counts_by_name_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.request_counts_by_name(request_log(spark, folder))


def backend_load_by_hour_query(spark: SparkSession, folder: str) -> DataFrame:
    return O.backend_load_by_hour(request_log(spark, folder))


def upsert_objects_query(spark: SparkSession, folder: str) -> DataFrame:
    """The pool after upserting the log's valid uploads (last one per name wins)."""
    uploads = O.logged_mutations(request_log(spark, folder)).where("is_upload").select(
        "name", "content", O.order_key().alias("seq")
    )
    return _saved_pool(spark, O.upsert_objects(pool(spark, folder), uploads), "pool-after-upserts")


def replay_request_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """The final pool after the whole log; invalid requests are quarantined."""
    requests = request_log(spark, folder)
    _quarantine_requests(spark, requests)
    return _saved_pool(spark, O.replay_requests(pool(spark, folder), requests), "pool-after-log")


def pool_after_ingest_and_log_query(spark: SparkSession, folder: str) -> DataFrame:
    """Upload folder first, then the request log; invalid requests are quarantined."""
    requests = request_log(spark, folder)
    _quarantine_requests(spark, requests)
    ingested = O.ingest_into_pool(pool(spark, folder), upload_listing(spark, folder))
    return _saved_pool(spark, O.replay_requests(ingested, requests), "pool-after-ingest-and-log")


def request_outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    return RP.request_outcomes(pool(spark, folder), request_log(spark, folder))


def download_as_of_request_query(spark: SparkSession, folder: str) -> DataFrame:
    return RP.download_as_of_request(pool(spark, folder), request_log(spark, folder))


def stats_as_of_request_query(spark: SparkSession, folder: str) -> DataFrame:
    return RP.stats_as_of_request(pool(spark, folder), request_log(spark, folder))


def ls_as_of_request_query(spark: SparkSession, folder: str) -> DataFrame:
    return RP.ls_as_of_request(pool(spark, folder), request_log(spark, folder))


def object_version_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every object: when it was written, and when and how it ended."""
    return object_versions(read_table(spark, folder, "drive_objects", OBJECTS_SCHEMA), request_log(spark, folder))


def request_misses_by_hour_query(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per backend, client and hour, with the share that did not find their object."""
    return RP.misses_by_hour(pool(spark, folder), request_log(spark, folder))


def export_pool_to_folder_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every object of the pool saved as a real file in a new folder."""
    return export_pool(pool(spark, folder), new_run_dir(spark, "exported-pool"))
