"""Session helpers: the shared work folder and session defaults.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that write
intermediate tables put them under the same shared folder: the checkpoint
directory the cluster names in ``spark.checkpoint.dir``.  A folder is created
only when none is configured and Spark runs in local mode; on a cluster a
missing setting is an error, because a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Folder and catalog name of the work tables that this process wrote, by the frames that read them.
_written: WeakKeyDictionary[DataFrame, tuple[str, str | None]] = WeakKeyDictionary()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="pagegraph-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the work folder for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_bucketed(df: DataFrame, key: str, buckets: int, label: str) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` under the work folder and read it back.

    The table is external (its files live under the shared work folder) and is
    registered in the session catalog only so that Spark knows its bucketing:
    joins and aggregations on ``key`` between tables of equal bucket count need
    no exchange.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    name = f"pagegraph_{label}_{tag}"
    path = f"{work_dir(spark)}/{label}-{tag}"
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    _written[table] = path, name
    return table


def write_table_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back.

    Used to fix a nondeterministic intermediate result (ids, samples) so that
    every later use sees the same rows, and to cut a long lineage.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path, None
    return table


def drop_work_tables(*tables: DataFrame) -> None:
    """Remove work tables that no result needs any more.

    Takes the very frames that ``write_bucketed`` and ``write_table_once`` returned;
    others, and None, are left alone.
    """
    for table in tables:
        path, name = _written.pop(table, (None, None)) if table is not None else (None, None)
        if name:
            table.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
        if path:
            jvm = table.sparkSession.sparkContext._jvm
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def default_partitions(spark: SparkSession) -> int:
    """Shuffle partition count of the session, used when a job is given none."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_session(app_name: str = "pagegraph", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
