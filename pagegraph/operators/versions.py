"""The history of every stored object, from the pool's first state and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.functions.names import byte_length
from pagegraph.operators.objects import sized_mutations
from pagegraph.session import default_partitions, write_table_once

_ORDER = ["logged", "ts", "req_id"]


def object_versions(pool: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per version: ``(name, version, req_id, valid_from, valid_to, ended_by, num_bytes)``.

    An object in the pool is version 1 of its name, and every valid upload makes the next;
    numbers run on after deletes.  The next upload or delete of the name ends a version;
    without one it is still stored, with a null ``valid_to`` and ``ended_by``.

    Events are sorted by name and time over all tasks, so that a name with very many of
    them takes up several.  Each task numbers its own share; for names that continue in
    another, the versions before and the first event after it are added.
    """
    first = pool.select("name", F.lit(False).alias("logged"), F.col("mtime").alias("ts"), F.lit(None).cast("long").alias("req_id"), F.lit(True).alias("is_upload"), byte_length("content").alias("size"))
    logged = sized_mutations(requests).select("name", F.lit(True).alias("logged"), "ts", "req_id", "is_upload", "size")
    sorted_events = first.unionByName(logged).repartitionByRange(default_partitions(pool.sparkSession), "name", *_ORDER)
    events = write_table_once(sorted_events.withColumn("share", F.spark_partition_id()), "events")

    event = F.struct("ts", "is_upload")
    by_share = Window.partitionBy("name").orderBy("share")
    shares = events.groupBy("name", "share").agg(F.count_if("is_upload").alias("made"), F.min_by(event, F.struct(*_ORDER)).alias("start"))
    shares = shares.select("name", "share", (F.sum("made").over(by_share) - F.col("made")).alias("earlier"), F.lead("start").over(by_share).alias("later"), F.count("*").over(Window.partitionBy("name")).alias("shares"))
    # Sorted names lie in several shares only where one share ends and the next begins: two rows a share at most.
    continued = F.broadcast(shares.where("shares > 1").drop("shares"))

    here = Window.partitionBy("name", "share").orderBy(*_ORDER)
    numbered = events.withColumns({"made": F.count(F.when(F.col("is_upload"), 1)).over(here), "next": F.lead(event).over(here)})
    whole = numbered.join(continued, ["name", "share"], "left").where("is_upload").withColumn("next", F.coalesce("next", "later"))
    ended = F.when(F.col("next.is_upload"), "upload").when(~F.col("next.is_upload"), "delete")
    return whole.select(
        "name", (F.col("made") + F.coalesce("earlier", F.lit(0))).alias("version"), "req_id", F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"), ended.alias("ended_by"), F.col("size").cast("long").alias("num_bytes"),
    )
