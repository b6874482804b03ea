"""A word index over a page dump, ordered for search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.markup import regex_title
from pagegraph.session import default_partitions

_BODY = "<text.*?>(.*?)</text>"
#: Letters of any script, their combining marks, and decimal digits.
_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def ranked_bodies(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(title, rank, body)`` of every titled line, one row per line.

    Ranks are first joined to lines without their bodies; those are then moved once, by
    line, so that a title with very many lines is no load for a single task.
    """
    titled = lines.select("line_id", regex_title("value").alias("title"), F.regexp_extract("value", _BODY, 1).alias("body")).where("title is not null")
    ranked = titled.select("line_id", "title").distinct().join(ranks, "title")
    return titled.join(ranked, ["line_id", "title"]).distinct().select("title", "rank", "body")


def write_index(lines: DataFrame, ranks: DataFrame, path: str) -> None:
    """Write ``(word, title, occurrences, rank)``, each word's pages together, best rank first.

    Files and their row groups hold ranges of words, so a search for one word skips all
    others.  A very common word takes up several files.  Words are moved once, straight to
    their place in the index, and counted there.
    """
    order = ["word", F.col("rank").desc(), "title"]
    words = ranked_bodies(lines, ranks).select(F.explode(F.regexp_extract_all("body", F.lit(_WORD), 0)).alias("word"), "title", "rank")
    placed = words.withColumn("word", F.lower("word")).repartitionByRange(default_partitions(lines.sparkSession), *order)
    index = placed.groupBy("word", "title", "rank").agg(F.count("*").alias("occurrences")).select("word", "title", "occurrences", "rank")
    index.sortWithinPartitions(*order).write.parquet(path)


def search(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The pages that hold a word, best rank first."""
    return spark.read.parquet(path).where(F.col("word") == word.lower()).orderBy(F.col("rank").desc(), "title")
