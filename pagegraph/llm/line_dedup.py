"""Remove lines that recur across sites, such as licence notes and navigation.

A line's spread is the number of distinct sites that carry it.  HyperLogLog sketches
per line hash estimate it in one aggregation; where the estimate is too close to the
threshold to trust, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.session import write_table_once

#: Binary logarithm of a sketch's registers, and its relative error.
SKETCH_BITS, SKETCH_ERROR = 10, 0.04
#: Any character but white space, also that of other scripts.
_NOT_BLANK = r"(?U)\S"


def _lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("doc"), F.col(site_col).cast("string").alias("site"), F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(_NOT_BLANK)).select("doc", "site", "at", F.xxhash64(F.trim("line")).alias("line"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines found on ``min_sites`` sites or more, with the ``first`` place of each."""
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min(F.struct("doc", "at")).alias("first"))
    spread = write_table_once(spread.select("line", "first", F.hll_sketch_estimate("sketch").alias("sites")).where("sites > 1"), "spread")
    margin = 1 + 4 * SKETCH_ERROR * min_sites
    near = spread.where(F.abs(F.col("sites") - min_sites) <= margin)
    exact = lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    sure = spread.where(F.col("sites") > min_sites + margin).select("line", "first")
    return sure.union(near.select("line", "first").join(exact.where(F.col("sites") >= min_sites).select("line"), "line"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` without the repeats of lines that ``min_sites`` sites or more carry, plus ``lines_removed``.

    The first occurrence of such a line, by id and then position, stays, so no content
    is lost where whole documents were copied.  Lines end at a line feed; outer spaces
    do not count; blank lines always stay.  A null site is no site.
    Null texts stay null.  Rows that repeat an id, null included, lose the same line
    numbers.  All columns are kept; a column named ``lines_removed`` is replaced.
    """
    lines = _lines(docs, id_col, text_col, site_col)
    wide = write_table_once(widespread_lines(lines, min_sites), "widespread")
    repeats = lines.join(wide, "line").where(~F.struct("doc", "at").eqNullSafe(F.col("first")))
    gone = repeats.groupBy("doc").agg(F.collect_set("at").alias("gone"))

    split = docs.drop("lines_removed").withColumn(text_col, F.split(text_col, "\n")).alias("d")
    joined = split.join(gone.alias("g"), F.col(f"d.`{id_col}`").eqNullSafe(F.col("g.doc")), "left")
    text = F.col(f"d.`{text_col}`")
    return joined.select(*(_without(text, F.col("g.gone")).alias(c) if c == text_col else F.col(f"d.`{c}`") for c in split.columns), _removed(F.col("g.gone")))


def _without(lines: Column, gone: Column) -> Column:
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.array_join(F.when(gone.isNull(), lines).otherwise(F.transform(left, lambda at: F.get(lines, at))), "\n")


def _removed(gone: Column) -> Column:
    return F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("lines_removed")
