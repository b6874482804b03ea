"""Page revisions: the newest of each page, and what each one changed.

A title's lines are its revisions, in the order of their ``<timestamp>``, compared as
text, and then of their ``line_id``; a line without a timestamp is older than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.markup import links, regex_title
from pagegraph.operators.ordering import with_positions

_STAMP = "<timestamp>(.*?)</timestamp>"


def revision_time(value: Column) -> Column:
    """The text of a line's first timestamp; null without one."""
    return F.when(value.rlike(_STAMP), F.regexp_extract(value, _STAMP, 1))


def latest_revisions(lines: DataFrame) -> DataFrame:
    """``(title, line_id, value, loaded_at)`` of each title's newest revision; untitled lines are dropped.

    The choice is made on titles, times and ids alone; only then are the chosen lines'
    page bodies fetched.
    """
    keys = lines.select("line_id", regex_title("value").alias("title"), revision_time(F.col("value")).alias("stamp")).where("title is not null")
    newest = keys.groupBy("title").agg(F.max(F.struct("stamp", "line_id")).alias("newest")).select("title", "newest.line_id")
    return lines.join(newest, "line_id").dropDuplicates(["line_id"]).select("title", "line_id", "value", "loaded_at")


def link_changes(lines: DataFrame) -> DataFrame:
    """``(line_id, title, target, change)``: the links that a revision ``added`` to the one before it, or ``removed``.

    Empty links, repeats and order don't count; a title's first revision adds all its
    links.  All revisions are numbered in one order of titles and times, so each meets the
    one before it by number, and a title with very many revisions is spread like any others.
    """
    targets = F.array_distinct(F.filter(links("value"), lambda x: x != ""))
    rows = lines.select("line_id", regex_title("value").alias("title"), revision_time(F.col("value")).alias("stamp"), targets.alias("links"))
    rows = rows.where("title is not null").distinct()
    placed = with_positions(rows, [F.col("title"), F.col("stamp").asc_nulls_first(), F.col("line_id")])
    before = placed.select((F.col("position") + 1).alias("position"), "title", F.col("links").alias("before"))
    both = placed.join(before, ["position", "title"], "left").withColumn("before", F.coalesce("before", F.array().cast("array<string>")))
    change = lambda kind, a, b: F.transform(F.array_except(a, b), lambda x: F.struct(x.alias("target"), F.lit(kind).alias("change")))
    changes = F.concat(change("added", "links", "before"), change("removed", "before", "links"))
    return both.select("line_id", "title", F.explode(changes).alias("c")).select("line_id", "title", "c.target", "c.change")
