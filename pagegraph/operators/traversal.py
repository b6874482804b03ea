"""Walks over the link graph that end when they find nothing new."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.operators.rank import LinkGraph
from pagegraph.session import drop_work_tables, write_table_once

#: Rounds whose finds are kept as tables of their own before they are written as one.
MERGE_AFTER = 12


def _linked_from(graph: LinkGraph, pages: DataFrame) -> DataFrame:
    """``id`` of every page that one of ``pages`` links to."""
    of_hubs = pages.join(F.broadcast(graph.hubs), "id", "left_semi")
    near = graph.transitions.join(pages, graph.transitions["src"] == pages["id"], "left_semi")
    far = graph.hub_transitions.join(F.broadcast(of_hubs), graph.hub_transitions["src"] == of_hubs["id"], "left_semi")
    return near.select(F.col("dst").alias("id")).union(far.select("dst")).distinct()


def clicks_from(graph: LinkGraph, start: str) -> DataFrame:
    """``(title, clicks)``: the fewest links to follow from ``start`` to every vertex; null where no path leads.

    Each round follows the links of the pages found in the round before and keeps the
    pages not seen yet, so it reads few pages even where very many are known.  It ends
    when a round finds none, however long the paths are.
    """
    newest = write_table_once(graph.vertices.where(F.col("title") == start).select("id", F.lit(0).alias("clicks")), "clicks")
    seen, clicks = [newest], 0
    while not newest.isEmpty():
        clicks += 1
        known = reduce(DataFrame.union, seen)
        found = _linked_from(graph, newest.select("id")).join(known.select("id"), "id", "left_anti")
        newest = write_table_once(found.select("id", F.lit(clicks).alias("clicks")), "clicks")
        seen.append(newest)
        if len(seen) > MERGE_AFTER:
            merged = write_table_once(reduce(DataFrame.union, seen[:-1]), "clicks")
            drop_work_tables(*seen[:-1])
            seen = [merged, newest]
    return graph.vertices.select("id", "title").join(reduce(DataFrame.union, seen), "id", "left").select("title", "clicks")


def _on_cycles_perhaps(links: DataFrame) -> DataFrame:
    """``links`` without those of pages that no link leads to or from, until none is left to take away."""
    count = links.count()
    while count:
        entered, left = links.select(F.col("dst").alias("src")).distinct(), links.select(F.col("src").alias("dst")).distinct()
        rest = write_table_once(links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), "links")
        drop_work_tables(links)
        before, links, count = count, rest, rest.count()
        if count == before:
            break
    return links


def _smallest_that_reaches(links: DataFrame) -> DataFrame:
    """``(id, root)``: the page with the smallest number from which links lead to each page, itself included."""
    pages = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    roots = write_table_once(pages.select("id", F.col("id").alias("root"), F.lit(True).alias("new")), "roots")
    while not roots.where("new").isEmpty():
        told = links.join(roots.where("new").select(F.col("id").alias("src"), "root"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("root").alias("told"))
        less = F.coalesce(F.col("told") < F.col("root"), F.lit(False))
        now = roots.join(told, "id", "left").select("id", F.when(less, F.col("told")).otherwise(F.col("root")).alias("root"), less.alias("new"))
        now = write_table_once(now, "roots")
        drop_work_tables(roots)
        roots = now
    return roots.select("id", "root")


def _that_reach_their_root(links: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages from which links lead back to their root, with it, and the links between pages of one root."""
    ends = links.join(roots.withColumnRenamed("id", "src"), "src").join(roots.select(F.col("id").alias("dst"), F.col("root").alias("other")), "dst")
    inside = write_table_once(ends.where("root = other").select("src", "dst"), "links")
    newest = write_table_once(roots.where("id = root"), "group")
    found = newest
    while not newest.isEmpty():
        back = inside.join(newest.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "root").distinct()
        more = write_table_once(back.join(found.select("id"), "id", "left_anti"), "group")
        both = write_table_once(found.union(more), "group")
        drop_work_tables(newest, found)
        newest, found = more, both
    return found, inside


def mutual_groups(graph: LinkGraph) -> DataFrame:
    """``(title, group_title, num_pages, is_trap)``: the pages that can all reach each other by links.

    A group is named by its smallest title.  It is a trap if it has a link and none leads
    out of it, so that rank stays in.  Pages on no cycle are taken away first.  Then every
    page learns the page with the smallest number that reaches it; those that reach that page in turn are
    its group.  What is left can only form groups among pages with the same smallest one,
    and goes through the same again, until no link is left.
    """
    links = graph.transitions.select("src", "dst").union(graph.hub_transitions.select("src", "dst"))
    rest, groups = write_table_once(links.where("src != dst"), "links"), []
    while not (rest := _on_cycles_perhaps(rest)).isEmpty():
        found, inside = _that_reach_their_root(rest, _smallest_that_reaches(rest))
        groups.append(found)
        done = found.select("id")
        rest = inside.join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(done.withColumnRenamed("id", "dst"), "dst", "left_anti")
        rest = write_table_once(rest.select("src", "dst"), "links")
    pages = graph.vertices.select("id", "title")
    grouped = pages.join(reduce(DataFrame.union, groups), "id", "left") if groups else pages.withColumn("root", F.lit(None).cast("bigint"))
    grouped = write_table_once(grouped.select("id", "title", F.coalesce("root", "id").alias("group")), "groups")
    of = lambda end, name: grouped.select(F.col("id").alias(end), F.col("group").alias(name))
    leaving = links.join(of("src", "group"), "src").join(of("dst", "to"), "dst").groupBy("group").agg(F.bool_and(F.col("group") == F.col("to")).alias("is_trap"))
    named = grouped.groupBy("group").agg(F.min("title").alias("group_title"), F.count("*").alias("num_pages")).join(leaving, "group", "left")
    return grouped.join(named, "group").select("title", "group_title", "num_pages", F.coalesce("is_trap", F.lit(False)).alias("is_trap"))
