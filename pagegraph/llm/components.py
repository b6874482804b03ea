"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.session import drop_work_tables, write_table_once


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it reaches.

    Each round links every node's larger neighbours to its smallest neighbour,
    then does the same for the smaller ones, until each component is a star
    around its smallest node.  Minima are aggregated before they are joined, so
    a node with very many links never has them gathered in one place; each round
    is a table in the shared work folder.  Returns ``node`` and ``component``.
    Self-links and repeated links change nothing; null ends are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a != b").select(high, low).distinct()
    seen = before = None
    while True:
        links = write_table_once(links, "links")
        drop_work_tables(before)
        before = links
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        onward = larger.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = onward.union(smallest).distinct()
