"""Rewrite links that miss their page only by their form."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.markup import link_base, links, regex_title

# As in the patterns of ``markup``, '.' stands for any character but the ends of lines.
_ANY = r"[^\n\r\x85\u2028\u2029]"
_TITLE = re.compile(f"<title{_ANY}*?>{_ANY}*?</title>")
_LINK = re.compile(rf"\[\[({_ANY}*?)\]\]")


def rewrite_links(value: str, bases: dict[str, str]) -> tuple[str, int]:
    """A line with the links whose target is in ``bases`` rewritten, and their number; those in its title stay."""
    title = _TITLE.search(value)
    begin, end = title.span() if title else (0, 0)
    count = 0

    def rewritten(link: re.Match) -> str:
        nonlocal count
        base = bases.get(link[1].replace("\t", ""))
        if base is None or link.start() < end and link.end() > begin:
            return link[0]
        count += 1
        return f"[[{base}]]"

    return _LINK.sub(rewritten, value), count


def resolve_links(lines: DataFrame) -> DataFrame:
    """``(line_id, value, loaded_at, links_rewritten)`` of every line, once.

    A link is rewritten to its base (no alias, section or outer spaces, first letter in
    upper case) if no title equals its target, but one equals the base.  Which targets
    that holds for is decided once for the whole dump, on distinct names.
    """
    titles = lines.select(regex_title("value").alias("title")).where("title is not null").distinct()
    targets = lines.select("line_id", F.explode(F.array_distinct(links("value"))).alias("title")).distinct()
    missing = targets.select("title").distinct().join(titles, "title", "left_anti").select(F.col("title").alias("target"), link_base("title").alias("base"))
    known = missing.where("base != ''").join(titles.withColumnRenamed("title", "base"), "base", "left_semi")
    of_line = targets.withColumnRenamed("title", "target").join(known, "target").groupBy("line_id").agg(F.collect_list(F.struct("target", "base")).alias("bases"))
    rows = lines.join(of_line, "line_id", "left").dropDuplicates(["line_id"]).select("line_id", "value", "loaded_at", "bases")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for value, bases in zip(batch.column("value").to_pylist(), batch.column("bases").to_pylist()):
                made.append(rewrite_links(value, {b["target"]: b["base"] for b in bases}) if bases else (value, 0))
            columns = [pa.array([m[0] for m in made], pa.string()), batch.column("loaded_at"), pa.array([m[1] for m in made], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("line_id"), *columns], names=["line_id", "value", "loaded_at", "links_rewritten"])

    return rows.mapInArrow(rewrite, "line_id long, value string, loaded_at timestamp, links_rewritten long")
