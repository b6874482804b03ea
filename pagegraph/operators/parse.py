"""Page-line parsing: titles, links and parsed pages under the three modes.

Modes (how text becomes vertices and edges):

``multigraph``
    Regex title; untitled lines are dropped with their links; every link
    occurrence counts; empty targets are vertices but carry no edge.
``distinct_links``
    Regex title, with untitled lines kept under the empty title; each line's
    links keep only their first occurrences; empty targets are edges.
``per_record``
    Slice title with tabs kept; '.' in the link pattern stops only at line
    feeds; lines are never merged, so each line hands out its title's rank.

Extraction is projected *before* repeated deliveries are removed: copies
share ``line_id`` and are identical, so the shuffle that removes them moves
the parsed columns instead of whole page bodies.  Because copies are
identical, removing them is a hash ``distinct`` over the projected row, which
runs as a hash aggregation with map-side combining (a per-key ``first`` over
string and array columns would fall back to a sort-based aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pagegraph import DISTINCT_LINKS, MODES, MULTIGRAPH, PER_RECORD
from pagegraph.functions.markup import links, per_record_links, regex_title, slice_title


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def extract_titles(lines: DataFrame, col: str = "value", mode: str = MULTIGRAPH) -> DataFrame:
    """Add ``title``: regex rule for ``multigraph``/``distinct_links``, slice rule for ``per_record``."""
    rule = slice_title(F.col(col)) if check_mode(mode) == PER_RECORD else regex_title(F.col(col))
    return lines.withColumn("title", rule)


def extract_links(lines: DataFrame, col: str = "value", mode: str = MULTIGRAPH) -> DataFrame:
    """Add ``links``, every link target in order (tabs removed except in ``per_record``)."""
    rule = per_record_links(F.col(col)) if check_mode(mode) == PER_RECORD else links(F.col(col))
    return lines.withColumn("links", rule)


def dedupe_links(parsed: DataFrame, col: str = "links") -> DataFrame:
    """Keep the first occurrence of each target within each row's list, in order."""
    return parsed.withColumn(col, F.array_distinct(F.col(col)))


def parse_pages(
    lines: DataFrame, mode: str = MULTIGRAPH, observation: Observation | None = None
) -> DataFrame:
    """Page lines ``(line_id, value, ...)`` to ``parsed(line_id, title, links)``, one row per line_id.

    ``multigraph`` drops untitled lines; ``distinct_links`` keeps them under
    ``''`` and de-duplicates each line's links; ``per_record`` keeps every line.
    When an ``Observation`` is given, it receives ``untitled_lines``, the number
    of lines the mode drops or re-titles, each counted once, during the same pass.
    """
    check_mode(mode)
    if mode == PER_RECORD:
        out = lines.select("line_id", slice_title("value").alias("title"), per_record_links("value").alias("links"))
        return out.distinct()

    projected = titles_and_links(lines)
    if observation is not None:
        projected = projected.observe(
            observation, F.count(F.when(F.col("title").isNull(), 1)).alias("untitled_lines")
        )
    return pages_of_mode(projected, mode)


def titles_and_links(lines: DataFrame) -> DataFrame:
    """``(line_id, title, links)`` by the regex rule, one row per line_id: what two modes start from."""
    return lines.select("line_id", regex_title("value").alias("title"), links("value").alias("links")).distinct()


def pages_of_mode(projected: DataFrame, mode: str) -> DataFrame:
    """Parsed pages of ``multigraph`` or ``distinct_links`` from titles and links."""
    if mode == MULTIGRAPH:
        return projected.where(F.col("title").isNotNull())
    return projected.select(
        "line_id", F.coalesce(F.col("title"), F.lit("")).alias("title"), F.array_distinct("links").alias("links")
    )


def untitled_lines(lines: DataFrame) -> DataFrame:
    """Lines the regex rule finds no title in, with a reason.

    ``reason`` is ``null`` (no value), ``blank`` (empty or only white space)
    or ``no_title``.  Lines with an empty title ``<title></title>`` are titled.
    """
    distinct = lines.select("line_id", "value").distinct()
    return distinct.where(regex_title("value").isNull()).select(
        "line_id",
        "value",
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("value").rlike(r"(?U)^\s*$"), F.lit("blank"))
        .otherwise(F.lit("no_title"))
        .alias("reason"),
    )


def line_titles(lines: DataFrame) -> DataFrame:
    """``(line_id, title)`` for every distinct line by the regex rule; null when untitled."""
    return lines.select("line_id", regex_title("value").alias("title")).distinct()


def line_titles_per_record(lines: DataFrame) -> DataFrame:
    """``(line_id, title)`` for every distinct line by the slice rule; never null."""
    return lines.select("line_id", slice_title("value").alias("title")).distinct()


def line_links(lines: DataFrame) -> DataFrame:
    """``(line_id, links)`` for every distinct line; empty list for a null value."""
    return lines.select("line_id", links("value").alias("links")).distinct()
