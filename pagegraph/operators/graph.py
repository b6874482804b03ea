"""Link-graph construction and graph views over parsed pages.

Frames:

* ``parsed(line_id, title, links)`` from :func:`pagegraph.operators.parse.parse_pages`
* ``edges(line_id, pos, src, dst)``: one row per link occurrence kept by the mode
* ``vertices(title)``: titles and link targets together, exact strings

Aggregations run with Spark's partial (map-side) aggregation, so hot titles
and hot targets are combined before the shuffle.  Views that list every
vertex are left joins from the vertex set, so vertices without edges show
with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph import DISTINCT_LINKS, MULTIGRAPH, PER_RECORD
from pagegraph.functions.markup import link_base, links, regex_title
from pagegraph.operators.parse import check_mode
from pagegraph.session import write_table_once


def build_edges(parsed: DataFrame, mode: str = MULTIGRAPH) -> DataFrame:
    """One row per link occurrence: ``(line_id, pos, src, dst)``.

    ``pos`` is the 1-based index of the link among all links of its line.
    ``multigraph`` drops empty targets; the other modes keep them.
    ``per_record`` adds ``share`` = 1 / number of links on the line.
    """
    check_mode(mode)
    cols = [F.col("line_id"), F.col("title").alias("src"), F.posexplode("links").alias("p", "dst")]
    if mode == PER_RECORD:
        cols.append((F.lit(1.0) / F.size("links")).alias("share"))
    exploded = parsed.select(*cols).withColumn("pos", (F.col("p") + 1).cast("int"))
    out_cols = ["line_id", "pos", "src", "dst"] + (["share"] if mode == PER_RECORD else [])
    edges = exploded.select(*out_cols)
    if mode == MULTIGRAPH:
        edges = edges.where(F.col("dst") != "")
    return edges


def vertex_names(parsed: DataFrame) -> DataFrame:
    """``(title, is_title)`` for every title and every link target occurrence (not distinct)."""
    return parsed.select(
        F.explode(
            F.concat(
                F.array(F.struct(F.col("title").alias("title"), F.lit(True).alias("is_title"))),
                F.transform("links", lambda x: F.struct(x.alias("title"), F.lit(False).alias("is_title"))),
            )
        ).alias("v")
    ).select("v.title", "v.is_title")


def vertex_roles(parsed: DataFrame) -> DataFrame:
    """``(title, has_line)`` for every vertex; ``has_line`` when it titles some line.

    Empty targets are included, before any empty-target filter of the mode.
    One scan and one shuffle: names are de-duplicated with partial aggregation.
    """
    return vertex_names(parsed).groupBy("title").agg(F.max("is_title").alias("has_line"))


def build_vertices(parsed: DataFrame) -> DataFrame:
    """All vertices: titles of parsed lines and their link targets, distinct."""
    return vertex_names(parsed).select("title").distinct()


def distinct_titles(parsed: DataFrame) -> DataFrame:
    """Titles that have a parsed line of their own."""
    return parsed.select("title").distinct()


def distinct_targets(parsed: DataFrame) -> DataFrame:
    """Link targets of parsed lines, the empty one included."""
    return parsed.select(F.explode("links").alias("title")).distinct()


def count_pages(parsed: DataFrame) -> DataFrame:
    """One row: ``n_titles`` (distinct titles) and ``n_vertices`` (N), both exact."""
    return vertex_roles(parsed).agg(
        F.count(F.when(F.col("has_line"), 1)).cast("bigint").alias("n_titles"),
        F.count("*").cast("bigint").alias("n_vertices"),
    )


def out_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(title, degree)``: edges leaving each vertex, with multiplicity; 0 when none."""
    deg = edges.groupBy("src").agg(F.count("*").alias("degree"))
    return vertices.join(deg, vertices["title"] == deg["src"], "left").select(
        vertices["title"], F.coalesce(deg["degree"], F.lit(0)).cast("bigint").alias("degree")
    )


def in_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(title, in_degree, linking_titles)``: incoming edges and distinct sources; 0 when none."""
    deg = edges.groupBy("dst").agg(
        F.count("*").alias("in_degree"), F.count_distinct("src").alias("linking_titles")
    )
    return vertices.join(deg, vertices["title"] == deg["dst"], "left").select(
        vertices["title"],
        F.coalesce(deg["in_degree"], F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce(deg["linking_titles"], F.lit(0)).cast("bigint").alias("linking_titles"),
    )


def build_adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(title, outlinks)``: every edge target of the title's lines, repeats kept,
    sorted by code point; ``[]`` for vertices without edges.

    Repeated links are counted before the per-title merge, so the shuffle
    carries one row per distinct (title, target) pair.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("cnt"))
    merged = pairs.groupBy("src").agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("dst", "cnt"))),
                lambda x: F.array_repeat(x["dst"], x["cnt"].cast("int")),
            )
        ).alias("outlinks")
    )
    return vertices.join(merged, vertices["title"] == merged["src"], "left").select(
        vertices["title"], F.coalesce(merged["outlinks"], F.array().cast("array<string>")).alias("outlinks")
    )


def link_only_pages(parsed: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that never title a line, with their in-degree (0 for the empty target)."""
    link_only = vertex_roles(parsed).where(~F.col("has_line")).select("title")
    return in_degrees(link_only, edges).select("title", "in_degree")


def repeated_title_lines(parsed: DataFrame) -> DataFrame:
    """Titles on two or more lines: line count, all link occurrences, smallest line_id."""
    return (
        parsed.groupBy("title")
        .agg(
            F.count("*").alias("num_lines"),
            F.sum(F.size("links")).cast("bigint").alias("num_links"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("num_lines") >= 2)
    )


def dangling_pages(roles: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices without outgoing edges: ``(title, has_line)``."""
    sources = edges.select(F.col("src").alias("title")).distinct()
    return roles.join(sources, "title", "left_anti").select("title", "has_line")


def self_loop_pages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices linking to themselves: ``(title, self_links, degree)``."""
    per_src = edges.groupBy("src").agg(
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_links"), F.count("*").alias("degree")
    )
    return per_src.where(F.col("self_links") > 0).select(
        F.col("src").alias("title"), F.col("self_links").cast("bigint"), F.col("degree").cast("bigint")
    )


def top_by(df: DataFrame, value: str, k: int) -> DataFrame:
    """First ``k`` rows by ``value`` descending, then ``title`` ascending, with a 1-based ``position``.

    The limit runs as a distributed top-k (``TakeOrderedAndProject``); only
    ``k`` rows reach the single-partition numbering.
    """
    from pyspark.sql import Window

    top = df.orderBy(F.col(value).desc(), F.col("title").asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col("title").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def hub_link_share(lines: DataFrame, hubs: int = 20) -> DataFrame:
    """Per UTC load day: ``edges``, those that point to a hub, and their share.

    Hubs are the ``hubs`` titles with most edges over all days, of equals the smaller
    title.  The dump is parsed once, into counts per day and target; those give the hubs,
    which are few, and then the shares.
    """
    day = F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())).alias("load_day")
    parsed = lines.select("line_id", day, regex_title("value").alias("title"), links("value").alias("links")).where("title is not null").distinct()
    targets = parsed.select("load_day", F.explode("links").alias("title")).where("title != ''")
    counts = write_table_once(targets.groupBy("load_day", "title").agg(F.count("*").alias("edges")), "daily-links")
    top = counts.groupBy("title").agg(F.sum("edges").alias("all")).orderBy(F.col("all").desc(), "title").limit(hubs).select("title", F.lit(True).alias("is_hub"))
    daily = counts.join(F.broadcast(top), "title", "left").groupBy("load_day")
    found = daily.agg(F.sum("edges").alias("edges"), F.coalesce(F.sum(F.when(F.col("is_hub"), F.col("edges"))), F.lit(0)).alias("hub_edges"))
    return found.withColumn("hub_share", F.col("hub_edges") / F.col("edges"))


def link_form_variants(roles: DataFrame, edges: DataFrame) -> DataFrame:
    """Targets that are not titles but whose canonical base is one.

    Base: text before the first '|' or '#', outer spaces removed, first
    character upper-cased.  ``uses`` counts edges to the target.
    """
    titles = roles.where("has_line").select(F.col("title").alias("base"))
    candidates = roles.where(~F.col("has_line")).select(F.col("title").alias("target"))
    based = candidates.select("target", link_base("target").alias("base")).where(F.col("base") != F.col("target"))
    matched = based.join(titles, "base", "left_semi")
    uses = edges.groupBy("dst").agg(F.count("*").alias("uses"))
    return matched.join(uses, matched["target"] == uses["dst"], "left").select(
        "target", "base", F.coalesce(uses["uses"], F.lit(0)).cast("bigint").alias("uses")
    )


def graph_summary(lines: DataFrame, parsed: DataFrame, roles: DataFrame, edges: DataFrame) -> DataFrame:
    """One-row profile: lines, untitled lines, repeated title lines, N, edges,
    self-loops, dangling vertices and vertices without inlinks."""
    line_stats = lines.agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("title").isNull(), 1)).alias("untitled_lines")
    )
    title_stats = parsed.groupBy("title").agg(F.count("*").alias("n")).agg(
        F.sum(F.col("n") - 1).alias("repeated_title_lines")
    )
    edge_stats = edges.agg(
        F.count("*").alias("edges"), F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops")
    )
    out_set = edges.select(F.col("src").alias("title")).distinct().withColumn("has_out", F.lit(True))
    in_set = edges.select(F.col("dst").alias("title")).distinct().withColumn("has_in", F.lit(True))
    vstats = (
        roles.select("title")
        .join(out_set, "title", "left")
        .join(in_set, "title", "left")
        .agg(
            F.count("*").alias("vertices"),
            F.count(F.when(F.col("has_out").isNull(), 1)).alias("dangling"),
            F.count(F.when(F.col("has_in").isNull(), 1)).alias("no_inlinks"),
        )
    )
    # One-row partial results are stacked and summed column-wise.
    cols = ("lines", "untitled_lines", "repeated_title_lines", "vertices", "edges", "self_loops", "dangling", "no_inlinks")
    parts = [line_stats, title_stats, vstats, edge_stats]
    stacked = None
    for part in parts:
        filled = part.select(
            *[(F.col(c) if c in part.columns else F.lit(None)).cast("bigint").alias(c) for c in cols]
        )
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
