"""Link graph construction.

Everything is derived from ``link_counts``: the corpus parsed once and reduced
to one row per distinct ``(src, dst)`` with its number of occurrences ``c``.
A row with a null ``dst`` records that a title appeared on lines without any
link, so the table also knows every title.  Because the reduction is a partial
aggregate, a hub page spread over many lines is collapsed on the map side
before anything is shuffled.

Graph rules kept from the original job:

* V, the source pages, are titles with at least one link occurrence, blank
  links included ('[[ ]]' makes its page a source).
* A page whose links are all blank has an empty outlink list; ranking treats
  it as one link to the page ''.
* N counts every distinct title and target, '' included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.extract import parse_lines


def link_counts(corpus: DataFrame, col: str = "line") -> DataFrame:
    """``(src, dst, c)``: occurrences per distinct pair; null ``dst`` marks link-less lines."""
    return count_links(parse_lines(corpus, col))


def count_links(pages: DataFrame, links: str = "targets") -> DataFrame:
    """``link_counts`` of rows that already hold a ``title`` and an array of link targets."""
    return (pages.select(F.col("title").alias("src"), F.explode_outer(links).alias("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")))


def page_names(counts: DataFrame) -> DataFrame:
    """Distinct names with their roles: ``name, is_title, is_source, is_target``.

    Every pair row emits its title and its target in one pass, so the table
    (and the corpus behind it) is read once.
    """
    as_title = F.struct(F.col("src").alias("name"), F.lit(True).alias("t"),
                        F.col("dst").isNotNull().alias("s"), F.lit(False).alias("g"))
    as_target = F.struct(F.col("dst").alias("name"), F.lit(False).alias("t"),
                         F.lit(False).alias("s"), F.lit(True).alias("g"))
    roles = (counts.select(F.explode(F.array(as_title, as_target)).alias("r"))
             .select("r.*").where(F.col("name").isNotNull()))
    return (roles.groupBy("name")
            .agg(F.bool_or("t").alias("is_title"), F.bool_or("s").alias("is_source"),
                 F.bool_or("g").alias("is_target")))


def count_pages(counts: DataFrame) -> DataFrame:
    """One row ``n_pages``: exact number of distinct titles and targets."""
    names = (counts.select(F.explode(F.array("src", "dst")).alias("name"))
             .where(F.col("name").isNotNull()))
    return names.distinct().agg(F.count(F.lit(1)).alias("n_pages"))


def out_degrees(counts: DataFrame) -> DataFrame:
    """``page, out_degree``: non-blank occurrences leaving each source, at least 1."""
    return (counts.where(F.col("dst").isNotNull()).groupBy("src")
            .agg(F.sum(F.when(F.col("dst") != "", F.col("c")).otherwise(F.lit(0))).alias("links"))
            .select(F.col("src").alias("page"),
                    F.greatest(F.col("links"), F.lit(1)).cast("bigint").alias("out_degree")))


def build_adjacency(counts: DataFrame) -> DataFrame:
    """``page, outlinks``: every non-blank target of a source, one element per occurrence.

    Lines sharing a title merge.  Distinct targets are collected with their
    counts and expanded afterwards, so the shuffle carries one row per
    distinct edge rather than per occurrence.  List order is not fixed.
    """
    occ = counts.where(F.col("dst").isNotNull())
    repeated = F.when(F.col("dst") != "", F.array_repeat("dst", F.col("c").cast("int")))
    return (occ.groupBy("src").agg(F.flatten(F.collect_list(repeated)).alias("outlinks"))
            .select(F.col("src").alias("page"), "outlinks"))


def init_ranks(adjacency: DataFrame, n_pages: DataFrame) -> DataFrame:
    """``page, rank``: every source page starts at 1/N.

    N arrives as a one-row table and is read through a scalar subquery, so it
    is computed once and never divides on an empty graph.
    """
    n = n_pages.select(F.col("n_pages").cast("double")).scalar()
    return adjacency.select("page", (F.lit(1.0) / n).alias("rank"))


def build_link_graph(corpus: DataFrame, col: str = "line") -> DataFrame:
    """``page, rank, outlinks``: the initial graph, corpus parsed once."""
    counts = link_counts(corpus, col)
    return graph_from_counts(counts)


def graph_from_counts(counts: DataFrame) -> DataFrame:
    adjacency = build_adjacency(counts)
    n = count_pages(counts).select(F.col("n_pages").cast("double")).scalar()
    return adjacency.select("page", (F.lit(1.0) / n).alias("rank"), "outlinks")
