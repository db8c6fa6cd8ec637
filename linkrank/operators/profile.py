"""Profiles of a corpus and its link graph.

These explain the ranking: who links where, which names are lost as dangling
targets, which pages nobody links to, which titles merge lines.  They are all
aggregates over ``link_counts`` (one row per distinct ``(src, dst)``) or over
the corpus rows, so each costs one partially-aggregated shuffle at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions import is_staging_file, link_targets
from linkrank.functions.names import fold_name
from linkrank.operators.extract import parse_lines


def _occurrences(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("dst").isNotNull())


def _nonblank(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("dst").isNotNull() & (F.col("dst") != ""))


def sources(counts: DataFrame) -> DataFrame:
    """``page``: the ranked pages V (titles with at least one link occurrence)."""
    return _occurrences(counts).select(F.col("src").alias("page")).distinct()


def in_degrees(counts: DataFrame) -> DataFrame:
    """``page, in_links, distinct_sources`` over non-blank occurrences."""
    return (_nonblank(counts).groupBy("dst")
            .agg(F.sum("c").alias("in_links"), F.count(F.lit(1)).alias("distinct_sources"))
            .withColumnRenamed("dst", "page"))


def distinct_edges(counts: DataFrame) -> DataFrame:
    """``src, dst, occurrences`` for every distinct non-blank edge."""
    return _nonblank(counts).select("src", "dst", F.col("c").alias("occurrences"))


def self_links(counts: DataFrame) -> DataFrame:
    """``page, self_links``: non-blank occurrences with dst = src."""
    return (_nonblank(counts).where(F.col("src") == F.col("dst"))
            .select(F.col("src").alias("page"), F.col("c").alias("self_links")))


def titles(counts: DataFrame) -> DataFrame:
    """``page``: every distinct title of the corpus, '' included."""
    return counts.select(F.col("src").alias("page")).distinct()


def dangling_targets(counts: DataFrame) -> DataFrame:
    """``page, in_links, is_title``: linked-to names that are not sources."""
    deg = in_degrees(counts).select("page", "in_links")
    outside = deg.join(sources(counts), "page", "left_anti")
    title_marks = titles(counts).select("page", F.lit(True).alias("is_title"))
    return (outside.join(title_marks, "page", "left")
            .select("page", "in_links", F.coalesce("is_title", F.lit(False)).alias("is_title")))


def orphan_pages(counts: DataFrame, degrees: DataFrame) -> DataFrame:
    """``page, out_degree``: sources that no non-blank occurrence points to."""
    targets = _nonblank(counts).select(F.col("dst").alias("page")).distinct()
    return degrees.join(targets, "page", "left_anti").select("page", "out_degree")


def blank_link_pages(counts: DataFrame) -> DataFrame:
    """``page, blank_links``: sources whose links are all blank."""
    occ = _occurrences(counts)
    return (occ.groupBy("src")
            .agg(F.sum(F.when(F.col("dst") == "", F.col("c")).otherwise(0)).alias("blank_links"),
                 F.sum(F.when(F.col("dst") != "", F.col("c")).otherwise(0)).alias("links"))
            .where(F.col("links") == 0)
            .select(F.col("src").alias("page"), "blank_links"))


def repeated_titles(corpus: DataFrame) -> DataFrame:
    """``title, lines, distinct_line_ids, link_occurrences`` for titles on 2+ rows."""
    return (parse_lines(corpus).groupBy("title")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("line_id").alias("distinct_line_ids"),
                 F.sum(F.size("targets")).cast("bigint").alias("link_occurrences"))
            .where(F.col("lines") >= 2))


def name_variants(names: DataFrame) -> DataFrame:
    """``name, folded, variants`` for names whose folded form is shared."""
    folded = names.select("name", fold_name("name").alias("folded"))
    return (folded.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("folded")))
            .where(F.col("variants") >= 2).select("name", "folded", "variants"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per source file over all rows: sizes, nulls, links and whether scans skip it."""
    links = F.size(link_targets(F.coalesce(F.col("line"), F.lit(""))))
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("line_id").alias("distinct_line_ids"),
                 F.count_if(F.col("line").isNull()).alias("null_lines"),
                 F.sum(links).cast("bigint").alias("link_occurrences"))
            .withColumn("skipped", is_staging_file("source_file")))


def corpus_stats(corpus: DataFrame, counts: DataFrame, ranks: DataFrame) -> DataFrame:
    """One-row profile: lines, titles, links, pages, dangling links, ranked pages, rank sum.

    One pass over the edges and one over the names with their roles.
    """
    def links(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("c"))), F.lit(0))

    blank = F.col("dst") == ""
    edges = counts.agg(F.struct(
        links(F.col("dst").isNotNull()).alias("link_occurrences"), links(blank).alias("blank_links"),
        F.count_if(~blank).alias("distinct_edges"),
        links(~blank & (F.col("src") == F.col("dst"))).alias("self_links")))
    as_title = F.struct(F.col("src").alias("name"), F.lit(True).alias("title"),
                        F.col("dst").isNotNull().alias("ranked"), F.lit(0).cast("bigint").alias("c"))
    as_target = F.struct(F.col("dst").alias("name"), F.lit(False).alias("title"),
                         F.lit(False).alias("ranked"), F.when(blank, 0).otherwise(F.col("c")).alias("c"))
    names = (counts.select(F.inline(F.array(as_title, as_target))).where("name IS NOT NULL")
             .groupBy("name").agg(F.bool_or("title").alias("title"), F.bool_or("ranked").alias("ranked"),
                                  F.sum("c").alias("c"))
             .agg(F.struct(F.count_if("title").alias("distinct_titles"),
                           links(~F.col("ranked")).alias("dangling_links"),
                           F.count(F.lit(1)).alias("n_pages"),
                           F.count_if("ranked").alias("ranked_pages"),
                           F.count_if(F.col("ranked") & (F.col("c") == 0))
                           .alias("ranked_without_inlinks"))))
    parts = corpus.sparkSession.range(1).select(
        corpus.agg(F.count(F.lit(1))).scalar().alias("lines"), edges.scalar().alias("e"),
        names.scalar().alias("n"), ranks.agg(F.sum("rank")).scalar().cast("double").alias("rank_sum"))
    return parts.select("lines", "n.distinct_titles", "e.link_occurrences", "e.blank_links",
                        "e.distinct_edges", "e.self_links", "n.dangling_links", "n.n_pages",
                        "n.ranked_pages", "n.ranked_without_inlinks", "rank_sum")


def reciprocal_links(counts: DataFrame) -> DataFrame:
    """``page_a, page_b, a_to_b, b_to_a`` for page pairs that link to each other.

    Each non-blank edge is keyed by its unordered pair, so one partial
    aggregate finds both directions; no self-join of the edge table.
    """
    edges = _nonblank(counts).where(F.col("src") != F.col("dst"))
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return (edges.groupBy(lo.alias("page_a"), hi.alias("page_b"))
            .agg(F.sum(F.when(F.col("src") == lo, F.col("c")).otherwise(0)).alias("a_to_b"),
                 F.sum(F.when(F.col("src") == hi, F.col("c")).otherwise(0)).alias("b_to_a"))
            .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)))


CATEGORY_PREFIX = "Category:"


def category_ranks(counts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per ``[[Category:X]]`` target: member pages and the rank they hold.

    ``category, members, rank_total, top_page, top_rank``; members are the
    distinct pages linking to the category, ranks are the pages' final ranks.
    """
    members = (_nonblank(counts).where(F.startswith("dst", F.lit(CATEGORY_PREFIX)))
               .select(F.col("dst").alias("category"), F.col("src").alias("page")))
    ranked = members.join(ranks.select("page", "rank"), "page")
    best = F.max_by(F.struct("page", "rank"), F.struct("rank", F.col("page")))
    return (ranked.groupBy("category")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("rank").alias("rank_total"),
                 best.alias("top"))
            .select("category", "members", "rank_total", F.col("top.page").alias("top_page"),
                    F.col("top.rank").alias("top_rank")))
