"""Groups of pages that can all reach each other, where rank may be trapped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import out_pairs_from_counts
from linkrank.operators.rounds import numbered, until_settled
from linkrank.session import scratch_path, stash


def _spread(links: DataFrame, state: DataFrame) -> DataFrame:
    """One step of telling each page the smallest id that leads to it and that it leads to."""
    nothing = F.lit(None).cast("bigint")
    told = (links.join(state.select(F.col("id").alias("src"), "above"), "src")
            .select(F.col("dst").alias("id"), "above", nothing.alias("below"))
            .unionByName(links.join(state.select(F.col("id").alias("dst"), "below"), "dst")
                         .select(F.col("src").alias("id"), nothing.alias("above"), "below"))
            .groupBy("id").agg(F.min("above").alias("a"), F.min("below").alias("b")))
    above, below = F.least("above", "a"), F.least("below", "b")
    return state.join(told, "id", "left").select(
        "id", above.alias("above"), below.alias("below"),
        ((above != F.col("above")) | (below != F.col("below"))).alias("moved"))


def mutual_groups(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``id, mark``: pages with the same mark reach each other, for ``id`` and ``src, dst``.

    Every page learns the smallest id that reaches it and the smallest that it
    reaches.  Where both are the same page, its group is complete.  Otherwise
    two pages of one group at least agree in both, so links between pages that
    differ are dropped and the rest is searched again, until no links are left.
    Low ids should go to well linked pages: the largest group is then found first.
    """
    spark = pages.sparkSession
    path, turn = scratch_path(spark, "mutual-groups"), 0
    while not links.isEmpty():
        now = links
        state = until_settled(pages.select("id", F.col("id").alias("above"), F.col("id").alias("below")),
                              lambda s: _spread(now, s), "mutual-marks")
        state.where("above = below").select("id", F.col("above").alias("mark")).write.parquet(f"{path}/turn={turn}")
        open_pages = state.where("above != below").select("id", "above", "below")
        ends = [open_pages.select(F.col("id").alias(end), F.struct("above", "below").alias(f"{end}_marks"))
                for end in ("src", "dst")]
        links, _ = stash(links.join(ends[0], "src").join(ends[1], "dst").where("src_marks = dst_marks")
                         .select("src", "dst"), "mutual-links")
        pages, turn = open_pages.select("id"), turn + 1
    pages.select("id", F.col("id").alias("mark")).write.parquet(f"{path}/turn={turn}")
    return spark.read.parquet(path).select("id", "mark")


def closed_groups(counts: DataFrame) -> DataFrame:
    """``page, group_name, group_size, leaving_links`` for every page that passes rank on.

    ``leaving_links`` counts link occurrences from pages of the group to names
    outside it.  A group without any keeps all rank that it receives.
    """
    pairs, vertices = out_pairs_from_counts(counts)
    pairs, _ = stash(pairs, "rank-pairs")
    pages = numbered(vertices, F.col("deg").desc(), "page")
    ids = pages.select("page", "id")
    inner, _ = stash(pairs.where("src != dst").join(ids.toDF("src", "i"), "src").join(ids.toDF("dst", "j"), "dst")
                     .select(F.col("i").alias("src"), F.col("j").alias("dst")), "mutual-links")
    marked, _ = stash(ids.join(mutual_groups(ids.select("id"), inner), "id").select("page", "mark"), "marked")
    groups = marked.groupBy("mark").agg(F.min("page").alias("group_name"), F.count(F.lit(1)).alias("group_size"))
    leaving = (pairs.join(marked.toDF("src", "mark"), "src").join(marked.toDF("dst", "to"), "dst", "left")
               .where("NOT mark <=> to").groupBy("mark").agg(F.sum("c").alias("leaving")))
    return marked.join(groups.join(leaving, "mark", "left"), "mark").select(
        "page", "group_name", "group_size",
        F.coalesce("leaving", F.lit(0)).cast("bigint").alias("leaving_links"))
