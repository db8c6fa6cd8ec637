"""Writers for the two text layouts.

Ranking::            page<TAB>rank                      highest rank first
Link graph::         page<TAB>#!#!#<pageRank>R</pageRank><outlinks>A####B####</outlinks>

Ranks are printed in Java's double text form (``0.15000000000000002``,
``5.0E-4``).  Both writers refuse an existing output path.
"""

from __future__ import annotations

from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import double_text
from linkrank.functions.text import OUTLINK_DELIMITER, OUTLINKS_TAG, RANK_TAG, RECORD_DELIMITER
from linkrank.operators.rank import rank_order, with_positions
from linkrank.session import stash
from linkrank.sources.link_graph_text import parse_link_graph_lines


def ranking_lines(ranks: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Add ``text`` ('page TAB rank') and ``position`` (1-based, highest first)."""
    with_text = ranks.withColumn("text", F.concat(F.col("page"), F.lit("\t"), double_text("rank")))
    return with_positions(with_text, order or rank_order())


def write_ordered_text(lines: DataFrame, path: str, single_file: bool) -> None:
    """Write ``text`` in ``position`` order.

    Rows are range-partitioned and sorted in parallel; the partitions are
    materialised once (cached) so that the single writer of a one-file
    output only concatenates them in order and never sorts.  Without
    ``single_file`` every range partition is written by its own task and the
    part names sort in ranking order.
    """
    rows = lines.select("position", "text")
    if not single_file:
        parts = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        (rows.repartitionByRange(parts, "position").sortWithinPartitions("position")
         .select("text").write.mode("errorifexists").text(path))
        return
    # partition count left to adaptive execution, which may merge neighbouring
    # ranges of a small ranking; merged ranges stay in order
    ordered = rows.repartitionByRange("position").sortWithinPartitions("position")
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ordered.count()
        ordered.coalesce(1).select("text").write.mode("errorifexists").text(path)
    finally:
        ordered.unpersist()


def write_ranking(ranks: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write ``page TAB rank`` lines, highest first, ties by page; returns the lines.

    With ``single_file=False`` the ranking is written as ordered part files
    (part names sort in ranking order), which keeps very large rankings off a
    single writer.
    """
    lines = ranking_lines(ranks.select("page", "rank"))
    write_ordered_text(lines, path, single_file)
    return lines


def link_graph_lines(graph: DataFrame) -> DataFrame:
    """Add ``text``: the link-graph layout of ``page, rank, outlinks``."""
    outlinks = F.array_join(
        F.transform("outlinks", lambda x: F.concat(x, F.lit(OUTLINK_DELIMITER))), "")
    text = F.concat(
        F.col("page"), F.lit("\t" + RECORD_DELIMITER + f"<{RANK_TAG}>"), double_text("rank"),
        F.lit(f"</{RANK_TAG}><{OUTLINKS_TAG}>"), outlinks, F.lit(f"</{OUTLINKS_TAG}>"))
    return graph.withColumn("text", text)


def check_link_graph_lines(graph: DataFrame) -> DataFrame:
    """Add ``text`` and ``intact``: whether reading the text back gives the same row.

    Names holding a delimiter, a tab, a line terminator or a tag, targets
    ending in '#', and empty or ''-terminated lists do not survive the layout.
    """
    originals = link_graph_lines(graph).withColumnsRenamed(
        {"page": "_page", "rank": "_rank", "outlinks": "_outlinks"})
    parsed = parse_link_graph_lines(originals, "text")
    one_line = ~F.col("text").rlike(r"[\n\r]")
    same = (one_line & F.col("reason").isNull() & (F.col("page") == F.col("_page"))
            & (F.col("rank") == F.col("_rank")) & (F.col("outlinks") == F.col("_outlinks")))
    return parsed.select(
        F.col("_page").alias("page"), F.col("_rank").alias("rank"),
        F.col("_outlinks").alias("outlinks"), "text",
        F.coalesce(same, F.lit(False)).alias("intact"))


def write_link_graph(graph: DataFrame, path: str, rejects_path: str | None = None) -> DataFrame:
    """Save a typed graph in the text layout; rows that would not read back go to rejects.

    Accepted lines go to ``path`` as text; rejected rows (``page, rank,
    outlinks``) go to ``rejects_path`` as parquet (default ``path + '.rejected'``).
    Returns the checked rows with ``text`` and ``intact``.
    """
    checked, _ = stash(check_link_graph_lines(graph), "checked-graph")
    checked.where("intact").select("text").write.mode("errorifexists").text(path)
    (checked.where(~F.col("intact")).select("page", "rank", "outlinks")
     .write.mode("errorifexists").parquet(rejects_path or path.rstrip("/") + ".rejected"))
    return checked
