"""Reports on saved link graphs: the text layout (``graph_lines``) and the
typed checkpoint of an interrupted run (``graph_checkpoint``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING
from linkrank.jobs.common import counts
from linkrank.operators import rank as rk
from linkrank.plans import rank_wiki as plans
from linkrank.session import scratch_path
from linkrank.sinks import write_link_graph as save_link_graph
from linkrank.sinks import write_ranking as save_ranking
from linkrank.sources import parse_link_graph_lines, read_table

# Strings the text layout cannot carry inside a name, as written in the layout.
LAYOUT_BREAKERS = ("####", "#!#!#", "\t", "\n", "\r", "\u0085", "\u2028", "\u2029",
                   "<pageRank>", "</pageRank>", "<outlinks>", "</outlinks>")


def _graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_lines")


def _checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_checkpoint")


def read_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, page, rank, outlinks`` for every well-formed saved line."""
    parsed = parse_link_graph_lines(_graph_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNull()).select("line_id", "page", "rank", "outlinks")


def validate_link_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, part_file, reason`` for every saved line that cannot be read back."""
    parsed = parse_link_graph_lines(_graph_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "part_file", "reason")


def duplicate_graph_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, lines, kept_line_id, same_content`` for pages with 2+ well-formed lines."""
    rows = read_link_graph(spark, data_dir)
    content = F.struct("rank", "outlinks")
    return (rows.groupBy("page")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("kept_line_id"),
                 (F.min(content) == F.max(content)).alias("same_content"))
            .where(F.col("lines") >= 2))


def export_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, page, rank, text, position``: the saved graph as a ranking file."""
    return plans.export_ranking(_graph_lines(spark, data_dir), scratch_path(spark, "export"))


def rerank_saved_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: ten rounds from the saved text graph, saving text after each round."""
    return plans.rerank_saved_graph(spark, _graph_lines(spark, data_dir),
                                    scratch_path(spark, "rerank"))


def rank_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank, outlinks, rounds_done``: one round on the typed checkpoint."""
    ck = _checkpoint(spark, data_dir)
    state = rk.pagerank_from_graph(spark, ck.select("page", "rank", "outlinks"), (DAMPING,), 1)
    return (ck.select("page", "outlinks", (F.col("rounds_done") + 1).alias("rounds_done"))
            .join(state.select("page", F.col("r0").alias("rank")), "page")
            .select("page", "rank", "outlinks", F.col("rounds_done").cast("int")))


def resume_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: the interrupted run finished to ten rounds, ranking written."""
    return plans.resume_pagerank(spark, _checkpoint(spark, data_dir),
                                 scratch_path(spark, "resume"), scratch_path(spark, "ranking"))


def write_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank, text, position``: checkpoint ranks written as an ordered text file."""
    ranks = _checkpoint(spark, data_dir).select("page", "rank")
    lines = save_ranking(ranks, scratch_path(spark, "ranking"))
    return lines.select("page", "rank", "text", "position")


def write_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, text``: checkpoint pages whose text-layout line reads back intact."""
    graph = _checkpoint(spark, data_dir).select("page", "rank", "outlinks")
    checked = save_link_graph(graph, scratch_path(spark, "link-graph-text"))
    return checked.where("intact").select("page", "text")


def unwritable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, as_page, as_target``: graph names the text layout would corrupt."""
    links = counts(spark, data_dir).where(F.col("dst").isNotNull())
    names = links.select(F.col("src").alias("name"), F.lit(True).alias("p"),
                         F.lit(False).alias("t")).unionByName(
        links.where("dst != ''").select(F.col("dst").alias("name"), F.lit(False).alias("p"),
                                        F.lit(True).alias("t")))
    breaks = F.lit(False)
    for s in LAYOUT_BREAKERS:
        breaks = breaks | F.contains(F.col("name"), F.lit(s))
    flagged = (names.groupBy("name").agg(F.bool_or("p").alias("as_page"),
                                         F.bool_or("t").alias("as_target")))
    return flagged.where(breaks | (F.col("as_target") & F.endswith("name", F.lit("#"))))

