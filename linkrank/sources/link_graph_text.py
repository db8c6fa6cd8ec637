"""Reader for link graphs saved in the text layout.

One line per page::

    page<TAB>#!#!#<pageRank>R</pageRank><outlinks>A####B####</outlinks>

Lines that cannot be read back are quarantined with a reason instead of
failing the job: ``no_record`` when nothing but delimiters follows the page,
``bad_rank`` when the rank tag is missing or not a Java double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import (
    OUTLINK_DELIMITER,
    OUTLINKS_TAG,
    RANK_TAG,
    RECORD_DELIMITER,
    first_tag,
    jtrim,
    parse_java_double,
    split_dropping_trailing_empty,
)


def parse_link_graph_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``page, rank, outlinks, reason`` to every row of ``lines``.

    ``reason`` is null for a well-formed line.  The record is the text between
    the first and second record delimiters (or to the end), trimmed; it is
    missing when the rest of the line holds nothing but delimiters.
    """
    line = F.col(line_col)
    has_delim = F.contains(line, F.lit(RECORD_DELIMITER))
    after_first = F.expr(
        f"substr({line_col}, instr({line_col}, '{RECORD_DELIMITER}') + {len(RECORD_DELIMITER)})")
    record = jtrim(F.substring_index(after_first, RECORD_DELIMITER, 1))
    only_delims = F.replace(after_first, F.lit(RECORD_DELIMITER), F.lit("")) == ""
    rank_text = first_tag(record, RANK_TAG)
    rank = parse_java_double(rank_text)
    outlinks = split_dropping_trailing_empty(first_tag(record, OUTLINKS_TAG), OUTLINK_DELIMITER)
    return (lines
            .withColumn("page", jtrim(F.substring_index(line, RECORD_DELIMITER, 1)))
            .withColumn("_record_ok", has_delim & ~only_delims)
            .withColumn("rank", F.when(F.col("_record_ok"), rank))
            .withColumn("outlinks", F.when(F.col("_record_ok"), outlinks))
            .withColumn("reason", F.when(~F.col("_record_ok"), F.lit("no_record"))
                        .when(F.col("rank").isNull(), F.lit("bad_rank")))
            .drop("_record_ok"))


def read_link_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load a saved text-layout graph: ``(graph, quarantine)``.

    ``graph`` has ``page, rank, outlinks`` for every well-formed line (copied
    lines stay); ``quarantine`` has ``source_file, line, reason`` for the rest.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("line"))
    parsed = parse_link_graph_lines(raw)
    graph = parsed.where(F.col("reason").isNull()).select("page", "rank", "outlinks")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("source_file", "line", "reason")
    return graph, quarantine
