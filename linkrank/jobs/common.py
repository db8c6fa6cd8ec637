"""Table access shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.graph import link_counts
from linkrank.session import stash
from linkrank.sources import corpus_from_table, read_table


def wiki_table(spark: SparkSession, data_dir: str, table: str = "wiki_lines") -> DataFrame:
    """Every row of a raw dump table, staging files included."""
    return read_table(spark, data_dir, table)


def corpus(spark: SparkSession, data_dir: str, table: str = "wiki_lines") -> DataFrame:
    """Corpus rows: staging files skipped, null lines read as ''."""
    return corpus_from_table(wiki_table(spark, data_dir, table)).select("line_id", "source_file", "line")


def counts(spark: SparkSession, data_dir: str, table: str = "wiki_lines") -> DataFrame:
    """``link_counts`` of the corpus, materialised once for the report that needs it."""
    return stash(link_counts(corpus(spark, data_dir, table)), "link-counts")[0]


def ranks_of(state: DataFrame, col: str = "r0") -> DataFrame:
    return state.select("page", F.col(col).alias("rank"))
