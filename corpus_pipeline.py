"""From raw documents to training sequences: each stage reads what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.line_dedup import drop_repeated_lines
from linkrank.llm.mixing import mixed_documents
from linkrank.llm.packing import pack_documents
from linkrank.llm.quality import good_documents
from linkrank.llm.simhash import near_duplicates
from linkrank.session import stash
from linkrank.sources import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the rules or read unlike the trusted ones."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds; drop documents left empty.

    Only ids and texts go through the search for repeats; the other columns are
    joined again by id.  Rows that share an id get those of one of them.
    """
    cut = drop_repeated_lines(docs.select("doc_id", "text")).where(F.col("text").rlike(r"\S"))
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    about = docs.groupBy(F.col("doc_id").alias("id")).agg(F.min(F.struct(*rest or [F.lit(0)])).alias("about"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text")}
    return cut.join(about, F.col("doc_id").eqNullSafe(F.col("id"))).select(
        *[(columns[f.name].cast(f.dataType) if f.name in columns else F.col("about").getField(f.name)).alias(f.name)
          for f in docs.schema])


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group.

    The ids to drop are written first.  They are few, so Spark can send them to
    the texts and need not shuffle these.  Documents without an id stay, unless
    each of them is near one that has an id.  Of rows that share both id and text
    one stays; only the texts of ids that repeat are compared.
    """
    own = F.col("doc_id").eqNullSafe(F.col("component_id"))
    copies, _ = stash(near_duplicates(docs).groupBy("doc_id").agg(F.bool_or(own).alias("first"))
                      .where("NOT first").select("doc_id"), "copies")
    kept = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"]), "left_anti")
    again, _ = stash(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                     .select("doc_id"), "again")
    return kept.join(again, "doc_id", "left_anti").unionByName(
        kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks."""
    return mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicate_removal", near_duplicate_removal),
    ("source_mixing", source_mixing),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = stash(stage(spark, docs, sf_dir), name)
    return docs
