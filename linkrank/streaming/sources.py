"""Streaming sources of dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.wiki import WIKI_LINES_SCHEMA
from linkrank.functions import is_staging_file


def wiki_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of dump lines arriving in ``folder`` (``line_id, source_file, fetched_at, line``).

    ``file_glob`` narrows the files that belong to the stream; each new file
    joins the next micro-batch (``max_files_per_trigger`` bounds a batch).
    """
    reader = spark.readStream.schema(WIKI_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def corpus_rows(lines: DataFrame) -> DataFrame:
    """Staging-file rows dropped, null lines read as ''."""
    return (lines.where(~is_staging_file("source_file"))
            .withColumn("line", F.coalesce(F.col("line"), F.lit(""))))


def arriving_corpus(lines: DataFrame) -> DataFrame:
    """Corpus rows of a stream, each line_id once however often it is redelivered.

    Copies are equal in every column, so keeping the first is exact.  The
    seen line_ids live in the query's state store (use the RocksDB provider
    for large streams); they are what makes a restart neither lose nor repeat
    a line.
    """
    return corpus_rows(lines).dropDuplicates(["line_id"])
