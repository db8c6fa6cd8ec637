"""Corpus sources.

A corpus is one row per line of a wiki dump.  It arrives either as text files
(``read_wiki_lines``) or as a table that already holds the lines together with
the file they came from (``corpus_from_table``).  Both give the same rows: the
staging files a Hadoop-style scan skips (names starting with '_' or '.') are
left out, and a missing line reads as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions import is_staging_file

WIKI_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def split_path_list(paths: str) -> list[str]:
    """Split a comma-separated path list, keeping commas inside ``{a,b}`` globs."""
    out: list[str] = []
    depth = 0
    current = []
    for ch in paths:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(depth - 1, 0)
        if ch == "," and depth == 0:
            out.append("".join(current))
            current = []
        else:
            current.append(ch)
    out.append("".join(current))
    return [p for p in (s.strip() for s in out) if p]


def read_wiki_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan files, folders or globs into ``(source_file, line)``, one row per line.

    ``paths`` may be one comma-separated string.  Files whose names start with
    '_' or '.' are skipped and compressed files (.gz, .bz2, ...) are decoded by
    extension, as Hadoop's text input does; a UTF-8 byte-order mark at the
    start of a file is dropped and \\n, \\r and \\r\\n all end a line.
    """
    path_list = split_path_list(paths) if isinstance(paths, str) else list(paths)
    if not path_list:
        raise ValueError("no input paths")
    lines = spark.read.text(path_list).select(F.input_file_name().alias("source_file"),
                                              F.col("value").alias("line"))
    return lines.where(~is_staging_file("source_file"))  # the scan itself reads _a=b.txt


def corpus_from_table(lines: DataFrame) -> DataFrame:
    """Corpus rows of a table of dump lines.

    Rows of staging files are dropped; a null line becomes ''.  Repeated rows
    stay: each redelivered copy counts again, as it would in a file scan.
    """
    return (lines.where(~is_staging_file("source_file"))
            .withColumn("line", F.coalesce(F.col("line"), F.lit(""))))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id; redelivered copies equal the first in every column.

    Copies are identical, so any survivor is right.  Spark plans this as a
    partial aggregate, so repeated copies are merged before the shuffle.
    """
    return lines.dropDuplicates(["line_id"])
