"""From corpus lines to titles and link occurrences.

A line's page is the trimmed text of its first ``<title>`` tag ('' when there
is none, so untitled lines form a page named '').  Its links are the cleaned
targets of every ``[[...]]``, kept literally: labels, sections, namespaces,
case and Unicode form all stay as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import first_tag, jtrim, link_targets

TITLE_TAG = "title"


def extract_tag(df: DataFrame, col: str = "line", tag: str = TITLE_TAG,
                out: str = "value") -> DataFrame:
    """Add the untrimmed text of the first ``<tag>...</tag>`` of ``col`` (or '')."""
    return df.withColumn(out, first_tag(col, tag))


def page_titles(corpus: DataFrame, col: str = "line") -> DataFrame:
    """Add ``title``: the trimmed first title tag, '' for untitled lines."""
    return corpus.withColumn("title", jtrim(first_tag(col, TITLE_TAG)))


def parse_lines(corpus: DataFrame, col: str = "line") -> DataFrame:
    """Add ``title`` and ``targets`` (every cleaned link of the line, blanks included)."""
    return corpus.select("*", jtrim(first_tag(col, TITLE_TAG)).alias("title"),
                         link_targets(col).alias("targets"))


def extract_links(corpus: DataFrame, col: str = "line",
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per link occurrence: ``keep..., k, src, dst``.

    ``k`` is the 1-based position of the link among the line's kept links;
    ``src`` is the line's title; ``dst`` may be '' for a blank link ('[[ ]]').
    """
    parsed = parse_lines(corpus, col)
    return parsed.select(
        *keep, F.col("title").alias("src"),
        F.posexplode("targets").alias("k", "dst"),
    ).select(*keep, (F.col("k") + 1).cast("int").alias("k"), "src", "dst")


def drop_blank_links(links: DataFrame) -> DataFrame:
    """Remove occurrences whose target trimmed to ''."""
    return links.where(F.col("dst") != "")
