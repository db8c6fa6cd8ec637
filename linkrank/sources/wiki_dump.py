"""Read wiki dumps whose pages span many lines.

Such a dump is text with one ``<page>`` element after another::

    <page>
    <title>River Tams</title>
    <id>81</id>
    <text>The river rises near [[Orlen]] and ...</text>
    </page>

The end tag of a page separates the records of Spark's text reader, which cuts
large files into shares at these places: a page is read whole by one task, and
several tasks read one file.  Inside titles and texts ``<``, ``>`` and ``&`` are
escaped, so the tag cannot stand in a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import is_staging_file, link_targets
from linkrank.sources.wiki import split_path_list

PAGE_END = "</page>"


def unescaped(text: Column) -> Column:
    """``&lt;``, ``&gt;`` and ``&amp;`` undone once: ``&amp;lt;`` becomes ``&lt;``."""
    for escape, character in (("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def escaped(text: Column) -> Column:
    """The form in which a dump holds a title or text."""
    for character, escape in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _element(name: str) -> Column:
    """The first element of this name in a record; '' if it is missing or has no content."""
    return F.regexp_extract("value", rf"(?s)<{name}(?:\s[^>]*)?>(.*?)</{name}>", 1)


def read_wiki_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``page_id, title, text, links``: one row per page of the dump.

    ``paths`` as for ``read_wiki_lines``.  Texts keep their line breaks; ``links``
    holds their link targets in order, blank and repeated ones too.  What stands
    outside ``<page>`` elements is passed over, and so is a page that was cut off
    before its end tag.  A page without a numeric id has a null ``page_id``.
    """
    files = split_path_list(paths) if isinstance(paths, str) else list(paths)
    if not files:
        raise ValueError("no input paths")
    records = spark.read.option("lineSep", PAGE_END).text(files).where(~is_staging_file(F.input_file_name()))
    whole = records.where(F.contains("value", F.lit("<page>")) & F.contains("value", F.lit("</title>")))
    return whole.select(
        F.expr("try_cast(trim(regexp_extract(value, '<id>([^<]*)</id>', 1)) AS bigint)").alias("page_id"),
        unescaped(_element("title")).alias("title"), unescaped(_element("text")).alias("text"),
    ).withColumn("links", link_targets("text"))
