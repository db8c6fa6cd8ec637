"""A word index of the wiki whose entries carry the page's rank."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.names import folded
from linkrank.operators.extract import page_titles
from linkrank.operators.rounds import numbered

TAG_PATTERN = "<[^<>]*>"
# Letters, marks and decimal digits; everything else parts words.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


@F.pandas_udf(T.StructType().add("words", "string").add("hits", "string"))
def _counted(texts: pd.Series) -> pd.DataFrame:
    """Each text's different words and how often it holds each, both parted by spaces."""
    found = [Counter(folded(text).split(" ")) for text in texts]
    return pd.DataFrame({"words": [" ".join(c) for c in found],
                         "hits": [" ".join(map(str, c.values())) for c in found]})


def page_words(corpus: DataFrame, col: str = "line") -> DataFrame:
    """``page, words, hits``: the different words of each line, tags left out, and their numbers.

    Both are lists parted by spaces, which take less room than arrays.
    Letter case and Unicode composition are evened out for a whole line at once:
    no word holds a space, and nothing composes with one, so each word comes out
    as it would alone.
    """
    text = F.regexp_replace(col, TAG_PATTERN, " ")
    words = F.array_join(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), " ")
    return page_titles(corpus, col).select(F.col("title").alias("page"), _counted(words).alias("c")).select("page", "c.*")


def write_search_index(lines: DataFrame, ranks: DataFrame, path: str) -> None:
    """Save ``word, page, hits, rank`` so that a look-up reads only a part of it.

    ``lines`` as from ``page_words``.  Entries are ordered by word over all
    files, a word's highest-ranked pages first.  Parquet's minima and maxima then
    tell which files and pages can hold a word.  A word that is on most pages
    spreads over several files.

    Ranks are joined to whole lines, and words are counted where the order puts
    them, so single words are shuffled once only.
    """
    places = numbered(ranks.select("page", "rank"), F.col("rank").desc(), "page")
    order = [F.col("word"), F.col("id").asc_nulls_last(), F.col("page")]
    (lines.join(places, "page", "left")
     .select("page", "id", "rank", F.inline(F.zip_with(
         F.split("words", " "), F.split("hits", " "),
         lambda word, hits: F.struct(word.alias("word"), hits.cast("bigint").alias("hits")))))
     .where("word != ''")
     .repartitionByRange(*order)
     .groupBy("word", "id", "page").agg(F.sum("hits").alias("hits"), F.first("rank").alias("rank"))
     .sortWithinPartitions(*order).select("word", "page", "hits", "rank").write.parquet(path))


def pages_with(index: DataFrame, word: str) -> DataFrame:
    """Entries of one word, the most important pages first."""
    return index.where(F.col("word") == folded(word)).orderBy(F.col("rank").desc_nulls_last(), "page")
