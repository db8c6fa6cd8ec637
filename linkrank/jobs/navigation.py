"""Reports for readers of the wiki: where links lead, what can be reached, how to find it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.common import corpus, counts, ranks_of
from linkrank.jobs.corpus import CORPUS_CTE
from linkrank.jobs.ranking import RANK_BY_ROUND_SQL
from linkrank.operators import extract, mutual, neighbours, reach, related, search, targets
from linkrank.operators.rank import pagerank_from_counts
from linkrank.session import scratch_path

MAIN_INDEX = "Index of Subjects"

RESOLVE_LINKS_SQL = "WITH " + CORPUS_CTE + r""",
titles AS (SELECT DISTINCT title FROM parsed WHERE title <> ''),
alike AS (SELECT lower(nfc_normalize(title)) AS fold, min(title) AS title FROM titles
          GROUP BY fold HAVING count(*) = 1),
named AS (
  SELECT *, regexp_replace(regexp_extract(dst, '^[^|#]*'),
                           '^[\x00-\x20\x{a0}]+|[\x00-\x20\x{a0}]+$', '', 'g') AS name
  FROM links WHERE dst <> ''
)
SELECT line_id, k::INT AS k, src, dst,
       CASE WHEN dst IN (SELECT title FROM titles) THEN dst
            WHEN starts_with(dst, '#') THEN nullif(src, '')
            WHEN name IN (SELECT title FROM titles) THEN name
            ELSE alike.title END AS page
FROM named LEFT JOIN alike ON alike.fold = lower(nfc_normalize(name))
"""

SEARCH_INDEX_SQL = RANK_BY_ROUND_SQL + r""",
words AS (
  SELECT title AS page, unnest(regexp_extract_all(
           regexp_replace(line, '<[^<>]*>', ' ', 'g'), '[\p{L}\p{M}\p{Nd}]+')) AS written
  FROM parsed
)
SELECT lower(nfc_normalize(written)) AS word, words.page, count(*)::BIGINT AS hits,
       any_value(r.rank) AS rank
FROM words LEFT JOIN r ON r.page = words.page AND r.round = 10
GROUP BY word, words.page
"""


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, k, src, dst, page``: the title that each non-blank link leads to."""
    links = extract.drop_blank_links(extract.extract_links(corpus(spark, data_dir)))
    return targets.resolve_links(links, counts(spark, data_dir))


def clicks_from_index(spark: SparkSession, data_dir: str, start: str = MAIN_INDEX) -> DataFrame:
    """``name, clicks``: fewest clicks from the main index page to every page name."""
    return reach.clicks_from(counts(spark, data_dir), start)


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, page, hits, rank``: the saved word index of the wiki."""
    ranks = ranks_of(pagerank_from_counts(spark, counts(spark, data_dir)))
    path = scratch_path(spark, "search-index")
    search.write_search_index(search.page_words(corpus(spark, data_dir)), ranks, path)
    return spark.read.parquet(path)


def reach_within_clicks(spark: SparkSession, data_dir: str, clicks: int = 3) -> DataFrame:
    """``page, clicks, reach``: about how many names a reader gets to within a few clicks of each page."""
    return reach.reach_within(counts(spark, data_dir), clicks)


def similar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_a, page_b, shared, similarity``: pages that mostly the same pages link to."""
    return related.similar_pages(counts(spark, data_dir))


def closed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, group_name, group_size, leaving_links``: pages that all reach each other."""
    return mutual.closed_groups(counts(spark, data_dir))


def core_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, core, in_core``: how near each name is to the densely linked core."""
    return neighbours.core_pages(counts(spark, data_dir))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, neighbours, triangles, clustering``: how tightly the neighbours of a name are linked."""
    return neighbours.link_triangles(counts(spark, data_dir))
