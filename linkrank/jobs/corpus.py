"""Reports on the raw corpus: extraction, graph building and profiles.

Each ``*_SQL`` constant states the same result in DuckDB's SQL over the raw
``wiki_lines`` table; the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from linkrank.jobs.common import corpus, counts, ranks_of, wiki_table
from linkrank.operators import extract, graph, profile
from linkrank.operators.rank import pagerank_from_counts
from linkrank.session import scratch_path
from linkrank.sources import dedupe_lines

# ---------------------------------------------------------------------------
# DuckDB statement of the corpus rules, shared by the SQL constants below.
# '.' in the original patterns stops at \n, \r, U+0085, U+2028 and U+2029, so
# DuckDB's RE2 gets an explicit class; trimming removes U+0000..U+0020.
# ---------------------------------------------------------------------------
_CORPUS_ROWS = r"""
corpus AS (
  SELECT line_id, source_file, fetched_at, coalesce(line, '') AS line
  FROM wiki_lines
  WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$')
),"""

# The same corpus with every redelivered copy dropped (one row per line_id).
_ARRIVED_ROWS = r"""
corpus AS (
  SELECT DISTINCT ON (line_id) line_id, source_file, fetched_at, coalesce(line, '') AS line
  FROM wiki_lines
  WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$')
),"""

_PARSE_STEPS = r"""
parsed AS (
  SELECT line_id, fetched_at, line,
    regexp_replace(regexp_extract(line, '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1),
                   '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
    list_transform(
      list_filter(
        list_transform(regexp_extract_all(line, '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]', 0),
                       lambda x: replace(replace(x, '[[', ''), ']]', '')),
        lambda x: x <> ''),
      lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS targets
  FROM corpus
),
links AS (
  SELECT line_id, title AS src, unnest(targets) AS dst,
         unnest(generate_series(1, len(targets))) AS k
  FROM parsed
),
names AS (
  SELECT title AS name FROM parsed UNION SELECT dst FROM links
),
v AS (
  SELECT src AS page, greatest(count(*) FILTER (WHERE dst <> ''), 1) AS deg
  FROM links GROUP BY src
)
"""

CORPUS_CTE = _CORPUS_ROWS + _PARSE_STEPS
ARRIVED_CORPUS_CTE = _ARRIVED_ROWS + _PARSE_STEPS

READ_WIKI_LINES_SQL = "WITH " + CORPUS_CTE + "SELECT line_id, source_file, line FROM corpus"

EXTRACT_TAG_SQL = r"""
SELECT line_id, regexp_extract(coalesce(line, ''),
       '<title>([^\n\r\x{85}\x{2028}\x{2029}]+?)</title>', 1) AS value
FROM wiki_lines WHERE NOT regexp_matches(source_file, '(^|/)[_.][^/]*$')
"""

PAGE_TITLES_SQL = "WITH " + CORPUS_CTE + "SELECT line_id, title FROM parsed"

EXTRACT_LINKS_SQL = "WITH " + CORPUS_CTE + "SELECT line_id, k::INT AS k, src, dst FROM links"

DROP_BLANK_LINKS_SQL = ("WITH " + CORPUS_CTE
                        + "SELECT line_id, k::INT AS k, src, dst FROM links WHERE dst <> ''")

COUNT_PAGES_SQL = "WITH " + CORPUS_CTE + "SELECT count(*)::BIGINT AS n_pages FROM names"

BUILD_ADJACENCY_SQL = ("WITH " + CORPUS_CTE + """
SELECT src AS page, list_sort(coalesce(list(dst) FILTER (WHERE dst <> ''), [])) AS outlinks
FROM links GROUP BY src
""")

OUT_DEGREES_SQL = "WITH " + CORPUS_CTE + "SELECT page, deg::BIGINT AS out_degree FROM v"

INIT_RANKS_SQL = ("WITH " + CORPUS_CTE
                  + "SELECT page, 1.0::DOUBLE / (SELECT count(*) FROM names) AS rank FROM v")

IN_DEGREES_SQL = ("WITH " + CORPUS_CTE + """
SELECT dst AS page, count(*)::BIGINT AS in_links, count(DISTINCT src)::BIGINT AS distinct_sources
FROM links WHERE dst <> '' GROUP BY dst
""")

DANGLING_TARGETS_SQL = ("WITH " + CORPUS_CTE + """
SELECT dst AS page, count(*)::BIGINT AS in_links,
       dst IN (SELECT title FROM parsed) AS is_title
FROM links WHERE dst <> '' AND dst NOT IN (SELECT page FROM v) GROUP BY dst
""")

ORPHAN_PAGES_SQL = ("WITH " + CORPUS_CTE + """
SELECT page, deg::BIGINT AS out_degree FROM v
WHERE page NOT IN (SELECT dst FROM links WHERE dst <> '')
""")

SELF_LINKS_SQL = ("WITH " + CORPUS_CTE + """
SELECT src AS page, count(*)::BIGINT AS self_links FROM links
WHERE dst <> '' AND dst = src GROUP BY src
""")

REPEATED_TITLES_SQL = ("WITH " + CORPUS_CTE + """
SELECT title, count(*)::BIGINT AS lines, count(DISTINCT line_id)::BIGINT AS distinct_line_ids,
       sum(len(targets))::BIGINT AS link_occurrences
FROM parsed GROUP BY title HAVING count(*) >= 2
""")

BLANK_LINK_PAGES_SQL = ("WITH " + CORPUS_CTE + """
SELECT src AS page, count(*)::BIGINT AS blank_links FROM links GROUP BY src
HAVING count(*) FILTER (WHERE dst <> '') = 0
""")

PAGE_NAMES_SQL = ("WITH " + CORPUS_CTE + """
SELECT name,
       name IN (SELECT title FROM parsed) AS is_title,
       name IN (SELECT page FROM v) AS is_source,
       name IN (SELECT dst FROM links) AS is_target
FROM names
""")

DISTINCT_EDGES_SQL = ("WITH " + CORPUS_CTE + """
SELECT src, dst, count(*)::BIGINT AS occurrences FROM links WHERE dst <> '' GROUP BY src, dst
""")

NAME_VARIANTS_SQL = ("WITH " + CORPUS_CTE + """,
folded AS (SELECT name, lower(nfc_normalize(name)) AS folded FROM names)
SELECT name, folded, count(*) OVER (PARTITION BY folded)::BIGINT AS variants
FROM folded QUALIFY variants >= 2
""")

DEDUPE_WIKI_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, source_file, fetched_at, line FROM wiki_lines
"""

FILE_STATS_SQL = r"""
SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT line_id)::BIGINT AS distinct_line_ids,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       coalesce(sum(len(list_filter(list_transform(
         regexp_extract_all(coalesce(line, ''), '\[\[[^\n\r\x{85}\x{2028}\x{2029}]*?\]\]', 0),
         lambda x: replace(replace(x, '[[', ''), ']]', '')), lambda x: x <> ''))), 0)::BIGINT
         AS link_occurrences,
       regexp_matches(source_file, '(^|/)[_.][^/]*$') AS skipped
FROM wiki_lines GROUP BY source_file
"""


def read_wiki_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows ``line_id, source_file, line`` (staging files skipped, nulls as '')."""
    return corpus(spark, data_dir)


def extract_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, value``: the untrimmed first title tag of each corpus line."""
    return extract.extract_tag(corpus(spark, data_dir)).select("line_id", "value")


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, title``: the trimmed title of every corpus line ('' when untitled)."""
    return extract.page_titles(corpus(spark, data_dir)).select("line_id", "title")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, k, src, dst``: one row per link occurrence, blank targets included."""
    return extract.extract_links(corpus(spark, data_dir))


def drop_blank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link occurrences whose target is not blank."""
    return extract.drop_blank_links(extract.extract_links(corpus(spark, data_dir)))


def count_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_pages``: exact number of distinct titles and targets."""
    return graph.count_pages(graph.link_counts(corpus(spark, data_dir)))


def build_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, outlinks``: non-blank targets per source page, repeats kept."""
    return graph.build_adjacency(graph.link_counts(corpus(spark, data_dir)))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, out_degree``: non-blank link occurrences per source, at least 1."""
    return graph.out_degrees(graph.link_counts(corpus(spark, data_dir)))


def init_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: every source page at 1/N."""
    c = counts(spark, data_dir)
    return graph.init_ranks(graph.build_adjacency(c), graph.count_pages(c))


def build_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank, outlinks``: the initial graph, saved to a new folder and read back."""
    path = scratch_path(spark, "link-graph")
    graph.build_link_graph(corpus(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_links, distinct_sources`` per linked-to name."""
    return profile.in_degrees(graph.link_counts(corpus(spark, data_dir)))


def dangling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_links, is_title``: targets without links of their own."""
    return profile.dangling_targets(counts(spark, data_dir))


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, out_degree``: source pages that nothing links to."""
    c = counts(spark, data_dir)
    return profile.orphan_pages(c, graph.out_degrees(c))


def self_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, self_links``: how often each page links to itself."""
    return profile.self_links(graph.link_counts(corpus(spark, data_dir)))


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, lines, distinct_line_ids, link_occurrences`` for titles on 2+ lines."""
    return profile.repeated_titles(corpus(spark, data_dir))


def blank_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, blank_links``: sources whose links are all blank."""
    return profile.blank_link_pages(graph.link_counts(corpus(spark, data_dir)))


def page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, is_title, is_source, is_target``: one row per distinct name (N rows)."""
    return graph.page_names(graph.link_counts(corpus(spark, data_dir)))


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, occurrences``: the multigraph collapsed to distinct edges."""
    return profile.distinct_edges(graph.link_counts(corpus(spark, data_dir)))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, folded, variants``: names equal up to case or Unicode composition."""
    return profile.name_variants(graph.page_names(graph.link_counts(corpus(spark, data_dir))))


def dedupe_wiki_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line_id of the raw dump, all files included."""
    return dedupe_lines(wiki_table(spark, data_dir)).select(
        "line_id", "source_file", "fetched_at", "line")


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: rows, distinct lines, null lines, links and whether scans skip it."""
    return profile.file_stats(wiki_table(spark, data_dir)).select(
        "source_file", "rows", "distinct_line_ids", "null_lines", "link_occurrences", "skipped")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the corpus, its link graph and the ten-round ranks."""
    c = counts(spark, data_dir)
    ranks = ranks_of(pagerank_from_counts(spark, c))
    return profile.corpus_stats(corpus(spark, data_dir), c, ranks)



RECIPROCAL_LINKS_SQL = ("WITH " + CORPUS_CTE + """,
e AS (SELECT src, dst, count(*) AS c FROM links WHERE dst <> '' AND dst <> src GROUP BY src, dst)
SELECT a.src AS page_a, a.dst AS page_b, a.c::BIGINT AS a_to_b, b.c::BIGINT AS b_to_a
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
""")


def reciprocal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page_a, page_b, a_to_b, b_to_a``: pairs of pages that link to each other."""
    return profile.reciprocal_links(graph.link_counts(corpus(spark, data_dir)))


def link_changes_between_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, old_links, new_links`` for page pairs whose number of links differs.

    A line that was delivered again is no edit, so each line counts once.
    """
    def links(table: str, old: int, new: int) -> DataFrame:
        lines = dedupe_lines(corpus(spark, data_dir, table))
        return graph.link_counts(lines).where("dst != ''").select(
            "src", "dst", (F.col("c") * old).alias("old_links"), (F.col("c") * new).alias("new_links"))

    both = links("wiki_lines", 1, 0).unionByName(links("later_dump_lines", 0, 1))
    return (both.groupBy("src", "dst").agg(F.sum("old_links").alias("old_links"),
                                           F.sum("new_links").alias("new_links"))
            .where("old_links != new_links"))
