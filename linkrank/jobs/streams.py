"""Streaming reports: each runs its query over the dump table as it stands
(every file available now), waits for it to finish and returns the result
its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.corpus import ARRIVED_CORPUS_CTE
from linkrank.jobs.ranking import RANK_ROUNDS_STEPS
from linkrank.session import default_state_partitions, scratch_path
from linkrank.streaming import jobs as sj
from linkrank.streaming.sources import wiki_line_stream

# A pattern, so that the stream finds the table whether it is one file or a folder of parts.
DUMP_PATTERN = "wiki_lines.parque[t]"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return wiki_line_stream(spark, f"{data_dir.rstrip('/')}/{DUMP_PATTERN}")


def _run(query) -> None:
    query.awaitTermination()


def stream_extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, k, src, dst`` appended per arriving line, each line once."""
    table, ck = scratch_path(spark, "stream-links"), scratch_path(spark, "stream-links-ck")
    _run(sj.start_extract_links(_lines(spark, data_dir), table, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_extract_links(spark, table)


def stream_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, in_links, distinct_sources`` kept current as lines arrive."""
    table, ck = scratch_path(spark, "stream-indeg"), scratch_path(spark, "stream-indeg-ck")
    _run(sj.start_in_degrees(_lines(spark, data_dir), table, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_in_degrees(spark, table)


def stream_page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_pages`` kept exact as lines arrive."""
    table, ck = scratch_path(spark, "stream-n"), scratch_path(spark, "stream-n-ck")
    _run(sj.start_page_count(_lines(spark, data_dir), table, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_page_count(spark, table)


def stream_links_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_start, window_end, lines, links`` per fetch hour, late rows included."""
    table, ck = scratch_path(spark, "stream-hourly"), scratch_path(spark, "stream-hourly-ck")
    _run(sj.start_links_per_hour(_lines(spark, data_dir), table, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_links_per_hour(spark, table, ck)


def stream_first_seen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, first_seen, lines`` per title of the arriving dump."""
    table, ck = scratch_path(spark, "stream-titles"), scratch_path(spark, "stream-titles-ck")
    _run(sj.start_first_seen_titles(_lines(spark, data_dir), table, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_first_seen_titles(spark, table)


def stream_rank_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: the ranking published after the last batch."""
    folder, ck = scratch_path(spark, "stream-rank"), scratch_path(spark, "stream-rank-ck")
    _run(sj.start_rank_wiki(_lines(spark, data_dir), folder, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_rank_wiki(spark, folder)


def upsert_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, outlinks, out_degree``: the stored graph after all batches merged."""
    folder, ck = scratch_path(spark, "stream-adj"), scratch_path(spark, "stream-adj-ck")
    _run(sj.start_upsert_adjacency(_lines(spark, data_dir), folder, ck, available_now=True,
                         state_partitions=default_state_partitions(spark)))
    return sj.read_adjacency(spark, folder)


# DuckDB statements of the final results: the batch rules over the dump with
# every redelivered copy dropped.
STREAM_EXTRACT_LINKS_SQL = ("WITH " + ARRIVED_CORPUS_CTE
                            + "SELECT line_id, k::INT AS k, src, dst FROM links")

STREAM_IN_DEGREES_SQL = ("WITH " + ARRIVED_CORPUS_CTE + """
SELECT dst AS page, count(*)::BIGINT AS in_links, count(DISTINCT src)::BIGINT AS distinct_sources
FROM links WHERE dst <> '' GROUP BY dst
""")

STREAM_PAGE_COUNT_SQL = ("WITH " + ARRIVED_CORPUS_CTE
                         + "SELECT count(*)::BIGINT AS n_pages FROM names")

STREAM_LINKS_PER_HOUR_SQL = ("WITH " + ARRIVED_CORPUS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at::TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS lines,
       sum(len(list_filter(targets, lambda x: x <> '')))::BIGINT AS links
FROM parsed WHERE fetched_at IS NOT NULL GROUP BY 1, 2
""")

STREAM_FIRST_SEEN_TITLES_SQL = ("WITH " + ARRIVED_CORPUS_CTE + """
SELECT title, min(fetched_at) AS first_seen, count(*)::BIGINT AS lines FROM parsed GROUP BY title
""")

STREAM_RANK_WIKI_SQL = ("WITH RECURSIVE " + ARRIVED_CORPUS_CTE + RANK_ROUNDS_STEPS
                        + "SELECT page, rank FROM r WHERE round = 10")

UPSERT_ADJACENCY_SQL = ("WITH " + ARRIVED_CORPUS_CTE + """
SELECT src AS page, coalesce(list(dst) FILTER (WHERE dst <> ''), []) AS outlinks,
       greatest(count(*) FILTER (WHERE dst <> ''), 1)::BIGINT AS out_degree
FROM links GROUP BY src
""")
