"""Every report with a DuckDB statement must agree with it on the shared tables."""

import os

import pytest

from linkrank.jobs import corpus as cj
from linkrank.jobs import ranking as rj
from linkrank.jobs import streams as sj
from tests.duckdb_compare import assert_same_rows

CASES = {
    "read_wiki_lines": (cj.read_wiki_lines, cj.READ_WIKI_LINES_SQL),
    "extract_tag": (cj.extract_tag, cj.EXTRACT_TAG_SQL),
    "page_titles": (cj.page_titles, cj.PAGE_TITLES_SQL),
    "extract_links": (cj.extract_links, cj.EXTRACT_LINKS_SQL),
    "drop_blank_links": (cj.drop_blank_links, cj.DROP_BLANK_LINKS_SQL),
    "count_pages": (cj.count_pages, cj.COUNT_PAGES_SQL),
    "build_adjacency": (cj.build_adjacency, cj.BUILD_ADJACENCY_SQL),
    "out_degrees": (cj.out_degrees, cj.OUT_DEGREES_SQL),
    "init_ranks": (cj.init_ranks, cj.INIT_RANKS_SQL),
    "in_degrees": (cj.in_degrees, cj.IN_DEGREES_SQL),
    "dangling_targets": (cj.dangling_targets, cj.DANGLING_TARGETS_SQL),
    "orphan_pages": (cj.orphan_pages, cj.ORPHAN_PAGES_SQL),
    "self_links": (cj.self_links, cj.SELF_LINKS_SQL),
    "repeated_titles": (cj.repeated_titles, cj.REPEATED_TITLES_SQL),
    "blank_link_pages": (cj.blank_link_pages, cj.BLANK_LINK_PAGES_SQL),
    "page_names": (cj.page_names, cj.PAGE_NAMES_SQL),
    "distinct_edges": (cj.distinct_edges, cj.DISTINCT_EDGES_SQL),
    "name_variants": (cj.name_variants, cj.NAME_VARIANTS_SQL),
    "dedupe_wiki_lines": (cj.dedupe_wiki_lines, cj.DEDUPE_WIKI_LINES_SQL),
    "file_stats": (cj.file_stats, cj.FILE_STATS_SQL),
    "rank_contributions": (rj.rank_contributions, rj.RANK_CONTRIBUTIONS_SQL),
    "sum_contributions": (rj.sum_contributions, rj.SUM_CONTRIBUTIONS_SQL),
    "apply_damping": (rj.apply_damping, rj.APPLY_DAMPING_SQL),
    "drop_dangling": (rj.drop_dangling, rj.DROP_DANGLING_SQL),
    "update_ranks": (rj.update_ranks, rj.UPDATE_RANKS_SQL),
    "pagerank": (rj.pagerank, rj.PAGERANK_SQL),
    "sort_ranks": (rj.sort_ranks, rj.SORT_RANKS_SQL),
    "rank_wiki": (rj.rank_wiki, rj.RANK_WIKI_SQL),
    "top_pages": (rj.top_pages, rj.TOP_PAGES_SQL),
    "rank_by_round": (rj.rank_by_round, rj.RANK_BY_ROUND_SELECT_SQL),
    "rank_mass_by_round": (rj.rank_mass_by_round, rj.RANK_MASS_BY_ROUND_SQL),
    "rank_report": (rj.rank_report, rj.RANK_REPORT_SQL),
    "stream_extract_links": (sj.stream_extract_links, sj.STREAM_EXTRACT_LINKS_SQL),
    "stream_in_degrees": (sj.stream_in_degrees, sj.STREAM_IN_DEGREES_SQL),
    "stream_page_count": (sj.stream_page_count, sj.STREAM_PAGE_COUNT_SQL),
    "stream_links_per_hour": (sj.stream_links_per_hour, sj.STREAM_LINKS_PER_HOUR_SQL),
    "stream_first_seen_titles": (sj.stream_first_seen_titles, sj.STREAM_FIRST_SEEN_TITLES_SQL),
    "stream_rank_wiki": (sj.stream_rank_wiki, sj.STREAM_RANK_WIKI_SQL),
    "upsert_adjacency": (sj.upsert_adjacency, sj.UPSERT_ADJACENCY_SQL),
    "reciprocal_links": (cj.reciprocal_links, cj.RECIPROCAL_LINKS_SQL),
    "category_ranks": (rj.category_ranks, rj.CATEGORY_RANKS_SQL),
}

SCALES = ("odd", "sf0.01")


def _dir(data_root, scale):
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        # the odd-rows copy sits beside the scale folders
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    return path


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, name, scale):
    fn, sql = CASES[name]
    data_dir = _dir(data_root, scale)
    assert_same_rows(fn(spark, data_dir), data_dir, sql, rel=1e-9)
