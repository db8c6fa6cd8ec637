"""Every report on empty tables: no errors, no division by zero, N = 0."""

import os

import pytest

from linkrank.jobs import corpus as cj
from linkrank.jobs import estimates as ej
from linkrank.jobs import navigation as nav
from linkrank.jobs import ranking as rj
from linkrank.jobs import saved_graph as sg
from linkrank.jobs import streams as sj

REPORTS = [
    cj.read_wiki_lines, cj.extract_tag, cj.page_titles, cj.extract_links, cj.drop_blank_links,
    cj.count_pages, cj.build_adjacency, cj.out_degrees, cj.init_ranks, cj.build_link_graph,
    cj.corpus_stats, cj.in_degrees, cj.dangling_targets, cj.orphan_pages, cj.self_links,
    cj.repeated_titles, cj.blank_link_pages, cj.page_names, cj.distinct_edges, cj.name_variants,
    cj.dedupe_wiki_lines, cj.file_stats, cj.reciprocal_links,
    rj.rank_contributions, rj.sum_contributions, rj.apply_damping, rj.drop_dangling,
    rj.update_ranks, rj.pagerank, rj.sort_ranks, rj.rank_wiki, rj.top_pages, rj.rank_by_round,
    rj.rank_mass_by_round, rj.pagerank_converged, rj.pagerank_sweep, rj.rank_report,
    rj.category_ranks,
    sg.read_link_graph, sg.validate_link_graph_lines, sg.export_ranking, sg.rerank_saved_graph,
    sg.rank_round, sg.resume_pagerank, sg.write_ranking, sg.write_link_graph,
    sg.unwritable_names, sg.duplicate_graph_pages,
    ej.approx_page_count, ej.approx_in_degree_quantiles, ej.approx_top_targets,
    sj.stream_extract_links, sj.stream_in_degrees, sj.stream_page_count,
    sj.stream_links_per_hour, sj.stream_first_seen_titles, sj.stream_rank_wiki,
    sj.upsert_adjacency,
    nav.resolve_links, nav.clicks_from_index, nav.search_index,
]
ONE_ROW = {"count_pages", "corpus_stats", "approx_page_count", "stream_page_count",
           "approx_in_degree_quantiles"}


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("wiki_lines", "graph_lines", "graph_checkpoint"):
        df = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
        df.limit(0).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_empty_tables(spark, empty_dir, report):
    rows = report(spark, empty_dir).collect()
    if report.__name__ in ONE_ROW:
        assert len(rows) >= 1
    else:
        assert rows == []
    if report.__name__ in ("count_pages", "stream_page_count"):
        assert rows[0].n_pages == 0
