"""Ranks of whole tables against the recurrence written out in plain Python."""

import os
from collections import defaultdict

import pytest

from linkrank.jobs import ranking, saved_graph
from linkrank.jobs.common import counts
from linkrank.operators.graph import build_adjacency, count_pages


def next_ranks(ranks, links, d):
    """One round: each page hands its rank on in equal parts, a page without links to ''."""
    mass = defaultdict(float)
    for page, out in links.items():
        for target in out or [""]:
            mass[target] += ranks[page] / len(out or [""])
    return {page: (1 - d) + d * mass[page] for page in links}


def test_sweep_of_damping_factors(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    wiki = counts(spark, data_dir)
    links = {r.page: r.outlinks for r in build_adjacency(wiki).collect()}
    start = 1 / count_pages(wiki).first().n_pages
    rows = ranking.pagerank_sweep(spark, data_dir).collect()
    assert len(rows) == len(links) * 3
    for d in (0.5, 0.85, 0.95):
        want = dict.fromkeys(links, start)
        for _ in range(10):
            want = next_ranks(want, links, d)
        assert {r.page: r["rank"] for r in rows if r.damping == d} == pytest.approx(want, rel=1e-9)


def test_round_on_a_saved_graph(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    saved = spark.read.parquet(f"{data_dir}/graph_checkpoint.parquet").collect()
    links = {r.page: r.outlinks for r in saved}
    want = next_ranks({r.page: r["rank"] for r in saved}, links, 0.85)
    got = saved_graph.rank_round(spark, data_dir).collect()
    assert len(got) == len(saved)
    assert {r.page: r["rank"] for r in got} == pytest.approx(want, rel=1e-9)
    assert {r.page: sorted(r.outlinks) for r in got} == {page: sorted(out) for page, out in links.items()}
    assert {r.page: r.rounds_done for r in got} == {r.page: r.rounds_done + 1 for r in saved}
