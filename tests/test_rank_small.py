"""Ranks of small graphs against values worked out by hand (exact fractions)."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import count_pages, link_counts
from linkrank.operators.rank import pagerank_from_counts
from tests.conftest import lines_df

GRAPHS = [
    ("cycle", ["<title>A</title>[[B]]", "<title>B</title>[[C]]", "<title>C</title>[[A]]"], 3,
     {"A": 0.868750397106, "B": 0.868750397106, "C": 0.868750397106}),
    ("chain", ["<title>A</title>[[B]]", "<title>B</title>[[C]]", "<title>C</title>[[D]]"], 4,
     {"C": 0.385875, "B": 0.2775, "A": 0.15}),
    ("mixed", ["<title>A</title>[[B]] [[B]]", "<title>A</title>[[C]] [[X]]",
               "<title>B</title>[[C]] [[S]]", "<title>C</title>[[A]] [[C]]",
               "<title>D</title>[[A]]", "<title>S</title>stub"], 6,
     {"C": 0.771190643755, "A": 0.601684040098, "B": 0.403565081869, "D": 0.15}),
    ("untitled", ["[[A]]", "<title>A</title>[[B]]", "<title>B</title>[[A]]"], 3,
     {"A": 1.237754049166, "B": 1.218497142153, "": 0.15}),
    ("blank_link", ["<title>A</title>[[ ]]", "[[A]]"], 2,
     {"": 0.901562797830, "A": 0.901562797830}),
    ("self_link", ["<title>A</title>[[A]]"], 1, {"A": 1.0}),
    ("blank_line", ["<title>A</title>[[A]]", ""], 2, {"A": 0.901562797830}),
    ("no_links", ["<title>A</title>stub"], 1, {}),
    ("empty", [], 0, {}),
]


@pytest.mark.parametrize("name,lines,n,ranks", GRAPHS, ids=[g[0] for g in GRAPHS])
@pytest.mark.parametrize("min_split", [100_000, 1])
def test_ten_rounds(spark, name, lines, n, ranks, min_split):
    counts = link_counts(lines_df(spark, lines))
    assert count_pages(counts).collect()[0].n_pages == n
    state = pagerank_from_counts(spark, counts, min_split=min_split)
    got = {r.page: r.r0 for r in state.collect()}
    assert got.keys() == ranks.keys()
    for page, want in ranks.items():
        assert got[page] == pytest.approx(want, abs=1e-9)


def test_one_round_mixed(spark):
    lines = GRAPHS[2][1]
    state = pagerank_from_counts(spark, link_counts(lines_df(spark, lines)), rounds=1)
    got = {r.page: r.r0 for r in state.collect()}
    want = {"A": 0.3625, "B": 0.220833333333, "C": 0.327083333333, "D": 0.15}
    assert got == pytest.approx(want, abs=1e-9)
    assert got["D"] == 1 - 0.85


def test_history_and_sweep(spark):
    lines = GRAPHS[2][1]
    counts = link_counts(lines_df(spark, lines))
    hist = pagerank_from_counts(spark, counts, history=True)
    rows = hist.where(F.col("round") == 10).collect()
    assert {r.page: r.r0 for r in rows} == pytest.approx(GRAPHS[2][3], abs=1e-9)
    assert hist.where(F.col("round") == 0).select(F.max("r0")).first()[0] == 1 / 6
    sweep = pagerank_from_counts(spark, counts, dampings=(0.5, 0.85, 0.95))
    assert {r.page: r.r1 for r in sweep.collect()} == pytest.approx(GRAPHS[2][3], abs=1e-9)


def _fixed_point(lines):
    """Brute force: solve r = (1 - d) + d * A r over V with numpy."""
    import numpy as np

    from linkrank.functions.text import LINK_PATTERN
    import re

    def title(line):
        m = re.search(r"<title>(.+?)</title>", line)
        return m.group(1).strip("".join(chr(c) for c in range(33))) if m else ""

    outs = {}
    for line in lines:
        targets = [t.replace("[[", "").replace("]]", "") for t in re.findall(LINK_PATTERN, line)]
        targets = [t.strip("".join(chr(c) for c in range(33))) for t in targets if t]
        if targets:
            outs.setdefault(title(line), []).extend(targets)
    pages = sorted(outs)
    index = {p: i for i, p in enumerate(pages)}
    a = np.zeros((len(pages), len(pages)))
    for q, targets in outs.items():
        kept = [t for t in targets if t] or [""]
        for t in kept:
            if t in index:
                a[index[t], index[q]] += 1.0 / len(kept)
    r = np.linalg.solve(np.eye(len(pages)) - 0.85 * a, np.full(len(pages), 1 - 0.85))
    return dict(zip(pages, r))


CONVERGE = [
    ["<title>A</title>[[B]]", "<title>B</title>[[C]]", "<title>C</title>[[A]]"],
    ["<title>A</title>[[B]] [[B]]", "<title>A</title>[[C]] [[X]]", "<title>B</title>[[C]] [[S]]",
     "<title>C</title>[[A]] [[C]]", "<title>D</title>[[A]]", "<title>S</title>stub"],
    ["<title>A</title>[[A]]", "<title>B</title>[[A]] [[C]]", "<title>C</title>[[ ]]", "[[B]]",
     "<title>D</title>[[E]]", "<title>E</title>[[F]]", "<title>F</title>[[D]] [[D]]"],
]


@pytest.mark.parametrize("lines", CONVERGE)
def test_converged_matches_linear_solve(spark, lines):
    from linkrank.operators.rank import pagerank_until_converged

    want = _fixed_point(lines)
    got = {r.page: r.rank for r in
           pagerank_until_converged(spark, link_counts(lines_df(spark, lines))).collect()}
    assert got.keys() == want.keys()
    for page, value in want.items():
        assert got[page] == pytest.approx(value, rel=1e-6)


def test_split_hot_sources_on_shared_tables(spark, data_root):
    """Forcing every large source onto several salts must not change any rank."""
    import os

    from linkrank.jobs.common import corpus

    data_dir = os.path.join(data_root, "sf0.01")
    counts = link_counts(corpus(spark, data_dir)).cache()
    plain = {r.page: r.r0 for r in pagerank_from_counts(spark, counts).collect()}
    split = {r.page: r.r0 for r in pagerank_from_counts(spark, counts, min_split=3).collect()}
    from linkrank.operators.rank import initial_from_counts

    graph, _ = initial_from_counts(spark, counts, 1, min_split=3)
    assert graph.vertices.where("fanout > 1").count() > 0
    assert graph.edges.select("salt").distinct().count() > 1
    assert plain.keys() == split.keys()
    assert all(split[p] == pytest.approx(plain[p], rel=1e-12) for p in plain)


def test_pagerank_over_built_graph_matches_corpus_path(spark):
    from linkrank.operators.graph import build_link_graph
    from linkrank.operators.rank import pagerank

    lines = GRAPHS[2][1]
    got = {r.page: r.rank for r in pagerank(build_link_graph(lines_df(spark, lines))).collect()}
    assert got == pytest.approx(GRAPHS[2][3], abs=1e-9)
    with pytest.raises(ValueError):
        pagerank(build_link_graph(lines_df(spark, lines)), damping=1.5)
