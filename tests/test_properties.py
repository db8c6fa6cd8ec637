"""Properties of the ranking that hold for any corpus, checked on generated ones."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.operators.graph import count_pages, link_counts
from linkrank.operators.rank import pagerank_from_counts
from tests.conftest import lines_df

NAMES = ["A", "B", "C", "D", "a", " ", "É", "Z#"]


def _line(title, targets):
    head = "" if title is None else f"<title>{title}</title>"
    return head + " ".join(f"[[{t}]]" for t in targets)


corpora = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(NAMES)),
              st.lists(st.sampled_from(NAMES + ["", "  "]), max_size=4)),
    min_size=0, max_size=8)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _pages_with_links(lines):
    import re
    pages = set()
    for line in lines:
        if re.search(r"\[\[.*?\]\]", line):
            kept = [m for m in re.findall(r"\[\[.*?\]\]", line)
                    if m.replace("[[", "").replace("]]", "")]
            if kept:
                m = re.search(r"<title>(.+?)</title>", line)
                pages.add(m.group(1).strip() if m else "")
    return pages


@SETTINGS
@given(corpora)
def test_ranked_pages_are_the_sources_and_at_least_teleport(spark, corpus):
    lines = [_line(t, ts) for t, ts in corpus]
    state = pagerank_from_counts(spark, link_counts(lines_df(spark, lines)), rounds=3)
    ranks = {r.page: r.r0 for r in state.collect()}
    assert set(ranks) == _pages_with_links(lines)
    assert all(v >= (1 - 0.85) - 1e-15 for v in ranks.values())


@SETTINGS
@given(corpora, st.randoms(use_true_random=False))
def test_line_order_and_partitioning_do_not_matter(spark, corpus, rnd):
    lines = [_line(t, ts) for t, ts in corpus]
    shuffled = lines[:]
    rnd.shuffle(shuffled)
    one = {r.page: r.r0 for r in pagerank_from_counts(
        spark, link_counts(lines_df(spark, lines).coalesce(1)), rounds=4).collect()}
    other = {r.page: r.r0 for r in pagerank_from_counts(
        spark, link_counts(lines_df(spark, shuffled).repartition(5)), rounds=4).collect()}
    assert one.keys() == other.keys()
    assert all(one[p] == pytest.approx(other[p], rel=1e-12) for p in one)


def test_total_follows_recurrence_without_dangling_targets(spark):
    lines = ["<title>A</title>[[B]] [[C]]", "<title>B</title>[[C]]", "<title>C</title>[[A]] [[A]]",
             "<title>D</title>[[A]] [[D]]"]
    hist = pagerank_from_counts(spark, link_counts(lines_df(spark, lines)), history=True)
    totals = {r["round"]: r.total for r in
              hist.groupBy("round").agg(F.sum("r0").alias("total")).collect()}
    n_v = 4
    for k in range(1, 11):
        assert totals[k] == pytest.approx((1 - 0.85) * n_v + 0.85 * totals[k - 1], rel=1e-12)


def test_counts_of_pages(spark):
    lines = ["<title>A</title>[[ ]] [[b]]", "", "<title>B</title>stub", "[[A]]"]
    assert count_pages(link_counts(lines_df(spark, lines))).first().n_pages == 4
