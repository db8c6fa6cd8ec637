"""Estimates against exact answers on the shared tables."""

import math
import os

import pytest

from linkrank.jobs import corpus as cj
from linkrank.jobs import estimates as ej
from linkrank.operators.estimate import heavy_targets


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_page_count_within_two_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = cj.count_pages(spark, data_dir).first().n_pages
    est = ej.approx_page_count(spark, data_dir).first().n_pages_estimate
    assert abs(est - exact) <= 0.02 * exact


def test_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    values = sorted(r.in_links for r in cj.in_degrees(spark, data_dir).collect())
    n = len(values)
    for row in ej.approx_in_degree_quantiles(spark, data_dir).collect():
        target = math.ceil(row.q * n)
        positions = [i + 1 for i, v in enumerate(values) if v == row.in_links]
        assert any(abs(p - target) <= 0.01 * n for p in positions), row


def test_top_targets_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {r.page: r.in_links for r in cj.in_degrees(spark, data_dir).collect()}
    m = sum(exact.values())
    got = {r.page: r.in_links_estimate for r in ej.approx_top_targets(spark, data_dir).collect()}
    for page, count in exact.items():
        if count >= 0.001 * m:
            assert page in got
        if count < 0.0005 * m:
            assert page not in got
    for page, est in got.items():
        assert abs(est - exact[page]) <= 0.0001 * m


def test_heavy_targets_with_skew_over_many_partitions(spark):
    # one value holds a third of the rows, spread over every partition
    rows = [("hub",)] * 3000 + [(f"v{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "dst string").repartition(13)
    got = {r.dst: r.estimate for r in heavy_targets(df, "dst", 0.01, 0.001).collect()}
    assert set(got) == {"hub"} and abs(got["hub"] - 3000) <= 9
