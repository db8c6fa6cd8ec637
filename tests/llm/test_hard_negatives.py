"""Hard negatives against a search of all pairs.  All vectors are made up for these tests."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkrank.llm import hard_negatives as hn


def brute(rows, anchors):
    """``anchor, positive, rank, negative, scores`` by comparing every pair."""
    rows = [(i, label, np.array(v)) for i, label, v in rows
            if i is not None and label is not None and v and None not in v and np.isfinite(v).all()]
    out = set()
    for i, label, v in rows:
        if not anchors(i):
            continue
        scored = sorted((-int(v @ w), j, other == label) for j, other, w in rows if j != i)
        for p, positive, _ in [x for x in scored if x[2]][:5]:
            fit = [x for x in scored if not x[2] and 50 * -p <= 100 * -x[0] <= 95 * -p][:3]
            out |= {(i, positive, r + 1, j, -p, -s) for r, (s, j, _) in enumerate(fit)}
    return out


@pytest.fixture
def small_parts(monkeypatch):
    """Several blocks, passes and tiles even for few rows."""
    for name, value in {"BLOCK_ROWS": 16, "ANCHORS": 20, "_TILE": 7, "_RANGES": 2}.items():
        monkeypatch.setattr(hn, name, value)


def test_equals_brute_force_with_ties_and_odd_rows(spark, small_parts):
    draw = np.random.default_rng(4)
    rows = [(int(i), int(draw.integers(3)), [float(x) for x in draw.integers(-3, 9, 5)]) for i in range(300)]
    rows += [(500 + i, i % 2, [5.0] * 5) for i in range(40)]
    rows += [(600, None, [1.0] * 5), (None, 1, [9.0] * 5), (602, 1, None), (603, 1, []), (604, 1, [1.0, None]),
             (605, 1, [float("nan")] * 5), (606, 1, [float("inf")] * 5), (607, 1, [0.0] * 5), (610, 9, [8.0] * 5)]
    frame = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                                  "id bigint, label int, vector array<double>, window int").repartition(3)
    got = [tuple(r) for r in hn.mine_hard_negatives(frame, F.col("id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, lambda i: i % 5 == 0)


def test_embeddings_table(spark, data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "embeddings.parquet")).to_pylist()
    rows = [(r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"],
             np.floor(np.array(r["embedding"], np.float64) * 256).tolist()) for r in table]
    got = {tuple(r) for r in hn.hard_negatives(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert got and got == brute(rows, lambda i: i % 50 == 0)


def test_clustered_blocks_are_left_unread():
    """Bounds rule out blocks of far clusters and never one that holds a fitting row."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(50, 8)) * 100
    blocks = [np.round(c + draw.normal(size=(30, 8))) for c in centres]
    anchors = np.array([b[0] for b in blocks])
    every = np.arange(50)
    least = (anchors * anchors).sum(axis=1) * 0.9
    w = hn.Windows(every, every, anchors, every, least, np.full(50, np.inf), True, 3)
    low, high = (np.array([f(b, axis=0) for b in blocks]) for f in (np.min, np.max))
    reached = w.reach(low, high, slice(0, 50), least)
    fits = np.array([[(b @ a >= n).any() for b in blocks] for a, n in zip(anchors, least)])
    assert not (fits & ~reached).any() and reached.mean() < 0.3


def test_curve_visits_each_cell_next_to_the_last():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hn.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_repeated_ids_and_empty_tables(spark):
    schema = "id bigint, label int, vector array<double>"
    rows = [(5, 1, [2.0]), (5, 1, [2.0]), (6, 1, [2.0]), (7, 2, [1.0])]
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 5)
    assert [tuple(r) for r in got.collect()] == [(5, 6, 1, 7, 4, 2)] * 2
    assert hn.mine_hard_negatives(spark.createDataFrame([], schema), F.col("id") == 5).count() == 0
    assert hn.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("id") == 1).count() == 0
