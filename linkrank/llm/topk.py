"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments of which only the mean and the deviation count.
For two vectors, the product of a segment of length n is at most
``n * (mean * mean' + deviation * deviation')``, so the statistics bound the
score from above (the distance from below).  Coarse segments rule out most
candidates, finer ones more, and exact scores are computed for the survivors.
Queries go in tiles; a candidate survives a tile if any of its queries needs it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.session import stash
from linkrank.sources import read_table

#: Segments per vector at each resolution, coarse to fine.
RESOLUTIONS = (4, 16)
#: Candidates and queries compared in one task.
CANDIDATE_ROWS = 20_000
QUERY_ROWS = 5_000
_TILE = 256


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations scaled so that their inner product bounds that of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    root = [np.sqrt(p.shape[1]) for p in parts]
    return np.stack([p.mean(axis=1) * r for p, r in zip(parts, root)]
                    + [p.std(axis=1) * r for p, r in zip(parts, root)], axis=1)


def best_candidates(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                    ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, candidate, score)`` positions of each query's ``k`` best, ties included.

    Vectors hold whole numbers as doubles, so scores are exact.  A query is not
    its own candidate.
    """
    found = []
    levels = [(segment_features(queries, s), segment_features(vectors, s)) for s in RESOLUTIONS]
    slack = 1 + 1e-9 * np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0)
    for first in range(0, len(queries), _TILE):
        rows = slice(first, first + _TILE)
        own = query_ids[rows, None] == ids[None, :]
        bound = levels[0][0][rows] @ levels[0][1].T
        bound[own] = -np.inf
        least = np.full(len(bound), -np.inf)
        if len(ids) > k + 1:
            likely = np.argpartition(-bound, k, axis=1)[:, :k]
            scores = np.einsum("qd,qkd->qk", queries[rows], vectors[likely])
            scores[np.take_along_axis(own, likely, axis=1)] = -np.inf
            least = scores.min(axis=1)
        least = (least - slack)[:, None]
        alive = np.flatnonzero((bound >= least).any(axis=0))
        for left, right in levels[1:]:
            alive = alive[(left[rows] @ right[alive].T >= least).any(axis=0)]
        scores = queries[rows] @ vectors[alive].T
        scores[own[:, alive]] = -np.inf
        last = np.full(len(scores), -np.inf)
        if len(alive) > k:
            last = np.partition(scores, len(alive) - k, axis=1)[:, len(alive) - k]
        q, c = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        score, c = scores[q, c], alive[c]
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[place < k] + first, c[place < k], score[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(k: int):
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return values.reshape(len(table), -1), table["id"].to_numpy()

        if not len(left) or not len(right):
            empty = np.zeros(0, np.int64)
            return pa.table({"query_id": empty, "id": empty, "score": empty})
        (queries, query_ids), (vectors, ids) = matrix(left), matrix(right)
        q, c, score = best_candidates(queries, query_ids, vectors, ids, k)
        return pa.table({"query_id": query_ids[q], "id": ids[c], "score": score.astype(np.int64)})

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` candidates with the largest inner products.

    Both inputs hold ``id`` and ``vector``, an array of whole numbers as
    doubles.  Ties go to the smaller id.  Vectors of different lengths do not
    meet; null, empty and non-finite vectors and null ids take no part.
    Candidates and queries are dealt into blocks, and every pair of blocks is
    searched by one task, so no task grows with the tables.
    """
    finite = ("id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL "
              "AND NOT isnan(x) AND abs(x) < double('infinity'))")
    sides = [stash(df.where(finite).select("id", "vector"), "vectors")[0] for df in (queries, vectors)]
    blocks = [max(1, -(-df.count() // rows)) for df, rows in zip(sides, (QUERY_ROWS, CANDIDATE_ROWS))]

    def dealt(side: int) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.lit(blocks[side])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - side] - 1)))
        rows = sides[side].select("id", "vector", F.size("vector").alias("width"),
                                  own.alias("own"), other.alias("other"))
        q, c = ("own", "other") if side == 0 else ("other", "own")
        return rows.select("id", "vector", "width", F.col(q).alias("q"), F.col(c).alias("c"))

    keys = ("width", "q", "c")
    found = (dealt(0).groupBy(*keys).cogroup(dealt(1).groupBy(*keys))
             .applyInArrow(_search(k), "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector among all other vectors.

    Components are taken as whole 64ths, which makes scores exact.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.when(
            F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double"))).alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 20 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
