"""Settled ranks from other starts: a reader's own pages, or the ranks of an earlier dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING
from linkrank.operators import rank as rk
from linkrank.session import stash


def personal_ranks(spark: SparkSession, counts: DataFrame, starts: Sequence[str],
                   damping: float = DAMPING, tolerance: float = 1e-6) -> DataFrame:
    """``page, rank``: how much rank reaches each page from a reader's start pages.

    Only start pages have rank of their own, 1 - d each; all other rank came
    along links.  Pages that no start leads to have no row.

    Ranks shrink with the distance from the starts, so they are settled relative
    to each page's own rank.
    """
    pairs, vertices, names = rk.with_numbers(*rk.out_pairs_from_counts(counts))
    graph = rk.prepare(spark, pairs, vertices)
    first = [r.page for r in names.where(F.col("name").isin(list(starts))).collect()]
    own = F.when(F.col("page").isin(first), F.lit(rk.teleport(damping))).otherwise(F.lit(0.0))
    state = graph.vertices.select("page", "deg", "fanout", own.alias("r0"))
    settled = rk.settle(graph, state, damping, tolerance, own)
    return rk.with_names(settled.where("rank > 0"), names)


def ranks_after_edits(spark: SparkSession, counts: DataFrame, saved: DataFrame,
                      damping: float = DAMPING, tolerance: float = 1e-6) -> DataFrame:
    """``page, old_rank, rank``: settled ranks of a later dump, found from those of an earlier one.

    ``counts`` are the later dump's links and ``saved`` holds ``page, rank`` as
    ``pagerank_until_converged`` left them.  Pages that kept their surroundings
    start where they will end, so fewer rounds are needed the less was edited.
    The result does not depend on the start: rounds go on until their bound
    holds, however much changed.  A page that is new starts at 1 - d and has no
    ``old_rank``.
    """
    pairs, vertices, names = rk.with_numbers(*rk.out_pairs_from_counts(counts))
    graph = rk.prepare(spark, pairs, vertices)
    known, _ = stash(names.join(saved.select(F.col("page").alias("name"), F.col("rank").alias("old_rank")),
                                "name", "left"), "known-ranks")
    start = F.coalesce("old_rank", F.lit(rk.teleport(damping))).alias("r0")
    state = graph.vertices.join(known.select("page", "old_rank"), "page").select("page", "deg", "fanout", start)
    settled = rk.settle(graph, state, damping, tolerance)
    return known.join(settled, "page").select(F.col("name").alias("page"), "old_rank", "rank")
