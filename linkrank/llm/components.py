"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import remove_own_path, stash


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of every node under the smallest node seen from there.

    With ``larger``, only a node's larger neighbours move; otherwise the node
    and its smaller neighbours do.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``.

    ``component`` is the smallest node reachable.  Alternates large-star and
    small-star steps until the graph is a set of stars; each pass is written to
    the shared scratch folder, so neither the plan nor the work lost with an
    executor grows.
    """
    current, path = stash(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a != b").distinct(), "edges")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                            ).first()
        if state == before or state[0] == 0:
            break
        before = state
        following, next_path = stash(_stars(_stars(current, True), False), "edges")
        remove_own_path(edges.sparkSession, path)
        current, path = following, next_path
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
