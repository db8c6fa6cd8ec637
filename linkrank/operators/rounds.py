"""Helpers of the graph searches that repeat one step until nothing moves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import remove_own_path, stash


def numbered(names: DataFrame, *order) -> DataFrame:
    """``names`` with an ``id`` that ascends in the given order; written once, so that ids stay.

    Later steps then shuffle 8 bytes for a name, and compare ids instead of the order's columns.
    """
    return stash(names.orderBy(*order).withColumn("id", F.monotonically_increasing_id()), "numbered")[0]


def until_settled(state: DataFrame, step: Callable[[DataFrame], DataFrame], label: str) -> DataFrame:
    """Apply ``step`` until no row of its result has ``moved`` set.

    Each result is written under the checkpoint folder and its predecessor
    removed: plans stay short and a lost executor costs one step at most.
    """
    state, path = stash(state, label)
    while True:
        seen = Observation()
        after, after_path = stash(step(state).observe(seen, F.count_if("moved").alias("moved")), label)
        remove_own_path(state.sparkSession, path)
        state, path = after, after_path
        if not seen.get["moved"]:
            return state
