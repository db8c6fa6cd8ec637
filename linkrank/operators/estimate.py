"""Fast estimates for large corpora.

* ``approx_page_count``: HyperLogLog++ over every title and target; partial
  sketches merge, so nothing but the sketches is shuffled.
* ``approx_quantiles``: Greenwald-Khanna style ``percentile_approx``.
* ``heavy_targets``: frequent targets from a frequent-items sketch, in one pass.
  Every partition keeps a sketch of bounded size and only these are merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.extract import parse_lines


def corpus_names(corpus: DataFrame) -> DataFrame:
    """``name``: every title and every link target of every line, repeats kept."""
    parsed = parse_lines(corpus)
    return parsed.select(F.explode(F.concat(F.array("title"), F.col("targets"))).alias("name"))


def approx_page_count(corpus: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``n_pages_estimate``: estimated distinct titles and targets.

    ``rsd`` is the relative standard deviation of the sketch; the default keeps
    a 2% error beyond four standard deviations.
    """
    return corpus_names(corpus).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("n_pages_estimate"))


def approx_quantiles(values: DataFrame, col: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``q, <col>``: one row per requested quantile (rank error about 1/accuracy).

    With no values at all every quantile is null.
    """
    est = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("v"))
    return est.select(F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("i", "q"), "v") \
        .select("q", F.get(F.col("v"), F.col("i")).alias(col))


def heavy_targets(values: DataFrame, col: str, support: float = 0.001,
                  epsilon: float = 0.0001) -> DataFrame:
    """``<col>, estimate`` for every value holding at least ``support`` of the rows.

    Estimates are within ``epsilon`` of the rows of the true count, so values
    below ``support - 2 * epsilon`` never appear.  Nulls do not count.
    """
    if not 0 < 2 * epsilon < support:
        raise ValueError("need 0 < 2 * epsilon < support")
    most = math.ceil(1 / (support - 2 * epsilon))  # so many values can reach the threshold
    tracked = max(most, math.ceil(4 / epsilon))  # the sketch errs by less than 3 / tracked
    found = values.select(F.col(col).alias("value")).where("value IS NOT NULL").agg(
        F.count(F.lit(1)).alias("m"), F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"))
    return (found.select("m", F.inline("top").alias(col, "estimate"))
            .where(F.col("estimate") >= F.lit(support - epsilon) * F.col("m"))
            .select(col, "estimate"))
