"""How tightly the surroundings of each name are linked, whichever way the links point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rounds import numbered, until_settled
from linkrank.session import stash


def neighbour_pairs(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``name, neighbours, id`` and, once for each two neighbours, ``low, high``.

    Ids ascend with the number of neighbours, so ``low`` is never the one that has more.
    """
    pairs, _ = stash(counts.where("dst != '' AND dst != src")
                     .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct(),
                     "neighbours")
    names = numbered(pairs.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name")
                     .agg(F.count(F.lit(1)).alias("neighbours")), "neighbours", "name")
    ends = (pairs.join(names.select(F.col("name").alias("a"), F.col("id").alias("i")), "a")
            .join(names.select(F.col("name").alias("b"), F.col("id").alias("j")), "b"))
    return names, stash(ends.select(F.least("i", "j").alias("low"), F.greatest("i", "j").alias("high")),
                        "neighbour-ids")[0]


def link_triangles(counts: DataFrame) -> DataFrame:
    """``name, neighbours, triangles, clustering`` for every name with a neighbour.

    Each triangle is looked for from its least linked corner only.  With m pairs
    of neighbours, no name has more than sqrt(2 m) neighbours above itself, so
    a hub does not have to try all pairs of the pages around it.
    """
    names, pairs = neighbour_pairs(counts)
    above = pairs.select("low", F.col("high").alias("top"))
    corners = (pairs.join(above, "low").where("high < top")
               .join(pairs.select(F.col("low").alias("high"), F.col("high").alias("top")), ["high", "top"])
               .select(F.explode(F.array("low", "high", "top")).alias("id"))
               .groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    n, found = F.col("neighbours"), F.coalesce("n", F.lit(0).cast("bigint"))
    return names.join(corners, "id", "left").select(
        "name", "neighbours", found.alias("triangles"),
        F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering"))


def core_pages(counts: DataFrame) -> DataFrame:
    """``name, core, in_core``: the densest part of the wiki that each name belongs to.

    ``core`` is the largest k for which the name is one of a set of names that
    all have k neighbours in the set.  Starting from its number of neighbours,
    each name lowers its value to the largest k that k neighbours reach as well,
    until no value moves; that gives the same values as peeling off the least
    linked names one after another.  A turn only asks the names of which a
    neighbour has just fallen below their value; the others would not move.
    What a hub's neighbours say is counted per value before it is shuffled.

    Names with a single neighbour have core 1 and hold nobody in a denser part,
    so they take no part in the search.
    """
    names, pairs = neighbour_pairs(counts)
    first = names.where("neighbours > 1").agg(F.min("id")).scalar()
    links, _ = stash(pairs.where(F.col("low") >= first)
                     .select(F.explode(F.array(F.struct(F.col("low").alias("id"), F.col("high").alias("by")),
                                               F.struct(F.col("high").alias("id"), F.col("low").alias("by"))))
                             .alias("l")).select("l.*"), "neighbour-links")

    def lower(total_and_best, said):
        total = total_and_best["total"] + said["n"]
        return F.struct(total.alias("total"),
                        F.greatest(total_and_best["best"], F.least(said["value"], total)).alias("best"))

    def step(state: DataFrame) -> DataFrame:
        """One turn.  The few names it is about are written first: Spark then sees that they are
        few and sends them to the links, instead of shuffling all links."""
        fell, _ = stash(state.where("moved").select(F.col("id").alias("by"), F.col("core").alias("now"), "before"),
                        "cores-fell")
        asked, _ = stash(links.join(fell, "by").join(state.select("id", "core"), "id")
                         .where("now < core AND core <= before").select("id").distinct(), "cores-asked")
        said = (links.join(asked, "id").join(state.select(F.col("id").alias("by"), F.col("core").alias("value")), "by")
                .groupBy("id", "value").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("value", "n")), asc=False).alias("said")))
        zero = F.lit(0).cast("bigint")
        best = F.aggregate("said", F.struct(zero.alias("total"), zero.alias("best")), lower, lambda s: s["best"])
        core = F.coalesce("best", "core")
        return (state.select("id", "core").join(said.select("id", best.alias("best")), "id", "left")
                .select("id", core.alias("core"), F.col("core").alias("before"), (core < F.col("core")).alias("moved")))

    every = links.groupBy("id").agg(F.count(F.lit(1)).alias("core"))
    cores = until_settled(every.select("id", "core", F.lit(2 ** 63 - 1).alias("before"), F.lit(True).alias("moved")),
                          step, "cores")
    found, _ = stash(names.join(cores.select("id", "core"), "id", "left")
                     .select("name", F.coalesce("core", F.lit(1)).cast("int").alias("core")), "core-pages")
    highest = found.agg(F.max("core")).scalar()
    return found.select("name", "core", (F.col("core") == highest).alias("in_core"))
