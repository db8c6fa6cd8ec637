"""Pages that the same pages link to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rounds import numbered
from linkrank.session import stash

SIMILAR = 0.5
# Names with at most this many linkers are compared by their sets, others by signatures.
SMALL = 8
BANDS, BAND_ROWS = 32, 3


def _alike(sets: DataFrame) -> DataFrame:
    """``a, b, shared`` for small sets, none missed.

    Sets of two or more that are at least half alike share two linkers, and
    two of these are among the rarest of each set.  So they meet at a pair of
    rare linkers, while pages that only the same index page lists never meet.
    """
    rare = F.slice("linkers", 1, F.size("linkers") - F.ceil(F.size("linkers") * SIMILAR).cast("int") + 2)
    keys = F.transform(F.array(rare), lambda r: F.flatten(F.transform(r, lambda x, i: F.transform(
        F.slice(r, i + 2, F.size(r)), lambda y: F.struct(x.alias("x"), y.alias("y"))))))[0]
    met = sets.select("id", "linkers", F.explode(keys).alias("key"))
    shared = F.size(F.array_intersect("linkers", "others"))
    return (met.withColumnRenamed("id", "a")
            .join(met.select(F.col("id").alias("b"), F.col("linkers").alias("others"), "key"), "key")
            .where("a < b").select("a", "b", shared.cast("bigint").alias("shared"),
                                   (F.size("linkers") + F.size("others")).alias("sizes"))
            .where(F.col("shared") >= SIMILAR * (F.col("sizes") - F.col("shared")))
            .select("a", "b", "shared").distinct())


def _alike_by_signature(links: DataFrame, sizes: DataFrame) -> DataFrame:
    """``a, b, shared`` where one name at least has more than ``SMALL`` linkers.

    Names meet where a band of their MinHash signatures is equal, which all but
    1.4% of pairs do that are just half alike and nearly all that are more so.
    Shared linkers are then counted.
    """
    sizes = sizes.where(F.col("size") > SMALL * SIMILAR)
    least = [F.min(F.xxhash64("linker", F.lit(k))).alias(f"m{k}") for k in range(BANDS * BAND_ROWS)]
    bands = F.array(*[F.xxhash64(F.lit(k), *[f"m{k * BAND_ROWS + r}" for r in range(BAND_ROWS)])
                      for k in range(BANDS)])
    signed = (links.join(sizes, "id", "left_semi").groupBy("id").agg(*least)
              .select("id", F.explode(bands).alias("band")).join(sizes, "id"))
    low, high = F.least("size", "other_size"), F.greatest("size", "other_size")
    met = (signed.withColumnRenamed("id", "a")
           .join(signed.select(F.col("id").alias("b"), F.col("size").alias("other_size"), "band"), "band")
           .where("a < b").where((high > SMALL) & (low >= SIMILAR * high))
           .select("a", "b", (F.col("size") + F.col("other_size")).alias("sizes")).distinct())
    return (met.join(links.withColumnRenamed("id", "a"), "a").join(links.withColumnRenamed("id", "b"), ["b", "linker"])
            .groupBy("a", "b", "sizes").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= SIMILAR * (F.col("sizes") - F.col("shared")))
            .select("a", "b", "shared"))


def similar_pages(counts: DataFrame) -> DataFrame:
    """``page_a, page_b, shared, similarity``: names whose linkers are at least half the same.

    Similarity is the share of linkers that both have among those that either
    has.  Names with a single linker are left out, and so are links from
    untitled lines.
    """
    links, _ = stash(counts.where("dst != '' AND src != ''").select("src", "dst"), "linkers")
    linkers = numbered(links.groupBy("src").count(), "count", "src")
    names = numbered(links.groupBy("dst").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "size", "dst")
    ids, _ = stash(links.join(linkers.select("src", F.col("id").alias("linker")), "src")
                   .join(names.select("dst", "id"), "dst").select("id", "linker"), "linker-ids")
    sizes = names.select("id", "size")
    small = (ids.join(sizes.where(F.col("size") <= SMALL), "id", "left_semi").groupBy("id")
             .agg(F.sort_array(F.collect_list("linker")).alias("linkers")))
    found = _alike(small).unionByName(_alike_by_signature(ids, sizes))
    ends = [names.select(F.col("id").alias(end), F.struct("dst", "size").alias(f"of_{end}")) for end in ("a", "b")]
    return found.join(ends[0], "a").join(ends[1], "b").select(
        F.least("of_a.dst", "of_b.dst").alias("page_a"), F.greatest("of_a.dst", "of_b.dst").alias("page_b"), "shared",
        (F.col("shared") / (F.col("of_a.size") + F.col("of_b.size") - F.col("shared"))).alias("similarity"))
