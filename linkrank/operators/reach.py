"""How far pages are from each other, in clicks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import page_names
from linkrank.operators.seen import MARK_BITS, REACH, SEEN, Seen, add_up, name_mark, news
from linkrank.session import scratch_path, stash


def clicks_from(counts: DataFrame, start: str) -> DataFrame:
    """``name, clicks``: the fewest links to follow from ``start`` to each page name.

    A breadth-first search with one join per click.  The names first reached by
    each click are written to a part of their own under the scratch folder, so
    the plan does not grow with the distance and a lost executor costs one part
    at most.  ``clicks`` is null for names that cannot be reached, which is all
    of them if ``start`` is not a name of the corpus.
    """
    spark = counts.sparkSession
    names = page_names(counts).select("name")
    links = counts.where("dst != '' AND dst != src").select("src", "dst")
    path = scratch_path(spark, "clicks")
    found, clicks = names.where(F.col("name") == start), 0
    while True:
        part = f"{path}/clicks={clicks}"
        found.write.parquet(part)
        latest = spark.read.parquet(part)
        reached = spark.read.parquet(path)
        if latest.isEmpty():
            return names.join(reached, "name", "left").select("name", F.col("clicks").cast("int"))
        found = (links.join(latest, links["src"] == latest["name"], "left_semi")
                 .select(F.col("dst").alias("name")).distinct()
                 .join(reached.select("name"), "name", "left_anti"))
        clicks += 1


def reach_within(counts: DataFrame, clicks: int = 3, lg_k: int = 12, most_hubs: int = 256) -> DataFrame:
    """``page, clicks, reach``: about how many names lie within 1, 2, ... clicks of each page.

    The page itself counts.  What a page reaches with one more click is the
    union of what the pages it links to reach, so sketches of distinct names are
    handed back along the links instead of the names.  A sketch takes at most
    2 ** ``lg_k`` bytes, and its standard error is 1.04 / sqrt(2 ** ``lg_k``): 1.6%.

    Most sketches are nearly those of the pages with the most links.  Every task
    knows the sketches of up to ``most_hubs`` such hubs, so a link to one carries
    its number only, and the other links of a page carry only what its largest hub
    does not see.  Pages without a hub are sent whole sketches.
    """
    spark = counts.sparkSession
    links = counts.where("dst != ''").select("src", "dst")
    sizes, _ = stash(links.groupBy("src").agg(F.count(F.lit(1)).alias("size")), "link-sizes")
    largest = sizes.where(F.col("size") >= 1 << (lg_k - 2)).orderBy(F.desc("size"), "src").limit(most_hubs)
    numbers = {row["src"]: number for number, row in enumerate(largest.collect(), 1)}
    hubs = F.broadcast(spark.createDataFrame(list(numbers.items()), "dst string, hub int"))

    to_hubs, _ = stash(links.where("dst != src").join(hubs, "dst").select("src", "hub"), "hub-links")
    near = (to_hubs.unionByName(hubs.withColumnRenamed("dst", "src"))
            .groupBy("src").agg(F.min("hub").alias("near")))
    others = (links.where("dst != src").join(hubs, "dst", "left_anti")
              .join(sizes.select(F.col("src").alias("dst")), "dst", "left_semi")
              .join(near, "src", "left").select("src", "dst", F.coalesce("near", F.lit(0)).alias("hub")))
    others, _ = stash(others, "clickable")

    path = scratch_path(spark, "reach")
    before = now = np.zeros((len(numbers) + 1, 1 << lg_k), np.uint8)
    found = direct_links(links, sizes, lg_k)
    for click in range(1, clicks + 1):
        part = f"{path}/clicks={click}"
        found.mapInArrow(add_up(lg_k, before, now, click == clicks), REACH).write.parquet(part)
        if click == clicks:
            break
        state = spark.read.parquet(part).drop("reach")
        before, now = now, hub_registers(state.join(hubs.withColumnRenamed("dst", "src"), "src"), now, lg_k)
        sent = (others.join(state.withColumnRenamed("src", "dst"), "dst")
                .select("src", "hub", "earlier", "marks", "registers")
                .mapInArrow(news(lg_k, before, now), SEEN))
        found = (sent.unionByName(state.withColumn("hub", F.lit(0)))
                 .unionByName(to_hubs.select("src", "hub", F.lit(0).alias("earlier"),
                                             F.expr("cast(array() as array<int>)").alias("marks"),
                                             F.expr("cast(null as binary)").alias("registers")))
                 .repartition("src").sortWithinPartitions("src"))
    return spark.read.parquet(path).select(
        F.col("src").alias("page"), F.col("clicks").cast("int").alias("clicks"), "reach")


def direct_links(links: DataFrame, sizes: DataFrame, lg_k: int) -> DataFrame:
    """Rows of ``SEEN``, one a page: the marks of the page and the names it links to.

    Of pages with very many links only the highest mark of each register is kept.
    """
    many = F.broadcast(sizes.where(F.col("size") >= 2 << lg_k).select("src"))
    marked = links.select("src", name_mark("dst").alias("mark"))
    highest = (marked.join(many, "src", "left_semi")
               .groupBy("src", F.shiftright("mark", MARK_BITS - lg_k).alias("register"))
               .agg(F.max_by("mark", F.col("mark").bitwiseAND(31)).alias("mark")))
    return (marked.join(many, "src", "left_anti").unionByName(highest.select("src", "mark"))
            .groupBy("src").agg(F.collect_list("mark").alias("marks"))
            .select("src", F.lit(0).alias("hub"), F.lit(0).alias("earlier"),
                    F.array_append("marks", name_mark("src")).alias("marks"),
                    F.expr("cast(null as binary)").alias("registers")))


def hub_registers(state: DataFrame, before: np.ndarray, lg_k: int) -> np.ndarray:
    """The registers of each hub, by its number; ``state`` holds one row a hub."""
    now = np.zeros_like(before)
    for row in state.collect():
        seen = Seen(lg_k)
        seen.add_registers(before[row["earlier"]])
        seen.add(np.array(row["marks"], np.int32))
        if row["registers"] is not None:
            seen.add_registers(np.frombuffer(row["registers"], np.uint8))
        now[row["hub"]] = seen.registers
    return now
