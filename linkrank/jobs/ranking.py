"""Reports on the ranking of the corpus's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, ROUNDS
from linkrank.jobs.common import corpus, counts, ranks_of
from linkrank.operators import graph, profile, settled
from linkrank.operators import rank as rk
from linkrank.plans.rank_wiki import rank_wiki_corpus
from linkrank.jobs.corpus import CORPUS_CTE
from linkrank.session import scratch_path, stash

SWEEP_DAMPINGS = (0.5, 0.85, 0.95)

# Ten rounds in DuckDB: a recursive query whose zero-weight self-edges keep
# every page of V present in every round.  Rounds 0..10 for every page.
RANK_ROUNDS_STEPS = """,
n AS (SELECT count(*) AS n FROM names),
outs AS (
  SELECT src, dst, count(*) AS c FROM links WHERE dst <> '' GROUP BY src, dst
  UNION ALL
  SELECT src, '', 1 FROM links GROUP BY src HAVING count(*) FILTER (WHERE dst <> '') = 0
),
x AS (
  SELECT o.src, o.dst, v.deg, o.c::DOUBLE AS weight FROM outs o JOIN v ON o.src = v.page
  WHERE o.dst IN (SELECT page FROM v)
  UNION ALL SELECT page, page, deg, 0 FROM v
),
r(round, page, rank) AS (
  SELECT 0, page, 1::DOUBLE / n FROM v, n
  UNION ALL
  SELECT round + 1, dst, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * sum(rank / deg * weight)
  FROM r JOIN x ON src = page WHERE round < 10 GROUP BY round, dst
)
"""
RANK_BY_ROUND_SQL = "WITH RECURSIVE " + CORPUS_CTE + RANK_ROUNDS_STEPS

PAGERANK_SQL = RANK_BY_ROUND_SQL + "SELECT page, rank FROM r WHERE round = 10"

SORT_RANKS_SQL = RANK_BY_ROUND_SQL + """
SELECT page, rank, row_number() OVER (ORDER BY rank DESC, page)::BIGINT AS position
FROM r WHERE round = 10
"""

TOP_PAGES_SQL = RANK_BY_ROUND_SQL + """
SELECT row_number() OVER (ORDER BY rank DESC, page)::BIGINT AS position, page, rank
FROM r WHERE round = 10 ORDER BY rank DESC, page LIMIT 100
"""

RANK_WIKI_SQL = PAGERANK_SQL

RANK_BY_ROUND_SELECT_SQL = RANK_BY_ROUND_SQL + "SELECT page, round::INT AS round, rank FROM r"

RANK_MASS_BY_ROUND_SQL = RANK_BY_ROUND_SQL + """,
d AS (SELECT a.round, a.page, a.rank, abs(a.rank - b.rank) AS change
      FROM r a LEFT JOIN r b ON a.page = b.page AND b.round = a.round - 1)
SELECT round::INT AS round, count(*)::BIGINT AS pages, sum(rank) AS total,
       max(change) AS max_change
FROM d GROUP BY round
"""

FIRST_ROUND_CTE = ("WITH " + CORPUS_CTE + """,
n AS (SELECT count(*) AS n FROM names),
outs AS (
  SELECT src, dst FROM links WHERE dst <> ''
  UNION ALL
  SELECT src, '' FROM links GROUP BY src HAVING count(*) FILTER (WHERE dst <> '') = 0
),
contrib AS (
  SELECT o.src, o.dst AS page, (1.0::DOUBLE / n) / v.deg AS share
  FROM outs o JOIN v ON o.src = v.page, n
),
sums AS (SELECT page, sum(share) AS mass FROM contrib GROUP BY page),
damped AS (SELECT page, (1 - 0.85::DOUBLE) + 0.85::DOUBLE * mass AS rank FROM sums)
""")

RANK_CONTRIBUTIONS_SQL = FIRST_ROUND_CTE + "SELECT src, page, share FROM contrib"
SUM_CONTRIBUTIONS_SQL = FIRST_ROUND_CTE + "SELECT page, mass FROM sums"
APPLY_DAMPING_SQL = FIRST_ROUND_CTE + "SELECT page, rank FROM damped"
DROP_DANGLING_SQL = FIRST_ROUND_CTE + "SELECT page, rank FROM damped WHERE page IN (SELECT page FROM v)"
UPDATE_RANKS_SQL = FIRST_ROUND_CTE + """
SELECT v.page, coalesce(d.rank, 1 - 0.85::DOUBLE) AS rank,
       list_sort(coalesce((SELECT list(dst) FROM links l WHERE l.src = v.page AND dst <> ''), []))
         AS outlinks
FROM v LEFT JOIN damped d ON d.page = v.page
"""


def _first_round_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_from_counts(counts(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, page, share``: first-round share along every link occurrence."""
    shares = rk.contributions_from_counts(counts(spark, data_dir))
    each = F.explode(F.sequence(F.lit(1), F.col("c")))
    return shares.select("src", "page", "share", each.alias("k")).drop("k")


def _first_round_sums(link_counts: DataFrame) -> DataFrame:
    shares = rk.contributions_from_counts(link_counts)
    return rk.sum_contributions(shares.withColumn("share", F.col("share") * F.col("c")))


def sum_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, mass``: first-round incoming mass per target name."""
    return _first_round_sums(counts(spark, data_dir))


def apply_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: damped first-round ranks of every linked-to name."""
    return rk.apply_damping(_first_round_sums(counts(spark, data_dir)))


def drop_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: first-round ranks of names that are source pages."""
    c = counts(spark, data_dir)
    return rk.drop_dangling(rk.apply_damping(_first_round_sums(c)), rk.out_pairs_from_counts(c)[1])


def update_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank, outlinks``: the graph after one round."""
    g, _ = stash(_first_round_graph(spark, data_dir), "first-round-graph")
    new = rk.drop_dangling(rk.apply_damping(rk.sum_contributions(rk.rank_contributions(g))), g)
    return rk.update_ranks(g, new).select("page", "rank", "outlinks")


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: ten rounds of the damped recurrence over the corpus graph."""
    return ranks_of(rk.pagerank_from_counts(spark, counts(spark, data_dir)))


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank, position``: the ranking, highest first."""
    return rk.sort_ranks(pagerank(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, page, rank``: the hundred highest-ranked pages."""
    return rk.top_ranks(pagerank(spark, data_dir), 100)


def rank_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job over the corpus: ranks written as an ordered text file; returns the ranks."""
    out = scratch_path(spark, "rank-wiki")
    return rank_wiki_corpus(spark, corpus(spark, data_dir), out)


def rank_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, round, rank`` for rounds 0..10."""
    hist = rk.pagerank_from_counts(spark, counts(spark, data_dir), history=True)
    return hist.select("page", F.col("round").cast("int").alias("round"), F.col("r0").alias("rank"))


def rank_mass_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """``round, pages, total, max_change`` per round 0..10."""
    hist, _ = stash(rank_by_round(spark, data_dir), "rank-history")
    prev = hist.select("page", (F.col("round") + 1).alias("round"), F.col("rank").alias("prev"))
    return (hist.join(prev, ["page", "round"], "left")
            .groupBy("round")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total"),
                 F.max(F.abs(F.col("rank") - F.col("prev"))).alias("max_change"))
            .select(F.col("round").cast("int"), "pages", "total", "max_change"))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank``: the fixed point of the round rule (d = 0.85)."""
    return rk.pagerank_until_converged(spark, counts(spark, data_dir), DAMPING)


def personal_ranks(spark: SparkSession, data_dir: str,
                   starts: tuple[str, ...] = ("Glossary of Terms", "Catalogue of Minor Stars")) -> DataFrame:
    """``page, rank``: the pages that matter to a reader who starts from these pages."""
    return settled.personal_ranks(spark, counts(spark, data_dir), starts)


def rank_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, old_rank, rank``: settled ranks of the later dump, continued from saved ones."""
    saved, _ = stash(rk.pagerank_until_converged(spark, counts(spark, data_dir)), "settled-ranks")
    return settled.ranks_after_edits(spark, counts(spark, data_dir, "later_dump_lines"), saved)


def pagerank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, damping, rank``: ten-round ranks for d in 0.5, 0.85, 0.95, in one loop."""
    state = rk.pagerank_from_counts(spark, counts(spark, data_dir), SWEEP_DAMPINGS, ROUNDS)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(d).alias("damping"), F.col(f"r{i}").alias("rank"))
        for i, d in enumerate(SWEEP_DAMPINGS)]))
    return state.select("page", stacked.alias("x")).select("page", "x.damping", "x.rank")


def rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, rank, position, out_degree, in_links, distinct_sources`` per ranked page."""
    c = counts(spark, data_dir)
    ranked = rk.sort_ranks(ranks_of(rk.pagerank_from_counts(spark, c)))
    deg = graph.out_degrees(c)
    ins = profile.in_degrees(c)
    return (ranked.join(deg, "page", "left").join(ins, "page", "left")
            .select("page", "rank", "position", "out_degree",
                    F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links"),
                    F.coalesce("distinct_sources", F.lit(0)).cast("bigint")
                    .alias("distinct_sources")))


RANK_REPORT_SQL = RANK_BY_ROUND_SQL + """,
fin AS (SELECT page, rank, row_number() OVER (ORDER BY rank DESC, page)::BIGINT AS position
        FROM r WHERE round = 10),
ins AS (SELECT dst AS page, count(*) AS in_links, count(DISTINCT src) AS distinct_sources
        FROM links WHERE dst <> '' GROUP BY dst)
SELECT fin.page, fin.rank, fin.position, v.deg::BIGINT AS out_degree,
       coalesce(ins.in_links, 0)::BIGINT AS in_links,
       coalesce(ins.distinct_sources, 0)::BIGINT AS distinct_sources
FROM fin JOIN v ON v.page = fin.page LEFT JOIN ins ON ins.page = fin.page
"""


CATEGORY_RANKS_SQL = RANK_BY_ROUND_SQL + """,
fin AS (SELECT page, rank FROM r WHERE round = 10),
m AS (SELECT DISTINCT dst AS category, src AS page FROM links
      WHERE dst <> '' AND starts_with(dst, 'Category:')),
j AS (SELECT m.category, fin.page, fin.rank FROM m JOIN fin ON fin.page = m.page)
SELECT category, count(*)::BIGINT AS members, sum(rank) AS rank_total,
       arg_max(page, (rank, page)) AS top_page, max(rank) AS top_rank
FROM j GROUP BY category
"""


def category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``category, members, rank_total, top_page, top_rank`` per category target."""
    c = counts(spark, data_dir)
    return profile.category_ranks(c, ranks_of(rk.pagerank_from_counts(spark, c)))


HUB_TITLES = (
    "Index of Subjects", "List of Rivers of Norland", "Glossary of Terms",
    "Timeline of the Vessian Era", "Outline of Ketharic Studies", "List of Settlements in Orvaine",
    "Index of Surnames", "Calendar of Feasts", "Register of Vessels", "Atlas of the Western Shelf",
    "Bestiary of Marrow Fen", "Catalogue of Minor Stars")


def hub_share_by_round(spark: SparkSession, data_dir: str,
                       hubs: tuple[str, ...] = HUB_TITLES) -> DataFrame:
    """``round, hub_rank, total_rank, hub_share``: how much rank the hub pages hold."""
    held = F.when(F.col("page").isin(*hubs), F.col("rank")).otherwise(0.0)
    return (rank_by_round(spark, data_dir).groupBy("round")
            .agg(F.sum(held).alias("hub_rank"), F.sum("rank").alias("total_rank"))
            .withColumn("hub_share", F.col("hub_rank") / F.col("total_rank")))


HUB_SHARE_BY_ROUND_SQL = RANK_BY_ROUND_SQL + f"""
SELECT round::INT AS round, coalesce(sum(rank) FILTER (WHERE page IN {HUB_TITLES}), 0) AS hub_rank,
       sum(rank) AS total_rank, hub_rank / total_rank AS hub_share
FROM r GROUP BY round
"""


def rank_delta_between_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page, old_rank, new_rank, rank_change, position``: how edits moved every page's rank.

    ``position`` orders pages ranked in both dumps by the size of their change.
    """
    old, new = (ranks_of(rk.pagerank_from_counts(spark, counts(spark, data_dir, table)))
                for table in ("wiki_lines", "later_dump_lines"))
    both, _ = stash(old.withColumnRenamed("rank", "old_rank").join(
        new.withColumnRenamed("rank", "new_rank"), "page", "full")
        .withColumn("rank_change", F.col("new_rank") - F.col("old_rank")), "rank-changes")
    placed = rk.with_positions(both.where("rank_change IS NOT NULL"),
                               [F.abs("rank_change").desc(), F.col("page")])
    rest = both.where("rank_change IS NULL").withColumn("position", F.lit(None).cast("bigint"))
    return placed.unionByName(rest).select("page", "old_rank", "new_rank", "rank_change", "position")
