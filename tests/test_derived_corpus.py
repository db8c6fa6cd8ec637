"""Figures of a corpus derived from the orders and lineitem tables, worked out
independently of this library: one line per order, titled by its customer,
linking to pages named after part keys (every tenth name never has a page)."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.graph import count_pages, link_counts
from linkrank.operators.profile import corpus_stats
from linkrank.operators.rank import pagerank_from_counts

# scale: (lines, distinct titles, link occurrences, distinct edges, self links,
#         dangling links, N, ranked pages, ranked pages without inlinks,
#         sum of final ranks, top page, top rank)
EXPECTED = {
    "sf0.001": (1500, 150, 5842, 4399, 32, 843, 214, 147, 15, 79.684542, "Page 0", 1.910232),
    "sf0.01": (15000, 1500, 58943, 57116, 36, 8824, 2141, 1470, 155, 759.394348, "Page 55",
               1.873413),
}

DERIVED_SQL = """
SELECT o_orderkey AS line_id, 'derived/part-0' AS source_file,
       '<title>Page ' || o_custkey || '</title><text>'
         || coalesce(string_agg(link, ' ') WITHIN GROUP (ORDER BY link), '') || '</text>' AS line
FROM orders LEFT JOIN (
  SELECT l_orderkey,
         '[[' || CASE WHEN t % 10 = 9 THEN 'Missing ' ELSE 'Page ' END || t || ']]' AS link
  FROM (SELECT l_orderkey, CAST(floor(l_partkey / l_linenumber) AS BIGINT) AS t FROM lineitem) a
) b ON l_orderkey = o_orderkey AND o_custkey % 50 <> 7
GROUP BY o_orderkey, o_custkey
"""


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_derived_corpus_figures(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    for table in ("orders", "lineitem"):
        spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).createOrReplaceTempView(table)
    corpus = spark.sql(DERIVED_SQL).cache()
    counts = link_counts(corpus).cache()
    state = pagerank_from_counts(spark, counts)
    ranks = state.select("page", F.col("r0").alias("rank")).cache()
    stats = corpus_stats(corpus, counts, ranks).first()
    (lines, titles, links, edges, selfs, dangling, n, ranked, orphans, total, top_page,
     top_rank) = EXPECTED[scale]
    assert (stats.lines, stats.distinct_titles, stats.link_occurrences, stats.distinct_edges,
            stats.self_links, stats.dangling_links, stats.n_pages, stats.ranked_pages,
            stats.ranked_without_inlinks) == (lines, titles, links, edges, selfs, dangling, n,
                                              ranked, orphans)
    assert count_pages(counts).first().n_pages == n
    assert stats.rank_sum == pytest.approx(total, abs=5e-6)
    best = ranks.orderBy(F.desc("rank"), "page").first()
    assert (best.page, round(best.rank, 6)) == (top_page, top_rank)
