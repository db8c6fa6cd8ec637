"""Link analysis on Spark.

Reads wiki-style pages (one page per line, ``<title>T</title>`` plus
``[[target]]`` links), turns them into a directed link multigraph, scores
the pages with damped fixed-round PageRank and writes them in rank order.

Every stage is a DataFrame operator built from Spark's own functions, so the
same plan runs on a laptop or on a cluster:

* ``linkrank.sources``   -- corpus scans and saved link-graph readers
* ``linkrank.functions`` -- column expressions (tags, links, trimming, doubles)
* ``linkrank.operators`` -- extraction, graph building, ranking, profiles
* ``linkrank.sinks``     -- text layouts for link graphs and rankings
* ``linkrank.plans``     -- whole jobs: rank a wiki, resume, re-rank saved graphs
* ``linkrank.streaming`` -- incremental versions over arriving dump lines
* ``linkrank.jobs``      -- ready-made reports over a folder of parquet tables
"""

DAMPING = 0.85
ROUNDS = 10

__all__ = ["DAMPING", "ROUNDS"]
