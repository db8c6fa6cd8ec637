"""Damped fixed-round PageRank as a Spark loop.

The recurrence, over the source pages V::

    r0(p)   = start rank (1/N for a freshly built graph)
    r'(p)   = (1 - d) + d * sum of r(q) / deg(q) over every occurrence of p in out(q)

``out(q)`` is q's outlink list, or [''] when it is empty; ``deg(q)`` its size.
Rank sent to names outside V is lost and nothing is normalised, so ranks do
not sum to 1 or to |V|.

Plan of one round (edges never move after preparation)::

    state(page, r..)  -- explode salts --> exchange by (src, salt)
        join edges(src, salt, dst, c)     -- edges already partitioned that way
        partial sum by dst --> exchange by dst --> final sum
        vertices(page) left join sums     -- both partitioned by page: no exchange

Preparation collapses repeated links into ``c``, drops targets outside V once
(instead of every round), and splits the edges of very large sources over
several salts so that no task holds a hub's whole out-list.  How far a source is
split depends on its own size alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkrank import DAMPING, ROUNDS
from linkrank.session import (checkpoint_root, fixed_plans, remove_own_path,
                              shuffle_partitions, stash)

# A source is split into parts of at most about so many distinct targets.
MIN_SPLIT = 100_000

# Rounds between reliable checkpoints of the rank state.
CHECKPOINT_EVERY = 5

# Earlier rounds that ``settle`` mixes with the latest one.
MIXED_ROUNDS = 4

# Distinct edges per partition of the loop's static tables (about 100 MB).
EDGES_PER_PARTITION = 1_500_000


@dataclass(frozen=True)
class RankGraph:
    """Loop invariants.

    ``vertices``: ``page, deg, fanout`` (hash-partitioned by page).
    ``edges``: ``src, salt, dst, c`` with dst in V (hash-partitioned by src, salt).
    ``partitions``: the partition count of both, which every round's
    exchanges use.
    """

    vertices: DataFrame
    edges: DataFrame
    partitions: int


def _check_damping(dampings: Sequence[float], rounds: int | None = None) -> None:
    for d in dampings:
        if not 0.0 <= d <= 1.0:
            raise ValueError(f"damping must lie in [0, 1], got {d}")
    if rounds is not None and rounds < 0:
        raise ValueError(f"rounds must be >= 0, got {rounds}")


def teleport(d: float) -> float:
    """The constant term 1 - d in doubles (0.15000000000000002 for 0.85)."""
    return 1.0 - d


# --------------------------------------------------------------------------
# Edge lists: out(q) occurrences aggregated per distinct (src, dst)
# --------------------------------------------------------------------------

def out_pairs_from_counts(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From ``link_counts``: ``pairs(src, dst, c)`` and ``vertices(page, deg)``.

    A source whose links are all blank keeps exactly one edge, to ''.
    """
    occ = counts.where(F.col("dst").isNotNull())
    per_src = occ.groupBy("src").agg(
        F.sum(F.when(F.col("dst") != "", F.col("c")).otherwise(F.lit(0))).alias("links"))
    vertices = per_src.select(F.col("src").alias("page"),
                              F.greatest(F.col("links"), F.lit(1)).cast("bigint").alias("deg"))
    pairs = occ.where(F.col("dst") != "").select("src", "dst", "c").unionByName(
        per_src.where(F.col("links") == 0).select(
            "src", F.lit("").alias("dst"), F.lit(1).cast("bigint").alias("c")))
    return pairs, vertices


def out_list(outlinks: str = "outlinks"):
    """out(q): the outlinks, or [''] when the list is empty."""
    return F.when(F.size(outlinks) == 0, F.array(F.lit(""))).otherwise(F.col(outlinks))


def out_pairs_from_graph(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From a typed graph ``page, outlinks`` (pages unique): pairs and vertices."""
    vertices = graph.select("page", F.size(out_list()).cast("bigint").alias("deg"))
    pairs = (graph.select(F.col("page").alias("src"), F.explode(out_list()).alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")))
    return pairs, vertices


def with_numbers(pairs: DataFrame, vertices: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The same links between numbers instead of names, and ``name, page`` to tell them apart.

    Links to names outside V are dropped.  A run of many rounds then shuffles
    8 bytes for a page instead of its name.
    """
    names, _ = stash(vertices.withColumn("id", F.monotonically_increasing_id()), "rank-numbers")
    ids = names.select(F.col("page").alias("name"), F.col("id").alias("page"))
    inner = (pairs.join(ids.toDF("dst", "to"), "dst").select("src", "to", "c")
             .join(ids.toDF("src", "from"), "src")
             .select(F.col("from").alias("src"), F.col("to").alias("dst"), "c"))
    return stash(inner, "rank-pairs")[0], names.select(F.col("id").alias("page"), "deg"), ids


def with_names(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Ranks of numbered pages under the pages' names."""
    others = [c for c in ranks.columns if c != "page"]
    return names.join(ranks, "page").select(F.col("name").alias("page"), *others)


# --------------------------------------------------------------------------
# Preparation
# --------------------------------------------------------------------------

def materialize_partitioned(df: DataFrame, parts: int, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` and checkpoint it, keeping the partitioning.

    A checkpoint taken from an adaptive plan forgets how its rows are
    partitioned, which would make every later join shuffle the table again.
    The one repartition that feeds the checkpoint is therefore planned
    without adaptive execution; everything that reads it later is adaptive
    as usual and finds the table already partitioned by ``cols``.
    """
    with fixed_plans(df.sparkSession, parts):
        # cached first, so that writing the checkpoint does not recompute it
        cached = df.repartition(parts, *cols).persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out


def loop_partitions(spark: SparkSession, edges: int) -> int:
    """Partitions for the loop's static tables and every round's shuffles.

    At least one per core (bounded by ``spark.sql.shuffle.partitions``), and
    more when the edge count needs it, about ``EDGES_PER_PARTITION`` each.
    """
    base = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    wanted = -(-edges // EDGES_PER_PARTITION)
    return max(1, base, wanted)


def prepare(spark: SparkSession, pairs: DataFrame, vertices: DataFrame,
            min_split: int = MIN_SPLIT) -> RankGraph:
    """Build and materialise the loop invariants (see module docstring).

    Sizes are taken from the pairs before targets outside V are dropped, so
    they bound the restricted sizes from above.  The joins run with adaptive
    execution, which splits the edges of a popular target; only the final
    repartition has a fixed plan.
    """
    checkpoint_root(spark)
    per_src, _ = stash(pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "rank-out-sizes")
    total = per_src.agg(F.sum("n")).first()[0] or 0
    parts = loop_partitions(spark, total)
    hot = (per_src.where(F.col("n") > min_split)
           .select(F.col("src").alias("page"),
                   F.ceil(F.col("n") / F.lit(min_split)).cast("int").alias("fanout")))
    hot, _ = stash(hot, "rank-hot-sources")
    inner = pairs.join(vertices.select(F.col("page").alias("dst")), "dst", "left_semi")
    salt = F.when(F.col("fanout").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("dst"), F.col("fanout")).cast("int"))
    edges, _ = stash(inner.join(hot.withColumnRenamed("page", "src"), "src", "left")
                     .select("src", salt.alias("salt"), "dst", "c"), "rank-edges")
    verts, _ = stash(vertices.join(hot, "page", "left").select(
        "page", "deg", F.coalesce(F.col("fanout"), F.lit(1)).alias("fanout")), "rank-vertices")
    return RankGraph(vertices=materialize_partitioned(verts, parts, "page"),
                     edges=materialize_partitioned(edges, parts, "src", "salt"),
                     partitions=parts)


# --------------------------------------------------------------------------
# Rounds
# --------------------------------------------------------------------------

def rank_columns(n: int) -> list[str]:
    return [f"r{i}" for i in range(n)]


def start_state(graph: RankGraph, start: DataFrame, n_rank: int) -> DataFrame:
    """Attach start ranks ``page, r0..`` to the vertices (pages without one are dropped)."""
    cols = rank_columns(n_rank)
    return (graph.vertices.join(start.select("page", *cols), "page", "inner")
            .select("page", "deg", "fanout", *cols))


def one_round(graph: RankGraph, state: DataFrame, dampings: Sequence[float],
              own: Column | None = None) -> DataFrame:
    """Apply the round rule once for each damping factor, side by side.

    ``own`` is the rank that a page has without any links to it, an expression
    over ``page``; by default 1 - d for every page.
    """
    cols = rank_columns(len(dampings))
    send = state.select(
        F.col("page").alias("src"),
        *[(F.col(r) / F.col("deg")).alias(f"s{i}") for i, r in enumerate(cols)],
        F.explode(F.sequence(F.lit(0), F.col("fanout") - 1)).alias("salt"))
    sums = (graph.edges.join(send.hint("shuffle_hash"), ["src", "salt"])
            .groupBy("dst")
            .agg(*[F.sum(F.col(f"s{i}") * F.col("c")).alias(f"m{i}") for i in range(len(cols))])
            .withColumnRenamed("dst", "page"))
    return graph.vertices.join(sums.hint("shuffle_hash"), "page", "left").select(
        "page", "deg", "fanout",
        *[((F.lit(teleport(d)) if own is None else own)
           + F.lit(d) * F.coalesce(F.col(f"m{i}"), F.lit(0.0))).alias(r)
          for i, (d, r) in enumerate(zip(dampings, cols))])


def iterate(graph: RankGraph, state: DataFrame, dampings: Sequence[float], rounds: int,
            on_round: Callable[[int, DataFrame], DataFrame] | None = None,
            checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Run ``rounds`` synchronous rounds from ``state``; returns the final state.

    Rounds are chained in one plan, which grows linearly (the static tables
    are reused, never the previous ranks twice).  Every ``checkpoint_every``
    rounds, and after the last, the state is written under the session's
    checkpoint folder and read back, which bounds both the plan and the work
    a lost executor can cost.  ``on_round`` may instead replace the state
    after every round k (for example with a saved copy read back).  The
    loop's jobs run with fixed plans (see ``fixed_plans``).
    """
    _check_damping(dampings, rounds)
    spark = graph.edges.sparkSession
    previous: str | None = None
    with fixed_plans(spark, graph.partitions):
        for k in range(1, rounds + 1):
            state = one_round(graph, state, dampings)
            if on_round is not None:
                state = on_round(k, state)
            elif checkpoint_every and (k % checkpoint_every == 0 or k == rounds):
                state, path = stash(state, "rank-state")
                if previous is not None:
                    remove_own_path(spark, previous)
                previous = path
    return state


# --------------------------------------------------------------------------
# Whole runs
# --------------------------------------------------------------------------

def initial_from_counts(spark: SparkSession, counts: DataFrame, n_rank: int = 1,
                        min_split: int = MIN_SPLIT) -> tuple[RankGraph, DataFrame]:
    """Loop invariants and round-0 state (every page at 1/N) from ``link_counts``.

    N enters as a scalar subquery, so the start state is a projection of the
    partitioned vertices and needs no join.
    """
    from linkrank.operators.graph import count_pages

    pairs, vertices = out_pairs_from_counts(counts)
    graph = prepare(spark, pairs, vertices, min_split)
    n = count_pages(counts).select(F.col("n_pages").cast("double")).scalar()
    state = graph.vertices.select(
        "page", "deg", "fanout", *[(F.lit(1.0) / n).alias(r) for r in rank_columns(n_rank)])
    return graph, state


def initial_from_graph(spark: SparkSession, graph_df: DataFrame, n_rank: int = 1,
                       min_split: int = MIN_SPLIT) -> tuple[RankGraph, DataFrame]:
    """Loop invariants and round-0 state from a typed graph ``page, rank, outlinks``."""
    pairs, vertices = out_pairs_from_graph(graph_df)
    graph = prepare(spark, pairs, vertices, min_split)
    start = graph_df.select("page", *[F.col("rank").alias(r) for r in rank_columns(n_rank)])
    return graph, start_state(graph, start, n_rank)


def pagerank_from_counts(spark: SparkSession, counts: DataFrame,
                         dampings: Sequence[float] = (DAMPING,), rounds: int = ROUNDS,
                         history: bool = False, min_split: int = MIN_SPLIT) -> DataFrame:
    """Rank a corpus given its ``link_counts``; start at 1/N.

    Returns the final state (``page, deg, fanout, r0..``), or with
    ``history=True`` a table ``page, round, r0..`` holding rounds 0..rounds.
    """
    _check_damping(dampings, rounds)
    graph, state = initial_from_counts(spark, counts, len(dampings), min_split)
    return _run(graph, state, dampings, rounds, history)


def pagerank_from_graph(spark: SparkSession, graph_df: DataFrame,
                        dampings: Sequence[float] = (DAMPING,), rounds: int = ROUNDS,
                        history: bool = False, min_split: int = MIN_SPLIT) -> DataFrame:
    """Rank a typed graph ``page, rank, outlinks`` (pages unique) from its stored ranks."""
    _check_damping(dampings, rounds)
    graph, state = initial_from_graph(spark, graph_df, len(dampings), min_split)
    return _run(graph, state, dampings, rounds, history)


def _run(graph: RankGraph, state: DataFrame, dampings: Sequence[float], rounds: int,
         history: bool):
    if not history:
        return iterate(graph, state, dampings, rounds)
    cols = rank_columns(len(dampings))
    snapshots = [state.select("page", F.lit(0).alias("round"), *cols)]
    with fixed_plans(graph.edges.sparkSession, graph.partitions):
        for k in range(1, rounds + 1):
            state, _ = stash(one_round(graph, state, dampings), "rank-round")
            snapshots.append(state.select("page", F.lit(k).alias("round"), *cols))
    out = snapshots[0]
    for snap in snapshots[1:]:
        out = out.unionByName(snap)
    return out


def pagerank_until_converged(spark: SparkSession, counts: DataFrame,
                             damping: float = DAMPING, tolerance: float = 1e-6,
                             min_split: int = MIN_SPLIT) -> DataFrame:
    """Iterate the round rule to its fixed point r*, the same on every page within ``tolerance * r*``."""
    from linkrank.operators.graph import count_pages

    pairs, vertices, names = with_numbers(*out_pairs_from_counts(counts))
    graph = prepare(spark, pairs, vertices, min_split)
    n = count_pages(counts).select(F.col("n_pages").cast("double")).scalar()
    state = graph.vertices.select("page", "deg", "fanout", (F.lit(1.0) / n).alias("r0"))
    return with_names(settle(graph, state, damping, tolerance), names)


def settle(graph: RankGraph, state: DataFrame, damping: float, tolerance: float,
           own: Column | None = None) -> DataFrame:
    """``page, rank``: rounds from ``state`` on until every rank is within ``tolerance`` of its fixed point.

    ``own`` as in ``one_round``.  With the round T(x) = own + d P x, the fixed
    point r* is the sum of (d P)^k own over all k.

    Plain rounds shrink the error by d at best, slowest in closed groups of pages
    whose rank never leaks.  So each round starts from a mixture of the latest
    results, weighted so that the changes they came with cancel out as far as
    they can (Anderson acceleration).  Changes are measured as the sum of
    change^2 / rank, which a round shrinks by d at least; as the latest result
    alone is one of the mixtures, mixing cannot keep the ranks from settling.

    When to stop holds for any x, however it was found.  If every page has 1 - d
    of its own and a round changes none by more than ``tolerance * (1 - d)``, the
    changes still to come add up to at most ``tolerance * r*``.  With other
    ``own``, changes count relative to the page's rank, and the error left exceeds
    them by the number of clicks that rank takes to arrive.  That is taken as the
    clicks to the farthest page and ten times 1 / (1 - d) more.
    """
    _check_damping([damping])
    if damping >= 1.0:
        raise ValueError("the fixed point needs damping < 1")
    spark = graph.edges.sparkSession
    size = F.abs("change0") if own is None else F.when(
        F.col("change0") != 0, F.abs("change0") / F.greatest(F.abs("new0"), F.lit(1e-300)))
    rounds, farthest, kept, previous = 0, 0, 0, None
    while True:
        rounds += 1
        new = one_round(graph, state.select("page", "deg", "fanout", "r0"), (damping,), own)
        both = (new.withColumnRenamed("r0", "new0").join(state.drop("deg", "fanout").hint("shuffle_hash"), "page")
                .withColumn("change0", F.col("new0") - F.col("r0")))
        seen = Observation()
        with fixed_plans(spark, graph.partitions):
            after, path = stash(both.observe(
                seen, F.max(size).alias("size"), F.count_if((F.col("r0") == 0) & (F.col("new0") != 0)).alias("reached"),
                *_change_products(kept)), "rank-settle")
        found = seen.get
        if previous is not None:
            remove_own_path(spark, previous)
        previous = path
        farthest = rounds if found["reached"] else farthest
        enough = tolerance * (1.0 - damping) if own is None else tolerance / (farthest + 10 / (1.0 - damping))
        if (found["size"] or 0.0) <= enough:
            return after.select("page", F.col("new0").alias("rank"))
        # one array rather than single numbers, so that Spark can use its compiled code again
        shares = F.lit(np.array(_mixing_shares(found, kept)))
        mixed = F.col("new0")
        for i in range(1, kept + 1):
            mixed = mixed - shares[i - 1] * (F.col("new0") - F.col(f"new{i}"))
        kept = min(kept + 1, MIXED_ROUNDS)
        state = after.select(
            "page", "deg", "fanout", F.when(mixed > 0, mixed).otherwise(F.col("new0")).alias("r0"),
            *[F.col(f"{c}{i - 1}").alias(f"{c}{i}") for i in range(1, kept + 1) for c in ("new", "change")])


def _change_products(kept: int) -> list[Column]:
    """Sums over all pages that tell how the changes of the last ``kept`` rounds differ from the latest one."""
    apart = [F.col("change0")] + [F.col("change0") - F.col(f"change{i}") for i in range(1, kept + 1)]
    return [F.sum(F.when(F.col("new0") > 0, apart[i] * apart[j] / F.col("new0"))).alias(f"p{j}_{i}")
            for i in range(1, kept + 1) for j in range(i + 1)]


def _mixing_shares(products: dict, kept: int) -> list[float]:
    """The share of each earlier round with which the changes cancel out best (least squares)."""
    def product(i: int, j: int) -> float:
        return products[f"p{min(i, j)}_{max(i, j)}"] or 0.0

    if not kept:
        return []
    earlier = range(1, kept + 1)
    return np.linalg.lstsq(np.array([[product(i, j) for j in earlier] for i in earlier]),
                           np.array([product(0, i) for i in earlier]), rcond=1e-12)[0].tolist()


# --------------------------------------------------------------------------
# First-round building blocks, for inspection and for graphs given as lists
# --------------------------------------------------------------------------

def rank_contributions(graph: DataFrame) -> DataFrame:
    """``src, page, share``: rank(q) / deg(q) along every element of out(q)."""
    return graph.select(
        F.col("page").alias("src"),
        F.explode(out_list()).alias("target"),
        (F.col("rank") / F.size(out_list())).alias("share"),
    ).select("src", F.col("target").alias("page"), "share")


def contributions_from_counts(counts: DataFrame) -> DataFrame:
    """``src, page, share, c``: first-round shares per distinct link and its occurrences.

    Works on single edges, so a hub's outlinks never meet in one row.
    """
    from linkrank.operators.graph import count_pages

    pairs, vertices = out_pairs_from_counts(counts)
    start = F.lit(1.0) / count_pages(counts).select(F.col("n_pages").cast("double")).scalar()
    return pairs.join(vertices.withColumnRenamed("page", "src"), "src").select(
        "src", F.col("dst").alias("page"), (start / F.col("deg")).alias("share"), "c")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """``page, mass``: incoming shares summed per target (partial, then final)."""
    return contributions.groupBy("page").agg(F.sum("share").alias("mass"))


def apply_damping(sums: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``page, rank``: (1 - d) + d * mass, for every name that received mass."""
    _check_damping([damping])
    return sums.select("page", (F.lit(teleport(damping)) + F.lit(damping) * F.col("mass"))
                       .alias("rank"))


def drop_dangling(new_ranks: DataFrame, graph: DataFrame) -> DataFrame:
    """Keep the new ranks of names that are pages of ``graph``."""
    return new_ranks.join(graph.select("page"), "page", "left_semi")


def update_ranks(graph: DataFrame, new_ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Merge new ranks into the graph; pages that received nothing take 1 - d."""
    _check_damping([damping])
    return (graph.drop("rank").join(new_ranks.select("page", F.col("rank").alias("_new")),
                                    "page", "left")
            .select("page", F.coalesce(F.col("_new"), F.lit(teleport(damping))).alias("rank"),
                    *[c for c in graph.columns if c not in ("page", "rank")]))


# --------------------------------------------------------------------------
# Ordering
# --------------------------------------------------------------------------

def with_positions(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in a global sort, without one-task windows.

    The rows are range-partitioned and sorted; each row's place is its index
    inside its partition plus the sizes of all earlier partitions.  Only the
    per-partition counts (one row per partition) are combined centrally.
    """
    ordered = df.orderBy(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_row"))
    tagged, _ = stash(tagged, "positions")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
            .drop("_part", "_row", "_off"))


def rank_order() -> tuple:
    """Highest rank first, ties by page ascending (code points)."""
    return (F.col("rank").desc(), F.col("page").asc())


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """``page, rank, position``: highest rank first, ties by page (code points)."""
    return with_positions(ranks.select("page", "rank"), rank_order()).select(
        "page", "rank", "position")


def top_ranks(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages with positions 1..k (a top-k, not a full sort)."""
    top = ranks.select("page", "rank").orderBy(*rank_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*rank_order())).cast("bigint")
                      .alias("position"), "page", "rank")


def pagerank(graph: DataFrame, damping: float = DAMPING, iterations: int = ROUNDS) -> DataFrame:
    """``page, rank``: ``iterations`` synchronous rounds over a typed link graph.

    ``graph`` holds ``page, rank, outlinks`` with unique pages, for example the
    output of ``build_link_graph`` (ranks 1/N) or a saved graph read back.
    """
    state = pagerank_from_graph(graph.sparkSession, graph, (damping,), iterations)
    return state.select("page", F.col("r0").alias("rank"))
