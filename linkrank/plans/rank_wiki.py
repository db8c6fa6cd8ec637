"""The ranking jobs.

``rank_wiki``        wiki dump -> link graph -> ten rounds -> ranking file
``resume_pagerank``  finish an interrupted run from its typed checkpoint
``rerank_saved_graph`` ten rounds from a graph saved in the text layout
``export_ranking``   a saved text-layout graph straight to a ranking file

Saved state lives in a work folder: the links once, and the ranks after every
round in ``round=k`` sub-folders.  A round's folder is the next round's input,
so the files both cut the plan's lineage and let a stopped run pick up where it
left off.  A half-written folder is passed over; its round is written again
beside it.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, ROUNDS
from linkrank.operators import rank as rk
from linkrank.operators.graph import count_links, link_counts
from linkrank.plans.storage import free_round_path, require_absent, round_path, saved_rounds
from linkrank.sinks import link_graph_lines, write_ranking
from linkrank.sinks.text import ranking_lines, write_ordered_text
from linkrank.session import scratch_path, stash
from linkrank.sources import parse_link_graph_lines, read_wiki_dump, read_wiki_lines


def _saving(spark: SparkSession, base: str, first_round: int = 0):
    """``on_round`` hook: write the state of round k and continue from the files."""

    def save(k: int, state: DataFrame) -> DataFrame:
        path = free_round_path(spark, base, first_round + k)
        state.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    return save


def rank_wiki_corpus(spark: SparkSession, corpus: DataFrame, output_path: str,
                     work_dir: str | None = None, damping: float = DAMPING,
                     rounds: int = ROUNDS) -> DataFrame:
    """Rank a corpus (rows with a ``line`` column) and write the ranking file.

    ``work_dir`` (default: a new folder under the checkpoint folder) receives
    ``links/`` after the build and ``ranks/round=k`` after every round.  If an
    earlier run was stopped there, this one continues from the last round it
    saved and does not read the corpus again.  The folder of a run with another
    damping factor or other input files is refused.  A corpus whose rows hold
    ``title`` and ``links`` instead of a ``line`` is taken as pages already read.
    Returns ``page, rank``.
    """
    require_absent(spark, output_path)
    work = work_dir or scratch_path(spark, "rank-wiki-work")
    links = f"{work}/links"
    _claim(spark, work, {"damping": damping, "inputs": _digest(corpus.inputFiles())})
    if not saved_rounds(spark, links):
        counted = count_links(corpus, "links") if "links" in corpus.columns else link_counts(corpus)
        counted.write.parquet(free_round_path(spark, links, 0))
    graph, state = rk.initial_from_counts(spark, spark.read.parquet(saved_rounds(spark, links)[0]), 1)
    done, state = _last_saved(spark, graph, f"{work}/ranks", state)
    save = _saving(spark, f"{work}/ranks", done)
    if done == 0 and not saved_rounds(spark, f"{work}/ranks"):
        state = save(0, state)
    final = rk.iterate(graph, state, (damping,), max(0, rounds - done), on_round=save)
    ranks = final.select("page", F.col("r0").alias("rank"))
    write_ranking(ranks, output_path)
    return ranks


def _digest(files: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def _claim(spark: SparkSession, work: str, run: dict) -> None:
    """Note in a work folder which run it serves, or check that it serves this one."""
    path, facts = f"{work}/run", json.dumps(run)
    saved = saved_rounds(spark, path)
    if saved:
        begun = "".join(r.value for r in spark.read.text(saved[0], wholetext=True).collect()).strip()
        if begun != facts:
            raise ValueError(f"{work} belongs to a run with other inputs or settings: {begun}, not {facts}")
    elif saved_rounds(spark, f"{work}/links"):
        raise ValueError(f"{work} holds links but does not say which run they belong to")
    else:
        spark.createDataFrame([(facts,)], "value string").write.text(free_round_path(spark, path, 0))


def _last_saved(spark: SparkSession, graph: rk.RankGraph, base: str, state: DataFrame,
                done: int = 0) -> tuple[int, DataFrame]:
    """The newest saved round after ``done`` and its state, or ``done`` and ``state``.

    Only ranks are taken from the files; how sources are split may have changed.
    """
    saved = {k: path for k, path in saved_rounds(spark, base).items() if k > done}
    if not saved:
        return done, state
    newest = max(saved)
    return newest, rk.start_state(graph, spark.read.parquet(saved[newest]), 1)


def rank_wiki(spark: SparkSession, input_paths: str, output_path: str,
              work_dir: str | None = None, damping: float = DAMPING,
              rounds: int = ROUNDS, whole_pages: bool = False) -> DataFrame:
    """The whole job over text dumps given as a comma-separated list of paths.

    With ``whole_pages`` the dumps hold ``<page>`` elements of many lines
    (``read_wiki_dump``) instead of one page per line.
    """
    read = read_wiki_dump if whole_pages else read_wiki_lines
    return rank_wiki_corpus(spark, read(spark, input_paths), output_path, work_dir, damping, rounds)


def resume_pagerank(spark: SparkSession, checkpoint: DataFrame, work_dir: str,
                    output_path: str | None = None, total_rounds: int = ROUNDS,
                    damping: float = DAMPING, max_new_rounds: int | None = None) -> DataFrame:
    """Finish a run from a typed checkpoint ``page, rank, outlinks, rounds_done``.

    Ranks after every round go to ``work_dir/round=k`` (k counts from the
    start of the original run).  A rerun with the same arguments continues
    from the newest complete round there, so no round is repeated or skipped.
    ``max_new_rounds`` bounds the rounds done by this call (a time-boxed run);
    the ranking is written once all rounds are done.  Returns ``page, rank``.
    """
    done_before = checkpoint.agg(F.max("rounds_done")).first()[0] or 0
    graph_df = checkpoint.select("page", "rank", "outlinks")
    graph, state = rk.initial_from_graph(spark, graph_df, 1)
    start_round, state = _last_saved(spark, graph, work_dir, state, done_before)
    todo = max(0, total_rounds - start_round)
    if max_new_rounds is not None:
        todo = min(todo, max_new_rounds)
    state = rk.iterate(graph, state, (damping,), todo,
                       on_round=_saving(spark, work_dir, start_round))
    ranks = state.select("page", F.col("r0").alias("rank"))
    if output_path is not None and start_round + todo >= total_rounds:
        write_ranking(ranks, output_path)
    return ranks


def saved_graph_rows(lines: DataFrame) -> DataFrame:
    """Well-formed rows of a text-layout graph, one per page (lowest line_id wins)."""
    parsed = parse_link_graph_lines(lines).where(F.col("reason").isNull())
    return (parsed.groupBy("page")
            .agg(F.min_by(F.struct("rank", "outlinks"), "line_id").alias("g"))
            .select("page", "g.rank", "g.outlinks"))


def rerank_saved_graph(spark: SparkSession, lines: DataFrame, work_dir: str,
                       damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """Ten rounds from a graph saved as text (``line_id, line``), saving text after each round.

    Round k is written in the text layout to ``work_dir/round=k``.  Returns
    ``page, rank``.
    """
    require_absent(spark, work_dir)
    graph_df, _ = stash(saved_graph_rows(lines), "saved-graph")
    graph, state = rk.initial_from_graph(spark, graph_df, 1)
    outlinks = rk.materialize_partitioned(graph_df.select("page", "outlinks"),
                                          graph.partitions, "page")

    def save(k: int, st: DataFrame) -> DataFrame:
        st, _ = stash(st, "rerank-state")
        snapshot = st.select("page", F.col("r0").alias("rank")).join(outlinks, "page")
        link_graph_lines(snapshot).select("text").write.mode("errorifexists").text(
            round_path(work_dir, k))
        return st

    final = rk.iterate(graph, state, (damping,), rounds, on_round=save)
    return final.select("page", F.col("r0").alias("rank"))


def export_ranking(lines: DataFrame, output_path: str) -> DataFrame:
    """Ranking file from a saved text-layout graph (malformed lines left out).

    Every well-formed line is kept, copies included; places follow rank
    (highest first), then page, then line_id.  Returns
    ``line_id, page, rank, text, position``.
    """
    require_absent(lines.sparkSession, output_path)
    parsed = parse_link_graph_lines(lines).where(F.col("reason").isNull())
    with_text = parsed.select("line_id", "page", "rank")
    ordered = ranking_lines(with_text, (F.col("rank").desc(), F.col("page").asc(),
                                        F.col("line_id").asc()))
    ordered, _ = stash(ordered, "export-ranking")
    write_ordered_text(ordered, output_path, single_file=True)
    return ordered.select("line_id", "page", "rank", "text", "position")
