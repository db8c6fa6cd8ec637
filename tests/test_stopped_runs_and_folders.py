"""Stopped runs continue, and tables and dumps are read whole however they are stored.

Page names and lines are made up.
"""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.jobs import corpus, ranking, saved_graph, streams
from linkrank.operators import rank
from linkrank.plans.rank_wiki import rank_wiki, rank_wiki_corpus
from linkrank.sinks.text import check_link_graph_lines, write_link_graph, write_ranking
from linkrank.sources import read_wiki_lines
from tests.conftest import lines_df
from tests.duckdb_compare import assert_same_rows

LINES = ["<title>A</title>[[B]][[C#]]", "<title>B</title>[[A]][[C]]", "<title>C</title>[[A]][[A]]",
         "<title>D####</title>[[A]]", "[[B]]"]


def test_streams_read_folder_tables(spark, out_dir):
    lines_df(spark, LINES).withColumn("fetched_at", F.current_timestamp()).repartition(3).write.parquet(
        f"{out_dir}/wiki_lines.parquet")
    batch = {tuple(r) for r in corpus.extract_links(spark, out_dir).collect()}
    assert {tuple(r) for r in streams.stream_extract_links(spark, out_dir).collect()} == batch != set()
    names = {tuple(r) for r in saved_graph.unwritable_names(spark, out_dir).collect()}
    assert names == {("C#", False, True), ("D####", True, False)}


def test_stopped_run_equals_whole_run(spark, out_dir, monkeypatch):
    lines = lines_df(spark, LINES)
    whole = dict(rank_wiki_corpus(spark, lines, f"{out_dir}/whole").collect())
    rank_wiki_corpus(spark, lines, f"{out_dir}/first", f"{out_dir}/work", rounds=4)
    os.makedirs(f"{out_dir}/work/ranks/round=5")
    prepare = rank.prepare
    monkeypatch.setattr(rank, "prepare", lambda s, p, v, m=1: prepare(s, p, v, 1))
    continued = dict(rank_wiki_corpus(spark, lines.limit(0), f"{out_dir}/second", f"{out_dir}/work").collect())
    assert continued == pytest.approx(whole)


def test_staging_files_with_equals_sign_are_skipped(spark, out_dir):
    for name in ("_b=c.txt", "a.txt"):
        with open(os.path.join(out_dir, name), "w") as f:
            f.write(name + "\n")
    assert [r.line for r in read_wiki_lines(spark, out_dir).collect()] == ["a.txt"]


def test_page_names_with_line_ends_are_rejected(spark):
    graph = spark.createDataFrame([("A\nB", 0.5, ["C"]), ("A", 0.5, ["C"])],
                                  "page string, rank double, outlinks array<string>")
    assert {r.page: r.intact for r in check_link_graph_lines(graph).collect()} == {"A\nB": False, "A": True}


def test_hub_shares(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same_rows(ranking.hub_share_by_round(spark, folder), folder, ranking.HUB_SHARE_BY_ROUND_SQL)


def test_dump_comparisons(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    moved = ranking.rank_delta_between_dumps(spark, folder).toPandas()
    both = moved.dropna(subset=["rank_change"]).sort_values("position")
    assert both["position"].tolist() == list(range(1, len(both) + 1))
    assert both["rank_change"].abs().is_monotonic_decreasing
    changed = corpus.link_changes_between_dumps(spark, folder).toPandas()
    assert len(changed) and (changed["old_links"] != changed["new_links"]).all()


def test_work_folder_of_another_run_is_refused(spark, out_dir):
    """The links saved in a work folder must not answer for other dumps or settings."""
    for name, line in (("one", "<title>A</title>[[A]]"), ("two", "<title>B</title>[[B]]")):
        with open(f"{out_dir}/{name}", "w") as file:
            file.write(line)
    work = f"{out_dir}/work"
    assert [r.page for r in rank_wiki(spark, f"{out_dir}/one", f"{out_dir}/r1", work).collect()] == ["A"]
    for inputs, damping in ((f"{out_dir}/two", 0.85), (f"{out_dir}/one", 0.5)):
        with pytest.raises(ValueError, match="other inputs or settings"):
            rank_wiki(spark, inputs, f"{out_dir}/r2", work, damping)
    assert [r.page for r in rank_wiki(spark, f"{out_dir}/one", f"{out_dir}/r3", work).collect()] == ["A"]


def test_writers_leave_nothing_cached(spark, out_dir):
    graph = spark.createDataFrame([("A", 1.0, ["B"]), ("B", 0.5, ["C#"])], "page string, rank double, outlinks array<string>")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert write_ranking(graph, f"{out_dir}/ranking").count() == 2
    assert write_link_graph(graph, f"{out_dir}/graph").where("intact").count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
