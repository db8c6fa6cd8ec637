"""File sources and sinks: dump scans, the two text layouts, whole jobs."""

import gzip
import os

import pytest

from linkrank.operators.graph import build_link_graph
from linkrank.plans.rank_wiki import (export_ranking, rank_wiki, rerank_saved_graph,
                                      resume_pagerank)
from linkrank.sinks import check_link_graph_lines, write_link_graph, write_ranking
from linkrank.sources import parse_link_graph_lines, read_link_graph, read_wiki_lines
from linkrank.sources.wiki import split_path_list
from tests.conftest import lines_df

CHAIN = ["<title>A</title>[[B]]", "<title>B</title>[[C]]", "<title>C</title>[[D]]"]


def _part_lines(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(folder, p), encoding="utf-8") as fh:
            text.extend(fh.read().split("\n")[:-1])
    return parts, text


def test_scan_skips_staging_and_decodes(spark, out_dir):
    first, second = os.path.join(out_dir, "d1"), os.path.join(out_dir, "d2")
    os.makedirs(first)
    os.makedirs(second)
    with open(os.path.join(first, "f.txt"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfa\r\nb\rc\n\nd")
    for hidden in ("_h", ".h"):
        with open(os.path.join(first, hidden), "w") as fh:
            fh.write("hidden\n")
    with gzip.open(os.path.join(second, "z.gz"), "wb") as fh:
        fh.write(b"z\n")
    got = sorted(r.line for r in read_wiki_lines(spark, f"{first},{second}").collect())
    assert got == sorted(["a", "b", "c", "", "d", "z"])


def test_path_list_keeps_glob_commas():
    assert split_path_list("a/{x,y}/*.txt, b") == ["a/{x,y}/*.txt", "b"]


def test_link_graph_round_trip(spark, out_dir):
    graph = build_link_graph(lines_df(spark, CHAIN))
    path = os.path.join(out_dir, "graph")
    write_link_graph(graph, path)
    _, text = _part_lines(path)
    assert sorted(text) == [
        "A\t#!#!#<pageRank>0.25</pageRank><outlinks>B####</outlinks>",
        "B\t#!#!#<pageRank>0.25</pageRank><outlinks>C####</outlinks>",
        "C\t#!#!#<pageRank>0.25</pageRank><outlinks>D####</outlinks>",
    ]
    back, bad = read_link_graph(spark, path)
    assert bad.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, graph.collect()))
    with pytest.raises(Exception):
        write_link_graph(graph, path)


def test_layout_rejects_names_that_do_not_survive(spark):
    rows = [("A", 0.5, ["C#", "D"]), ("B", 0.5, ["x####y"]), ("T\tab", 1.0, ["Z"]),
            ("E", 0.25, []), ("F", 0.25, ["G", ""]), ("H", 5e-4, ["I", "I"])]
    graph = spark.createDataFrame(rows, "page string, rank double, outlinks array<string>")
    intact = {r.page: r.intact for r in check_link_graph_lines(graph).collect()}
    assert intact == {"A": False, "B": False, "T\tab": True, "E": False, "F": False, "H": True}


PARSE_CASES = [
    ("A\t#!#!#<pageRank>0.25</pageRank><outlinks>B####C####</outlinks>", "A", 0.25, ["B", "C"], None),
    (" A \t#!#!#<pageRank>5.0E-4</pageRank><outlinks>B####</outlinks>\r", "A", 5e-4, ["B"], None),
    ("A\t#!#!#<pageRank>Infinity</pageRank><outlinks>B####</outlinks>", "A", float("inf"), ["B"], None),
    ("A\t#!#!#<pageRank>0.1</pageRank><outlinks></outlinks>", "A", 0.1, [""], None),
    ("A\t#!#!#<pageRank>0.1</pageRank><outlinks>####</outlinks>", "A", 0.1, [], None),
    ("A\t#!#!#<pageRank>0.1</pageRank><outlinks>a#####b</outlinks>", "A", 0.1, ["a", "#b"], None),
    ("A\t#!#!#<pageRank> 1.5d </pageRank><outlinks>B</outlinks>", "A", 1.5, ["B"], None),
    ("A\t<pageRank>0.1</pageRank>", "A\t<pageRank>0.1</pageRank>", None, None, "no_record"),
    ("A\t#!#!#", "A", None, None, "no_record"),
    ("A\t#!#!##!#!#", "A", None, None, "no_record"),
    ("A\t#!#!#   ", "A", None, None, "bad_rank"),
    ("A\t#!#!#<pageRank>null</pageRank><outlinks>B####</outlinks>", "A", None, None, "bad_rank"),
    ("A\t#!#!#<pageRank>0.1.5</pageRank>", "A", None, None, "bad_rank"),
    ("A\t#!#!#<pageRank></pageRank><outlinks>B####</outlinks>", "A", None, None, "bad_rank"),
    ("A\t#!#!#<pageRank>inf</pageRank>", "A", None, None, "bad_rank"),
    ("A\t#!#!#<outlinks>B####</outlinks>", "A", None, None, "bad_rank"),
]


def test_parse_saved_lines(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PARSE_CASES)],
                               "line_id bigint, line string")
    got = {r.line_id: r for r in parse_link_graph_lines(df).collect()}
    for i, (_, page, rank, outlinks, reason) in enumerate(PARSE_CASES):
        r = got[i]
        assert r.reason == reason, (i, r)
        if reason is None:
            assert (r.page, r.rank, r.outlinks) == (page, rank, outlinks), (i, r)
        else:
            assert r.page == page


def test_ranking_file(spark, out_dir):
    ranks = spark.createDataFrame(
        [("A", 0.15000000000000002), ("C", 0.385875), ("B", 0.2775), ("Q\"", 5e-4),
         ("D", 0.2775)], "page string, rank double")
    path = os.path.join(out_dir, "ranking")
    write_ranking(ranks, path)
    parts, text = _part_lines(path)
    assert len(parts) == 1
    assert text == ["C\t0.385875", "B\t0.2775", "D\t0.2775", "A\t0.15000000000000002",
                    "Q\"\t5.0E-4"]
    with pytest.raises(Exception):
        write_ranking(ranks, path)


@pytest.mark.parametrize("single_file", [True, False])
def test_ranking_in_ordered_parts(spark, out_dir, single_file):
    rows = [(f"p{i:04d}", float(i % 97) / 7.0) for i in range(2000)]
    ranks = spark.createDataFrame(rows, "page string, rank double").repartition(7)
    path = os.path.join(out_dir, "ranking")
    write_ranking(ranks, path, single_file=single_file)
    parts, text = _part_lines(path)
    assert (len(parts) == 1) == single_file
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert text == [f"{p}\t{repr(r) if r != int(r) else str(r)}" for p, r in want]


def test_rank_wiki_from_files(spark, out_dir):
    src = os.path.join(out_dir, "dump")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("\n".join(CHAIN) + "\n")
    out = os.path.join(out_dir, "out")
    work = os.path.join(out_dir, "work")
    ranks = rank_wiki(spark, src, out, work_dir=work)
    assert {r.page: r.rank for r in ranks.collect()} == pytest.approx(
        {"C": 0.385875, "B": 0.2775, "A": 0.15})
    _, text = _part_lines(out)
    assert text[-1] == "A\t0.15000000000000002" and [t.split("\t")[0] for t in text] == ["C", "B", "A"]
    assert sorted(os.listdir(os.path.join(work, "ranks"))) == sorted(
        f"round={k}" for k in range(11))
    with pytest.raises(FileExistsError):
        rank_wiki(spark, src, out)


def _checkpoint(spark, rounds_done):
    rows = [("A", 0.3, ["B", "B", "C"], rounds_done), ("B", 0.2, ["A", ""], rounds_done),
            ("C", 0.9, [], rounds_done), ("", 0.4, ["A", "X"], rounds_done)]
    return spark.createDataFrame(
        rows, "page string, rank double, outlinks array<string>, rounds_done int")


def test_resume_stops_and_continues(spark, out_dir):
    ck = _checkpoint(spark, 6)
    whole = {r.page: r.rank for r in resume_pagerank(
        spark, ck, os.path.join(out_dir, "w1"), os.path.join(out_dir, "r1")).collect()}
    work = os.path.join(out_dir, "w2")
    resume_pagerank(spark, ck, work, os.path.join(out_dir, "r2"), max_new_rounds=2)
    assert not os.path.exists(os.path.join(out_dir, "r2"))
    again = {r.page: r.rank for r in resume_pagerank(
        spark, ck, work, os.path.join(out_dir, "r2")).collect()}
    assert again == pytest.approx(whole, abs=1e-12)
    assert set(os.listdir(work)) == {f"round={k}" for k in range(7, 11)}
    _, text = _part_lines(os.path.join(out_dir, "r2"))
    assert len(text) == 4


def test_resume_by_hand(spark, out_dir):
    """Four rounds of the rule computed in plain Python from the checkpoint."""
    ck = _checkpoint(spark, 6)
    ranks = {r.page: r.rank for r in ck.collect()}
    outs = {r.page: (r.outlinks or [""]) for r in ck.collect()}
    for _ in range(4):
        mass = {p: 0.0 for p in ranks}
        for q, targets in outs.items():
            for t in targets:
                if t in mass:
                    mass[t] += ranks[q] / len(targets)
        ranks = {p: (1 - 0.85) + 0.85 * m for p, m in mass.items()}
    got = {r.page: r.rank for r in resume_pagerank(spark, ck, os.path.join(out_dir, "w")).collect()}
    assert got == pytest.approx(ranks, abs=1e-12)


def test_rerank_and_export_saved_text(spark, out_dir):
    lines = [(1, "A\t#!#!#<pageRank>0.5</pageRank><outlinks>B####</outlinks>"),
             (2, "B\t#!#!#<pageRank>Infinity</pageRank><outlinks>A####Z####</outlinks>"),
             (3, "B\t#!#!#<pageRank>0.1</pageRank><outlinks>A####</outlinks>"),
             (4, "broken line")]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    work = os.path.join(out_dir, "rerank")
    ranks = {r.page: r.rank for r in rerank_saved_graph(spark, df, work).collect()}
    # By hand: the lowest line of B wins; Infinity moves between A and B each round.
    a, b = 0.5, float("inf")
    for _ in range(10):
        a, b = (1 - 0.85) + 0.85 * (b / 2), (1 - 0.85) + 0.85 * a
    assert ranks == {"A": a, "B": b} and b == float("inf")
    assert len([d for d in os.listdir(work) if d.startswith("round=")]) == 10
    exported = export_ranking(df, os.path.join(out_dir, "export"))
    rows = sorted((r.position, r.line_id, r.text) for r in exported.collect())
    assert rows == [(1, 2, "B\tInfinity"), (2, 1, "A\t0.5"), (3, 3, "B\t0.1")]
    saved = spark.read.text(os.path.join(work, "round=10")).collect()
    assert len(saved) == 2 and any(r.value.startswith("B\t#!#!#<pageRank>Infinity") for r in saved)


def test_command_line(out_dir):
    import subprocess
    import sys

    src = os.path.join(out_dir, "dump")
    os.makedirs(src)
    with gzip.open(os.path.join(src, "a.txt.gz"), "wt") as fh:
        fh.write("\n".join(CHAIN) + "\n")
    out = os.path.join(out_dir, "ranking")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "linkrank.cli", src, out,
                    "--checkpoint-dir", os.path.join(out_dir, "ckpt")],
                   cwd=repo, check=True, capture_output=True, timeout=600)
    _, text = _part_lines(out)
    assert text == ["C\t0.385875", "B\t0.2775", "A\t0.15000000000000002"]


def test_rank_wiki_text_dump_matches_table_path(spark, data_root, out_dir):
    """The shared dump written as gzip text files ranks like the table it came from.

    Text files end lines at \\n and \\r, so lines holding those characters are
    left out of both sides of the comparison.
    """
    from pyspark.sql import functions as F

    from linkrank.jobs.common import corpus
    from linkrank.operators.graph import link_counts
    from linkrank.operators.rank import pagerank_from_counts

    rows = corpus(spark, os.path.join(data_root, "sf0.01")).where(
        ~F.col("line").rlike("[\\r\\n]"))
    dump = os.path.join(out_dir, "dump")
    rows.select("line").repartition(3).write.option("compression", "gzip").text(dump)
    ranks = rank_wiki(spark, dump, os.path.join(out_dir, "ranking"))
    got = {r.page: r.rank for r in ranks.collect()}
    want = {r.page: r.r0 for r in pagerank_from_counts(spark, link_counts(rows)).collect()}
    assert got.keys() == want.keys() and len(got) > 100
    assert all(got[p] == pytest.approx(want[p], rel=1e-12) for p in want)
    _, text = _part_lines(os.path.join(out_dir, "ranking"))
    assert len(text) == len(want)
    ordered = sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    assert [t.split("\t")[0] for t in text] == [p for p, _ in ordered]
