"""Saved-graph reports against a plain-Python reading of the same lines."""

import os
import re

import pytest

from linkrank.jobs import saved_graph as sg

WS = "".join(chr(c) for c in range(33))
JAVA_DOUBLE = re.compile(
    r"[+-]?(NaN|Infinity|((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
    r"|(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+))[fFdD]?")
TERMINATORS = "\n\r\u0085\u2028\u2029"


def _tag(text, tag):
    m = re.search(f"<{tag}>([^{TERMINATORS}]+?)</{tag}>", text)
    return m.group(1) if m else ""


def _java_split(text, sep):
    if sep not in text:
        return [text]
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _parse(line):
    if "#!#!#" not in line:
        return None, None, None, "no_record"
    page, rest = line.split("#!#!#", 1)
    if rest.replace("#!#!#", "") == "":
        return page.strip(WS), None, None, "no_record"
    record = rest.split("#!#!#", 1)[0].strip(WS)
    rank_text = _tag(record, "pageRank").strip(WS)
    if not JAVA_DOUBLE.fullmatch(rank_text):
        return page.strip(WS), None, None, "bad_rank"
    body = rank_text.rstrip("fFdD")
    rank = float.fromhex(body) if "x" in body.lower() else float(body)
    return page.strip(WS), rank, _java_split(_tag(record, "outlinks"), "####"), None


@pytest.fixture(scope="module")
def lines_and_dir(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(os.path.join(data_dir, "graph_lines.parquet")).collect()
    return rows, data_dir


def test_read_and_validate_split_every_line(spark, lines_and_dir):
    rows, data_dir = lines_and_dir
    good = {r.line_id: r for r in sg.read_link_graph(spark, data_dir).collect()}
    bad = {r.line_id: r.reason for r in sg.validate_link_graph_lines(spark, data_dir).collect()}
    assert not set(good) & set(bad)
    assert len(good) + len(bad) == len(rows)
    for row in rows:
        page, rank, outlinks, reason = _parse(row.line)
        if reason:
            assert bad[row.line_id] == reason, row.line
        else:
            g = good[row.line_id]
            assert (g.page, g.outlinks) == (page, outlinks), row.line
            assert g.rank == rank or (rank != rank and g.rank != g.rank)


def test_duplicate_pages(spark, lines_and_dir):
    rows, data_dir = lines_and_dir
    parsed = {}
    for row in rows:
        page, rank, outlinks, reason = _parse(row.line)
        if reason is None:
            parsed.setdefault(page, []).append((row.line_id, rank, tuple(outlinks)))
    want = {p: (len(v), min(i for i, _, _ in v), len({(r, o) for _, r, o in v}) == 1)
            for p, v in parsed.items() if len(v) >= 2}
    got = {r.page: (r.lines, r.kept_line_id, r.same_content)
           for r in sg.duplicate_graph_pages(spark, data_dir).collect()}
    assert got == want


def test_write_link_graph_keeps_only_round_trips(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    written = {r.page: r.text for r in sg.write_link_graph(spark, data_dir).collect()}
    checkpoint = spark.read.parquet(os.path.join(data_dir, "graph_checkpoint.parquet")).collect()
    for row in checkpoint:
        text = (f"{row.page}\t#!#!#<pageRank>{_java_text(row.rank)}</pageRank><outlinks>"
                + "".join(o + "####" for o in row.outlinks) + "</outlinks>")
        page, rank, outlinks, reason = _parse(text)
        intact = reason is None and (page, rank, outlinks) == (row.page, row.rank, list(row.outlinks))
        assert (row.page in written) == intact, row
        if intact:
            assert written[row.page] == text


def _java_text(x):
    """Java's Double.toString for the values in these tables."""
    if x == float("inf"):
        return "Infinity"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if "." in s else s + ".0"
    mantissa, exp = f"{x:.17e}".split("e")
    for n in range(1, 18):
        candidate = f"{x:.{n}e}"
        if float(candidate) == x:
            mantissa, exp = candidate.split("e")
            break
    mantissa = mantissa.rstrip("0")
    if mantissa.endswith("."):
        mantissa += "0"
    return f"{mantissa}E{int(exp)}"


def test_ranking_text_and_positions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = sg.write_ranking(spark, data_dir).collect()
    ordered = sorted(rows, key=lambda r: (-r.rank, r.page.encode("utf-8")))
    assert [r.position for r in ordered] == list(range(1, len(rows) + 1))
    for r in rows:
        assert r.text == f"{r.page}\t{_java_text(r.rank)}"
