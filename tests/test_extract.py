"""Title and link extraction on hand-written lines, odd ones included."""

from linkrank.operators.extract import extract_links, extract_tag, page_titles
from tests.conftest import lines_df

# line, trimmed title, kept link targets in order
CASES = [
    ("<title>A</title>[[B]] [[B]] [[A]]", "A", ["B", "B", "A"]),
    ("<title> A\t</title>[[ B\t]]", "A", ["B"]),
    ("<title>A</title>[[B|label]] [[B#Sec]] [[b]] [[Category:X]]", "A",
     ["B|label", "B#Sec", "b", "Category:X"]),
    ("<title>A</title>[[File:x|see [[B]] here]]", "A", ["File:x|see B"]),
    ("<title>A</title>[[[B]]]", "A", ["[B"]),
    ("<title>A</title>[[]] [[B", "A", []),
    ("<title>A</title>[[ ]]", "A", [""]),
    ("no title [[B]]", "", ["B"]),
    ("", "", []),
    ("<title></title>[[B]]", "", ["B"]),
    ("<title></title><title>Z</title>", "</title><title>Z", []),
    ("<title>A</title><title>Z</title>", "A", []),
    ("<title>A [[T]]</title>", "A [[T]]", ["T"]),
    ("<TITLE>A</TITLE><title x=\"1\">B</title>", "", []),
    ("<title>A &amp; B</title>[[\u00a0É]]", "A &amp; B", ["\u00a0É"]),
    ("<title>A</title>[[B\u2028C]] [[D]]", "A", ["D"]),
    ("<title>A</title>[[B\rC]] [[E\u0085F]] [[G]]", "A", ["G"]),
    ("<title>A</title>[[C#]] [[x####y]]", "A", ["C#", "x####y"]),
    ("<title>\tA\r</title>[[\x00B\x1f]] [[ \t]]", "", ["B", ""]),
    ("<title>\tA \x0b</title>[[B]]", "A", ["B"]),
]


def test_titles(spark):
    df = page_titles(lines_df(spark, [c[0] for c in CASES]))
    got = {r.line_id: r.title for r in df.collect()}
    assert got == {i + 1: c[1] for i, c in enumerate(CASES)}


def test_extract_tag_untrimmed(spark):
    df = extract_tag(lines_df(spark, ["<title> A\t</title>", "<title>x</title><title>y</title>",
                                      "none"]))
    assert sorted(r.value for r in df.collect()) == ["", " A\t", "x"]


def test_links(spark):
    df = extract_links(lines_df(spark, [c[0] for c in CASES]))
    got = {}
    for r in df.orderBy("line_id", "k").collect():
        got.setdefault(r.line_id, []).append(r.dst)
        assert r.src == CASES[r.line_id - 1][1]
    want = {i + 1: c[2] for i, c in enumerate(CASES) if c[2]}
    assert got == want


def test_link_positions_are_dense(spark):
    df = extract_links(lines_df(spark, ["<title>A</title>[[]] [[B]] [[ ]] [[C]]"]))
    assert [(r.k, r.dst) for r in df.orderBy("k").collect()] == [(1, "B"), (2, ""), (3, "C")]


def test_null_line_reads_as_empty(spark):
    from linkrank.sources import corpus_from_table
    df = spark.createDataFrame([(1, "d/a.txt", None), (2, "d/_tmp.txt", "x"), (3, "d/.h", "y")],
                               "line_id bigint, source_file string, line string")
    rows = corpus_from_table(df).collect()
    assert [(r.line_id, r.line) for r in rows] == [(1, "")]
