"""Dumps whose pages span many lines.  All pages are made up for these tests."""

import pytest

from linkrank.plans.rank_wiki import rank_wiki
from linkrank.sources import read_wiki_dump

PAGES = [
    (1, "A & B", "one [[C]]\r\ntwo [[ D ]]\n\n[[C]]   end", ["C", "D", "C"]),
    (2, "", "", []),
    (3, "a <b> &lt;", "code: if (x < 3 && y > 4) </page> &amp;lt; [[x|<i>]] [[ ]]", ["x|<i>", ""]),
    (4, "Long", "é" * 40_000 + "[[End]]\n", ["End"]),
    (5, "Split", "[[not\na link]] [[A]]", ["A"]),
]


def as_dump(pages):
    def safe(s):
        return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    return "<mediawiki>\n" + "".join(
        f"<page>\n<title>{safe(t)}</title>\n<id>{i}</id>\n<text xml:space=\"preserve\">{safe(x)}</text>\n</page>\n"
        for i, t, x, _ in pages) + "</mediawiki>\n"


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


@pytest.mark.parametrize("share", [57, 64, 1_000, 1 << 27])
def test_every_page_once_wherever_the_file_is_cut(spark, out_dir, share):
    pages = PAGES[:3] + [(100 + i, f"P{i}", "x" * (i % 61) + f"\n[[P{i + 1}]]", [f"P{i + 1}"]) for i in range(90)]
    write(f"{out_dir}/dump.xml", as_dump(pages))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(share))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        frame = read_wiki_dump(spark, out_dir)
        got = sorted((r.page_id, r.title, r.text, r.links) for r in frame.collect())
        assert frame.rdd.getNumPartitions() > 20 or share >= 1_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == pages


def test_escapes_breaks_and_long_pages(spark, out_dir):
    write(f"{out_dir}/a.xml", as_dump(PAGES))
    write(f"{out_dir}/_b.xml", as_dump(PAGES))
    write(f"{out_dir}/c.xml", "<page>\n<title>No text</title>\n<id>x</id>\n<text/>\n</page>\n<page><title>Cut off</tit")
    got = {(r.page_id, r.title, r.text, tuple(r.links)) for r in read_wiki_dump(spark, f"{out_dir}/*.xml").collect()}
    assert got == {(i, t, x, tuple(links)) for i, t, x, links in PAGES} | {(None, "No text", "", ())}
    with pytest.raises(ValueError):
        read_wiki_dump(spark, "")


def test_ranks_count_links_for_their_page(spark, out_dir):
    ring = [(1, "A", "see\n[[B]]", 0), (2, "B", "\n\n[[C]]", 0), (3, "C", "[[A]]\n", 0)]
    write(f"{out_dir}/dump.xml", as_dump(ring))
    got = rank_wiki(spark, f"{out_dir}/dump.xml", f"{out_dir}/ranking", whole_pages=True).collect()
    assert {r.page: round(r["rank"], 12) for r in got} == dict.fromkeys("ABC", 0.868750397106)
