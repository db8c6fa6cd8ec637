"""Link targets, distances and the word index on small wikis made up for these tests."""

import os

import pytest

from linkrank.jobs import navigation as nav
from linkrank.operators.extract import drop_blank_links, extract_links
from linkrank.operators.graph import link_counts
from linkrank.operators.reach import clicks_from
from linkrank.operators.search import page_words, pages_with, write_search_index
from linkrank.operators.targets import resolve_links
from tests.conftest import lines_df
from tests.duckdb_compare import assert_same_rows, duckdb_rows


def page(title, *links):
    return f"<title>{title}</title><text>{' '.join(f'[[{t}]]' for t in links)}</text>"


@pytest.mark.parametrize("sql, job", [(nav.RESOLVE_LINKS_SQL, nav.resolve_links),
                                      (nav.SEARCH_INDEX_SQL, nav.search_index)])
def test_matches_duckdb(spark, data_root, sql, job):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_clicks_match_a_plain_search(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    links = duckdb_rows(data_dir, "WITH " + nav.CORPUS_CTE + "SELECT src, dst FROM links WHERE dst <> ''")[1]
    names = {n for n, in duckdb_rows(data_dir, "WITH " + nav.CORPUS_CTE + "SELECT name FROM names")[1]}
    want, latest = {nav.MAIN_INDEX: 0}, {nav.MAIN_INDEX}
    while latest:
        latest = {dst for src, dst in links if src in latest} - want.keys()
        want |= dict.fromkeys(latest, max(want.values()) + 1)
    got = nav.clicks_from_index(spark, data_dir).collect()
    assert len(got) == len(names)
    assert {r.name: r.clicks for r in got} == {n: want.get(n) for n in names}


def test_clicks_follow_long_chains_and_loops(spark):
    chain = [page(f"p{i}", f"p{i + 1}", f"p{i}", "p0") for i in range(12)]
    counts = link_counts(lines_df(spark, chain + [page("alone", "p3"), None]).fillna("")).cache()
    got = {r.name: r.clicks for r in clicks_from(counts, "p0").collect()}
    assert got == {f"p{i}": i for i in range(13)} | {"alone": None, "": None}
    assert {r.clicks for r in clicks_from(counts, "P0").collect()} == {None}


def test_each_rule_for_targets(spark):
    cases = {"Foo": "Foo", "Foo|x": "Foo", " Foo #part|x": "Foo", "#part": "Bar", "fOO": "Foo",
             "#1": "#1", "café": "Café", "twin": None, "Twin": "Twin", "nowhere": None, "|x": None,
             "A|b": "A|b"}
    lines = lines_df(spark, [page("Bar", *cases), page("", "#part")] + [
        page(t) for t in ("Foo", "#1", "Café", "Twin", "TWIN", "A|b", "A")])
    links = drop_blank_links(extract_links(lines))
    got = resolve_links(links, link_counts(lines)).collect()
    assert {r.dst: r.page for r in got if r.src == "Bar"} == cases
    assert [r.page for r in got if r.src == ""] == [None]


def test_words_and_look_up(spark, out_dir):
    lines = lines_df(spark, ["<title>A</title>[[Foo|bar's]] &amp; FOO<br/>été 42", "<title>A</title>foo",
                             "<title>B</title>Foo < 3", ""])
    ranks = spark.createDataFrame([("B", 2.0)], "page string, rank double")
    path = f"{out_dir}/index"
    write_search_index(page_words(lines), ranks, path)
    index = spark.read.parquet(path)
    assert {(r.word, r.hits) for r in index.where("page = 'A'").collect()} == {
        ("a", 2), ("foo", 3), ("bar", 1), ("s", 1), ("amp", 1), ("été", 1), ("42", 1)}
    assert [(r.page, r.hits, r.rank) for r in pages_with(index, "FOO").collect()] == [
        ("B", 1, 2.0), ("A", 3, None)]


def test_words_are_counted_per_line_before_they_are_shuffled(spark):
    lines = lines_df(spark, ["<title>A</title>Foo e\u0301 FOO \u00e9 \u039f\u03a3 x", "", "<title>A</title>foo"])
    assert sorted(tuple(r) for r in page_words(lines).collect()) == [
        ("", "", "1"), ("A", "a foo", "1 1"), ("A", "a foo \u00e9 \u03bf\u03c2 x", "1 2 2 1 1")]
