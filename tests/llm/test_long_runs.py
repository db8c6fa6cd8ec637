"""Texts that are one long run of a single sign, and pages named after their layout.  All made up."""

import time

import pytest
from pyspark.sql import functions as F

from linkrank.llm import main_text, packing, quotations


def test_packing_long_white_space(spark):
    docs = spark.createDataFrame([(1, "\n" * 1_000_000), (2, "a" + " " * 1_000_000)], "doc_id int, text string")
    total = dict(packing.pack_documents(docs).groupBy("doc_id").agg(F.sum("length")).collect())
    assert total[1] > 1_000 and total[2] > 1_000


def test_many_quotation_marks(spark):
    lines = ["> " * 20_000 + "end", ">" * 50_000, " >\t>x > y", "no > mark", ""]
    frame = spark.createDataFrame(list(enumerate(lines)), "id int, text string")
    got = {r.id: (r.level, r.line) for r in quotations.split_quotes(frame, "id", "text").collect()}
    assert got == {0: (20_000, "end"), 1: (50_000, ""), 2: (2, "x > y"), 3: (0, "no > mark"), 4: (0, "")}


STORY = "The river rose by two metres overnight and reached the old mill before dawn on Monday. " * 2


@pytest.mark.parametrize("around", [
    '<div class="page has-sidebar"><article><p>{}</p></article></div>',
    '<div class="content-sidebar-wrap"><main><p>{}</p></main></div>',
    '<article class="post category-social"><p>{}</p></article>',
    '<div class="post category-social tag-menu"><p>{}</p></div>',
    '<section id="search-results-page"><article><h2>Flood</h2><p>{}</p></article></section>',
    '<div class="with-banner"><div class="entry"><p>{}</p></div></div>',
    '<body class="nav-open sidebar-left"><p>{}</p></body>',
    '<main class="widget-area"><p>{}</p></main>',
    '<div id="page-share-enabled"><main><div><p>{}</p></div></main></div>',
    '<div class="no-comments"><article><p>{}</p></article></div>'])
def test_articles_in_elements_named_after_the_layout(around):
    page = f'<html><nav><a href="/">Home</a></nav>{around.format(STORY)}' \
           f'<div id="comments"><article class="comment"><p>{STORY}</p></article></div></html>'
    texts, features = main_text.text_blocks(page)
    furniture = features[:, main_text.FEATURES.index("in_furniture")]
    at = [i for i, t in enumerate(texts) if t == STORY.strip()]
    assert [furniture[i] for i in at] == [0, 1]


def test_unclosed_tags_take_time_in_proportion():
    start = time.process_time()
    main_text.text_blocks("<p" * 200_000)
    assert time.process_time() - start < 5
