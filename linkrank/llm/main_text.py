"""Extract the main text of web pages from flat blocks of text.

A page is cut at its block-level tags.  Each block is described by its word
count and link density, by those of its neighbours, and by whether its elements
are named as content or as page furniture.  A decision tree, grown on a small
table of labelled blocks, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources import read_table

FEATURES = ("words", "link_density", "words_before", "density_before", "words_after",
            "density_after", "in_content", "in_furniture")

#: Invented blocks typical of news, blog, shop and forum pages: the features above, then
#: 1 for main text and 0 for the rest.
LABELLED_BLOCKS = """
 1 1.00   0 0.00   1 1.00  0 1  0
 2 1.00   1 1.00   2 1.00  0 1  0
 1 1.00   2 1.00  14 0.00  0 1  0
14 0.00   1 1.00   9 0.00  0 1  0
 5 0.00   1 1.00  60 0.00  0 1  0
30 0.05  45 0.00   2 1.00  0 1  0
65 0.02  80 0.00   4 0.00  0 1  0
 9 0.10  70 0.00   0 0.00  0 1  0
12 0.00   1 0.00   0 0.00  0 1  0
 3 0.00   6 1.00   3 0.00  0 1  0
25 0.00  25 0.00  25 0.00  0 1  0
 4 0.00  90 0.00  12 0.00  1 1  0
40 0.10  90 0.00  35 0.00  1 1  0
 6 1.00  50 0.00   5 1.00  1 1  0
 8 0.00  40 0.00  70 0.00  1 1  0
 9 0.00  14 0.00  40 0.00  1 0  1
40 0.00   9 0.00  85 0.00  1 0  1
85 0.03  40 0.00   1 0.00  1 0  1
 1 0.00  85 0.00  60 0.00  1 0  1
60 0.20   1 0.00  12 0.00  1 0  1
 2 0.00   5 0.00  10 0.00  1 0  1
 3 1.00  55 0.00  70 0.00  1 0  1
 7 0.00   0 0.00   0 0.00  1 0  1
 1 0.00   1 1.00   1 0.00  1 0  1
12 0.50  30 0.00   2 0.00  1 0  1
 5 0.00  20 0.00   3 1.00  1 0  1
 9 0.00  30 0.10   2 1.00  1 0  1
14 0.00   8 0.00   1 1.00  1 0  1
 2 1.00  14 0.00   6 0.50  1 0  1
 1 0.00   5 1.00   4 1.00  1 0  1
70 0.02  45 0.00  55 0.05  0 0  1
45 0.00   8 0.00  70 0.02  0 0  1
55 0.05  70 0.02   6 0.60  0 0  1
22 0.00  60 0.00  35 0.00  0 0  1
 8 0.00  35 0.00  45 0.00  0 0  1
 6 0.00  28 0.00  66 0.00  0 0  1
35 0.10  22 0.00   3 1.00  0 0  1
18 0.00  40 0.00  50 0.00  0 0  1
16 0.00   0 0.00   0 0.00  0 0  1
15 0.00  80 0.00  70 0.00  1 1  0
75 0.00  20 0.00  40 0.00  1 1  0
20 0.00   3 0.00  75 0.00  1 1  0
50 0.00  12 1.00  50 0.10  0 1  0
48 0.00  50 0.00  55 0.00  0 1  0
10 0.00   8 0.00   9 0.00  0 1  0
 2 0.00   8 0.00  62 0.00  0 1  0
18 0.00   0 0.00  44 0.00  0 1  0
66 0.00  66 0.00   3 0.00  1 0  1
12 0.00  66 0.00  80 0.00  1 0  1
 1 0.00  80 0.00   8 0.00  1 0  1
33 0.10  70 0.00  11 0.00  1 0  1
90 0.00  33 0.10   5 1.00  1 0  1
 5 1.00  90 0.00  48 0.00  1 0  1
 1 1.00   1 1.00   1 1.00  0 0  0
 2 1.00   3 1.00   2 1.00  0 0  0
 6 0.90   2 1.00   5 1.00  0 0  0
 3 0.00   1 1.00   2 1.00  0 0  0
 7 0.60  55 0.05   4 1.00  0 0  0
 4 1.00   7 0.60   9 0.30  0 0  0
 9 0.30   4 1.00   0 0.00  0 0  0
 5 0.00   2 1.00   1 1.00  0 0  0
12 0.80   6 1.00  11 0.90  0 0  0
25 0.95   3 1.00   8 1.00  0 0  0
 4 0.00   3 0.50   5 0.40  0 0  0
 4 1.00  60 0.00   5 1.00  0 0  0
 3 1.00   0 0.00   2 1.00  0 0  0
 2 0.00   0 0.00   1 1.00  0 0  0
12 0.90  40 0.00   3 1.00  0 0  0
 6 0.80  75 0.02   0 0.00  0 0  0
 1 1.00  12 0.00  30 0.00  0 0  0
 3 0.00  50 0.00   4 1.00  0 0  0
"""

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[/!?][^>]*>"
    r"|([^<]+|<)", re.IGNORECASE | re.DOTALL)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside header form menu dialog button".split())
_CONTENT = frozenset("article main".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?"
    r"|footer|header|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s\"'_-])", re.IGNORECASE)

#: Names that say what surrounds an element or what it is about, not what it is.
_ABOUT = re.compile(r"(?<![\w-])(?:has|with|without|no|category|tag|topic)-[\w-]+", re.IGNORECASE)
#: Names of elements whose articles are not the page's own.
_OTHER_ARTICLES = re.compile(r"(?:^|[\s\"'_-])(?:ads?|advert\w*|comments?|promo\w*|related|replies|sponsor\w*)"
                             r"(?=$|[\s\"'_-])", re.IGNORECASE)


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page in order, and one row of ``FEATURES`` for each."""
    texts, rows = [], []
    pieces: list[str] = []
    linked: list[str] = []
    open_: list[tuple[str, bool, bool, bool]] = []
    anchors, content, furniture = 0, 0, 0

    def end_block() -> None:
        words = " ".join("".join(pieces).split())
        if words:
            n = words.count(" ") + 1
            texts.append(words)
            rows.append((n, min(1.0, len("".join(linked).split()) / n), content > 0, furniture > 0))
        pieces.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text is not None:
            text = html.unescape(text)
            pieces.append(text)
            if anchors:
                linked.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            anchors = 0 if closing else 1
            if anchors:
                linked.append(" ")
        if tag in _INLINE:
            continue
        end_block()
        anchors = 0 if tag != "br" else anchors
        if tag in _VOID or attributes.endswith("/"):
            continue
        if not closing:
            names = " ".join(_NAMES.findall(attributes)) if attributes else ""
            inside = tag in _CONTENT
            names = "" if tag in ("html", "body") else _ABOUT.sub(" ", names)
            outside = tag in _FURNITURE and (tag != "header" or not content)
            firm = outside or bool(_OTHER_ARTICLES.search(names))
            outside = outside or bool(_FURNITURE_NAME.search(names))
            if inside and not firm and not any(f for *_, f in open_):
                # what holds the page's article is no furniture, whatever its layout is called
                open_, outside, furniture = [(name, i, False, False) for name, i, *_ in open_], False, 0
            open_.append((tag, inside, outside, firm))
            content, furniture = content + inside, furniture + outside
        elif any(name == tag for name, *_ in open_):
            while True:
                name, inside, outside, _ = open_.pop()
                content, furniture = content - inside, furniture - outside
                if name == tag:
                    break
    end_block()
    table = np.zeros((len(rows), len(FEATURES)))
    if rows:
        own = np.array(rows, float)
        table[:, :2], table[:, 6:] = own[:, :2], own[:, 2:]
        table[1:, 2:4] = own[:-1, :2]
        table[:-1, 4:6] = own[1:, :2]
    return texts, table


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree as nested ``(feature, border, below, above)``; a leaf is its label.

    Splits minimise the Gini impurity; the first of equal splits wins.
    """
    if not depth or labels.all() or not labels.any():
        return bool(2 * labels.sum() >= len(labels))
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for border in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= border
            impurity = sum(part.sum() * (1 - part.mean())
                           for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, border, below
    if best is None:
        return bool(2 * labels.sum() >= len(labels))
    _, feature, border, below = best
    return (feature, border, grow_tree(rows[below], labels[below], depth - 1),
            grow_tree(rows[~below], labels[~below], depth - 1))


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, border, low, high = tree
    below = rows[:, feature] <= border
    out = np.zeros(len(rows), bool)
    out[below], out[~below] = classify(low, rows[below]), classify(high, rows[~below])
    return out


def trained_tree(table: str = LABELLED_BLOCKS):
    """The tree grown on a table of labelled blocks."""
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow_tree(rows[:, :-1], rows[:, -1].astype(bool))


def main_text(page, tree=None):
    """Column expression: the main text of an HTML column, empty where there is none.

    Blocks are joined by one space, as is white space within a block.  A null
    or empty page gives an empty text.
    """
    tree = trained_tree() if tree is None else tree

    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            out = []
            for value in batch:
                texts, rows = text_blocks(value.as_py() or "")
                out.append(" ".join(t for t, keep in zip(texts, classify(tree, rows)) if keep))
            yield pa.array(out, pa.string())

    return extract(page)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text`` in place of the HTML."""
    return pages.withColumn("text", main_text(html_col)).drop(html_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of the pages table."""
    return extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html")
                         ).select("page_id", "url", "text", F.char_length("text").cast("bigint")
                                  .alias("n_chars"))
