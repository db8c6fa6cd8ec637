"""Extraction rules against a plain-Python statement of them, on generated lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators.extract import extract_links, extract_tag, page_titles
from tests.conftest import lines_df

NOT_TERMINATOR = r"[^\n\r\u0085\u2028\u2029]"
WS = "".join(chr(c) for c in range(33))

PIECES = ["[[", "]]", "[", "]", "<title>", "</title>", "<TITLE>", "A", "b", " ", "\t", "\r",
          "\u0085", "\u2028", "\u00a0", "É", "É", "|", "#", "Category:", "&amp;", "x"]


def titles_by_rule(line):
    m = re.search(f"<title>({NOT_TERMINATOR}+?)</title>", line)
    return (m.group(1) if m else ""), (m.group(1) if m else "").strip(WS)


def links_by_rule(line):
    out = []
    for match in re.findall(rf"\[\[{NOT_TERMINATOR}*?\]\]", line):
        cleaned = match.replace("[[", "").replace("]]", "")
        if cleaned:
            out.append(cleaned.strip(WS))
    return out


lines = st.lists(st.lists(st.sampled_from(PIECES), max_size=14).map("".join),
                 min_size=1, max_size=20)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_titles_and_links_follow_the_rules(spark, corpus):
    df = lines_df(spark, corpus)
    tags = {r.line_id: r.value for r in extract_tag(df).collect()}
    titles = {r.line_id: r.title for r in page_titles(df).collect()}
    got = {}
    for r in extract_links(df).collect():
        got.setdefault(r.line_id, {})[r.k] = (r.src, r.dst)
    for i, line in enumerate(corpus, start=1):
        raw, title = titles_by_rule(line)
        assert tags[i] == raw
        assert titles[i] == title
        want = links_by_rule(line)
        have = got.get(i, {})
        assert [have[k][1] for k in sorted(have)] == want
        assert sorted(have) == list(range(1, len(want) + 1))
        assert all(src == title for src, _ in have.values())
