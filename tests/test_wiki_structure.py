"""Groups, cores, triangles, reach and related pages against plain Python on whole small wikis."""

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from linkrank.jobs import navigation as nav
from linkrank.operators.graph import link_counts
from linkrank.operators import mutual, neighbours, reach, related
from tests.conftest import lines_df

# Made up for these tests: page -> links, with a ring, a tail, a clique, loops and blank links.
SMALL_WIKI = [("a", "b b"), ("b", "c"), ("c", "a d"), ("d", "e"), ("e", "d"), ("f", "f a"), ("", "a f"),
              ("k1", "k2 k3 k4"), ("k2", "k3 k4"), ("k3", "k4 k1"), ("k4", "a"), ("g", " "), ("h", "")]


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001", "sf0.01"])
def wiki(request, spark, data_root):
    """``link_counts`` of a wiki and the same rows in Python."""
    if request.param == "made up":
        lines = [f"<title>{t}</title>" + "".join(f"[[{x}]]" for x in links.split(" ") if links)
                 for t, links in SMALL_WIKI]
        counts = link_counts(lines_df(spark, lines)).cache()
    else:
        folder = os.path.join(data_root, request.param)
        if not os.path.isdir(folder):
            folder = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
        counts = nav.counts(spark, folder)
    return counts, [tuple(r) for r in counts.collect()]


def around(rows):
    near = defaultdict(set)
    for src, dst, _ in rows:
        if dst and src != dst:
            near[src].add(dst)
            near[dst].add(src)
    return near


def test_triangles(wiki):
    counts, rows = wiki
    near = around(rows)
    want = {}
    for name, others in near.items():
        found = sum(len(near[x] & others) for x in others) // 2
        n = len(others)
        want[name] = (n, found, found / (n * (n - 1) / 2) if n > 1 else None)
    got = neighbours.link_triangles(counts).collect()
    assert len(got) == len(want)
    assert {r.name: (r.neighbours, r.triangles, r.clustering) for r in got} == {
        k: (n, t, pytest.approx(c) if c is not None else None) for k, (n, t, c) in want.items()}


def test_cores(wiki):
    counts, rows = wiki
    near, want, k = around(rows), {}, 0
    while near:
        loose = [x for x, others in near.items() if len(others) <= k]
        if not loose:
            k += 1
        for x in loose:
            want[x] = k
            for other in near.pop(x):
                if other in near:
                    near[other].discard(x)
    got = neighbours.core_pages(counts).collect()
    assert len(got) == len(want) and {r.name: r.core for r in got} == want
    assert {r.name for r in got if r.in_core} == {x for x, c in want.items() if c == max(want.values())}


def test_closed_groups(wiki):
    counts, rows = wiki
    out = defaultdict(Counter)
    for src, dst, c in rows:
        if dst is not None:
            out[src][dst] += c if dst else 0
    for links in out.values():
        if not +links:
            links[""] = 1
    out = {src: +links for src, links in out.items()}
    back = defaultdict(set)
    for src, links in out.items():
        for dst in links.keys() & out.keys():
            back[dst].add(src)

    def reached(start, steps):
        seen, todo = {start}, [start]
        while todo:
            new = (set(steps(todo.pop())) & out.keys()) - seen
            seen |= new
            todo.extend(new)
        return seen

    want = {}
    for page in out:
        if page not in want:
            group = reached(page, lambda p: out[p]) & reached(page, lambda p: back[p])
            leaving = sum(c for p in group for dst, c in out[p].items() if dst not in group)
            want |= dict.fromkeys(group, (min(group), len(group), leaving))
    got = mutual.closed_groups(counts).collect()
    assert len(got) == len(want) and {r.page: tuple(r)[1:] for r in got} == want


def test_reach(wiki):
    counts, rows = wiki
    out = defaultdict(set)
    for src, dst, _ in rows:
        if dst:
            out[src].add(dst)
    got = {(r.page, r.clicks): r.reach for r in reach.reach_within(counts, 3).collect()}
    assert got.keys() == {(p, k) for p in out for k in (1, 2, 3)}
    for page in out:
        seen = {page}
        for k in (1, 2, 3):
            seen = seen.union(*[out[p] for p in seen if p in out])
            assert abs(got[page, k] - len(seen)) <= 0.1 * len(seen), (page, k)


@pytest.fixture(scope="module")
def indexed_wiki(spark):
    """Links of a made-up wiki: an index of 6,000 names, and 300 pages of which most link to it."""
    out = {"index": {f"n{i}" for i in range(6000)} | {"p0", "p7"}, "other index": {f"n{i}" for i in range(4000, 9000)}}
    for i in range(300):
        out[f"p{i}"] = {f"p{(i * 7 + k) % 300}" for k in range(1, 4)} | {f"own {i}"}
        out[f"p{i}"] |= ({"index"} if i % 5 else set()) | ({"other index"} if i % 11 == 0 else set())
    rows = [(src, dst, 1) for src, names in out.items() for dst in names]
    return spark.createDataFrame(rows, "src string, dst string, c bigint").cache(), out


def test_pages_that_link_to_an_index_keep_only_what_it_does_not_see(indexed_wiki, monkeypatch, tmp_path):
    counts, out = indexed_wiki
    monkeypatch.setattr(reach, "scratch_path", lambda spark, label: str(tmp_path / label))
    reach.reach_within(counts, 3)
    kept = counts.sparkSession.read.parquet(str(tmp_path / "reach" / "clicks=2")).collect()
    sizes = {r.src: sum(len(v) for v in r if isinstance(v, (bytes, bytearray, list))) for r in kept}
    assert sizes.keys() == out.keys()
    assert max(size for page, size in sizes.items() if "index" in out[page]) < 1000


def test_reach_is_the_same_with_and_without_hubs(indexed_wiki):
    counts, out = indexed_wiki
    got = {(r.page, r.clicks): r.reach for r in reach.reach_within(counts, 4).collect()}
    assert got == {(r.page, r.clicks): r.reach for r in reach.reach_within(counts, 4, most_hubs=0).collect()}
    assert len(got) == 4 * len(out)
    for page in out:
        seen = {page}
        for k in (1, 2, 3, 4):
            seen = seen.union(*[out[p] for p in seen if p in out])
            assert abs(got[page, k] - len(seen)) <= 0.1 * len(seen), (page, k)


def test_similar_pages(wiki):
    counts, rows = wiki
    linkers, linked = defaultdict(set), defaultdict(set)
    for src, dst, _ in rows:
        if src and dst:
            linkers[dst].add(src)
    for dst, by in linkers.items():
        for src in by if len(by) > 1 else ():
            linked[src].add(dst)
    shared = Counter(pair for names in linked.values() for pair in combinations(sorted(names), 2))
    want = {(a, b): (n, n / len(linkers[a] | linkers[b])) for (a, b), n in shared.items()
            if 2 * n >= len(linkers[a] | linkers[b])}
    rows = related.similar_pages(counts).collect()
    got = {(r.page_a, r.page_b): (r.shared, r.similarity) for r in rows}
    assert len(rows) == len(got) and got.items() <= want.items()
    small = {p for p in want if max(len(linkers[x]) for x in p) <= related.SMALL}
    assert small <= got.keys() and len(got) >= 0.95 * len(want)


def test_a_turn_asks_only_names_whose_neighbours_fell(spark, monkeypatch):
    """Of a long chain, one name at each end falls per turn; the ring beside it never moves."""
    asked, write = [], neighbours.stash

    def counted(df, label):
        out = write(df, label)
        if label == "cores-asked":
            asked.append(out[0].count())
        return out

    monkeypatch.setattr(neighbours, "stash", counted)
    links = [(f"p{i}", f"p{i + 1}", 1) for i in range(14)] + [(f"r{i}", f"r{(i + 1) % 40}", 1) for i in range(40)]
    got = neighbours.core_pages(spark.createDataFrame(links, "src string, dst string, c bigint")).collect()
    assert {(r.name[0], r.core, r.in_core) for r in got} == {("p", 1, False), ("r", 2, True)} and len(got) == 55
    assert 5 < len(asked) < 12 and max(asked) <= 2
