"""Personal ranks and ranks after edits against a direct solution of the equations."""

import os

import numpy as np
import pytest

from linkrank.jobs import ranking
from linkrank.jobs.common import counts
from linkrank.operators import rank as rk
from linkrank.operators.graph import link_counts
from linkrank.operators.settled import personal_ranks, ranks_after_edits
from tests.conftest import lines_df


def solved(link_rows, own, damping=0.85):
    """The ranks of V from the linear equations; ``link_rows`` are ``(src, dst, c)``."""
    out = {}
    for src, dst, c in link_rows:
        if dst is not None:
            out.setdefault(src, {})
            if dst:
                out[src][dst] = out[src].get(dst, 0) + c
    place = {page: i for i, page in enumerate(out)}
    system = np.eye(len(out))
    for page, links in out.items():
        links = links or {"": 1}
        for dst, c in links.items():
            if dst in place:
                system[place[dst], place[page]] -= damping * c / sum(links.values())
    right = np.array([(1 - damping) * own(page) for page in out])
    return dict(zip(out, np.linalg.solve(system, right))) if out else {}


def close(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) <= 1e-6 * want[p] for p in want)


def test_personal_ranks_of_the_wiki(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    starts = ("Glossary of Terms", "Catalogue of Minor Stars")
    rows = [tuple(r) for r in counts(spark, data_dir).collect()]
    want = {p: r for p, r in solved(rows, lambda p: p in starts).items() if r > 1e-15}
    assert len(want) > 2
    close({r.page: r["rank"] for r in ranking.personal_ranks(spark, data_dir).collect()}, want)


def test_ranks_after_edits_of_the_wiki(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    old, new = (solved([tuple(r) for r in counts(spark, data_dir, t).collect()], lambda p: 1)
                for t in ("wiki_lines", "later_dump_lines"))
    got = ranking.rank_after_edits(spark, data_dir).collect()
    close({r.page: r["rank"] for r in got}, new)
    close({r.page: r.old_rank for r in got if r.old_rank is not None}, {p: old[p] for p in old.keys() & new.keys()})


def page(title, *links):
    return f"<title>{title}</title>{' '.join(f'[[{x}]]' for x in links)}"


@pytest.mark.parametrize("starts", [["a", "z", "missing"], ["missing"]])
def test_chains_rings_and_starts_outside_the_wiki(spark, starts):
    """A long chain into a ring, a page that nothing leads to, a dangling and a blank link."""
    lines = [page("a", "p0", "gone")] + [page(f"p{i}", f"p{i + 1}") for i in range(30)] + [
        page("p30", "p25", "p25", " "), page("z", "a"), page("", "z"), page("only blank", " ")]
    linked = link_counts(lines_df(spark, lines)).cache()
    want = {p: r for p, r in solved([tuple(r) for r in linked.collect()], lambda p: p in starts).items() if r > 1e-15}
    close({r.page: r["rank"] for r in personal_ranks(spark, linked, starts).collect()}, want)


def test_saved_ranks_do_not_change_the_result(spark):
    linked = link_counts(lines_df(spark, [page("a", "b"), page("b", "a", "c"), page("c", "a")])).cache()
    want = solved([tuple(r) for r in linked.collect()], lambda p: 1)
    for saved in ([("a", 900.0), ("gone", 3.0)], []):
        got = ranks_after_edits(spark, linked, spark.createDataFrame(saved, "page string, rank double")).collect()
        close({r.page: r["rank"] for r in got}, want)
        assert {r.page: r.old_rank for r in got} == {"a": None, "b": None, "c": None} | dict(saved[:1])


def test_rounds_run_on_numbers_instead_of_names(spark):
    counts = spark.createDataFrame([("A", "B", 2), ("B", "A", 1), ("B", "Nowhere", 1), ("C", "A", 1)],
                                   "src string, dst string, c bigint")
    pairs, vertices, names = rk.with_numbers(*rk.out_pairs_from_counts(counts))
    assert dict(pairs.dtypes) == {"src": "bigint", "dst": "bigint", "c": "bigint"}
    name = {r.page: r.name for r in names.collect()}
    assert {(name[r.src], name[r.dst], r.c) for r in pairs.collect()} == {("A", "B", 2), ("B", "A", 1), ("C", "A", 1)}
    assert {(name[r.page], r.deg) for r in vertices.collect()} == {("A", 2), ("B", 2), ("C", 1)}


def test_groups_that_keep_their_rank_settle_in_few_rounds(spark, monkeypatch):
    """Plain rounds need over 100 here, because no rank leaves the two closed groups."""
    rounds, one_round = [], rk.one_round
    monkeypatch.setattr(rk, "one_round", lambda *args: rounds.append(1) or one_round(*args))
    lines = [page("a", "b", "x", "p"), page("b", "c", "a"), page("c", "b"), page("x", "y", "y", "x"), page("y", "x"),
             page("p", "a", "gone")]
    linked = link_counts(lines_df(spark, lines)).cache()
    rows = [tuple(r) for r in linked.collect()]
    close({r.page: r["rank"] for r in personal_ranks(spark, linked, ["a"]).collect()}, solved(rows, lambda p: p == "a"))
    close({r.page: r["rank"] for r in rk.pagerank_until_converged(spark, linked).collect()}, solved(rows, lambda p: 1))
    assert len(rounds) <= 50
