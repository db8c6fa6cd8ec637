"""Streaming jobs fed in several arrivals, stopped and restarted.

The dump rows are written as a sequence of parquet files; each file is one
arrival.  Redelivered copies are placed in later files, as in a real dump.
"""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkrank.jobs.common import corpus
from linkrank.operators import graph, profile
from linkrank.operators.extract import extract_links
from linkrank.operators.rank import pagerank_from_counts
from linkrank.sources import dedupe_lines
from linkrank.streaming import jobs as sj
from linkrank.streaming.sources import wiki_line_stream


def _write_arrivals(spark, rows, folder, n_files):
    ordered = rows.withColumn("_pos", F.monotonically_increasing_id())
    total = ordered.count()
    bounds = [total * i // n_files for i in range(n_files + 1)]
    ranked = ordered.withColumn("_i", F.row_number().over(Window.orderBy("_pos")) - 1)
    for part in range(n_files):
        (ranked.where((F.col("_i") >= bounds[part]) & (F.col("_i") < bounds[part + 1]))
         .drop("_pos", "_i").coalesce(1)
         .write.parquet(os.path.join(folder, f"arrival-{part:03d}")))


@pytest.fixture(scope="module")
def dump(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(os.path.join(src, "wiki_lines.parquet"))
    # Repeat a few rows in a later arrival: redeliveries of earlier lines.
    redelivered = rows.orderBy("line_id").limit(25)
    base = str(tmp_path_factory.mktemp("arrivals"))
    staged = os.path.join(base, "all")
    _write_arrivals(spark, rows.unionByName(redelivered), staged, 4)
    return src, staged


def _stream(spark, folder):
    return wiki_line_stream(spark, folder, max_files_per_trigger=1)


def _inbox(tmp_path, staged, parts):
    inbox = tmp_path / "inbox"
    inbox.mkdir(exist_ok=True)
    for order, name in enumerate(sorted(os.listdir(staged))[:parts]):
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                target = inbox / f"{name}.parquet"
                if not target.exists():
                    target.write_bytes(open(os.path.join(staged, name, f), "rb").read())
                    # The file source takes new files in modification-time order.
                    stamp = 1_700_000_000 + 60 * order
                    os.utime(target, (stamp, stamp))
    return str(inbox)


def _batch_corpus(spark, src):
    return dedupe_lines(corpus(spark, src))


def test_links_once_per_line_across_restart(spark, dump, tmp_path):
    src, staged = dump
    table, ck = str(tmp_path / "edges"), str(tmp_path / "ck")
    sj.start_extract_links(_stream(spark, _inbox(tmp_path, staged, 2)), table, ck,
                           available_now=True).awaitTermination()
    sj.start_extract_links(_stream(spark, _inbox(tmp_path, staged, 4)), table, ck,
                           available_now=True).awaitTermination()
    got = sj.read_extract_links(spark, table)
    want = extract_links(_batch_corpus(spark, src))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_in_degrees_across_restart(spark, dump, tmp_path):
    src, staged = dump
    table, ck = str(tmp_path / "deg"), str(tmp_path / "ck")
    for parts in (1, 3, 4):
        sj.start_in_degrees(_stream(spark, _inbox(tmp_path, staged, parts)), table, ck,
                            available_now=True).awaitTermination()
    got = sj.read_in_degrees(spark, table)
    want = profile.in_degrees(graph.link_counts(_batch_corpus(spark, src)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_page_count_and_titles(spark, dump, tmp_path):
    src, staged = dump
    inbox = _inbox(tmp_path, staged, 4)
    sj.start_page_count(_stream(spark, inbox), str(tmp_path / "n"), str(tmp_path / "ck1"),
                        available_now=True).awaitTermination()
    want = graph.count_pages(graph.link_counts(_batch_corpus(spark, src))).first().n_pages
    assert sj.read_page_count(spark, str(tmp_path / "n")).first().n_pages == want
    sj.start_first_seen_titles(_stream(spark, inbox), str(tmp_path / "t"),
                               str(tmp_path / "ck2"), available_now=True).awaitTermination()
    titles = sj.read_first_seen_titles(spark, str(tmp_path / "t"))
    lines = _batch_corpus(spark, src).count()
    assert titles.agg(F.sum("lines")).first()[0] == lines


def test_hourly_windows_cover_every_row(spark, dump, tmp_path):
    src, staged = dump
    table, ck = str(tmp_path / "h"), str(tmp_path / "ck")
    sj.start_links_per_hour(_stream(spark, _inbox(tmp_path, staged, 4)), table, ck,
                            available_now=True).awaitTermination()
    final_only = sj.read_links_per_hour(spark, table, ck, include_open=False)
    everything = sj.read_links_per_hour(spark, table, ck)
    rows = dedupe_lines(spark.read.parquet(os.path.join(src, "wiki_lines.parquet")))
    timed = rows.where(~F.regexp_like("source_file", F.lit("(^|/)[_.][^/]*$"))
                       & F.col("fetched_at").isNotNull())
    assert everything.agg(F.sum("lines")).first()[0] == timed.count()
    assert final_only.count() < everything.count()
    assert everything.select("window_start").distinct().count() == everything.count()


def test_rank_and_adjacency_after_each_batch(spark, dump, tmp_path):
    src, staged = dump
    folder, ck = str(tmp_path / "rank"), str(tmp_path / "ck")
    sj.start_rank_wiki(_stream(spark, _inbox(tmp_path, staged, 4)), folder, ck,
                       available_now=True).awaitTermination()
    published = spark.read.parquet(f"{folder}/ranking").select("batch_id").distinct().count()
    assert published == 4
    got = {r.page: r.rank for r in sj.read_rank_wiki(spark, folder).collect()}
    want_state = pagerank_from_counts(spark, graph.link_counts(_batch_corpus(spark, src)))
    want = {r.page: r.r0 for r in want_state.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) <= 1e-9 * max(1.0, abs(want[p])) for p in want)

    adj_folder, adj_ck = str(tmp_path / "adj"), str(tmp_path / "ck2")
    sj.start_upsert_adjacency(_stream(spark, _inbox(tmp_path, staged, 4)), adj_folder, adj_ck,
                              available_now=True, compact_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(adj_folder, "snapshots"))) == ["round=1", "round=3"]
    stored = {r.page: sorted(r.outlinks) for r in sj.read_adjacency(spark, adj_folder).collect()}
    batch = graph.build_adjacency(graph.link_counts(_batch_corpus(spark, src)))
    assert stored == {r.page: sorted(r.outlinks) for r in batch.collect()}
