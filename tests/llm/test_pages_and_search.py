"""Archives, main text, quotations and search.  All pages and messages are made up."""

import glob
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.llm import main_text, quotations, topk, warc


def test_archives_round_trip(spark, out_dir):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(5, "http://www.b.org/x?q=1", big), (2, "https://b.org/x", big), (3, None, None),
            (4, "http://a.com/\r\nX: 1", "small"), (6, "http://a.com/", "small"), (9, "http://[bad", big)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, payload string").withColumn(
        "captured_at", F.timestamp_seconds("page_id"))
    warc.write_archives(pages, f"{out_dir}/archives")
    got = warc.merged_index(warc.read_captures(spark, f"{out_dir}/archives")).collect()
    for r in got:
        payload = (dict((i, p) for i, _, p in rows)[r.page_id] or "").encode()
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id in (5, 9) else ("response", None))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert len(got) == 6 and keys == sorted(keys)


def test_archives_keep_odd_rows_and_utc_times(spark, out_dir):
    big = "same text " * 20
    rows = [(None, "http://a.com/", big, 1), (2, "http://a.com/", big, None), (3, None, big, 0), (3, None, "x" * 200, 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, payload string, s bigint").select(
        "page_id", "url", "payload", F.timestamp_seconds("s").alias("captured_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(pages, f"{out_dir}/archives")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = warc.merged_index(warc.read_captures(spark, f"{out_dir}/archives")).collect()
    assert sorted(((r.page_id, r.captured_at, r.payload_bytes, r.record_type, r.refers_to) for r in got), key=str) == [
        (2, None, 200, "response", None), (3, "1970-01-01T00:00:00Z", 200, "response", None),
        (3, "1970-01-01T00:00:00Z", 200, "revisit", 2), (None, "1970-01-01T00:00:01Z", 200, "response", None)]


def test_damaged_payloads_are_noticed(spark, out_dir):
    pages = spark.range(1).select(F.lit(1).alias("page_id"), F.lit("http://a.com/").alias("url"),
                                  F.lit("whole payload").alias("payload"), F.timestamp_seconds(F.lit(0)).alias("captured_at"))
    warc.write_archives(pages, f"{out_dir}/archives")
    records = b""
    for file in glob.glob(f"{out_dir}/archives/*.gz"):
        with gzip.open(file) as archive:
            records += archive.read()
    assert b"whole payload" in records
    os.mkdir(f"{out_dir}/damaged")
    with gzip.open(f"{out_dir}/damaged/part.txt.gz", "wb") as archive:
        archive.write(records.replace(b"whole payload", b"whole pay1oad"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_captures(spark, f"{out_dir}/damaged").collect()


def test_loser_tree_merges_any_number_of_runs():
    draw = random.Random(3)
    for k in range(9):
        runs = [sorted(draw.randrange(20) for _ in range(draw.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


def test_main_text_of_unseen_layouts(spark):
    story = "The river rose by two metres overnight and reached the old mill before dawn on Monday. " * 2
    page = f"""<!DOCTYPE html><html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body>
      <header><h1>Daily</h1></header><ul class="menu"><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul>
      <div class="cookie-notice">We use cookies on this site.</div>
      <main><h2>High&nbsp;water &amp; mud</h2><p>{story}</p><p>{story}<br>More <b>rain</b>.</p></main>
      <div id="comments"><p>{story}</p></div><form><label>Name</label></form><footer>Imprint</footer></body></html>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "<p" * 50)]
    got = dict(spark.createDataFrame(rows, "id int, html string").select(
        "id", main_text.main_text("html")).collect())
    assert got[1] == " ".join(f"High water & mud {story} {story} More rain.".split())
    assert got[2] == got[3] == got[4] == ""


def test_quotations_rebuild_conversations(spark):
    rows = [(1, "Shall we meet on Friday?"), (2, "A different topic."),
            (3, "> shall we  meet on friday?\nYes, at noon."),
            (4, "> > Shall we meet on Friday?\n> Yes, at noon.\nGood."), (5, "> lost words\nHello."), (6, None)]
    got = {r.message_id: tuple(r)[1:] for r in quotations.conversations_from_quotes(
        spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert got == {1: (1, None, 0, rows[0][1]), 2: (2, None, 0, rows[1][1]), 3: (1, 1, 1, "Yes, at noon."),
                   4: (1, 3, 2, "Good."), 5: (5, None, 0, "Hello."), 6: (6, None, 0, None)}


def test_replies_to_common_messages_stay_in_their_conversation(spark):
    rows = [(1, "Where is the key?"), (2, "Who has the map?"), (3, "> Where is the key?\nThanks!"),
            (4, "> Who has the map?\nThanks!"), (5, "> > Who has the map?\n> Thanks!\nWelcome!"),
            (6, "> > Where is the key?\n> Thanks!\nWelcome!"),
            (7, "> > > Who has the map?\n> > Thanks!\n> Welcome!\nBye."),
            (10, "Hello\nAnn"), (11, "Hello\nBob"), (12, "Bye now\nAnn"), (13, "> Hello\n> Ann\nHi Ann."),
            (20, "Ping"), (21, "> Ping\nPong one"), (22, "Ping"), (23, "> Ping\nPong two"), (24, "Ping")]
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in quotations.conversations_from_quotes(
        spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    replies = {3: (1, 1), 4: (2, 2), 5: (2, 4), 6: (1, 3), 7: (2, 5), 13: (10, 10), 21: (20, 20), 23: (22, 22)}
    assert got == {i: replies.get(i, (i, None)) for i, _ in rows}


def test_long_conversations_are_followed_to_their_first_message(spark):
    rows = [(1, "message 1"), (50, "alone")] + [(i, f"> message {i - 1}\nmessage {i}") for i in range(2, 40)]
    got = {r.message_id: (r.conversation_id, r.depth) for r in quotations.conversations_from_quotes(
        spark.createDataFrame(rows, "message_id bigint, text string")).collect()}
    assert got == {i: (1, i - 1) for i in range(1, 40)} | {50: (50, 0)}


def test_top_inner_products_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.integers(-30, 30, (150, 10)).astype(float)
    base[40:90] = base[3]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(200, None), (201, [float("nan")] * 10), (202, [])]
    table = spark.createDataFrame(rows, "id bigint, vector array<double>")
    got = sorted(map(tuple, topk.top_inner_products(table, table.where("id % 20 = 0"), 7).collect()))
    expected = []
    for q in range(0, 150, 20):
        order = sorted((-float(base[q] @ base[c]), c) for c in range(150) if c != q)[:7]
        expected += [(q, n + 1, c, int(-s)) for n, (s, c) in enumerate(order)]
    assert got == expected
    assert topk.top_inner_products(table.limit(0), table.limit(0)).count() == 0
