"""Piece encoding against the SentencePiece library, on texts made up for these tests."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import pieces


@pytest.fixture(scope="module")
def coder():
    return pieces.PieceCoder(pieces.read_model())


SCRAPS = [" ", "  ", "▁", "the", "ing", "qu", "x", "\n", "\t", "\r\n", "é", "é", "中", "日本", "😀", "\x00",
          "<s>", "</s>", "<0x0A>", "<unk>", "10", "...", "=-", "##", " ", "ß", "ʘ"]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.lists(st.sampled_from(SCRAPS), max_size=20).map("".join),
                 st.text("abcdehinorst ", max_size=60)))
def test_ids_equal_the_librarys(coder, text):
    assert coder.encode(text).tolist() == coder.library.encode(text)


@pytest.mark.parametrize("text", [" " * 50_001, "a" * 50_000, "=-" * 20_000, "\n" * 9_999, "ÿЖ中" * 9_000,
                                  "thethe" * 5_000 + "ʘ"])
def test_long_runs_without_words(coder, text):
    assert coder.encode(text).tolist() == coder.library.encode(text)


def test_steps_back_where_the_longest_piece_is_wrong(coder):
    """Random letters often need a shorter piece than the longest, and sometimes a step back."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aehinorst", k=draw.randrange(2, 25))) for _ in range(3_000)]
    assert all("".join(coder.split(w)) == w and coder.split(w) == coder.merged(w) for w in words)


def test_forgetting_units_changes_nothing(coder, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED", 3)
    text = "one two three four five six one two three"
    assert coder.encode(text).tolist() == coder.library.encode(text)


def test_columns_for_odd_rows(spark, coder):
    texts = [None, "", " ", "Plain words, twice.", "Plain words, twice.", "tab\tand ▁ sign", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    got = pieces.encoded_texts(docs).orderBy("doc_id").collect()
    want = [coder.library.encode(t or "") for t in texts]
    assert [r.ids for r in got] == want
    assert [r.decoded for r in got] == [coder.library.decode(ids) for ids in want]
    assert pieces.encoded_texts(docs.limit(0)).count() == 0


def test_document_digests(spark, coder, out_dir):
    text = "Straße <s> ▁ 中\n\n  end"
    spark.createDataFrame([(7, text), (8, None)], "doc_id bigint, text string").write.parquet(
        f"{out_dir}/documents.parquet")
    ids = coder.library.encode(text)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(tuple, pieces.encoded_documents(spark, out_dir).collect())) == [
        (7, len(ids), sha(",".join(map(str, ids))), sha(coder.library.decode(ids))), (8, 0, sha(""), sha(""))]
