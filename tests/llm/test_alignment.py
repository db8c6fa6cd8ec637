"""Token alignment against a plain walk over bytes.  All texts are made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from linkrank.llm import alignment, byte_pairs, pieces


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, byte_pairs.VOCABULARY))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, pieces.VOCABULARY))


def plain(libraries, text):
    """Tokens, links and groups of one text by comparing byte ranges."""
    a_lib, b_lib = libraries
    if not text or "▁" in text:
        return [], [], [], []
    byte_of = byte_pairs.character_bytes()
    sides = []
    for ids, size in ((a_lib.encode(" " + text, add_special_tokens=False).ids,
                       lambda i: len(bytes(byte_of[c] for c in a_lib.id_to_token(i)))),
                      (b_lib.encode(text), lambda i: 1 if b_lib.is_byte(i)
                       else len(b_lib.id_to_piece(i).replace("▁", " ").encode()))):
        at, spans = 0, []
        for i in ids:
            spans.append((at, at + size(i), i))
            at += size(i)
        sides.append(spans)
    links = [(i, j) for i, (s, e, _) in enumerate(sides[0]) for j, (t, f, _) in enumerate(sides[1])
             if s < f and t < e]
    ends = sorted({e for _, e, _ in sides[0]} & {e for _, e, _ in sides[1]})
    groups = [tuple(sum(e <= end for _, e, _ in side) for side in sides) for end in ends]
    return [i for *_, i in sides[0]], [i for *_, i in sides[1]], links, groups


TEXTS = [None, "", " ", "The cat sat.", "The cat sat.", "Straße 日本語 😀 naïve", "a ▁ b", "<|endoftext|> </s>",
         "  two  spaces\n\n\tand\ttabs ", "tokenization of unbelievable wordplay " * 4, "\x00 nul", "ʘʘ the"]


def test_alignment_equals_plain_walk(spark, libraries):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, links int")
    for r in alignment.aligned_tokens(docs).collect():
        a, b, links, groups = plain(libraries, TEXTS[r.doc_id])
        assert (r.a_ids, r.b_ids) == (a, b)
        assert [tuple(x) for x in r.links] == links
        assert [tuple(x) for x in r.groups] == groups


def test_statistics_equal_plain_counts(spark, libraries, monkeypatch):
    draw = random.Random(2)
    words = "the of and tokenization unbelievable 2024 straße, end. naïve quick-brown 日本".split()
    texts = TEXTS + [" ".join(draw.choices(words, k=draw.randrange(1, 60))) for _ in range(40)]
    walked = [plain(libraries, t) for t in texts]
    counts = Counter(pair for a, b, links, _ in walked for pair in {(a[i], b[j]) for i, j in links})
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    got = {r.doc_id: r for r in alignment.link_statistics(docs).collect()}
    assert len(got) == len(texts)
    for i, (a, b, links, groups) in enumerate(walked):
        of = [counts[a[x], b[y]] for x, y in links]
        starts = [(0, 0), *groups]
        text = ";".join(",".join(map(str, a[p:q])) + "|" + ",".join(map(str, b[r:s]))
                        for (p, r), (q, s) in zip(starts, groups))
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert r.count_sum == sum(of)
        assert r.n_best == sum(n == best[a[x]] for n, (x, _) in zip(of, links))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if a else "")


def test_stretches_and_chunks_change_nothing(spark, monkeypatch):
    aligner = alignment.Aligner(byte_pairs.read_vocabulary(), pieces.read_model())
    texts = ["unbelievable tokenization, naïve wordplay. " * 200, "x" * 5_000, None, " " * 3_000, "end"]
    whole = aligner.align(texts)
    monkeypatch.setattr(alignment, "_STRETCH", 3)
    for name, value in vars(aligner.align(texts)).items():
        assert np.array_equal(value, getattr(whole, name)), name


def test_white_space_of_a_million_characters():
    coder = byte_pairs.ByteCoder(byte_pairs.read_vocabulary())
    ids = coder.encode("a" + " " * 1_000_000 + "b")
    assert b"".join(coder.entries[i] for i in ids) == b"a" + b" " * 1_000_000 + b"b"


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.link_statistics(none).count() == alignment.aligned_tokens(none).count() == 0
