"""Filtering, deduplication, mixing and packing against plain statements of their rules.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from linkrank.llm import line_dedup, mixing, packing, quality, simhash

SCHEMA = "doc_id bigint, text string, source string, fp int, part double"
WORDS = ["alpha", "beta", "Gamma", "delta", "ümlaut", "eps***", "zeta", "eta|", "theta", "iota"]


def prose(seed, n):
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + str(draw.randrange(50)) + draw.choice([" ", " ", "\n", "  "])
                   for _ in range(n))


def corpus():
    shared = prose(99, 40)
    texts = {i: prose(i, 30 + i) for i in range(1, 13)}
    texts |= {20: texts[3], 21: texts[3], 22: texts[3] + " tail", 23: "x" + shared + "y",
              24: prose(5, 20) + shared, 25: shared[5:90] + shared[3:70], 26: None, 27: "", 28: " \n ",
              29: "short one", 30: "word " * 400, 31: prose(31, 9000), 32: "a\nb\na\nb\na\n"}
    return [(i, t, f"s{i % 3}" if i % 7 else None, i, 0.5) for i, t in texts.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def test_simhash_groups(docs):
    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t, *_ in corpus()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    got = {r.doc_id: (r.fp & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_bk_tree_finds_all_neighbours():
    draw, tree, seen = random.Random(1), simhash.BKTree(2), []
    for n in range(400):
        value = draw.choice(seen) ^ (1 << draw.randrange(64)) if seen and n % 3 else draw.getrandbits(64)
        assert sorted(tree.add(value, n)) == [i for i, v in enumerate(seen) if (v ^ value).bit_count() <= 2]
        seen.append(value)


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(i, draw.randrange(0, 80), draw.choice(["a", "a", "a", "b", "c", None]))
            for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, n long, source string")
    runs = [sorted(map(tuple, mixing.mix_sources(table.repartition(k), size=table["n"]).collect()))
            if k == 1 else sorted(map(tuple, mixing.mix_sources(table, size=table["n"]).collect()))
            for k in (2, 3)]
    assert runs[0] == runs[1]
    total, taken, size, target = sum(r[1] for r in rows), Counter(), {}, {}
    for _, source, n, source_size, goal, copies in (r for r in mixing.mix_sources(
            table, size=table["n"]).collect()):
        taken[source] += n * copies
        size[source], target[source] = source_size, goal
        assert copies <= 3
    assert sum(target.values()) == pytest.approx(total)
    free = {s: target[s] / w for s, w in (("a", 1), ("b", 2), ("c", 3), (None, 1))
            if target[s] < 3 * size[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(abs(taken[s] - target[s]) < 80 for s in target)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in corpus()}
    rows = packing.pack_documents(docs).collect()
    per_doc, per_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        per_doc[r.doc_id].append((r.piece, r.start, r.length))
        per_sequence[r.sequence_id].append((r.offset, r.length))
    for i, pieces in per_doc.items():
        at = 0
        for n, (piece, start, length) in enumerate(sorted(pieces)):
            assert (piece, start) == (n, at) and (n == 0 or length == 1024)
            at += length
        assert at == sizes[i]
    for places in per_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(per_doc) == len(sizes)


def test_two_pieces_replace_the_smallest():
    assert sorted(map(sorted, packing.pack_lengths([7, 2, 0 + 2, 1], 10))) == [[0, 1, 3], [2]]
    packed = packing.pack_lengths([6, 3, 2, 2], 10)
    assert sorted(sum(packed, [])) == [0, 1, 2, 3] and [0, 2, 3] in map(sorted, packed)


def test_line_dedup_keeps_first_passage(spark):
    passage = "\n".join(f"line {i} of the passage" for i in range(12))
    rows = [(1, f"intro\n{passage}\nend"), (2, f"other\nstart\n{passage}\nfinish"), (3, passage),
            (4, "nothing shared\nat all"), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table).collect()}
    assert [got[i].text for i in (1, 4, 5, 6)] == [dict(rows)[i] for i in (1, 4, 5, 6)]
    assert got[2].text == "other\nstart\nfinish" and got[3].text == ""
    assert [got[i].removed_lines for i in (1, 2, 3)] == [0, passage.count("\n") + 1, passage.count("\n") + 1]


def test_line_dedup_finds_short_passages_and_keeps_single_lines(spark):
    rows = [(1, "a\nshared one\nshared two\nb"), (2, "shared one\nshared two"), (2, "c\nshared two\nd"),
            (3, "c\nd\nshared one\nx\nshared one\nshared two"), (None, "e\nf"), (4, "e\nf\ng\ne\nf")]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, n int")
    got = [(r.doc_id, r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(table).collect()]
    want = [(1, rows[0][1], 0), (2, "", 2), (2, rows[2][1], 0), (3, "c\nd\nshared one\nx", 2),
            (None, "e\nf", 0), (4, "g", 4)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_line_dedup_cuts_passages_whose_surroundings_repeat_too(spark):
    passage = "first shared\n\n\n\nsecond shared\nthird shared"
    rows = [(1, f"a\nb\n{passage}\nc\nd"), (2, f"e\n\n\n\nf\n{passage}\ng\nh"), (4, "i\ni\ni"), (5, "i\ni")]
    rows.append((3, rows[1][1]))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(table).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("e\n\n\n\nf\ng\nh", 6), 3: ("", 13), 4: ("i\ni\ni", 0), 5: ("", 2)}


def test_quality_statistics(docs, spark):
    labels = spark.createDataFrame([(i, int(i < 9)) for i in range(1, 13)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    for i, text, *_ in corpus():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), i
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
