"""Pipeline stages on odd rows."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import line_dedup, near_duplicate_removal, source_mixing
from linkrank.llm.mixing import mix_sources


def test_near_duplicate_removal_keeps_documents_without_an_id(spark):
    long_text = " ".join(f"word{i}" for i in range(40))
    other = " ".join(f"term{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(1, long_text, "a"), (2, long_text, "b"), (None, other, "c"), (3, None, None)],
        "doc_id bigint, text string, source string")
    kept = near_duplicate_removal(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.source) for r in kept.collect()} == {(1, "a"), (None, "c"), (3, None)}


def test_near_duplicate_removal_keeps_one_of_repeated_rows(spark):
    text, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("word", "term"))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, other), (3, text + " end"), (None, None)],
                                 "doc_id bigint, text string")
    kept = near_duplicate_removal(spark, docs, "").collect()
    assert sum(r.doc_id == 1 for r in kept) == 1 and len(kept) == len(set(kept))


def test_stages_on_clashing_and_missing_columns(spark):
    """Extra columns may have any name, and only ids, texts and sources are needed."""
    passage = "\n".join(f"a line of many words, number {i}" for i in range(6))
    rows = [(i, text, source, "x", i * 10) for i, (text, source) in enumerate(
        [(passage, "a"), ("own start\n" + passage, "b"), (passage, "b"), (None, None), ("", "a"), ("one word", "b")])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _id string, _first int")
    cut = line_dedup(spark, docs, "")
    assert {(r.doc_id, r.text, r["_first"]) for r in cut.collect()} == {
        (0, passage, 0), (1, "own start", 10), (5, "one word", 50)}
    kept = near_duplicate_removal(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 3, 5} and kept.columns == docs.columns
    mixed = source_mixing(spark, docs, "")
    assert mixed.columns == docs.columns


def test_mix_takes_each_document_as_often_as_the_operator_says(spark):
    words = [(i, " ".join(["w"] * (1 + i % 37)), "abc"[i % 3] if i % 10 else None) for i in range(400)]
    docs = spark.createDataFrame(words + [words[5], words[5]], "doc_id bigint, text string, source string")
    want = {r.doc_id: r.copies for r in mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).collect()}
    got = Counter(r.doc_id for r in source_mixing(spark, docs, "").collect())
    assert got == Counter({i: n * (3 if i == 5 else 1) for i, n in want.items() if n})
