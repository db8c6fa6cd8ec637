"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times.  The
whole part is certain; the fractions are rounded in pairs.  A pair exchanges
words at random, without bias, until one of the two is taken or left whole, so
the words taken from a source never change by more than its last open document.
Each bucket of documents leaves one open document per source; these meet in a
reduction tree.  The very last is rounded to the nearer side, and one document of
matching size moves the other way to make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import with_positions
from linkrank.session import stash
from linkrank.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
#: No source may be taken more often than this on average.
MAX_REPEATS = 3
#: Documents rounded together in the first step, and open ones in each later step.
BUCKET_ROWS = 10_000
FAN_IN = 64


def word_count(text):
    """Column expression: words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` for sizes held as ``source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size.  A target ends at ``max_repeats`` times its source's size;
    what is above goes to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = with_positions(totals, [F.col("source").asc_nulls_last()])
    turn = F.element_at(F.array(*map(F.lit, weights)),
                        (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed, _ = stash(ordered.select("source", "source_size", turn.alias("weight")), "weights")
    most = F.col("source_size") * max_repeats
    level, capped = 0.0, None
    while True:
        below = most < F.col("weight") * F.lit(level)
        size, ended, weight, n = weighed.agg(
            F.sum("source_size"), F.sum(F.when(below, most).otherwise(0)),
            F.sum(F.when(below, 0).otherwise(F.col("weight"))), F.count_if(below)).first()
        if n == capped or not weight:
            break
        level, capped = (size - ended) / weight, n
    return weighed.select("source", "source_size",
                          F.least(most, F.col("weight") * F.lit(level)).cast("double").alias("target"))


def _round_pairs(seed: int, last: bool):
    """Round runs of rows that share a ``group``, pair by pair.

    Rows come as ``group, size, part, ...``; ``part`` is the fraction to round.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, draw, schema = None, None, None, None

        def table(rows: list[list]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                   schema=schema)

        def close(row: list, others: list[list]) -> None:
            """Round the last open document and let one other make up for the difference."""
            if last:
                whole = float(row[2] >= 0.5)
                missing = (row[2] - whole) * row[1]
                free = [r for r in others if r[2] == float(missing < 0)]
                best = min(free, key=lambda r: abs(abs(missing) - r[1]), default=None)
                if best and abs(abs(missing) - best[1]) < abs(missing):
                    best[2] = 1.0 - best[2]
                row[2] = whole
            others.append(row)

        done = []
        for batch in batches:
            schema = batch.schema
            for row in map(list, zip(*(c.to_pylist() for c in batch.columns))):
                if row[0] != key:
                    if held:
                        close(held, done)
                    if done:
                        yield table(done)
                    key, held, done = row[0], None, []
                    draw = np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF])
                if row[2] in (0.0, 1.0) or not row[1]:
                    row[2] = float(draw.random() < row[2])
                    done.append(row)
                elif held is None:
                    held = row
                else:
                    (_, a_size, a, *_), (_, b_size, b, *_) = held, row
                    gain = min((1 - a) * a_size, b * b_size)
                    loss = min(a * a_size, (1 - b) * b_size)
                    words = gain if draw.random() * (gain + loss) < loss else -loss
                    for doc, moved in ((held, words), (row, -words)):
                        doc[2] += moved / doc[1]
                        if abs(doc[2] - round(doc[2])) < 1e-9:
                            doc[2] = float(round(doc[2]))
                    settled, held = (held, row) if held[2] in (0.0, 1.0) else (row, held)
                    done.append(settled)
                    if held[2] in (0.0, 1.0):
                        done.append(held)
                        held = None
        if held:
            close(held, done)
        if done:
            yield table(done)

    return settle


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                size=None, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """``<id>, source, size, source_size, target, copies`` for every document.

    ``size`` is a column expression, by default the words of ``text``.  The
    result is the same on every run.  A source's ``copies * size`` differs from
    its target by less than one of its documents.  A null source is a source of
    its own, a null text has size 0, and repeated rows are documents of their
    own.
    """
    size = word_count("text") if size is None else size
    rows, _ = stash(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                                size.alias("size")), "sizes")
    targets, _ = stash(source_targets(rows, weights), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = targets.select(F.col("source").alias("_source"), "source_size", "target",
                           share.alias("share"))
    rows = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    open_rows = rows.select(
        "size", (F.col("share") - F.floor("share")).alias("part"), "_id", "source", "source_size",
        "target", F.floor("share").alias("whole"),
        F.pmod(F.xxhash64("_id"), F.lit(buckets)).alias("bucket"))
    level, settled = 0, None
    while True:
        group = F.xxhash64("source", F.col("source").isNull(),
                           F.floor(F.col("bucket") / F.lit(FAN_IN ** level)))
        last = buckets <= FAN_IN ** level
        dealt = (open_rows.select(group.alias("group"), *open_rows.columns).repartition("group")
                 .sortWithinPartitions("group", F.desc("size"), "_id"))
        done, _ = stash(dealt.mapInArrow(_round_pairs(seed + level, last), dealt.schema), "rounded")
        whole = done.where("part IN (0, 1)")
        settled = whole if settled is None else settled.unionByName(whole)
        if last:
            break
        open_rows, level = done.where("part NOT IN (0, 1)").drop("group"), level + 1
    return settled.select(F.col("_id").alias(id_col), "source", "size", "source_size", "target",
                          (F.col("whole") + F.col("part")).cast("bigint").alias("copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    Rows that share an id are all taken as often as the most taken of them.  Only
    the ids of documents that are taken more or less often than is usual for
    their source meet the texts, which Spark shuffles only where these ids are
    too many to broadcast.
    """
    mixed, _ = stash(mix_sources(docs, weights=weights).select("doc_id", "source", "copies"), "copies")
    usual, _ = stash(mixed.groupBy("source").agg(F.mode("copies", True).alias("usual")), "usual-copies")
    known = mixed.join(usual.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    other, _ = stash(known.groupBy("doc_id").agg(
        F.max("copies").alias("copies"), (F.bool_or(F.col("copies") != F.col("usual")) | (F.count("*") > 1)).alias("other"))
        .where("other").select("doc_id", "copies"), "other-copies")
    taken = F.coalesce(other["copies"], usual["usual"]).cast("int")
    return (docs.join(usual, docs["source"].eqNullSafe(usual["source"]))
            .join(other, docs["doc_id"].eqNullSafe(other["doc_id"]), "left")
            .select(F.explode(F.array_repeat(F.struct(*[docs[c] for c in docs.columns]), taken)).alias("row"))
            .select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each row of the documents table."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
