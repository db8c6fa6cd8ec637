"""Pack tokenised documents into sequences of a fixed length: best two fit.

A document longer than a sequence is cut into full pieces and one shorter first
piece.  Shorter pieces are packed greedily, the longest that fits first; then a
sequence's smallest piece gives way to the two unpacked pieces that together
fill its gap better.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linkrank.llm.byte_pairs import ByteCoder, read_vocabulary
from linkrank.session import stash
from linkrank.sources import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces packed together; each such group leaves about one sequence part empty.
GROUP_PIECES = 100_000


def _piece_table(vocabulary, length: int):
    """Column function: ids of a text cut into pieces, as arrays of lengths and CRC-32s."""
    coder: list[ByteCoder] = []

    @F.arrow_udf("length array<int>, crc array<bigint>")
    def pieces(texts: pa.Array) -> pa.Array:
        if not coder:
            coder.append(ByteCoder(vocabulary.value, special=True))
        lengths, sums = [], []
        end = np.array([END_ID], "<u4").tobytes()
        for text in texts:
            ids = coder[0].encode(text.as_py() or "")
            ids = ids.astype("<u4").tobytes() + end
            first = len(ids) % (4 * length) or 4 * length
            cuts = [0, *range(first, len(ids) + 1, 4 * length)]
            lengths.append([(b - a) // 4 for a, b in zip(cuts, cuts[1:])])
            sums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])])
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.list_(pa.int32())), pa.array(sums, pa.list_(pa.int64()))],
            ["length", "crc"])

    return pieces


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, none above ``capacity`` together."""
    waiting = defaultdict(list)
    for at in range(len(lengths) - 1, -1, -1):
        waiting[lengths[at]].append(at)
    there = sum(1 << n for n in waiting)  # bit n: a piece of n tokens waits

    def longest(most: int) -> int:
        return (there & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 else 0

    def take(n: int) -> int:
        nonlocal there
        at = waiting[n].pop()
        if not waiting[n]:
            there ^= 1 << n
        return at

    def best_two(room: int, least: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum in ``(least, room]``."""
        best, found, a = least, None, longest(room - 1)
        while a > 0 and 2 * a > best:
            b = longest(min(a, room - a))
            if b == a and len(waiting[a]) < 2:
                b = longest(a - 1)
            if b > 0 and a + b > best:
                best, found = a + b, (a, b)
                if best == room:
                    break
            a = longest(a - 1)
        return found

    out = []
    while there:
        bin_, gap = [], capacity
        while (n := longest(gap)) > 0:
            bin_.append(take(n))
            gap -= n
        if gap and there:
            smallest = lengths[bin_[-1]]
            pair = best_two(gap + smallest, smallest)
            if pair:
                back = bin_.pop()
                bin_ += [take(n) for n in pair]
                waiting[smallest].append(back)
                there |= 1 << smallest
        out.append(bin_)
    return out


def _pack(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        lengths = rows["length"].to_pylist()
        sequence, offset = np.zeros((2, len(lengths)), np.int64)
        base = TaskContext.get().partitionId() << 33
        for number, members in enumerate(pack_lengths(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = base + number, at
                at += lengths[i]
        yield from (rows.append_column("sequence_id", pa.array(sequence))
                    .append_column("offset", pa.array(offset)).to_batches())

    return pack


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``<id>, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.

    ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``) holds the vocabulary.  A
    null or empty text is one piece with the end id alone.  Repeated rows are
    packed each; a null id stays null.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))
    cut = docs.select(F.col(id_col).alias("_id"), _piece_table(vocabulary, capacity)(text_col).alias("p"))
    before = F.when(F.col("piece") > 0, F.element_at("lengths", 1)
                    + (F.col("piece") - 1) * capacity).otherwise(0)
    pieces, _ = stash(
        cut.select("_id", F.col("p.length").alias("lengths"),
                   F.posexplode(F.arrays_zip("p.length", "p.crc")).alias("piece", "part"))
        .select("_id", "piece", before.cast("bigint").alias("start"),
                F.col("part.length").cast("bigint").alias("length"),
                F.col("part.crc").alias("ids_crc32")), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = (pieces.repartition(groups, F.xxhash64("_id", "piece"))
             .sortWithinPartitions("_id", "piece", "ids_crc32"))
    schema = StructType(dealt.schema.fields + [StructField("sequence_id", LongType()),
                                               StructField("offset", LongType())])
    return dealt.mapInArrow(_pack(capacity), schema).withColumnRenamed("_id", id_col)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every row of the documents table lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
