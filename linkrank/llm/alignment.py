"""Align the tokens that two vocabularies cut the same texts into.

Two tokens are linked where they cover a common byte; where tokens of both end
at the same byte, a cut closes a group.  All texts of a batch are merged in
lockstep: one vector holds a pointer into the tokens of A and one into those of
B for every text.  Each step emits the linked pair under the pointers, moves the
pointer whose token ends first, or both at a cut, and drops finished texts.
Long texts take part with several stretches at once, so that one of them does
not keep a batch going alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.byte_pairs import ByteCoder, read_vocabulary
from linkrank.llm.pieces import SPACE, PieceCoder, id_lists, read_model
from linkrank.session import stash
from linkrank.sources import read_table

#: Texts are aligned together up to so many bytes; a longer text is aligned alone.
CHUNK_BYTES = 4 << 20
#: Tokens of A in one stretch of a long text.
_STRETCH = 256


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(link_a, link_b, cut_a, cut_b)``: linked tokens, and the ends of each group, in text order.

    ``a_ends`` and ``b_ends`` are the bytes at which the tokens of all texts
    end, one text after the other; ``firsts`` are the tokens of A at which the
    merging starts, the first of every text among them.
    """
    none = np.zeros(0, np.int64)
    if not len(firsts):
        return none, none, none, none
    starts = np.concatenate([[0], a_ends])[firsts]
    a, b = firsts, np.searchsorted(b_ends, starts, side="right")
    stops = np.append(starts[1:], a_ends[-1])
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        cuts.append((a[cut] + 1, b[cut] + 1))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = np.minimum(a_end, b_end) < stops
        if not going.all():
            a, b, stops = a[going], b[going], stops[going]
    cut_a, cut_b = (np.sort(np.concatenate(x)) for x in zip(*cuts))
    a, b = (np.concatenate(x) for x in zip(*links))
    # every step moved one pointer, or two at a cut: that gives each link its place
    closed = np.zeros(len(a_ends) + 1, np.int64)
    closed[cut_a] = 1
    place = a + b - np.cumsum(closed)[a]
    link_a, link_b = np.empty((2, len(a)), np.int64)
    link_a[place], link_b[place] = a, b
    return link_a, link_b, cut_a, cut_b


@dataclass
class Alignment:
    """Tokens, links and cuts of several texts, each text's part given by its bounds."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    link_bounds: np.ndarray
    cut_bounds: np.ndarray


class Aligner:
    """Both encoders.  B puts a space before each text, so A gets one too."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = ByteCoder(vocabulary), PieceCoder(model)
        lib = self.b.library
        b_entries = [bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i)
                     else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in range(lib.get_piece_size())]
        self.a_entries, self.b_entries = pa.array(self.a.entries, pa.binary()), pa.array(b_entries, pa.binary())
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)]) for x in (self.a.entries, b_entries))
        self._suffixed = pa.array([f"{i}{mark}" for mark in ",|;"
                                   for i in range(max(len(self.a_sizes), len(self.b_sizes)))])

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none where a vocabulary does not keep every byte of the text."""
        if text:
            whole = " " + text
            a, b = self.a.encode(whole), self.b.encode(text)
            whole = whole.encode()
            if all(_joined(entries, ids) == whole
                   for entries, ids in ((self.a_entries, a), (self.b_entries, b))):
                return a, b
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def align(self, texts: list[str | None]) -> Alignment:
        a_ids, b_ids = zip(*map(self.tokens, texts))
        a_bounds, b_bounds = (np.cumsum([0, *map(len, x)]) for x in (a_ids, b_ids))
        a_ids, b_ids = np.concatenate(a_ids), np.concatenate(b_ids)
        firsts = np.union1d(a_bounds, np.arange(0, len(a_ids), _STRETCH))
        link_a, link_b, cut_a, cut_b = lockstep(
            np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]), firsts[firsts < len(a_ids)])
        return Alignment(a_ids, b_ids, link_a, link_b, cut_a, cut_b, a_bounds, b_bounds,
                         np.searchsorted(link_a, a_bounds), np.searchsorted(cut_a, a_bounds, side="right"))

    def group_digests(self, x: Alignment) -> list[str]:
        """SHA-256 of ``a1,a2|b1;a3|b2,b3``: the ids of each text by group; '' without tokens."""
        starts_b, ends_a = np.append(0, x.cut_b[:-1]), x.cut_a
        codes = np.empty(len(x.a_ids) + len(x.b_ids), np.int64)
        step = len(self._suffixed) // 3
        for own, other, ids, mark in ((x.cut_a, starts_b, x.a_ids, 1), (x.cut_b, ends_a, x.b_ids, 2)):
            marked = ids.astype(np.int64)
            marked[own - 1] += mark * step
            codes[np.arange(len(ids)) + np.repeat(other, np.diff(own, prepend=0))] = marked
        written = self._suffixed.take(pa.array(codes))
        _, offsets, data = written.buffers()
        at = np.frombuffer(offsets, np.int32)[x.a_bounds + x.b_bounds] if len(codes) else x.a_bounds
        return [hashlib.sha256(memoryview(data)[i:j - 1]).hexdigest() if i < j else ""
                for i, j in zip(at.tolist(), at[1:].tolist())]


def _joined(entries: pa.Array, ids: np.ndarray) -> bytes:
    data = entries.take(pa.array(ids)).buffers()[2]
    return data.to_pybytes() if data else b""


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of the two columns, up to ``CHUNK_BYTES`` of text at a time."""
    for batch in batches:
        ids, texts = batch.columns
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, side="right")))
            yield ids[first:last], texts[first:last].to_pylist()
            first = last


def _each_chunk(docs: DataFrame, tokenizer_dir: str | None, id_col: str, text_col: str, schema: str, build):
    """Apply ``build(aligner, ids, alignment, number)`` to every chunk of texts."""
    files = docs.sparkSession.sparkContext.broadcast((read_vocabulary(tokenizer_dir), read_model(tokenizer_dir)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for number, (ids, texts) in enumerate(_chunks(batches)):
            aligner = aligner or Aligner(*files.value)
            yield build(aligner, ids, aligner.align(texts), number)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def aligned_tokens(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``<id>, a_ids, b_ids, links, groups``: both encodings of each text and how they fit.

    ``links`` holds ``a, b``, the positions of two tokens that share a byte, and
    ``groups`` ``a_end, b_end``, the positions after the last tokens of each
    group.  Texts that are null, empty or hold U+2581, which B takes for a
    space, have no tokens.  Repeated rows are aligned each; null ids stay null.
    """
    def build(aligner: Aligner, ids: pa.Array, x: Alignment, _: int) -> pa.RecordBatch:
        def pairs(names, left, right, bounds) -> pa.Array:
            rows = np.diff(bounds)
            both = [pa.array((v - np.repeat(w[:-1], rows)).astype(np.int32))
                    for v, w in ((left, x.a_bounds), (right, x.b_bounds))]
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(both, names))

        return pa.RecordBatch.from_arrays(
            [ids, id_lists(np.split(x.a_ids, x.a_bounds[1:-1])), id_lists(np.split(x.b_ids, x.b_bounds[1:-1])),
             pairs(["a", "b"], x.link_a, x.link_b, x.link_bounds),
             pairs(["a_end", "b_end"], x.cut_a, x.cut_b, x.cut_bounds)],
            [id_col, "a_ids", "b_ids", "links", "groups"])

    return _each_chunk(docs, tokenizer_dir, id_col, text_col, "a_ids array<int>, b_ids array<int>, "
                       "links array<struct<a int, b int>>, groups array<struct<a_end int, b_end int>>", build)


def _counted(id_col: str):
    def build(aligner: Aligner, ids: pa.Array, x: Alignment, number: int) -> pa.RecordBatch:
        """A row per text; the chunk's first row also lists its pairs and how many texts hold each."""
        linked = pa.array(x.a_ids[x.link_a].astype(np.int64) << 32 | x.b_ids[x.link_b]).dictionary_encode()
        known = linked.dictionary.to_numpy()
        text = np.repeat(np.arange(len(ids)), np.diff(x.link_bounds))
        held, times = np.unique(text * max(1, len(known)) + linked.indices.to_numpy(), return_counts=True)
        text, pair = np.divmod(held, max(1, len(known)))
        bounds = pa.array(np.searchsorted(text, np.arange(len(ids) + 1)), pa.int32())
        entries = pa.StructArray.from_arrays(
            [pa.array((known >> 32).astype(np.int32)), pa.array((known & 0xFFFFFFFF).astype(np.int32)),
             pa.array(np.bincount(pair, minlength=len(known)))], ["a", "b", "texts"])
        pairs = pa.ListArray.from_arrays(pa.array([0] + [len(known)] * len(ids), pa.int32()), entries)
        chunk = TaskContext.get().partitionId() << 33 | number
        return pa.RecordBatch.from_arrays(
            [ids, *(pa.array(np.diff(b)) for b in (x.a_bounds, x.b_bounds, x.cut_bounds, x.link_bounds)),
             pa.array(aligner.group_digests(x)), pa.array(np.full(len(ids), chunk)),
             pa.ListArray.from_arrays(bounds, pa.array(pair.astype(np.int32))),
             pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32))), pairs],
            [id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "chunk", "held", "times", "pairs"])

    return build


def _sum_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the links of each text of one chunk."""
    count, best = np.zeros((2, len(pairs)), np.int64)
    pair = pairs["pair"].to_numpy()
    count[pair], best[pair] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    held, times = (texts[c].combine_chunks() for c in ("held", "times"))
    text = held.value_parent_indices().to_numpy()
    held, times = held.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.zeros(len(texts), np.int64) for _ in range(2)]
    for out, value in zip(sums, (best, count)):
        np.add.at(out, text, value[held] * times)
    return (texts.drop_columns(["chunk", "held", "times"])
            .append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])))


def link_statistics(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """How well the two encodings of each text fit, by itself and against the whole corpus.

    ``<id>, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum``.  The
    count of a pair of ids is the number of texts that hold it linked;
    ``count_sum`` adds it up over a text's links, and ``n_best`` counts the links
    whose pair is the most frequent of its id in A.  Odd rows as in
    ``aligned_tokens``: no tokens, so zeros and an empty digest.

    A chunk of texts is counted where it is aligned, and only its distinct pairs
    meet those of other chunks.
    """
    texts, _ = stash(_each_chunk(
        docs, tokenizer_dir, id_col, text_col, "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "groups_sha256 string, chunk bigint, held array<int>, times array<int>, "
        "pairs array<struct<a int, b int, texts bigint>>", _counted(id_col)), "aligned")
    pairs = (texts.select(F.col("chunk").alias("home"), F.posexplode("pairs").alias("pair", "p"))
             .select("home", "pair", "p.*"))
    counts = pairs.groupBy("a", "b").agg(F.sum("texts").alias("count")).withColumn(
        "best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("int"))
    back = pairs.join(counts, ["a", "b"]).select("home", "pair", "count", "best")
    texts = texts.drop("pairs")
    fields = [f for f in texts.schema.fields if f.name not in ("chunk", "held", "times")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + ["n_best bigint", "count_sum bigint"])
    return texts.groupBy("chunk").cogroup(back.groupBy("home")).applyInArrow(_sum_counts, schema)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit of the byte-level and the piece vocabulary on every document."""
    return link_statistics(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
