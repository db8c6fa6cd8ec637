"""Mine hard negatives: rows of another label that score almost as high as a positive.

Rows are laid out along a Hilbert curve and written to Parquet in blocks of
neighbours, each with the least and greatest value of every component (its zone
map).  By interval arithmetic a zone map bounds the score of an anchor with any
row of the block, so a search reads and compares only blocks whose bounds reach
into one of its score windows.  Anchors are taken in batches of fixed size, in
curve order, and sent to the tasks that hold the blocks; the blocks stay where
they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_path, stash
from linkrank.sources import read_table

#: Rows in a block, and bytes in a Parquet row group, the least that a search can leave unread.
BLOCK_ROWS = 1024
ROW_GROUP_BYTES = 8 << 20
#: Anchors searched in one pass over the blocks.
ANCHORS = 8192
#: Components that span the curve (those that vary most), and bits taken from each.
CURVE_COMPONENTS, CURVE_BITS = 8, 7
#: Most ranges of blocks that one pass asks the Parquet reader for.
_RANGES = 64
_TILE = 256
_VECTOR = pa.list_(pa.float64())
_BLOCKS = ("block bigint, low array<double>, high array<double>, id array<bigint>, label array<bigint>, "
           "is_anchor array<boolean>, vectors array<double>")
_RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
           "negative_score bigint")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of grid cells, numbers of ``bits`` bits.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the turns
    of ever smaller cubes, then read the bits of all axes as one Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    gray = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            gray = gray << 1 | axis >> bit & 1
    shift = 1
    while shift < bits * len(x):
        gray ^= gray >> shift
        shift *= 2
    return gray


def _matrix(values: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    flat = flat.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, len(flat) // max(1, rows))


def _curve_column(rows: DataFrame) -> Column:
    """Each vector's place on the curve through the components that vary most."""
    spread = (rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("spread"))
              .orderBy(F.desc("spread"), "at").limit(CURVE_COMPONENTS).collect())
    at = [r["at"] for r in spread]
    low, high = (np.array([r[c] for r in spread]) for c in ("low", "high"))

    @F.arrow_udf("bigint")
    def place(vectors: pa.Array) -> pa.Array:
        share = (_matrix(vectors, len(vectors))[:, at] - low) / np.maximum(high - low, 1e-300)
        cells = np.minimum(share * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1)
        return pa.array(hilbert_index(cells, CURVE_BITS))

    return place("vector")


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of neighbouring rows, with its zone map."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(first, BLOCK_ROWS)
            vectors = _matrix(rows["vector"], len(rows))
            columns = {"block": [number], "low": [vectors.min(axis=0)], "high": [vectors.max(axis=0)]}
            columns |= {c: [rows[c].to_numpy(zero_copy_only=False)] for c in ("id", "label", "is_anchor")}
            yield pa.RecordBatch.from_pydict(columns | {"vectors": [vectors.ravel()]})
            number += 1


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each block."""
    for batch in batches:
        for block in batch.to_pylist():
            chosen = np.flatnonzero(block["is_anchor"])
            vectors = np.array(block["vectors"]).reshape(len(block["id"]), -1)[chosen]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(chosen), block["block"])), "vector": pa.array(list(vectors), _VECTOR),
                **{c: pa.array(np.array(block[c], np.int64)[chosen]) for c in ("id", "label")}})


@dataclass
class Windows:
    """What a batch of anchors looks for: in each window, its anchor's ``keep`` best rows.

    ``anchor`` is a position in ``ids``, ``labels`` and ``vectors``; a row fits a
    window if its score lies in ``[low, high]`` and its label equals the
    anchor's, or differs from it if not ``same_label``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int

    def reach(self, low: np.ndarray, high: np.ndarray, at: slice, least: np.ndarray) -> np.ndarray:
        """Which windows ``at`` (rows) a row within each zone map (columns) could fall into."""
        vectors = self.vectors[self.anchor[at]]
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return ((up @ high.T + down @ low.T >= least[at, None])
                & (up @ low.T + down @ high.T <= self.high[at, None]))

    def tiles(self) -> Iterator[slice]:
        return (slice(i, i + _TILE) for i in range(0, len(self.anchor), _TILE))


def _reached_ranges(windows):
    """First and last block of a task's share that some window reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, reached = windows.value, [np.zeros(0, np.int64)]
        for batch in batches:
            low, high = (_matrix(batch[c], len(batch)) for c in ("low", "high"))
            some = np.zeros(len(batch), bool)
            for at in w.tiles():
                some |= w.reach(low, high, at, w.low).any(axis=0)
            reached.append(batch["block"].to_numpy()[some])
        reached = np.concatenate(reached)
        if len(reached):
            yield pa.RecordBatch.from_pydict({"first": [reached.min()], "last": [reached.max()]})

    return run


def _best_rows(windows):
    """The best rows of a task's blocks for every window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = windows.value
        least = w.low.copy()  # rises to the worst score kept once a window is full
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            low, high = (_matrix(batch[c], len(batch)) for c in ("low", "high"))
            for i in range(len(batch)):
                ids, labels = (batch[c][i].values.to_numpy() for c in ("id", "label"))
                vectors = batch["vectors"][i].values.to_numpy().reshape(len(ids), -1)
                found = [best]
                for at in w.tiles():
                    rows = at.start + np.flatnonzero(w.reach(low[i:i + 1], high[i:i + 1], at, least)[:, 0])
                    if len(rows):
                        found.append(_fitting(w, rows, least, ids, labels, vectors))
                best = _leaders(found, w.keep, least)
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1]), pa.array(best[2].astype(np.int64))],
                                         ["window", "id", "score"])

    return run


def _fitting(w: Windows, rows: np.ndarray, least: np.ndarray, ids: np.ndarray, labels: np.ndarray,
             vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(window, id, score)`` of the block's rows that may be among the best of a window."""
    anchor = w.anchor[rows]
    scores = w.vectors[anchor] @ vectors.T
    out = ((scores < least[rows, None]) | (scores > w.high[rows, None]) | (ids == w.ids[anchor, None])
           | ((labels == w.labels[anchor, None]) != w.same_label))
    scores[out] = -np.inf
    last = np.full(len(rows), -np.inf)
    if len(ids) > w.keep:
        last = np.partition(scores, len(ids) - w.keep, axis=1)[:, len(ids) - w.keep]
    window, row = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
    return rows[window], ids[row], scores[window, row]


def _leaders(found: list, keep: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` best of each window, ties to the smaller id; raises ``least`` where it is full."""
    if len(found) == 1:
        return found[0]
    window, ids, scores = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -scores, window))
    place = np.arange(len(order)) - np.searchsorted(window[order], window[order])
    order, full = order[place < keep], order[place == keep - 1]
    least[window[full]] = scores[full]
    return window[order], ids[order], scores[order]


def _best_in_windows(blocks: DataFrame, windows: Windows) -> DataFrame:
    """``window, rank, id, score`` over the blocks that the windows reach."""
    sent = blocks.sparkSession.sparkContext.broadcast(windows)
    ranges = sorted(map(tuple, blocks.select("block", "low", "high").mapInArrow(
        _reached_ranges(sent), "first bigint, last bigint").collect()))
    while len(ranges) > _RANGES:
        i = min(range(1, len(ranges)), key=lambda i: ranges[i][0] - ranges[i - 1][1])
        ranges[i - 1:i + 1] = [(ranges[i - 1][0], ranges[i][1])]
    wanted = reduce(Column.__or__, [F.col("block").between(*r) for r in ranges], F.lit(False))
    best = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return (blocks.where(wanted).select("low", "high", "id", "label", "vectors")
            .mapInArrow(_best_rows(sent), "window bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= windows.keep))


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` holds ``id``, ``label`` and ``vector``, an array of whole numbers as
    doubles, and ``anchors`` chooses among them.  The score of two rows is their
    inner product.  An anchor's ``positives`` are its best rows of the same label;
    for each of them come the ``negatives`` best rows of other labels whose score
    lies between the two percentages of the positive's.  Ties go to the smaller
    id.  Rows with a null id or label, or with a null, empty or non-finite
    vector take no part; a shorter vector counts as if it ended in zeros.  A row
    is no partner of rows with its own id, and an anchor that repeats is answered
    each time.
    """
    spark = rows.sparkSession
    finite = ("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> "
              "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows, _ = stash(rows.where(finite).select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector",
                                              F.coalesce(anchors, F.lit(False)).alias("is_anchor")), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector"))))
    path = scratch_path(spark, "blocks")
    (rows.withColumn("curve", _curve_column(rows)).repartitionByRange("curve", F.xxhash64("id"))
     .sortWithinPartitions("curve", "id").mapInArrow(_to_blocks, _BLOCKS)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))
    blocks = spark.read.parquet(path)
    chosen, _ = stash(blocks.select("block", "id", "label", "is_anchor", "vectors")
                      .mapInArrow(_anchor_rows, "block bigint, vector array<double>, id bigint, label bigint"), "anchors")
    passes = -(-chosen.count() // ANCHORS)
    ends = chosen.approxQuantile("block", [i / passes for i in range(1, passes)], 0.1 / passes) if passes > 1 else []
    ends = [-1, *sorted({int(e) for e in ends}), (1 << 63) - 1]
    path = scratch_path(spark, "hard-negatives")
    spark.createDataFrame([], _RESULT).write.parquet(path)
    for after, last in zip(ends, ends[1:]) if passes else []:
        batch = chosen.where((F.col("block") > after) & (F.col("block") <= last)).toArrow()
        ids, labels, vectors = batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"], len(batch))
        every, none = np.arange(len(ids)), np.full(len(ids), -np.inf)
        found = _best_in_windows(blocks, Windows(ids, labels, vectors, every, none, -none, True, positives)).toArrow()
        anchor, score = found["window"].to_numpy(), found["score"].to_numpy()
        low, high = -(-least_percent * score // 100), most_percent * score // 100
        windows = Windows(ids, labels, vectors, anchor, low.astype(float), high.astype(float), False, negatives)
        asked = spark.createDataFrame(pa.table({
            "window": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": found["id"],
            "positive_score": found["score"]}))
        (_best_in_windows(blocks, windows).join(asked, "window")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(path))
    return spark.read.parquet(path)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, some of whose labels are wrong.

    The labels of every seventh row are moved on by one, so that rows close to
    each other also differ in label.  Components are taken as whole 256ths.
    """
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.when(
            F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double"))).alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 50 == 0)
