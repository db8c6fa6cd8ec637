"""Quality rules: text statistics, then a likelihood ratio against a trusted target.

Two multinomials over hashed character n-grams are counted: one over the texts
that reviewers marked as good, one over the whole corpus.  A document's score
is the mean logarithm of their ratio over its n-grams, so length does not
matter.  The threshold is the cut that best separates the labelled documents,
and every document is judged against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.textbytes import IS_SPACE, RollingHash, mix, text_slices, word_bounds
from linkrank.sources import read_table

#: Bytes of an n-gram and size of the hashed vocabulary.
NGRAM_BYTES = 4
BUCKETS = 1 << 16
#: At most so many labelled documents teach the target and the threshold.
MAX_LABELLED = 50_000
#: Added to every bucket's count, so that unseen n-grams keep a finite ratio.
PRIOR = 1.0
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = 0x0A

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one, and which occur at least twice."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return later, twice


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a slice."""
    starts, ends = word_bounds(data, bounds)
    rolling = RollingHash(data)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    out = np.zeros((len(bounds) - 1, len(STATISTICS)), np.int64)
    out[:, 0] = np.bincount(owner, minlength=len(out))
    out[:, 1] = _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), bounds)
    out[:, 2] = _per_text(_SYMBOL[data], bounds)

    cuts = np.flatnonzero(data == _NEWLINE)
    line_starts = np.union1d(bounds[:-1], cuts + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate((line_starts[1:], [len(data)]))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == _NEWLINE))
    with_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    keys = mix(rolling.of(line_starts, line_ends) + line_owner.astype(np.uint64))
    out[:, 3] = np.bincount(line_owner[_repeats(keys)[0]], minlength=len(out))

    if len(starts) >= REPEAT_WINDOW:
        words = rolling.of(starts, ends)
        n = len(words) - REPEAT_WINDOW + 1
        keys = owner[:n].astype(np.uint64)
        for i in range(REPEAT_WINDOW):
            keys = mix(keys * np.uint64(31) + words[i:i + n])
        whole = np.flatnonzero(owner[:n] == owner[REPEAT_WINDOW - 1:])
        first = whole[_repeats(keys[whole])[1]]
        covered = np.zeros(len(words) + 1, np.int64)
        np.add.at(covered, first, 1)
        np.add.at(covered, first + REPEAT_WINDOW, -1)
        out[:, 4] = np.bincount(owner[np.cumsum(covered[:-1]) > 0], minlength=len(out))
    return out


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a slice and the text each belongs to."""
    n = len(data) - NGRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = np.zeros(n, np.uint64)
    for i in range(NGRAM_BYTES):
        grams = (grams << np.uint64(8)) | data[i:i + n]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = owner[:n] == owner[NGRAM_BYTES - 1:]
    return (mix(grams) % np.uint64(BUCKETS)).astype(np.int64)[whole], owner[:n][whole]


def count_ngrams(docs: DataFrame, text_col: str, trusted: str) -> DataFrame:
    """``bucket, n, n_trusted``: n-gram counts over all texts and over the trusted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, bounds in text_slices(batch.column(0)):
                buckets, owner = ngram_buckets(data, bounds)
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[good[first + owner]], minlength=BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.record_batch({"bucket": seen, "n": counts[0][seen], "n_trusted": counts[1][seen]})

    return (docs.select(text_col, F.expr(trusted).alias("_good"))
            .mapInArrow(count, "bucket bigint, n bigint, n_trusted bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The logarithm of target over corpus probability for each of the ``BUCKETS`` buckets."""
    table = np.full((2, BUCKETS), PRIOR)
    for row in counts.toLocalIterator():
        table[:, row.bucket] += row.n, row.n_trusted
    return (np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())).astype(np.float32)


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The cut with the fewest errors, each class weighing the same.

    Halfway between the two scores it separates; among equal cuts the lowest.
    Without labels of both kinds nothing is rejected.
    """
    if good.all() or not good.any():
        return -np.inf
    order = np.lexsort((good, scores))
    scores, good = scores[order], good[order]
    lost = np.concatenate(([0.0], np.cumsum(good) / good.sum()))
    kept = 1 - np.concatenate(([0.0], np.cumsum(~good) / (~good).sum()))
    cuts = np.flatnonzero(np.concatenate(([True], scores[1:] > scores[:-1], [True])))
    best = cuts[np.argmin((lost + kept)[cuts])]
    if best == 0:
        return -np.inf
    return np.inf if best == len(scores) else float(scores[best - 1] + scores[best]) / 2


class QualityModel:
    """Log ratios and threshold; ``measure`` applies them to a text column."""

    def __init__(self, ratios: np.ndarray, threshold: float):
        self.ratios, self.threshold = ratios, threshold

    def measure(self, text):
        """Column expression: a struct of ``STATISTICS``, ``score``, ``base_failed`` and ``kept``."""
        ratios, threshold = self.ratios, self.threshold
        fields = [pa.field(n, pa.int64()) for n in STATISTICS] + [
            pa.field("score", pa.float64()), pa.field("base_failed", pa.bool_()),
            pa.field("kept", pa.bool_())]

        @F.arrow_udf(", ".join(f"{n} bigint" for n in STATISTICS)
                     + ", score double, base_failed boolean, kept boolean")
        def judge(texts: pa.Array) -> pa.Array:
            stats = np.zeros((len(texts), len(STATISTICS)), np.int64)
            score = np.zeros(len(texts))
            for first, data, bounds in text_slices(texts):
                rows = slice(first, first + len(bounds) - 1)
                stats[rows] = text_statistics(data, bounds)
                buckets, owner = ngram_buckets(data, bounds)
                n = np.bincount(owner, minlength=len(bounds) - 1)
                score[rows] = np.bincount(owner, ratios[buckets], len(n)) / np.maximum(n, 1)
            failed = (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4]
                                                  > MAX_REPEATED_PERCENT * stats[:, 0])
            columns = [*stats.T, score, failed, ~failed & (score >= threshold)]
            return pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=fields)

        return judge(text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> QualityModel:
    """Learn the ratios from all documents and the threshold from the labelled ones.

    ``labels`` holds ``<id>`` and ``quality`` (1 good, 0 bad).  If there are
    more than ``MAX_LABELLED``, those with the smallest hashes of the id serve.
    The counts of the corpus always cover every document.
    """
    known = (labels.where(f"quality IS NOT NULL AND {id_col} IS NOT NULL")
             .groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").alias("_quality"))
             .orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED))
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(known), "_id", "left")
    ratios = log_ratios(count_ngrams(marked, "_text", "coalesce(_quality = 1, false)"))
    judged = QualityModel(ratios, -np.inf).measure("_text")
    scored = (marked.where("_quality IS NOT NULL").select("_quality", judged.alias("_m"))
              .where("NOT _m.base_failed").select("_quality", "_m.score").toPandas())
    return QualityModel(ratios, best_threshold(
        scored["score"].to_numpy(float), scored["_quality"].to_numpy(int) == 1))


def quality_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Statistics, score and verdict of every document.

    Null and blank texts have no words and are rejected, as are texts of fewer
    than ``MIN_WORDS`` words and texts that repeat themselves.  Repeated rows
    get the same verdict; without labels only these rules apply.
    """
    judged = fit_quality(docs, labels, id_col, text_col).measure(text_col)
    return docs.select(id_col, judged.alias("_m")).select(id_col, "_m.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every row of the documents table."""
    return quality_report(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = fit_quality(docs, labels).measure("text")
    return docs.where(judged["kept"])
