"""Remove passages of several lines that repeat across documents.

A rolling hash over each two neighbouring lines finds the places where a pair of
lines stands again.  The first occurrence of a pair stays and all later ones go,
whatever stands around them; a passage goes as the pairs it consists of.  So no
two neighbouring lines of a document are left that an earlier one holds too, and
each line that goes still stands in an earlier place.  Hashes are trusted only if
a byte by byte comparison shows that they stand for a single line.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources import read_table

MIN_LINES = 2


def _with_lines(text, use):
    """Column expression: ``use`` of a text's lines, which are split only once."""
    return F.transform(F.array(F.split(text, "\n", -1)), use)[0]


def _windows(text, n):
    """Column expression: the hashes of each ``n`` neighbouring lines, as ``h0, h1, ...``."""
    def hashed(lines):
        return F.transform(F.array(F.transform(lines, lambda line: F.xxhash64(line))), lambda hashes: F.transform(
            F.slice(hashes, n, F.size(hashes)),
            lambda _, at: F.struct(*[F.get(hashes, at + k).alias(f"h{k}") for k in range(n)])))[0]

    return _with_lines(text, hashed)


def _spans(places, n):
    """Column expression: ``start, n`` of the runs that overlapping windows of ``n`` lines form."""
    firsts = F.filter(F.transform(places, lambda at, k: F.when(
        ~F.coalesce(F.get(places, k - 1) > at - n, F.lit(False)), k)), lambda k: k.isNotNull())
    return F.transform(F.array(firsts), lambda firsts: F.transform(firsts, lambda k, j: F.struct(
        F.get(places, k).alias("start"),
        (F.get(places, F.coalesce(F.get(firsts, j + 1), F.size(places)) - 1) - F.get(places, k) + n)
        .alias("n"))))[0]


def repeated_windows(texts: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``_doc, _id, at``: where ``min_lines`` lines begin that stand earlier too, for ``_doc, _id, _text``.

    Lines that overlap their own first occurrence, as in a run of equal lines, do
    not count.
    """
    keys = [f"h{k}" for k in range(min_lines)]
    windows = (texts.select("_doc", "_id", F.posexplode(_windows(F.col("_text"), min_lines)).alias("at", "w"))
               .select("_doc", "_id", "at", "w.*"))
    first = (windows.groupBy(*keys).agg(F.min(F.struct("_id", "_doc", "at")).alias("first"),
                                        F.count(F.lit(1)).alias("times")).where("times > 1").drop("times"))
    unsure = (texts.select(F.explode(F.split("_text", "\n", -1)).alias("line")).distinct()
              .groupBy(F.xxhash64("line").alias("h")).agg(F.count(F.lit(1)).alias("lines"))
              .where("lines > 1").select("h"))
    for key in keys:
        first = first.join(unsure.withColumnRenamed("h", key), key, "left_anti")
    same = (F.col("_doc") == F.col("first._doc")) & F.col("_id").eqNullSafe(F.col("first._id"))
    return (windows.join(first, keys).where(~same | (F.col("at") >= F.col("first.at") + min_lines))
            .select("_doc", "_id", "at"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``removed_lines``.

    Every document stays, if need be with an empty text; a null text stays
    null.  Rows that share an id and a text count as one document, and a null
    id comes before all others.  Blank lines go only as part of a passage.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                        F.struct(*others or [F.lit(0)]).alias("_others"), F.xxhash64(id_col, text_col).alias("_doc"))
    gone = (repeated_windows(texts.select("_doc", "_id", "_text"), min_lines)
            .groupBy(F.col("_doc").alias("_gone_doc"), F.col("_id").alias("_gone_id"))
            .agg(F.sort_array(F.collect_set("at")).alias("_at"))
            .select("_gone_doc", "_gone_id", _spans(F.col("_at"), min_lines).alias("_spans")))
    said = _with_lines(F.col("_text"), lambda lines: F.filter("_spans", lambda s: F.exists(
        F.slice(lines, s["start"] + 1, s["n"]), lambda line: line.rlike(r"\S"))))
    marked = texts.join(gone, (F.col("_doc") == F.col("_gone_doc")) & F.col("_id").eqNullSafe(F.col("_gone_id")),
                        "left").withColumn("_gone", said)

    def rest(lines):
        """The lines before, between and after the passages that go."""
        def piece(k):
            last = F.get("_gone", k - 1)
            start = F.coalesce(last["start"] + last["n"], F.lit(0))
            end = F.coalesce(F.get("_gone", k)["start"], F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size("_gone")), piece))

    removed = F.aggregate("_gone", F.lit(0), lambda total, g: total + g["n"])
    columns = {id_col: F.col("_id"), text_col: F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(
        F.array_join(_with_lines(F.col("_text"), rest), "\n"))}
    return marked.select(*[columns[c].alias(c) if c in columns else F.col("_others").getField(c).alias(c)
                           for c in docs.columns],
                         F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without passages that an earlier document already holds."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
