"""Rebuild conversations from messages that quote one another.

Lines that begin with ``>`` are quotations, nested by the number of marks.  A
quoted passage, in lower case and with plain spaces, is looked up among those
that messages wrote themselves; deeper quotations tell apart messages that wrote
the same.  The message found that way is the one replied to; following replies to
the first message gives the conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import remove_own_path, stash

_MARKS = r"^[ \t>]*>[ \t]*"


def split_quotes(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, at, level, line``: every line, its number of quote marks, and its text without them."""
    lines = messages.select(F.col(id_col).alias("id"), F.posexplode(
        F.split(F.col(text_col), r"\r?\n", -1)).alias("at", "raw"))
    marks = F.regexp_extract("raw", _MARKS, 0)
    return lines.select("id", "at", F.regexp_count(marks, F.lit(">")).alias("level"),
                        F.substring("raw", F.length(marks) + 1, F.length("raw")).alias("line"))


def quoted_passages(lines: DataFrame) -> DataFrame:
    """``id, level, h, size``: each line that is not blank, and all lines of a level as one passage."""
    plain = F.trim(F.regexp_replace(F.lower("line"), r"\s+", " "))
    single = (lines.select("id", "at", "level", plain.alias("passage")).where("passage != ''")
              .select("id", "at", "level", F.xxhash64("passage").alias("h"), F.length("passage").alias("size")))
    whole = (single.groupBy("id", "level")
             .agg(F.sort_array(F.collect_list(F.struct("at", "h"))).alias("all"), F.sum("size").alias("size"))
             .select("id", "level", F.xxhash64(F.col("all.h")).alias("h"), "size"))
    return single.select("id", "level", "h", "size").unionByName(whole)


def latest_writers(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """``id, latest``: the last message before ``id`` that wrote passage ``h``, both tables being ``id, h``.

    Rows are dealt out by ranges of passage and id, so that a passage with many
    writers is spread over many tasks; each range then learns what those before
    it ended with.
    """
    none = F.lit(None).cast(own.schema["id"].dataType)
    both = quotes.select("h", "id", none.alias("wrote")).unionByName(own.select("h", "id", F.col("id").alias("wrote")))
    dealt, _ = stash(both.repartitionByRange("h", "id").withColumn("part", F.spark_partition_id()), "writers")
    before = Window.partitionBy("h").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy("h", "part").agg(F.max("wrote").alias("end"))
               .select("h", "part", F.max("end").over(before).alias("carried")))
    within = Window.partitionBy("h", "part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("near", F.max("wrote").over(within)).where("wrote is null")
            .join(carried, ["h", "part"]).select("id", F.coalesce("near", "carried").alias("latest")))


def reply_links(lines: DataFrame) -> DataFrame:
    """``id, parent``: the earlier message that each quoting message answers.

    Of the quoted passages that an earlier message wrote, the least nested
    counts, then the one with the fewest writers, then the longest.  If it has
    several writers, the deeper quotations decide: the nearest one with a single
    writer must be quoted by the message answered too, one level less deep.  If
    no writer quotes it, that single writer is answered.  Where nothing deeper
    tells the writers apart, the latest one before the reply is taken.
    """
    spark = lines.sparkSession
    passages, path = stash(quoted_passages(lines), "passages")
    own = passages.where("level = 0").select("id", "h")
    writers = own.groupBy("h").agg(F.min("id").alias("writer"), F.count(F.lit(1)).alias("n"),
                                   (F.min("id") != F.max("id")).alias("shared"))
    found, found_path = stash(passages.where("level > 0").join(writers, "h").where("writer < id"), "quotes")
    rank = F.struct("level", "shared", "n", -F.col("size"), -F.col("writer"))
    sole = F.when(~F.col("shared"), rank)
    best = found.groupBy("id").agg(
        F.min_by(F.struct("h", "level", "shared", "writer"), rank).alias("best"),
        F.min_by(F.struct("level", "writer"), sole).alias("sure")).select(
        "id", "best.*", F.col("sure.writer").alias("sure"), (F.col("sure.level") - F.col("level")).alias("deeper"))
    best, best_path = stash(best, "answered")

    unclear = best.where("shared")
    quoting = found.where("not shared").select("id", F.col("writer").alias("sure"), F.col("level").alias("deeper"))
    known = (own.join(unclear.where("sure is not null").select("h").distinct(), "h", "left_semi").distinct()
             .join(quoting.distinct(), "id").groupBy("h", "sure", "deeper").agg(F.min("id").alias("child")))
    told = (unclear.where("sure is not null").join(known, ["h", "sure", "deeper"], "left")
            .select("id", F.when(F.col("child") < F.col("id"), F.col("child")).otherwise(F.col("sure")).alias("parent")))
    open_quotes = unclear.where("sure is null").select("id", "h")
    latest = latest_writers(open_quotes, own.join(open_quotes.select("h").distinct(), "h", "left_semi"))
    links, _ = stash(best.where("not shared").select("id", F.col("writer").alias("parent"))
                     .unionByName(told).unionByName(latest.withColumnRenamed("latest", "parent")), "replies")
    for used in (path, found_path, best_path):
        remove_own_path(spark, used)
    return links


def conversations_from_quotes(messages: DataFrame, id_col: str = "message_id",
                              text_col: str = "text") -> DataFrame:
    """``<id>, conversation_id, parent_id, depth, text`` in the order of the conversations.

    Ids grow with time.  ``conversation_id`` is the first message, ``depth``
    the number of replies from there, and ``text`` leaves out the quotations.
    A message without a recognised quotation begins a conversation.  Null texts
    stay null; rows with a null id are messages alone in a null conversation.
    Rows that share an id are one message as far as replies go, and each is
    returned with its own text.
    """
    spark = messages.sparkSession
    links = reply_links(split_quotes(messages.where(F.col(id_col).isNotNull()), id_col, text_col))
    jumps, path = stash(links.select("id", F.col("parent").alias("to"), F.lit(1).alias("steps")),
                        "jumps")
    while True:
        further = jumps.select(F.col("id").alias("to"), F.col("to").alias("next"),
                               F.col("steps").alias("more"))
        following, next_path = stash(jumps.join(further, "to", "left").select(
            "id", F.coalesce("next", "to").alias("to"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("moved")), "jumps")
        remove_own_path(spark, path)
        jumps, path = following.drop("moved"), next_path
        if following.where("moved").isEmpty():
            break
    own = F.array_join(F.filter(F.split(F.col(text_col), "\n", -1), lambda x: ~x.rlike(_MARKS)), "\n")
    return (messages.select(F.col(id_col).alias("id"), F.trim(own).alias("text"))
            .join(links, "id", "left").join(jumps, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("to", "id").alias("conversation_id"),
                    F.col("parent").alias("parent_id"), F.coalesce("steps", F.lit(0)).alias("depth"),
                    "text")
            .orderBy("conversation_id", "depth", id_col))
