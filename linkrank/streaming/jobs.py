"""Streaming jobs over arriving dump lines.

Each ``start_*`` function wires a query and returns the running
``StreamingQuery``; each ``read_*`` function reads the current result from the
sink the query maintains.  All of them keep a checkpoint folder, so a stopped
query restarts where it left off without losing or repeating lines.
``state_partitions`` sets a new query's state-store partitions (default: the
session's shuffle setting); a checkpoint keeps that number for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank import DAMPING, ROUNDS
from linkrank.operators.extract import extract_links, parse_lines
from linkrank.operators.graph import link_counts
from linkrank.operators.rank import pagerank_from_counts
from linkrank.session import remove_own_path, shuffle_setting
from linkrank.streaming.sources import arriving_corpus, corpus_rows
from linkrank.streaming.tables import BatchLog, batch_path, read_or_empty, state_rows

EDGE_SCHEMA = "line_id bigint, k int, src string, dst string"
DEGREES = BatchLog(("page",), ("in_links", "distinct_sources"),
                   "page string, in_links bigint, distinct_sources bigint")
PAGE_COUNT = BatchLog((), ("n_pages",), "n_pages bigint")
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, lines bigint, links bigint"
TITLES = BatchLog(("title",), ("first_seen", "lines"),
                  "title string, first_seen timestamp, lines bigint")
RANK_SCHEMA = "page string, rank double, batch_id int"
SLICE_SCHEMA = "page string, outlinks array<string>, batch_id int"

LATENESS = "4 days"
WINDOW = "1 hour"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _start(writer, spark: SparkSession, state_partitions: int | None, path: str | None = None):
    """Start a query; ``state_partitions`` fixes its state-store partitions for good."""
    with shuffle_setting(spark, state_partitions):
        return writer.start(path) if path is not None else writer.start()


# --- link occurrences ------------------------------------------------------

def start_extract_links(lines: DataFrame, table: str, checkpoint: str,
                        available_now: bool = False,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Append ``line_id, k, src, dst`` for every newly arrived line to a parquet table.

    The file sink commits each batch in its own log, so readers never see a
    half-written batch and a replayed batch is not appended twice.
    """
    edges = extract_links(arriving_corpus(lines))
    writer = (edges.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions, table)


def read_extract_links(spark: SparkSession, table: str) -> DataFrame:
    return read_or_empty(spark, table, EDGE_SCHEMA)


# --- incoming link counts ---------------------------------------------------

def start_in_degrees(lines: DataFrame, table: str, checkpoint: str,
                     available_now: bool = False,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``page, in_links, distinct_sources`` per target current.

    A distinct source is counted when its (target, source) pair is first
    seen, so no per-target set of sources is ever held in one place.
    """
    links = extract_links(arriving_corpus(lines)).where(F.col("dst") != "")
    occurrences = links.select("dst", F.lit(1).alias("occ"), F.lit(0).alias("new_src"))
    first_pairs = links.dropDuplicates(["dst", "src"]).select(
        "dst", F.lit(0).alias("occ"), F.lit(1).alias("new_src"))
    counts = (occurrences.unionByName(first_pairs).groupBy("dst")
              .agg(F.sum("occ").cast("bigint").alias("in_links"),
                   F.sum("new_src").cast("bigint").alias("distinct_sources"))
              .withColumnRenamed("dst", "page"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(DEGREES.writer(table)))
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions)


def read_in_degrees(spark: SparkSession, table: str) -> DataFrame:
    return DEGREES.read(spark, table)


# --- distinct page names ----------------------------------------------------

def start_page_count(lines: DataFrame, table: str, checkpoint: str,
                     available_now: bool = False,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Keep the exact number of distinct titles and targets current."""
    parsed = parse_lines(arriving_corpus(lines))
    names = parsed.select(F.explode(F.concat(F.array("title"), F.col("targets"))).alias("name"))
    count = names.dropDuplicates(["name"]).agg(F.count(F.lit(1)).alias("n_pages"))
    writer = (count.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(PAGE_COUNT.writer(table)))
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions)


def read_page_count(spark: SparkSession, table: str) -> DataFrame:
    """One row ``n_pages``; 0 before any name has arrived."""
    latest = PAGE_COUNT.read(spark, table)
    return latest.select(F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint").alias("n_pages"))


# --- hourly arrivals ----------------------------------------------------------

def start_links_per_hour(lines: DataFrame, table: str, checkpoint: str,
                         available_now: bool = False,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Hourly ``lines`` and non-blank ``links`` by fetch time, each window emitted once final.

    Rows up to four days late still count.  Both the redelivery check and
    the windows are keyed by event time, so all state older than the
    lateness limit is dropped.
    """
    timed = (corpus_rows(lines).where(F.col("fetched_at").isNotNull())
             .withWatermark("fetched_at", LATENESS)
             .dropDuplicates(["line_id", "fetched_at"]))
    parsed = parse_lines(timed)
    links = F.size(F.filter("targets", lambda t: t != F.lit("")))
    hourly = (parsed.groupBy(F.window("fetched_at", WINDOW).alias("w"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum(links).cast("bigint").alias("links"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "lines", "links"))
    writer = (hourly.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions, table)


def read_links_per_hour(spark: SparkSession, table: str, checkpoint: str,
                        include_open: bool = True) -> DataFrame:
    """Final windows, plus (``include_open``) the windows still inside the lateness limit."""
    final = read_or_empty(spark, table, HOURLY_SCHEMA)
    if not include_open:
        return final
    from linkrank.plans.storage import path_exists

    if not path_exists(spark, f"{checkpoint.rstrip('/')}/commits/0"):
        return final
    state = state_rows(spark, checkpoint)
    values = state.select("key.*", "value.*")
    fields = values.columns
    open_windows = values.select(
        F.col(fields[0] + ".start").alias("window_start"),
        F.col(fields[0] + ".end").alias("window_end"),
        F.col(fields[1]).cast("bigint").alias("lines"),
        F.col(fields[2]).cast("bigint").alias("links"))
    return final.unionByName(open_windows)


# --- first sighting of titles ------------------------------------------------

def start_first_seen_titles(lines: DataFrame, table: str, checkpoint: str,
                            available_now: bool = False,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``title, first_seen, lines`` per title; late rows may lower first_seen."""
    parsed = parse_lines(arriving_corpus(lines))
    seen = (parsed.groupBy("title")
            .agg(F.min("fetched_at").alias("first_seen"), F.count(F.lit(1)).alias("lines")))
    writer = (seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(TITLES.writer(table)))
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions)


def read_first_seen_titles(spark: SparkSession, table: str) -> DataFrame:
    return TITLES.read(spark, table)


# --- re-ranking -----------------------------------------------------------------

def start_rank_wiki(lines: DataFrame, folder: str, checkpoint: str,
                    available_now: bool = False, damping: float = DAMPING,
                    rounds: int = ROUNDS,
                    state_partitions: int | None = None) -> StreamingQuery:
    """After each batch, fold its link counts into a running total and publish a ranking.

    ``folder/totals/batch_id=n`` holds the link counts of everything received
    up to batch n (the previous total plus the batch, re-aggregated), so each
    batch reads one table rather than every earlier batch.
    ``folder/ranking/batch_id=n`` is the ranking over that total.  A restart
    re-runs at most the unfinished batch, which rewrites its own folders from
    the same inputs.
    """
    received = arriving_corpus(lines)
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        from linkrank.plans.storage import completed_rounds

        spark = batch.sparkSession
        fresh = link_counts(batch)
        earlier = [b for b in completed_rounds(spark, f"{folder}/totals", "batch_id")
                   if b < batch_id]
        if earlier:
            previous = batch_path(f"{folder}/totals", max(earlier))
            fresh = spark.read.parquet(previous).select("src", "dst", "c").unionByName(fresh)
        totals_path = batch_path(f"{folder}/totals", batch_id)
        (fresh.groupBy("src", "dst").agg(F.sum("c").alias("c"))
         .write.mode("overwrite").parquet(totals_path))
        written.append(totals_path)
        while len(written) > 2:  # the last two cover a replay of the unfinished batch
            remove_own_path(spark, written.pop(0))
        totals = spark.read.parquet(totals_path)
        state = pagerank_from_counts(spark, totals, (damping,), rounds)
        (state.select("page", F.col("r0").alias("rank")).write.mode("overwrite")
         .parquet(batch_path(f"{folder}/ranking", batch_id)))

    writer = (received.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions)


def read_rank_wiki(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently published ranking."""
    rankings = read_or_empty(spark, f"{folder}/ranking", RANK_SCHEMA)
    newest = rankings.agg(F.max("batch_id")).scalar()
    return rankings.where(F.col("batch_id") == newest).select("page", "rank")


# --- stored adjacency ---------------------------------------------------------

def _merge_slices(slices: DataFrame) -> DataFrame:
    return slices.groupBy("page").agg(F.flatten(F.collect_list("outlinks")).alias("outlinks"))


def _snapshot_ids(spark: SparkSession, folder: str) -> list[int]:
    from linkrank.plans.storage import completed_rounds

    return completed_rounds(spark, f"{folder}/snapshots")


def _adjacency_view(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """Newest snapshot plus the slices written after it.

    With ``upto``, as batch ``upto`` finds it: its own snapshot, which a replay
    replaces, is not read.
    """
    from linkrank.plans.storage import round_path

    snaps = [k for k in _snapshot_ids(spark, folder) if upto is None or k < upto]
    slices = read_or_empty(spark, f"{folder}/slices", SLICE_SCHEMA)
    if upto is not None:
        slices = slices.where(F.col("batch_id") <= upto)
    if not snaps:
        return _merge_slices(slices.select("page", "outlinks"))
    base = spark.read.parquet(round_path(f"{folder}/snapshots", max(snaps)))
    newer = slices.where(F.col("batch_id") > max(snaps)).select("page", "outlinks")
    return _merge_slices(base.select("page", "outlinks").unionByName(newer))


def start_upsert_adjacency(lines: DataFrame, folder: str, checkpoint: str,
                           available_now: bool = False, compact_every: int = 20,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Merge each batch's outlinks into a stored graph keyed by page.

    Every batch writes its slice ``folder/slices/batch_id=n`` (``page,
    outlinks`` with the batch's non-blank targets; pages with only blank links
    get an empty list).  Every ``compact_every`` batches the newest snapshot
    and the slices after it are merged by page into
    ``folder/snapshots/round=n``, so readers never merge more than
    ``compact_every`` slices.  A replayed batch rewrites the same folders from
    the same inputs, so it changes nothing.
    """
    from linkrank.plans.storage import round_path

    received = arriving_corpus(lines)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = link_counts(batch).where(F.col("dst").isNotNull())
        repeated = F.when(F.col("dst") != "", F.array_repeat("dst", F.col("c").cast("int")))
        slice_ = (counts.groupBy("src").agg(F.flatten(F.collect_list(repeated)).alias("outlinks"))
                  .withColumnRenamed("src", "page"))
        slice_.write.mode("overwrite").parquet(batch_path(f"{folder}/slices", batch_id))
        if compact_every and (batch_id + 1) % compact_every == 0:
            _adjacency_view(spark, folder, upto=batch_id).write.mode("overwrite").parquet(
                round_path(f"{folder}/snapshots", batch_id))

    writer = received.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(_trigger(writer, available_now), lines.sparkSession, state_partitions)


def read_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """``page, outlinks, out_degree``: the stored graph as of the last batch."""
    merged = _adjacency_view(spark, folder)
    return merged.select("page", "outlinks",
                         F.greatest(F.size("outlinks"), F.lit(1)).cast("bigint").alias("out_degree"))
