"""Sink tables for streaming results.

*Batch log*: each micro-batch writes its changed rows to ``batches/batch_id=<n>``;
rewriting a replayed batch overwrites its own folder, so a restart after a
failure never counts twice.  The current table is the newest row per key.  Every
so many batches it is saved to ``snapshots/batch_id=<n>``, so neither a read nor
the storage grows with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.storage import completed_rounds, path_exists
from linkrank.session import remove_own_path


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows a sink holds at ``path``, or none when no batch has written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class BatchLog:
    """Newest value of ``columns`` per key; ``schema`` describes the logged rows."""

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    schema: str

    def read(self, spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
        """The newest snapshot under the batches after it.

        With ``upto``, as batch ``upto`` finds it: its own snapshot, which a
        replay replaces, is not read.
        """
        rows = read_or_empty(spark, f"{table}/batches", self.schema + ", batch_id int")
        snapshots = completed_rounds(spark, f"{table}/snapshots", "batch_id")
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
            snapshots = [k for k in snapshots if k < upto]
        if snapshots:
            last = max(snapshots)
            base = spark.read.schema(self.schema).parquet(batch_path(f"{table}/snapshots", last))
            rows = rows.where(F.col("batch_id") > last).unionByName(
                base.withColumn("batch_id", F.lit(last)))
        newest = F.max_by(F.struct(*self.columns), F.col("batch_id")).alias("v")
        grouped = rows.groupBy(*self.keys).agg(newest) if self.keys else rows.agg(newest)
        return grouped.select(*self.keys, *[f"v.{c}" for c in self.columns])

    def writer(self, table: str, compact_every: int = 20) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` function that appends each batch's rows to the log.

        Folders it wrote go once the snapshot before the newest covers them: the
        newest may still be replayed, and needs what lies between the two.
        """
        written: list[tuple[int, str]] = []

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            rows_path = batch_path(f"{table}/batches", batch_id)
            batch.write.mode("overwrite").parquet(rows_path)
            written.append((batch_id, rows_path))
            if (batch_id + 1) % compact_every:
                return
            snapshot_path = batch_path(f"{table}/snapshots", batch_id)
            self.read(spark, table, batch_id).write.mode("overwrite").parquet(snapshot_path)
            covered = batch_id - compact_every
            for k, path in [w for w in written if w[0] <= covered]:
                remove_own_path(spark, path)
                written.remove((k, path))
            written.append((batch_id + 1, snapshot_path))

        return write


def state_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Rows still held in the state of a query's aggregation (not yet emitted).

    Read with Spark's state data source; for a query with several stateful
    operators the aggregation's is picked from the checkpoint's metadata.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r.operatorId for r in meta.collect() if "aggregate" in r.operatorName.lower()
           or "statestoresave" in r.operatorName.lower()]
    reader = spark.read.format("statestore")
    if ops:
        reader = reader.option("operatorId", max(ops))
    return reader.load(checkpoint)
