"""Session helpers: a sensible local session and the shared scratch folder.

Intermediate tables that must survive the loss of an executor (loop state,
saved graphs of a report) are written under the folder the cluster names in
``spark.checkpoint.dir``, or under the warehouse folder where that is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "linkrank", cores: str = "*", partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build a local session tuned for small inputs (tests, laptops)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as configured on the session.

    ``spark.checkpoint.dir`` names it.  Where that is unset, a folder under
    ``spark.sql.warehouse.dir`` serves: every session has that setting, and
    executors must reach the warehouse anyway.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(
            configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stash(df, label: str):
    """Write ``df`` once to a fresh folder under the checkpoint folder and read it back.

    This cuts the plan's lineage in a single pass (a reliable ``checkpoint()``
    computes its input twice unless it is cached first) and the files survive
    the loss of any executor.  Returns ``(DataFrame, path)``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created (never a caller's path)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


class fixed_plans:
    """Run the enclosed Spark jobs without adaptive query execution, and
    optionally with a given number of shuffle partitions.

    Used around the rank loop: its tables are pre-partitioned and its hot
    keys already split, so there is nothing for adaptive execution to change,
    while its stage-by-stage re-planning costs time on every round.  Pinning
    the shuffle partitions to the loop's own count keeps every round's
    exchanges aligned with the pre-partitioned tables whatever the session
    setting is.  The previous settings are restored on exit.
    """

    AQE = "spark.sql.adaptive.enabled"
    SHUFFLE = "spark.sql.shuffle.partitions"

    def __init__(self, spark: SparkSession, partitions: int | None = None):
        self.spark = spark
        self.partitions = partitions
        self.before: dict[str, str] = {}

    def __enter__(self):
        keys = [self.AQE] + ([self.SHUFFLE] if self.partitions else [])
        self.before = {k: self.spark.conf.get(k) for k in keys}
        self.spark.conf.set(self.AQE, "false")
        if self.partitions:
            self.spark.conf.set(self.SHUFFLE, str(self.partitions))
        return self

    def __exit__(self, *exc):
        for key, value in self.before.items():
            self.spark.conf.set(key, value)
        return False


def default_state_partitions(spark: SparkSession) -> int:
    """One partition per core, at most ``spark.sql.shuffle.partitions``."""
    return max(1, min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism))


class shuffle_setting:
    """Temporarily set ``spark.sql.shuffle.partitions`` (None leaves it alone).

    A streaming query copies the session's settings when it starts and keeps
    its state partition count in its checkpoint for good, so the setting only
    needs to hold while ``start()`` runs.
    """

    KEY = "spark.sql.shuffle.partitions"

    def __init__(self, spark: SparkSession, partitions: int | None):
        self.spark = spark
        self.partitions = partitions
        self.before: str | None = None

    def __enter__(self):
        if self.partitions:
            self.before = self.spark.conf.get(self.KEY)
            self.spark.conf.set(self.KEY, str(self.partitions))
        return self

    def __exit__(self, *exc):
        if self.before is not None:
            self.spark.conf.set(self.KEY, self.before)
        return False
