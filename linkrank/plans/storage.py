"""Small file-system queries through Hadoop's FileSystem, valid for any cluster store."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail early, before any work, when an output path already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def completed_rounds(spark: SparkSession, base: str, key: str = "round") -> list[int]:
    """Numbers k of ``base/<key>=k`` folders whose write finished (``_SUCCESS``)."""
    fs, p = _fs(spark, base)
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        m = re.fullmatch(re.escape(key) + r"=(\d+)", status.getPath().getName())
        if m and status.isDirectory() and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(m.group(1)))
    return sorted(done)


def saved_rounds(spark: SparkSession, base: str) -> dict[int, str]:
    """The folder of every round below ``base`` whose write finished, by round."""
    fs, p = _fs(spark, base)
    done = {}
    for status in fs.listStatus(p) if fs.exists(p) else []:
        m = re.fullmatch(r"round=(\d+)(?:\.\d+)?", status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done[int(m.group(1))] = status.getPath().toString()
    return done


def free_round_path(spark: SparkSession, base: str, k: int) -> str:
    """A folder for round ``k``: ``round=k``, or ``round=k.1``, ... beside a half-written one."""
    path, attempt = round_path(base, k), 0
    while path_exists(spark, path):
        attempt += 1
        path = f"{round_path(base, k)}.{attempt}"
    return path


def round_path(base: str, k: int) -> str:
    return f"{base.rstrip('/')}/round={k}"
