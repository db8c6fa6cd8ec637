"""The batch log behind running totals: snapshots, replays and bounded storage."""

import os

from linkrank.streaming.tables import BatchLog

LOG = BatchLog(("page",), ("n",), "page string, n bigint")


def _batch(spark, k):
    return spark.createDataFrame([("every", k), (f"only-{k}", k)], LOG.schema).coalesce(1)


def _folders(table):
    return {kind: len(os.listdir(os.path.join(table, kind))) for kind in ("batches", "snapshots")}


def test_storage_levels_off_and_nothing_is_lost(spark, out_dir):
    table = f"{out_dir}/log"
    write = LOG.writer(table, compact_every=3)
    sizes = []
    for k in range(12):
        write(_batch(spark, k), k)
        if k % 3 == 2:
            sizes.append(_folders(table))
    assert sizes[1:] == [{"batches": 3, "snapshots": 2}] * 3
    got = {r.page: r.n for r in LOG.read(spark, table).collect()}
    assert got == {"every": 11} | {f"only-{k}": k for k in range(12)}


def test_a_replayed_batch_changes_nothing(spark, out_dir):
    table = f"{out_dir}/log"
    write = LOG.writer(table, compact_every=2)
    for k in range(6):
        write(_batch(spark, k), k)
    before = sorted(LOG.read(spark, table).collect())
    LOG.writer(table, compact_every=2)(_batch(spark, 5), 5)  # as after a restart
    assert sorted(LOG.read(spark, table).collect()) == before
