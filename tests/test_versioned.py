"""Batch-versioned tables: replays, snapshots and current rows."""

import os

from ordertally.sinks import versioned as V

SCHEMA = "k string, v bigint"


def write(spark, root, batch_id, rows):
    V.write_batch(spark.createDataFrame(rows, SCHEMA), root, batch_id)


def current(spark, root, before=None):
    return {r["k"]: r["v"] for r in V.read_current(spark, root, SCHEMA, ["k"], before).collect()}


def test_snapshots_give_the_same_rows(spark, scratch):
    root = f"{scratch}/t"
    history = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5), (None, 7)], [("b", 9)], [("a", 3)]]
    for i, rows in enumerate(history):
        write(spark, root, i, rows)
        V.compact(spark, root, SCHEMA, ["k"], i, every=2)
        if i == 1:
            assert current(spark, root, before=1) == {"a": 1, "b": 1}
    assert current(spark, root) == {"a": 3, "b": 9, "c": 5, None: 7}
    assert current(spark, root, before=3) == {"a": 2, "b": 1, "c": 5, None: 7}
    # a replayed batch rewrites its folder and leaves one copy
    write(spark, root, 4, [("a", 3)])
    assert current(spark, root) == {"a": 3, "b": 9, "c": 5, None: 7}


def test_empty_table(spark, scratch):
    assert current(spark, f"{scratch}/none") == {}


def test_a_replayed_batch_rewrites_its_snapshot(spark, scratch):
    root = f"{scratch}/t"
    for i in (0, 1, 1):
        write(spark, root, i, [("a", i), (f"only{i}", i)])
        V.compact(spark, root, SCHEMA, ["k"], i, every=2)
    assert current(spark, root) == {"a": 1, "only0": 0, "only1": 1}


def test_a_table_stays_small_however_long_it_is_written(spark, scratch):
    root = f"{scratch}/t"
    for i in range(13):
        write(spark, root, i, [("a", i), (f"k{i % 4}", i)])
        V.compact(spark, root, SCHEMA, ["k"], i, every=3)
        if i == 11:  # the batch comes again after a crash that followed its snapshot
            write(spark, root, i, [("a", i), ("k3", i)])
            V.compact(spark, root, SCHEMA, ["k"], i, every=3)
    assert current(spark, root) == {"a": 12, "k0": 12, "k1": 9, "k2": 10, "k3": 11}
    assert sorted(n for n in os.listdir(root) if "=" in n) == [
        "batch_id=10", "batch_id=11", "batch_id=12", "batch_id=9", "snapshot_id=11", "snapshot_id=8"]


def test_folders_of_other_processes_are_never_deleted(spark, scratch, monkeypatch):
    root = f"{scratch}/t"
    for i in range(2):
        write(spark, root, i, [("a", i)])
    monkeypatch.setattr(V, "_written", set())
    for i in range(2, 6):
        write(spark, root, i, [("a", i)])
        V.compact(spark, root, SCHEMA, ["k"], i, every=1)
    assert {"batch_id=0", "batch_id=1"} <= set(os.listdir(root)) and "batch_id=2" not in os.listdir(root)
    assert current(spark, root) == {"a": 5}
