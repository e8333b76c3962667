"""Counter-store merges and the command-log store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertally.operators import counters as C
from ordertally.sinks.kv_store import CommandLogStore, _send_partition, write_counters
from ordertally.sources.tables import COUNTER_STORE_SCHEMA

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def store_rows(spark):
    return spark.createDataFrame([
        ("OrderCount-20250903", None, 5, T0),
        ("OrderCount-20250903", None, 7, T0 + dt.timedelta(hours=1)),
        ("OrderCount2-20250903", "total", 10, T0),
        ("OrderCount2-20250903", "total", 12, T0),
        ("OrderCount2-20250903", "total01", 4, T0),
        ("OrderCount2-2025-09-", "total", 1, T0),
    ], COUNTER_STORE_SCHEMA)


def kv(spark, rows):
    return spark.createDataFrame(rows, "key string, field string, value bigint")


def as_dict(df):
    return {(r["key"], r["field"]): r["value"] for r in df.collect()}


def test_latest_merge_and_upsert(spark):
    latest = C.counter_store_latest(store_rows(spark))
    assert as_dict(latest) == {("OrderCount-20250903", None): 7, ("OrderCount2-20250903", "total"): 12,
                               ("OrderCount2-20250903", "total01"): 4, ("OrderCount2-2025-09-", "total"): 1}
    fresh = kv(spark, [("OrderCount-20250903", None, 2), ("OrderCount2-20250903", "total", 3),
                       ("OrderCount2-20250904", "total", 9)])
    assert as_dict(C.increment_merge(latest, fresh)) == {
        ("OrderCount-20250903", None): 9, ("OrderCount2-20250903", "total"): 15,
        ("OrderCount2-20250903", "total01"): 4, ("OrderCount2-2025-09-", "total"): 1,
        ("OrderCount2-20250904", "total"): 9}
    assert as_dict(C.absolute_upsert(latest, fresh)) == {
        ("OrderCount-20250903", None): 2, ("OrderCount2-20250903", "total"): 3,
        ("OrderCount2-20250903", "total01"): 4, ("OrderCount2-2025-09-", "total"): 1,
        ("OrderCount2-20250904", "total"): 9}


def test_command_log_store_is_idempotent(spark, scratch):
    store = CommandLogStore(f"{scratch}/store")
    rows = kv(spark, [("a", None, 1), ("h", "f", 2)]).repartition(2)
    write_counters(rows, store, batch_id=0)
    write_counters(rows, store, batch_id=0)
    assert as_dict(store.read(spark)) == {("a", None): 1, ("h", "f"): 2}
    write_counters(kv(spark, [("h", "f", 5)]).repartition(4), store, batch_id=1, max_writers=2)
    assert as_dict(store.read(spark)) == {("a", None): 1, ("h", "f"): 5}


def test_a_failed_write_publishes_nothing(spark, scratch):
    store = CommandLogStore(f"{scratch}/failing")
    write_counters(kv(spark, [("h", "f", 1)]), store, batch_id=0)
    broken = kv(spark, [("h", "f", 2), ("h", "g", 3)]).withColumn(
        "value", F.when(F.col("field") == "g", F.raise_error(F.lit("lost")).cast("bigint")).otherwise(F.col("value")))
    with pytest.raises(Exception, match="lost"):
        write_counters(broken, store, batch_id=1)
    assert [tuple(r) for r in store.read(spark).collect()] == [("h", "f", 1)]


def test_partitions_without_counters_open_no_connection():
    class Unreachable:
        def open(self, batch_id, partition_id):
            raise AssertionError("opened a connection")

    _send_partition(Unreachable(), 0, iter([]))


def test_a_replayed_update_adds_once(spark, scratch):
    store = CommandLogStore(scratch)
    store.write(kv(spark, [("a", None, 1), ("h", "x", 5)]), 0)
    deltas = kv(spark, [("a", None, 2), ("h", "y", 3)])
    for _ in range(2):
        store.update(deltas, C.increment_merge, 1)
        assert as_dict(store.read(spark)) == {("a", None): 3, ("h", "x"): 5, ("h", "y"): 3}
    store.update(deltas, C.absolute_upsert, 2)
    assert as_dict(store.read(spark)) == {("a", None): 2, ("h", "x"): 5, ("h", "y"): 3}
