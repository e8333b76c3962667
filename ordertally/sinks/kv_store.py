"""Delivery of counters to a key-value store.

Counters arrive as ``key, field, value`` rows (``field`` null for a plain
counter).  Each task opens one connection, sends its rows as absolute
writes (``SET`` / ``HSET``) in pipelined chunks and closes the connection,
so a retried task or a replayed micro-batch writes the same values again
and changes nothing.

Two stores are provided:

* :class:`RedisStore`, for a Redis server (the ``redis`` client package is
  imported on the executors only when used);
* :class:`CommandLogStore`, which keeps each batch's writes as a table under a
  shared folder and reads the store back by keeping the last write per key
  and field.  It stands in for Redis where
  no server is available and doubles as an audit trail.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark import TaskContext
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from ordertally.sinks.versioned import compact, read_current, write_batch

PIPELINE_CHUNK = 1000

# The partition writers and store classes travel with each task by value,
# so executors need PySpark only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CounterClient(Protocol):
    """A connection able to send absolute counter writes."""

    def write(self, rows: Iterable[tuple[str, str | None, int]]) -> None: ...

    def close(self) -> None: ...


class CounterStore(Protocol):
    def open(self, batch_id: int, partition_id: int) -> CounterClient: ...


def _send_partition(store: CounterStore, batch_id: int, rows: Iterator[Row]) -> None:
    first = next(rows, None)
    if first is None:  # no counters here: open no connection
        return
    ctx = TaskContext.get()
    partition_id = ctx.partitionId() if ctx is not None else 0
    client = store.open(batch_id, partition_id)
    try:
        client.write((r["key"], r["field"], r["value"]) for r in itertools.chain([first], rows))
    finally:
        client.close()


def write_counters(kv: DataFrame, store: CounterStore | CommandLogStore, batch_id: int = 0,
                   max_writers: int | None = None) -> None:
    """Send every ``key, field, value`` row to ``store`` from the executors.

    A null value, which a sum beyond 64 bits gives, leaves the counter as it was.

    Partitions without rows open no connection.  ``max_writers`` caps the
    number of concurrent connections by hashing the rows on their key into
    that many partitions (a small shuffle of counter rows, which leaves the
    partitioning of the stage that produced them untouched).
    """
    rows = kv.select("key", "field", "value").filter("value IS NOT NULL")
    if max_writers:
        rows = rows.repartition(max_writers, "key")
    if isinstance(store, CommandLogStore):
        store.write(rows, batch_id)
        return
    rows.foreachPartition(lambda it: _send_partition(store, batch_id, it))


class RedisClient:
    def __init__(self, host: str, port: int, db: int):
        import redis  # imported on the executor, only when this store is used

        self._conn = redis.Redis(host=host, port=port, db=db)

    def write(self, rows: Iterable[tuple[str, str | None, int]]) -> None:
        pipe = self._conn.pipeline(transaction=False)
        pending = 0
        for key, field, value in rows:
            if field is None:
                pipe.set(key, value)
            else:
                pipe.hset(key, field, value)
            pending += 1
            if pending >= PIPELINE_CHUNK:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()

    def close(self) -> None:
        self._conn.close()


class RedisStore:
    """Counters in Redis: plain counters as strings, hashes as hash fields."""

    def __init__(self, host: str = "localhost", port: int = 6379, db: int = 1):
        self.host, self.port, self.db = host, port, db

    def open(self, batch_id: int, partition_id: int) -> RedisClient:
        return RedisClient(self.host, self.port, self.db)


class CommandLogStore:
    """Counters kept as a table of absolute writes, one folder per batch.

    Spark writes and reads the table, so any shared file system will do.  A
    batch appears only once it is complete, and a replayed batch replaces itself.
    Every ``compact_every`` batches the current values are written as one snapshot,
    and batches that no reader needs any more are deleted.
    """

    SCHEMA = "key string, field string, value bigint"

    def __init__(self, root: str, compact_every: int = 100):
        self.root = root
        self.compact_every = compact_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, self.root, batch_id)
        compact(rows.sparkSession, self.root, self.SCHEMA, ["key", "field"], batch_id, self.compact_every)

    def update(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int) -> None:
        """Write ``merge(contents, rows)``, where the contents are those before the batch.

        A replayed batch therefore starts from the same values, and increments count once.
        """
        self.write(merge(self.read(rows.sparkSession, before=batch_id), rows), batch_id)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Contents now, or before a batch: the latest write per key and field."""
        return read_current(spark, self.root, self.SCHEMA, ["key", "field"], before)
