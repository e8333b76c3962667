"""Counter layouts for the key-value store and merges with its export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import counters as C
from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from ordertally.plans.orders import TYPED_ORDERS_SQL
from ordertally.session import run_dir
from ordertally.sinks.kv_store import CommandLogStore, write_counters
from ordertally.sources.tables import counter_store, order_messages


def _multi(spark: SparkSession, root: str) -> DataFrame:
    return M.multi_grain_stats(O.measured_orders(order_messages(spark, root, heavy_rows=True)), ("day", "hour"))


def paid_count_kv(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid counts laid out as plain counters OrderCount-<day>."""
    orders = O.measured_orders(order_messages(spark, root, heavy_rows=True))
    return C.paid_count_kv(M.daily_stats(orders))


def daily_hash_kv(spark: SparkSession, root: str) -> DataFrame:
    """Daily counters laid out as hash fields total, success, fee of OrderCount2-<day>."""
    orders = O.measured_orders(order_messages(spark, root, heavy_rows=True))
    return C.daily_hash_kv(M.daily_stats(orders))


def hourly_hash_kv(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counters laid out as hash fields total<HH>, success<HH>, fee<HH>."""
    orders = O.measured_orders(order_messages(spark, root, heavy_rows=True))
    return C.hourly_hash_kv(M.hourly_stats(orders))


def counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Plain and hash counters over all messages, from one day+hour pass."""
    return C.all_counters_kv(_multi(spark, root))


def counter_store_latest(spark: SparkSession, root: str) -> DataFrame:
    """The exported counter store cleaned to one current value per key and field."""
    return C.counter_store_latest(counter_store(spark, root))


def _updated_store(spark: SparkSession, root: str, job: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Load the exported counters into a store, update it there with those of the topic, and read it back."""
    store = CommandLogStore(f"{run_dir(spark, job)}/store")
    write_counters(C.counter_store_latest(counter_store(spark, root)), store, batch_id=0)
    store.update(counter_deltas(spark, root), merge, batch_id=1)
    return store.read(spark)


def counter_store_increment_merge(spark: SparkSession, root: str) -> DataFrame:
    """Counter deltas of the topic added onto the stored counters."""
    return _updated_store(spark, root, "counter_store_increment_merge", C.increment_merge)


def counter_store_absolute_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed counters replacing the stored ones they cover."""
    return _updated_store(spark, root, "counter_store_absolute_upsert", C.absolute_upsert)


def counter_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored counters that disagree with a recount of the topic, as lost or replayed batches leave them."""
    return C.store_audit(counter_store_latest(spark, root), counter_deltas(spark, root))


# Reference SQL (DuckDB).
_KV_SQL = TYPED_ORDERS_SQL + """
, daily AS (SELECT day, count(*) AS total, CAST(sum(paid) AS BIGINT) AS success,
                   CAST(sum(paid_fee) AS BIGINT) AS fee FROM measured GROUP BY day)
, hourly AS (SELECT day, hour, count(*) AS total, CAST(sum(paid) AS BIGINT) AS success,
                    CAST(sum(paid_fee) AS BIGINT) AS fee FROM measured GROUP BY day, hour)
, plain AS (SELECT 'OrderCount-' || day AS key, CAST(NULL AS VARCHAR) AS field, success AS value FROM daily)
, dhash AS (
  SELECT 'OrderCount2-' || day AS key, 'total' AS field, total AS value FROM daily
  UNION ALL SELECT 'OrderCount2-' || day, 'success', success FROM daily
  UNION ALL SELECT 'OrderCount2-' || day, 'fee', fee FROM daily)
, hhash AS (
  SELECT 'OrderCount2-' || day AS key, 'total' || hour AS field, total AS value FROM hourly
  UNION ALL SELECT 'OrderCount2-' || day, 'success' || hour, success FROM hourly
  UNION ALL SELECT 'OrderCount2-' || day, 'fee' || hour, fee FROM hourly)
, deltas AS (SELECT * FROM plain UNION ALL SELECT * FROM dhash UNION ALL SELECT * FROM hhash)
, latest AS (
  SELECT key, field, value, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY key, field ORDER BY updated_at DESC, value DESC) AS rn
    FROM counter_store) WHERE rn = 1)
"""

PAID_COUNT_KV_SQL = _KV_SQL + "SELECT key, value FROM plain"
DAILY_HASH_KV_SQL = _KV_SQL + "SELECT key, field, value FROM dhash"
HOURLY_HASH_KV_SQL = _KV_SQL + "SELECT key, field, value FROM hhash"
COUNTER_DELTAS_SQL = _KV_SQL + "SELECT key, field, value FROM deltas"
COUNTER_STORE_LATEST_SQL = _KV_SQL + "SELECT key, field, value, updated_at FROM latest"

COUNTER_STORE_INCREMENT_MERGE_SQL = _KV_SQL + """
SELECT key, field, CAST(sum(value) AS BIGINT) AS value FROM (
  SELECT key, field, value FROM latest UNION ALL SELECT key, field, value FROM deltas)
GROUP BY key, field
"""

COUNTER_STORE_ABSOLUTE_UPSERT_SQL = _KV_SQL + """
SELECT key, field, value FROM deltas
UNION ALL
SELECT l.key, l.field, l.value FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM deltas d WHERE d.key = l.key AND d.field IS NOT DISTINCT FROM l.field)
"""

DAY_HOUR_HASH_KV_SQL = _KV_SQL + "SELECT key, field, value FROM dhash UNION ALL SELECT key, field, value FROM hhash"

COUNTER_STORE_AUDIT_SQL = _KV_SQL + """
SELECT COALESCE(l.key, d.key) AS key, COALESCE(l.field, d.field) AS field, l.value AS stored, d.value AS recounted,
       COALESCE(l.value, 0) - COALESCE(d.value, 0) AS difference
FROM latest l FULL JOIN deltas d ON l.key = d.key AND l.field IS NOT DISTINCT FROM d.field
WHERE l.value IS DISTINCT FROM d.value
"""
