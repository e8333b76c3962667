"""Key-value layouts of the order counters and merges with a stored copy.

Counters are kept as ``(key, field, value)`` rows:

* ``OrderCount-<day>`` is a plain counter (field null) of paid orders;
* ``OrderCount2-<day>`` is a hash with fields ``total``, ``success``,
  ``fee`` for the day and ``total<HH>``, ``success<HH>``, ``fee<HH>`` for
  each hour of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.functions.orders import HASH_PREFIX, MEASURES, PAID_COUNT_PREFIX

KV_COLUMNS = ("key", "field", "value")


def _unpivot(df: DataFrame, id_cols: list[str]) -> DataFrame:
    return df.unpivot(id_cols, list(MEASURES), "metric", "value")


def paid_count_kv(day_stats: DataFrame, prefix: str = PAID_COUNT_PREFIX) -> DataFrame:
    """One plain counter per day: the paid-order count."""
    return day_stats.select(F.concat(F.lit(prefix), F.col("day")).alias("key"),
                            F.col("success").cast(T.LongType()).alias("value"))


def daily_hash_kv(day_stats: DataFrame, prefix: str = HASH_PREFIX) -> DataFrame:
    """Three hash fields per day: total, success, fee."""
    long = _unpivot(day_stats.select("day", *MEASURES), ["day"])
    return long.select(F.concat(F.lit(prefix), F.col("day")).alias("key"),
                       F.col("metric").alias("field"),
                       F.col("value").cast(T.LongType()).alias("value"))


def hourly_hash_kv(hour_stats: DataFrame, prefix: str = HASH_PREFIX) -> DataFrame:
    """Three hash fields per day and hour: total<HH>, success<HH>, fee<HH>."""
    long = _unpivot(hour_stats.select("day", "hour", *MEASURES), ["day", "hour"])
    return long.select(F.concat(F.lit(prefix), F.col("day")).alias("key"),
                       F.concat(F.col("metric"), F.col("hour")).alias("field"),
                       F.col("value").cast(T.LongType()).alias("value"))


def day_hour_hash_kv(multi: DataFrame, prefix: str = HASH_PREFIX) -> DataFrame:
    """Both hash layouts from one multi-grain result (grains day and hour)."""
    kept = multi.filter(F.col("grain").isin("day", "hour"))
    long = _unpivot(kept.select("grain", "day", "hour", *MEASURES), ["grain", "day", "hour"])
    field = F.when(F.col("grain") == "day", F.col("metric")).otherwise(
        F.concat(F.col("metric"), F.col("hour")))
    return long.select(F.concat(F.lit(prefix), F.col("day")).alias("key"),
                       field.alias("field"),
                       F.col("value").cast(T.LongType()).alias("value"))


def all_counters_kv(multi: DataFrame, paid_prefix: str = PAID_COUNT_PREFIX,
                    hash_prefix: str = HASH_PREFIX) -> DataFrame:
    """Plain paid counters plus the day and hour hashes, as key/field/value rows.

    One pass over the multi-grain rows: a day row yields its three hash
    fields and its plain counter, an hour row its three hour fields.
    """
    kept = multi.filter(F.col("grain").isin("day", "hour"))
    hash_key = F.concat(F.lit(hash_prefix), F.col("day"))
    is_day = F.col("grain") == "day"

    def entry(key, field, value):
        return F.struct(key.alias("key"), field.cast(T.StringType()).alias("field"),
                        F.col(value).cast(T.LongType()).alias("value"))

    day_entries = F.array(
        *[entry(hash_key, F.lit(m), m) for m in MEASURES],
        entry(F.concat(F.lit(paid_prefix), F.col("day")), F.lit(None), "success"))
    hour_entries = F.array(
        *[entry(hash_key, F.concat(F.lit(m), F.col("hour")), m) for m in MEASURES])
    return kept.select(F.inline(F.when(is_day, day_entries).otherwise(hour_entries)))


def counter_store_latest(store: DataFrame) -> DataFrame:
    """One current value per (key, field): latest update, then larger value.

    A null field is a plain counter and groups as its own value.
    """
    latest = store.groupBy("key", "field").agg(
        F.max(F.struct("updated_at", "value")).alias("_v"))
    return latest.select("key", "field", F.col("_v.value").alias("value"),
                         F.col("_v.updated_at").alias("updated_at"))


def increment_merge(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas onto stored counters (increment semantics).

    A union and one aggregation: pairs absent on either side count as 0.
    """
    both = stored.select(*KV_COLUMNS).unionByName(deltas.select(*KV_COLUMNS))
    return both.groupBy("key", "field").agg(F.sum("value").cast(T.LongType()).alias("value"))


def absolute_upsert(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace stored counters by recomputed ones; keep pairs not recomputed.

    A union tagged by priority and one aggregation picking the fresh value
    where present: no join, one shuffle on (key, field).
    """
    both = (stored.select(*KV_COLUMNS, F.lit(0).alias("_prio"))
            .unionByName(fresh.select(*KV_COLUMNS, F.lit(1).alias("_prio"))))
    return both.groupBy("key", "field").agg(
        F.max_by("value", "_prio").cast(T.LongType()).alias("value"))


def store_audit(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Counters whose stored value differs from a recount, or that only one side has.

    Both sides hold one row per key and field; a null field is a plain counter.
    ``difference`` is positive where the store counted too much.
    """
    both = (stored.select("key", "field", F.col("value").alias("stored"), F.lit(None).cast(T.LongType()).alias("recounted"))
            .unionByName(recounted.select("key", "field", F.lit(None).cast(T.LongType()).alias("stored"), F.col("value").alias("recounted"))))
    values = both.groupBy("key", "field").agg(F.max("stored").alias("stored"), F.max("recounted").alias("recounted"))
    return (values.filter(~F.col("stored").eqNullSafe(F.col("recounted")))
            .withColumn("difference", F.coalesce("stored", F.lit(0)) - F.coalesce("recounted", F.lit(0))))
