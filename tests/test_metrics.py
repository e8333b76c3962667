"""Order counters on the golden stream, and their laws."""

import datetime as dt

from pyspark.sql import functions as F

from ordertally.operators import counters as C
from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from tests.golden import BATCH_0, BATCH_1, DAILY, HASHES, MINUTES, PAID_COUNTERS, SLIDING_10_BY_5
from tests.helpers import envelope, order, rows_of


def golden(spark):
    return envelope(spark, BATCH_0).unionByName(envelope(spark, BATCH_1, start_offset=100))


def test_daily_stats(spark):
    rows = M.daily_stats(O.measured_orders(golden(spark))).collect()
    assert {r["day"]: (r["total"], r["success"], r["fee"]) for r in rows} == DAILY


def test_minute_stats(spark):
    rows = M.minute_stats(O.measured_orders(golden(spark))).collect()
    assert {(r["day"], r["hour"], r["minute"]): (r["total"], r["success"], r["fee"]) for r in rows} == MINUTES


def test_paid_ratio_from_whole_counts(spark):
    day = M.daily_stats(O.measured_orders(golden(spark)))
    rows = {r["day"]: r["paid_ratio"] for r in M.paid_ratio(day, ["day"]).collect()}
    assert rows == {"20200109": 2 / 3, "20200110": 3 / 4, "20200111": 0.0}


def test_hash_and_plain_counters(spark):
    orders = O.measured_orders(golden(spark))
    kv = C.daily_hash_kv(M.daily_stats(orders)).unionByName(C.hourly_hash_kv(M.hourly_stats(orders)))
    assert {(r["key"], r["field"]): r["value"] for r in kv.collect()} == HASHES
    plain = C.paid_count_kv(M.daily_stats(orders)).collect()
    assert {r["key"]: r["value"] for r in plain} == PAID_COUNTERS
    both = C.day_hour_hash_kv(M.multi_grain_stats(orders, ("day", "hour")))
    assert {(r["key"], r["field"]): r["value"] for r in both.collect()} == HASHES


def test_sliding_windows(spark):
    rows = M.window_stats(O.measured_orders(golden(spark)), "10 minutes", "5 minutes").collect()
    got = {r["window_start"].strftime("%Y-%m-%d %H:%M:%S"): (r["total"], r["success"], r["fee"])
           for r in rows}
    assert got == SLIDING_10_BY_5
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=10) for r in rows)


def test_grains_add_up(spark, data_dir):
    from ordertally.sources.tables import order_messages

    orders = O.measured_orders(order_messages(spark, f"{data_dir}/sf0.01"))
    day, hour, minute = M.daily_stats(orders), M.hourly_stats(orders), M.minute_stats(orders)
    rolled_hours = hour.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("total", "success", "fee")])
    rolled_minutes = minute.groupBy("day", "hour").agg(*[F.sum(c).alias(c) for c in ("total", "success", "fee")])
    assert rows_of(rolled_hours, ["day", "total", "success", "fee"]) == rows_of(day)
    assert rows_of(rolled_minutes, ["day", "hour", "total", "success", "fee"]) == rows_of(hour)
    assert day.filter((F.col("success") < 0) | (F.col("success") > F.col("total"))).count() == 0
    multi = M.multi_grain_stats(orders)
    for grain, frame, keys in (("day", day, ["day"]), ("hour", hour, ["day", "hour"]),
                               ("minute", minute, ["day", "hour", "minute"])):
        part = multi.filter(F.col("grain") == grain)
        assert rows_of(part, keys + ["total", "success", "fee"]) == rows_of(frame)


def test_result_does_not_depend_on_order(spark, data_dir):
    from ordertally.sources.tables import order_messages

    msgs = order_messages(spark, f"{data_dir}/sf0.01")
    shuffled = msgs.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert rows_of(M.daily_stats(O.measured_orders(shuffled))) == rows_of(M.daily_stats(O.measured_orders(msgs)))


def test_first_message_per_order(spark):
    t0 = dt.datetime(2020, 1, 10, tzinfo=dt.timezone.utc)
    late = envelope(spark, BATCH_1, start_offset=100, arrival=t0 + dt.timedelta(hours=1))
    msgs = envelope(spark, BATCH_0, arrival=t0).unionByName(late)
    nulls = envelope(spark, [{"time": "20200110000000", "fee": "3", "flag": "1"}] * 2,
                     topic="u", arrival=t0)
    orders = O.measured_orders(msgs.unionByName(nulls))
    got = {r["day"]: (r["total"], r["success"], r["fee"]) for r in M.distinct_order_daily_stats(orders).collect()}
    # o3 counts once; the two messages without an order id both count
    assert got == {"20200109": (3, 2, 107), "20200110": (5, 4, 405), "20200111": (1, 0, 0)}
    dup = M.duplicate_orderids(O.typed_orders(msgs)).collect()
    assert [(r["orderid"], r["messages"], r["topics"], r["same_content"]) for r in dup] == [("o3", 2, 1, True)]


def test_cumulative_and_peak(spark):
    orders = O.measured_orders(golden(spark).unionByName(
        envelope(spark, [{"time": "20201399000000", "fee": "1", "flag": "1"}], topic="x")))
    cum = M.cumulative_daily_fee(M.daily_stats(orders)).orderBy("day").collect()
    assert [(r["day"], r["fee_to_date"], r["success_to_date"]) for r in cum] == [
        ("20200109", 107, 2), ("20200110", 905, 5), ("20200111", 905, 5)]
    peak = {r["day"]: (r["hour"], r["success"])
            for r in M.peak_paid_hour_per_day(M.hourly_stats(orders)).collect()}
    assert peak["20200110"] == ("00", 3)
    assert peak["20200111"] == ("12", 0)


def test_windows_on_a_stream_with_and_without_watermark(spark, scratch):
    import os
    import time

    from ordertally.sources.streams import table_stream

    folder = f"{scratch}/in/order_messages.parquet"
    os.makedirs(folder)
    # the late order (23:58) arrives two batches after the watermark passed its
    # window: Spark drops late rows by the watermark of the previous batch
    later = [order("o7", "20200111120000", 55, 0)]
    late = [order("o6", "20200109235800", 7, 1)]
    for i, batch in enumerate((BATCH_0, later, late)):
        envelope(spark, batch, start_offset=100 * i).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    results = {}
    for name, mark in (("unbounded", None), ("bounded", "1 minute")):
        stream = table_stream(spark, f"{scratch}/in", "order_messages", max_files_per_trigger=1)
        stats = M.tumbling_window_stats(O.measured_orders(stream), "10 minutes", watermark=mark)
        q = (stats.writeStream.outputMode("update").format("memory").queryName(f"win_{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        rows = spark.sql(f"SELECT * FROM win_{name}").collect()
        latest = {}
        for r in rows:
            key = r["window_start"]
            latest[key] = max(latest.get(key, (0, 0, 0)), (r["total"], r["success"], r["fee"]))
        results[name] = latest
    first = dt.datetime(2020, 1, 9, 23, 50)
    assert results["unbounded"][first] == (3, 2, 107)
    assert results["bounded"][first] == (2, 1, 100)


def test_repeats_count_on_the_day_of_the_first_message(spark):
    # made-up orders: "a" is sent three times on two days, and two orders have no id
    first, second = "20200109120000", "20200110120000"
    values = [order("a", first, 5, 1), order("a", first, 5, 0), order("a", second, 5, 1), order("b", second, 7, 0),
              order(None, second, 1, 0), order(None, second, 1, 0)]
    days = M.repeat_inflation_daily(O.measured_orders(envelope(spark, values))).orderBy("day").collect()
    assert [r["day"] for r in days] == ["20200109", "20200110"]
    assert [(r["total"], r["distinct_total"], r["extra_total"]) for r in days] == [(2, 1, 1), (4, 3, 1)]
    assert [(r["success"], r["distinct_success"], r["extra_success"]) for r in days] == [(1, 1, 0), (1, 0, 1)]
