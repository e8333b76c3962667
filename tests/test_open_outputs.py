"""Queries whose output is an estimate, an open encoding or not fixed:
checked by tolerance, round trip and bounds on the sample tables."""

import pytest
from pyspark.sql import functions as F
from ordertally.operators import orders as O
from ordertally.plans import jobs as PJ
from ordertally.plans import orders as PO
from ordertally.plans import topics as PT
from ordertally.sources.tables import order_messages
from tests.helpers import rows_of

COLS = ["time", "userid", "courseid", "fee", "flag", "orderid"]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_order_estimate_within_ten_percent(spark, root):
    exact = (O.measured_orders(order_messages(spark, root)).filter(F.col("orderid").isNotNull())
             .groupBy("day").agg(F.count_distinct("orderid").alias("exact")))
    est = PO.approx_distinct_orders_daily(spark, root)
    joined = exact.join(est, "day", "full").collect()
    assert joined and all(abs(r["orders_estimate"] - r["exact"]) <= 0.1 * r["exact"] for r in joined)


def test_encoded_orders_decode_back(spark, root):
    typed = O.typed_orders(order_messages(spark, root))
    encoded = PO.encode_orders(spark, root)
    assert encoded.count() == typed.count()
    back = O.typed_orders(encoded.withColumn("timestamp", F.current_timestamp()))
    assert rows_of(back, COLS) == rows_of(typed, COLS)
    keyed = encoded.join(typed.select("topic", "partition", "offset", "userid"), ["topic", "partition", "offset"])
    assert keyed.filter(~F.col("key").eqNullSafe(F.col("userid"))).count() == 0


def test_published_topic_round_trip(spark, root):
    typed = O.typed_orders(order_messages(spark, root))
    published = PJ.order_producer_job(spark, root)
    assert published.count() == typed.count()
    back = O.typed_orders(published.select(
        "key", "value", F.lit("out").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp")))
    assert rows_of(back, COLS) == rows_of(typed, COLS)


def test_watermarked_windows_never_exceed_unbounded_windows(spark, root):
    closed = PJ.watermarked_window_stats(spark, root).alias("w")
    full = PO.tumbling_window_stats(spark, root).alias("f")
    joined = closed.join(full, "window_start", "left")
    assert closed.count() > 0
    assert joined.filter(F.col("f.total").isNull() | (F.col("w.total") > F.col("f.total"))
                         | (F.col("w.success") > F.col("f.success"))).count() == 0


def test_dedup_stream_lies_between_distinct_and_all(spark, root):
    dedup = PJ.dedup_stream_daily_stats(spark, root).alias("d")
    every = PO.daily_stats(spark, root).alias("a")
    distinct = PO.distinct_order_daily_stats(spark, root).alias("u")
    j = dedup.join(every, "day").join(distinct, "day")
    assert j.count() == every.count()
    assert j.filter((F.col("d.total") > F.col("a.total")) | (F.col("d.total") < F.col("u.total"))).count() == 0


def test_reject_reasons_add_up(spark, root):
    summary = PT.reject_reason_summary(spark, root)
    bad = summary.filter(F.col("valid") + F.col("bad_json") + F.col("bad_fee") + F.col("bad_time")
                         != F.col("messages"))
    assert bad.count() == 0
