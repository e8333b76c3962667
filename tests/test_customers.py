"""Payers, reminders, the course funnel and late corrections on hand-worked orders."""

import datetime as dt

from ordertally.operators import counters as C
from ordertally.operators import customers as U
from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from ordertally.operators import topics as P
from ordertally.plans import counters as PC
from tests.helpers import envelope, order, rows_of

ARRIVAL = dt.datetime(2025, 9, 2, tzinfo=dt.timezone.utc)


def measured(spark, orders, **options):
    return O.measured_orders(envelope(spark, orders, **options))


def test_payers_are_new_once(spark):
    orders = [order("o1", "20250903100000", 5, 1, "ann"), order("o2", "20250901100000", 7, 1, "ann"),  # the earlier day comes later
              order("o3", "20250903110000", 9, 1, "bob"), order("o3", "20250903110000", 9, 1, "bob"),
              order("o4", "20250902110000", 9, 0, "bob"), order("o5", "20251399110000", 9, 1, "cy"),
              {**order("o6", "20250901110000", 9, 1), "userid": None}]
    assert rows_of(U.new_and_returning_payers_daily(measured(spark, orders))) == [
        ("20250901", 1, 0, 7, 0), ("20250903", 1, 1, 18, 5)]


def test_reminders_count_an_order_once(spark):
    unpaid = order("o1", "20250901100000", 5, 0, "ann", "c1")
    loose = {**order("", "20250901090000", 5, 0, "ann", "c1"), "orderid": None}
    orders = [unpaid, loose, order("o2", "20250901100000", 5, 0, "bob", "c1"), order("o3", "20250801100000", 5, 1, "bob", "c1")]
    once = rows_of(U.unpaid_course_reminders(measured(spark, orders)))
    assert once == [("ann", "c1", 2, dt.datetime(2025, 9, 1, 10))]
    assert rows_of(U.unpaid_course_reminders(measured(spark, [*orders, unpaid, unpaid]))) == once
    assert rows_of(U.unpaid_course_reminders(measured(spark, [*orders, loose])))[0][2] == 3


def test_funnel_keeps_courses_of_one_side(spark):
    views = spark.createDataFrame([("20250901", "7", 4), ("20250901", "9", 2)], "day string, courseid string, views bigint")
    orders = [order("o1", "20250901100000", 5, 1, courseid="7"), order("o2", "20250901100000", 5, 0, courseid="7"),
              order("o3", "20250901100000", 3, 1, courseid="07")]
    assert rows_of(U.course_funnel_daily(views, measured(spark, orders))) == [
        ("20250901", "07", 0, 1, 1, 3, None), ("20250901", "7", 4, 2, 1, 5, 0.5), ("20250901", "9", 2, 0, 0, 0, 0.0)]


def test_corrections_complete_what_was_published(spark):
    orders = measured(spark, [order(f"o{i}", "20250901100000", 10, i % 2) for i in range(6)], arrival=ARRIVAL)  # 1 s apart
    published = [("20250901", ARRIVAL + dt.timedelta(seconds=3)), ("20250901", ARRIVAL + dt.timedelta(seconds=1)),
                 ("20250901 ", ARRIVAL), ("20250902", ARRIVAL)]
    late = M.late_order_corrections(orders, spark.createDataFrame(published, "day string, published_at timestamp"))
    assert rows_of(late) == [("20250901", dt.datetime(2025, 9, 2, 0, 0, 1), 4, 2, 20)]
    assert rows_of(M.daily_stats(orders)) == [("20250901", 2 + 4, 1 + 2, 10 + 20)]


def test_replay_ranges_hold_all_orders_of_a_day(spark):
    days = ["20250901", "20250902", "20250901", "bad", "20250902", "20250902", "20250901", "20250903"]
    orders = ["not json" if d == "bad" else order(f"o{i}", f"{d}100000", 1, 1) for i, d in enumerate(days)]
    messages = envelope(spark, orders, start_offset=6).filter("offset != 10").unionByName(envelope(spark, orders[:2], partition=1))
    valid = O.with_buckets(O.typed_orders(messages))
    want = [("20250901", "t", 0, 6, 13, 3, 6), ("20250901", "t", 1, 0, 1, 1, 1), ("20250902", "t", 0, 7, 12, 2, 4),
            ("20250902", "t", 1, 1, 2, 1, 1), ("20250903", "t", 0, 13, 14, 1, 1)]
    for bucket in (1, 3, 1 << 16):
        assert rows_of(P.day_replay_ranges(messages, valid, bucket)) == want


def test_audit_after_upsert_finds_only_what_was_not_recounted(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fresh = PC.counter_deltas(spark, root).persist()
    stored = PC.counter_store_latest(spark, root)
    assert C.store_audit(stored, fresh).filter("recounted IS NOT NULL").count() > 0
    after = C.store_audit(C.absolute_upsert(stored, fresh), fresh)
    assert after.count() > 0 and after.filter("recounted IS NOT NULL").count() == 0
    fresh.unpersist()


def test_revenue_beyond_64_bits_is_null(spark):
    large = str(2**63 - 1)
    orders = measured(spark, [order("o1", "20250901100000", large, 1), order("o2", "20250901110000", large, 1),
                              order("o3", "20250902100000", large, 1), order("o4", "20250902100000", -5, 1),
                              order("o5", "20250903100000", large, 1), order("o6", "20250903100000", 5, 1), order("o7", "20250903100000", -5, 1),
                              order("o8", "20250904100000", -2**63, 1)])
    want = [("20250901", 2, 2, None), ("20250902", 2, 2, 2**63 - 6), ("20250903", 3, 3, 2**63 - 1), ("20250904", 1, 1, -2**63)]
    assert rows_of(M.daily_stats(orders)) == want
    days = M.multi_grain_stats(orders).filter("grain = 'day'").select("day", "total", "success", "fee")
    assert rows_of(days) == want


def test_recommendations_count_buyers_once(spark):
    bought = {"ann": "123", "bob": "12", "cy": "13", "dee": "12", "eve": "4"}
    orders = [order(f"{user}{course}", "20250901100000", 5, 1, user, course) for user, courses in bought.items() for course in courses]
    orders += [orders[0], order("again", "20250902100000", 5, 1, "ann", "1"), order("open", "20250901100000", 5, 0, "eve", "1")]
    both = measured(spark, orders)
    assert rows_of(U.course_recommendations(both)) == [
        ("1", 1, "2", 3, 0.75), ("1", 2, "3", 2, 0.5), ("2", 1, "1", 3, 1.0), ("2", 2, "3", 1, round(1 / 3, 9)),
        ("3", 1, "1", 2, 1.0), ("3", 2, "2", 1, 0.5)]
    assert rows_of(U.course_recommendations(both, 1)) == [("1", 1, "2", 3, 0.75), ("2", 1, "1", 3, 1.0), ("3", 1, "1", 2, 1.0)]


def test_outages_cross_midnight_and_end_at_a_payment(spark):
    def at(day, hour):
        return dt.datetime(2025, 9, day, hour)

    times = [("0108", 0), ("0109", 0), ("0110", 1), ("0110", 0), ("0111", 0), ("0112", 1), ("0123", 0), ("0305", 0), ("0306", 0),
             ("0307", 1), ("0308", 0), ("0309", 1), ("0310", 0)]
    orders = [order(f"o{i}", f"202509{time}0000", 5, flag) for i, (time, flag) in enumerate(times)]
    want = [("20250901", at(1, 23), at(3, 6), 3), ("20250903", at(3, 8), at(3, 8), 1)]
    assert rows_of(M.payment_outages_daily(measured(spark, orders))) == want
    assert rows_of(M.payment_outages_daily(measured(spark, [*reversed(orders), *orders]))) == want
    unpaid = measured(spark, [o for o in orders if o["flag"] == "0"])
    assert rows_of(M.payment_outages_daily(unpaid)) == [("20250901", at(1, 8), at(3, 10), 9)]
