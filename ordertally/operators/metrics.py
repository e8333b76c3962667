"""Order counters: orders placed, orders paid and paid revenue.

Each aggregate is a single hash aggregation (partial per task, then final
after one shuffle on the grouping keys), so a hot day or user only grows the
map-side partial sums, never one task's input.  Inputs are the rows of
:func:`ordertally.operators.orders.measured_orders`.  The grouped counters
work on batch and streaming DataFrames alike; the reports that rank or
accumulate over the grouped rows (month-to-date, peak hour, top courses)
are batch-only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.operators.joins import small_side
from ordertally.operators.ranking import top_n_per_group

GRAINS = {
    "day": ("day",),
    "hour": ("day", "hour"),
    "minute": ("day", "hour", "minute"),
}


def whole_sum(column: str) -> Column:
    """Sum of a bigint column, null where it doesn't fit 64 bits.

    The upper and lower halves are summed apart, so no sum on the way can overflow.
    """
    low = F.sum(F.col(column).bitwiseAND(F.lit(0xFFFFFFFF)))
    high = F.sum(F.shiftright(column, 32)) + F.shiftright(low, 32)
    return F.try_add(F.try_multiply(high, F.lit(1 << 32)), low.bitwiseAND(F.lit(0xFFFFFFFF)))


def measures() -> list[Column]:
    """total, success and fee of a group of valid orders, all bigint.

    ``fee`` is null where the revenue doesn't fit 64 bits; nothing stops a job.
    """
    return [
        F.count(F.lit(1)).alias("total"),
        F.sum("paid").cast(T.LongType()).alias("success"),
        whole_sum("paid_fee").alias("fee"),
    ]


def stats(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The three measures per group of ``keys``."""
    return orders.groupBy(*keys).agg(*measures())


def daily_stats(orders: DataFrame) -> DataFrame:
    """total, success and fee per day."""
    return stats(orders, GRAINS["day"])


def hourly_stats(orders: DataFrame) -> DataFrame:
    """total, success and fee per day and hour (an hour of that day)."""
    return stats(orders, GRAINS["hour"])


def minute_stats(orders: DataFrame) -> DataFrame:
    """total, success and fee per day, hour and minute."""
    return stats(orders, GRAINS["minute"])


def daily_paid_count(orders: DataFrame) -> DataFrame:
    """Paid orders per day (0 for a day with orders but none paid)."""
    return orders.groupBy("day").agg(F.sum("paid").cast(T.LongType()).alias("success"))


def daily_paid_fee(orders: DataFrame) -> DataFrame:
    """Paid revenue per day (negative fees count)."""
    return orders.groupBy("day").agg(whole_sum("paid_fee").alias("fee"))


def paid_ratio(grain_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """success / total of whole counts (a share of orders, not of money)."""
    return grain_stats.select(
        *keys, "total", "success",
        F.try_divide(F.col("success").cast(T.DoubleType()), F.col("total")).alias("paid_ratio"),
    )


def multi_grain_stats(orders: DataFrame, grains: Sequence[str] = ("day", "hour", "minute")) -> DataFrame:
    """Several grains from one scan, in one result.

    Rows carry ``grain`` and the keys of that grain; keys of finer grains are
    null.  There is no grand-total row.

    On a batch input the orders are first summed at the finest grain
    requested (one hash aggregation over the raw rows), and the coarser
    grains are rolled up from those sums, so the grouping-set expansion runs
    over the per-minute rows, not over every order.  A streaming input is
    expanded directly, since a stream allows one aggregation.
    """
    keys = [c for c in ("day", "hour", "minute") if any(c in GRAINS[g] for g in grains)]
    sets = [list(GRAINS[g]) for g in grains]
    if orders.isStreaming:
        base, aggs = orders, measures()
    else:
        base = stats(orders, keys)
        # A part that didn't fit 64 bits leaves the sums above it unknown.
        fee = F.when(F.count("fee") == F.count(F.lit(1)), whole_sum("fee"))
        aggs = [*[F.sum(m).cast(T.LongType()).alias(m) for m in ("total", "success")], fee.alias("fee")]
    depth = sum((F.lit(1) - F.grouping(c)) for c in keys)
    grouped = base.groupingSets(sets, *keys).agg(*aggs, depth.alias("_depth"))
    grain = (F.when(F.col("_depth") == 1, "day")
             .when(F.col("_depth") == 2, "hour")
             .when(F.col("_depth") == 3, "minute"))
    cols = [F.col(c) if c in keys else F.lit(None).cast(T.StringType()).alias(c)
            for c in ("day", "hour", "minute")]
    return grouped.select(grain.alias("grain"), *cols, "total", "success", "fee")


def cumulative_daily_fee(day_stats: DataFrame) -> DataFrame:
    """Month-to-date paid revenue and paid orders for days that are real dates.

    The window runs over the per-day rows (at most one row per calendar day
    and month), never over orders.
    """
    real = day_stats.filter(
        F.col("day").rlike(r"\A[0-9]{8}\z")
        & F.try_to_date(F.col("day"), "yyyyMMdd").isNotNull())
    month = F.substring("day", 1, 6)
    w = (Window.partitionBy("month").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (real.select(month.alias("month"), "day", "fee", "success")
            .withColumns({
                "fee_to_date": F.sum("fee").over(w).cast(T.LongType()),
                "success_to_date": F.sum("success").over(w).cast(T.LongType()),
            }))


def peak_paid_hour_per_day(hour_stats: DataFrame) -> DataFrame:
    """Per day, the hour with most paid orders; ties go to the smallest hour.

    The window ranks the hourly rows of one day (at most one per distinct
    hour text), never orders.
    """
    w = Window.partitionBy("day").orderBy(F.col("success").desc(), F.col("hour").asc())
    return (hour_stats.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .select("day", "hour", "success", "total", "fee"))


def window_stats(orders: DataFrame, size: str, slide: str | None = None,
                 watermark: str | None = None) -> DataFrame:
    """Measures per epoch-aligned, half-open event-time window.

    Orders without an event time are left out.  With ``slide`` each order
    falls in ``size / slide`` windows.  Without ``watermark`` no order is too
    late (a stream keeps every window's state); with one, a stream drops
    orders later than the watermark and can finalize and forget windows.
    """
    timed = orders.filter(F.col("event_time").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_time", watermark)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (timed.groupBy(win.alias("w")).agg(*measures())
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "total", "success", "fee"))


def tumbling_window_stats(orders: DataFrame, size: str = "10 minutes",
                          watermark: str | None = None) -> DataFrame:
    """Counters per fixed event-time window."""
    return window_stats(orders, size, None, watermark)


def sliding_window_stats(orders: DataFrame, size: str = "1 hour", slide: str = "15 minutes",
                         watermark: str | None = None) -> DataFrame:
    """Counters per overlapping event-time window."""
    return window_stats(orders, size, slide, watermark)


def first_message_per_order(orders: DataFrame, columns: Sequence[str] = ("day", "paid", "paid_fee")) -> DataFrame:
    """Keep one message per non-null orderid: earliest arrival, then
    topic, partition and offset.  Messages without an orderid are all kept.
    Returns its arrival, its position and the given ``columns``.

    One aggregation: a message without an orderid is keyed by its own
    position, so it forms a group of one.  The choice is a ``min`` over a
    struct, aggregated partially on each task before the shuffle.
    """
    carried = ["timestamp", "topic", "partition", "offset", *columns]
    loose = F.col("orderid").isNull()
    key = [F.col("orderid").alias("_id")] + [F.when(loose, F.col(c)).alias(f"_{c}")
                                            for c in ("topic", "partition", "offset")]
    firsts = orders.groupBy(*key).agg(F.min(F.struct(*carried)).alias("m"))
    return firsts.select(*[F.col(f"m.{c}").alias(c) for c in carried])


def distinct_order_daily_stats(orders: DataFrame) -> DataFrame:
    """Daily counters over the first message of each order id."""
    return daily_stats(first_message_per_order(orders))


def payment_outages_daily(orders: DataFrame) -> DataFrame:
    """The longest run of orders without a paid one among them, per day on which such a run starts.

    Each order id counts once.  Orders are summed per second first.  The last
    paid second before an order names its run; it is looked up within the day,
    and where the day has none yet, in a table with one row per day.
    """
    seconds = (first_message_per_order(orders, ("day", "event_time", "paid")).filter(F.col("event_time").isNotNull())
               .groupBy("day", "event_time").agg(F.count_if(F.col("paid") == 0).alias("unpaid"), F.max("paid").alias("paid")))
    paid_at = F.when(F.col("paid") == 1, F.col("event_time"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (seconds.groupBy("day").agg(F.max(paid_at).alias("last"), F.sum("unpaid").alias("unpaid"))
            .select("day", "unpaid", F.max("last").over(earlier_days).alias("before")).filter("unpaid > 0").drop("unpaid"))
    in_day = F.max(paid_at).over(Window.partitionBy("day").orderBy("event_time"))
    runs = (seconds.withColumn("since", in_day).filter("paid = 0").join(days, "day")
            .groupBy(F.coalesce("since", "before").alias("since"))
            .agg(F.min("day").alias("day"), F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
                 F.sum("unpaid").alias("orders")))
    longest = F.max_by(F.struct("run_start", "run_end", "orders"), F.struct("orders", -F.unix_micros("run_start")))
    return runs.groupBy("day").agg(longest.alias("run")).select("day", "run.*")


def repeat_inflation_daily(orders: DataFrame) -> DataFrame:
    """How much repeated order ids inflate each day's counters.

    Orders are read once: messages are summed per order id and day, and of the
    days of an order id only that of its first message counts as distinct.
    Messages without an order id repeat nothing.
    """
    first = F.min(F.struct("timestamp", "topic", "partition", "offset", "day", "paid")).alias("first")
    per_order = orders.groupBy("orderid", "day").agg(*measures(), first)
    opens = F.col("first") == F.min("first").over(Window.partitionBy("orderid"))

    def distinct(of_messages: str, of_first: Column) -> Column:
        return F.when(F.col("orderid").isNull(), F.col(of_messages)).when(F.col("opens"), of_first).otherwise(0)

    days = (per_order.withColumn("opens", opens).groupBy("day")
            .agg(F.sum("total").alias("total"), F.sum("success").alias("success"),
                 F.sum(distinct("total", F.lit(1))).alias("distinct_total"),
                 F.sum(distinct("success", F.col("first.paid"))).alias("distinct_success")))
    return days.select(
        "day", "total", "distinct_total",
        (F.col("total") - F.col("distinct_total")).alias("extra_total"),
        "success", "distinct_success",
        (F.col("success") - F.col("distinct_success")).alias("extra_success"),
    )


def duplicate_orderids(orders: DataFrame) -> DataFrame:
    """Order ids carried by more than one valid message."""
    content = F.struct("time", "userid", "courseid", "fee", "flag")
    grouped = (orders.filter(F.col("orderid").isNotNull())
               .groupBy("orderid")
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_distinct("topic").alias("topics"),
                    F.min("timestamp").alias("first_arrival"),
                    F.max("timestamp").alias("last_arrival"),
                    F.min(content).alias("_lo"),
                    F.max(content).alias("_hi")))
    return (grouped.filter(F.col("messages") > 1)
            .select("orderid", "messages", "topics", "first_arrival", "last_arrival",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")))


def approx_distinct_orders_daily(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct order ids per day (fixed-size sketches)."""
    return (orders.filter(F.col("orderid").isNotNull())
            .groupBy("day")
            .agg(F.approx_count_distinct("orderid", rsd).cast(T.DoubleType()).alias("orders_estimate")))


def course_daily_stats(orders: DataFrame) -> DataFrame:
    """The three measures per day and course (a null course is its own group)."""
    return stats(orders, ["day", "courseid"])


def user_daily_orders(orders: DataFrame) -> DataFrame:
    """The three measures per day and user (a null user is its own group).

    One user may send a large share of all orders; partial sums on each task
    keep that user's rows from piling up in one task.
    """
    return stats(orders, ["day", "userid"])


def top_courses_daily(course_stats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` courses with most paid revenue per day; ties by course text.

    Ranked in hash shards of courses first, so a day with a huge catalogue
    never sorts in one task.
    """
    courses = course_stats.filter(F.col("courseid").isNotNull())
    top = top_n_per_group(courses, ["day"], [F.col("fee").desc(), F.col("courseid").asc()], n, "courseid")
    return top.select("day", "rank", "courseid", "fee", "success", "total")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast(T.DoubleType()) / 1e6


def order_lateness_report(orders: DataFrame) -> DataFrame:
    """Arrival lag behind the order's own time, per day."""
    lag = seconds_between(F.col("timestamp"), F.col("event_time"))
    timed = orders.filter(F.col("event_time").isNotNull()).select("day", lag.alias("lag"))
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("lag") > 600).alias("late_10m"),
        F.count_if(F.col("lag") > 3600).alias("late_1h"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"),
    )


def late_order_corrections(orders: DataFrame, publications: DataFrame) -> DataFrame:
    """What the orders that arrived after a day's first publication add to its counters.

    Later publications change nothing; an order that arrived at the very moment isn't late.
    """
    first = publications.groupBy("day").agg(F.min("published_at").alias("first_published_at"))
    return stats(orders.join(small_side(first, 100_000), "day").filter("timestamp > first_published_at"),
                 ["day", "first_published_at"])
