"""Reports on who buys which course: new and returning payers, open orders, and the way from view to payment.

Orders are first summed per user and day, or per order id, on each task, so a
reseller with a large share of all orders is a few rows after the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.operators.metrics import course_daily_stats, whole_sum


def new_and_returning_payers_daily(orders: DataFrame) -> DataFrame:
    """Users who pay for the first time and users who come back, per day, with the revenue of each group.

    A user's first day is the earliest among all orders, whenever they arrived.
    Days that are no real dates and orders without a user are left out.
    """
    real = F.col("day").rlike(r"\A[0-9]{8}\z") & F.try_to_date(F.col("day"), "yyyyMMdd").isNotNull()
    user_days = (orders.filter((F.col("paid") == 1) & F.col("userid").isNotNull() & real)
                 .groupBy("userid", "day").agg(whole_sum("paid_fee").alias("fee")))
    first = F.min("day").over(Window.partitionBy("userid"))
    marked = user_days.withColumn("new", F.col("day") == first)

    def of(group: str, value):
        return F.when(F.col("new") if group == "new" else ~F.col("new"), value)

    return marked.groupBy("day").agg(
        F.count(of("new", F.lit(1))).alias("new_payers"), F.count(of("returning", F.lit(1))).alias("returning_payers"),
        *[F.coalesce(F.sum(of(group, F.col("fee"))), F.lit(0)).cast(T.LongType()).alias(f"{group}_fee")
          for group in ("new", "returning")])


def unpaid_course_reminders(orders: DataFrame) -> DataFrame:
    """Users and courses with orders of which none was ever paid.

    ``attempts`` counts an order id once, however often it was sent; a message
    without an order id is an attempt of its own.
    """
    per_order = (orders.filter(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
                 .groupBy("userid", "courseid", "orderid")
                 .agg(F.count(F.lit(1)).alias("messages"), F.max("paid").alias("paid"), F.max("event_time").alias("last")))
    attempts = F.when(F.col("orderid").isNull(), F.col("messages")).otherwise(1)
    return (per_order.groupBy("userid", "courseid")
            .agg(F.sum(attempts).alias("attempts"), F.max("last").alias("last_ordered"), F.max("paid").alias("paid"))
            .filter("paid = 0").drop("paid"))


def course_recommendations(orders: DataFrame, n: int = 5) -> DataFrame:
    """For each course the ``n`` others that most of its buyers paid for too.

    Users who bought the same courses are counted first, so pairs of courses are
    formed once per distinct selection.  A selection, like the partners of a
    course, is no longer than the catalogue.  The pair of a course with itself
    gives the number of its buyers.
    """
    selections = (orders.filter((F.col("paid") == 1) & F.col("userid").isNotNull() & F.col("courseid").isNotNull())
                  .groupBy("userid").agg(F.array_sort(F.collect_set("courseid")).alias("courses"))
                  .groupBy("courses").agg(F.count(F.lit(1)).alias("users")))
    firsts = selections.select("users", "courses", F.posexplode("courses").alias("at", "a"))
    pairs = (firsts.select("users", "a", F.explode(F.slice("courses", F.col("at") + 1, F.size("courses"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("users").alias("buyers_both")))
    ways = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    course = Window.partitionBy("courseid")
    both = (pairs.select(F.explode(ways).alias("way"), "buyers_both")
            .select(F.col("way.a").alias("courseid"), F.col("way.b").alias("other_courseid"), "buyers_both"))
    own = F.when(F.col("courseid") == F.col("other_courseid"), F.col("buyers_both"))
    return (both.withColumn("buyers", F.max(own).over(course)).filter("courseid != other_courseid")
            .withColumn("rank", F.row_number().over(course.orderBy(F.desc("buyers_both"), "other_courseid")))
            .filter(F.col("rank") <= n)
            .select("courseid", "rank", "other_courseid", "buyers_both",
                    (F.col("buyers_both").cast(T.DoubleType()) / F.col("buyers")).alias("share")))


def course_funnel_daily(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Page views, orders, paid orders and revenue per day and course.

    ``views`` has ``day, courseid, views``.  Courses with only views or only
    orders have zeros for the other; both sides are summed before they meet, and
    meet in one aggregation.
    """
    measures = ["total", "success", "fee"]
    both = views.unionByName(course_daily_stats(orders), allowMissingColumns=True)
    summed = both.groupBy("day", "courseid").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(T.LongType()).alias(m) for m in ["views", *measures]])
    return summed.withColumn("orders_per_view", F.try_divide(F.col("total").cast(T.DoubleType()), F.col("views")))
