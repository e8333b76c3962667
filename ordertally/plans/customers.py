"""Queries on payers, open orders and the way from course page to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import customers as U
from ordertally.operators import logs as L
from ordertally.operators import orders as O
from ordertally.plans.logs import PARSED_LINES_SQL
from ordertally.plans.orders import TYPED_ORDERS_SQL
from ordertally.sources.tables import access_lines, order_messages


def _measured(spark: SparkSession, root: str) -> DataFrame:
    return O.measured_orders(order_messages(spark, root, heavy_rows=True))


def new_and_returning_payers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, users who paid for the first time and users who came back, with the revenue of each group."""
    return U.new_and_returning_payers_daily(_measured(spark, root))


def unpaid_course_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Users who ordered a course and never paid for it, so that the shop can remind them."""
    return U.unpaid_course_reminders(_measured(spark, root))


def course_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each course the five others that most of its buyers also paid for, to show next to it."""
    return U.course_recommendations(_measured(spark, root))


def course_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Page views, orders, paid orders and revenue per day and course, to see where buyers are lost."""
    lines = L.ingested_lines(access_lines(spark, root, heavy_rows=True))
    return U.course_funnel_daily(L.course_views_daily(lines), _measured(spark, root))


NEW_AND_RETURNING_PAYERS_DAILY_SQL = TYPED_ORDERS_SQL + """
, paying AS (SELECT userid, day, paid_fee FROM measured WHERE paid = 1 AND userid IS NOT NULL
             AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL)
, marked AS (SELECT *, day = min(day) OVER (PARTITION BY userid) AS is_new FROM paying)
SELECT day, count(DISTINCT userid) FILTER (WHERE is_new) AS new_payers,
       count(DISTINCT userid) FILTER (WHERE NOT is_new) AS returning_payers,
       CAST(COALESCE(sum(paid_fee) FILTER (WHERE is_new), 0) AS BIGINT) AS new_fee,
       CAST(COALESCE(sum(paid_fee) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_fee
FROM marked GROUP BY day
"""

UNPAID_COURSE_REMINDERS_SQL = TYPED_ORDERS_SQL + """
SELECT userid, courseid, count(DISTINCT orderid) + count(*) FILTER (WHERE orderid IS NULL) AS attempts,
       timezone('UTC', max(event_time)) AS last_ordered
FROM measured WHERE userid IS NOT NULL AND courseid IS NOT NULL
GROUP BY userid, courseid HAVING max(paid) = 0
"""

COURSE_RECOMMENDATIONS_SQL = TYPED_ORDERS_SQL + """
, bought AS (SELECT DISTINCT userid, courseid FROM measured WHERE paid = 1 AND userid IS NOT NULL AND courseid IS NOT NULL)
, buyers AS (SELECT courseid, count(*) AS n FROM bought GROUP BY courseid)
, pairs AS (SELECT a.courseid, b.courseid AS other_courseid, count(*) AS buyers_both
            FROM bought a JOIN bought b ON a.userid = b.userid AND a.courseid <> b.courseid GROUP BY 1, 2)
SELECT courseid, row_number() OVER (PARTITION BY courseid ORDER BY buyers_both DESC, other_courseid) AS "rank",
       other_courseid, buyers_both, CAST(buyers_both AS DOUBLE) / n AS share
FROM pairs JOIN buyers USING (courseid) QUALIFY "rank" <= 5
"""

COURSE_FUNNEL_DAILY_SQL = TYPED_ORDERS_SQL + PARSED_LINES_SQL.replace("WITH src", ", src", 1) + """
, viewed AS (
  SELECT strftime(timezone('UTC', event_time), '%Y%m%d') AS day,
         regexp_extract(split_part(string_split(request, ' ')[2], '?', 1), '^/course/([0-9]+)$', 1) AS courseid
  FROM ingested WHERE event_time IS NOT NULL AND status < 400)
, facts AS (
  SELECT day, courseid, 1 AS views, 0 AS total, 0 AS success, 0 AS fee FROM viewed WHERE courseid <> ''
  UNION ALL SELECT day, courseid, 0, 1, paid, paid_fee FROM measured)
SELECT day, courseid, CAST(sum(views) AS BIGINT) AS views, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(success) AS BIGINT) AS success, CAST(sum(fee) AS BIGINT) AS fee,
       CASE WHEN sum(views) > 0 THEN CAST(sum(total) AS DOUBLE) / sum(views) END AS orders_per_view
FROM facts GROUP BY day, courseid
"""
