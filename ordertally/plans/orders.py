"""Order queries over the ``order_messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from ordertally.sources.tables import day_publications, order_messages


def _measured(spark: SparkSession, root: str) -> DataFrame:
    return O.measured_orders(order_messages(spark, root, heavy_rows=True))


def decode_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its six order fields as text and whether it is one JSON object."""
    return O.decode_orders(order_messages(spark, root, heavy_rows=True)).select(
        "topic", "partition", "offset", "parsed",
        "time", "userid", "courseid", "fee", "flag", "orderid")


def time_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Day, hour and minute keys and the UTC event time of each valid order."""
    return O.time_buckets(order_messages(spark, root, heavy_rows=True))


def order_measures(spark: SparkSession, root: str) -> DataFrame:
    """Counting measures of each valid order: paid (1 or 0) and the paid fee."""
    return O.order_measures(order_messages(spark, root, heavy_rows=True))


def encode_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders rendered as messages keyed by user id, ready to publish."""
    return O.encode_orders(O.typed_orders(order_messages(spark, root, heavy_rows=True)))


def preview_messages(spark: SparkSession, root: str) -> DataFrame:
    """The first ten raw message values, in topic, partition and offset order."""
    return O.preview_messages(order_messages(spark, root, heavy_rows=True), 10)


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, orders paid and paid revenue per day."""
    return M.daily_stats(_measured(spark, root))


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, orders paid and paid revenue per day and hour."""
    return M.hourly_stats(_measured(spark, root))


def minute_stats(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, orders paid and paid revenue per day, hour and minute."""
    return M.minute_stats(_measured(spark, root))


def daily_paid_count(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders per day."""
    return M.daily_paid_count(_measured(spark, root))


def daily_paid_fee(spark: SparkSession, root: str) -> DataFrame:
    """Paid revenue per day."""
    return M.daily_paid_fee(_measured(spark, root))


def daily_paid_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders paid per day, from the day's whole counts."""
    return M.paid_ratio(daily_stats(spark, root), ["day"])


def hourly_paid_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders paid per day and hour."""
    return M.paid_ratio(hourly_stats(spark, root), ["day", "hour"])


def minute_paid_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders paid per day, hour and minute."""
    return M.paid_ratio(minute_stats(spark, root), ["day", "hour", "minute"])


def multi_grain_stats(spark: SparkSession, root: str) -> DataFrame:
    """Day, hour and minute counters in one result, tagged by grain."""
    return M.multi_grain_stats(_measured(spark, root))


def cumulative_daily_fee(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date paid revenue and paid orders per real calendar day."""
    return M.cumulative_daily_fee(daily_stats(spark, root))


def peak_paid_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the hour with the most paid orders."""
    return M.peak_paid_hour_per_day(hourly_stats(spark, root))


def late_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What the orders that arrived after a day's first publication add to its counters."""
    return M.late_order_corrections(_measured(spark, root), day_publications(spark, root))


def tumbling_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters per 10-minute event-time window."""
    return M.tumbling_window_stats(_measured(spark, root))


def sliding_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters per one-hour event-time window, every 15 minutes."""
    return M.sliding_window_stats(_measured(spark, root))


def distinct_order_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily counters counting each order id once (its first arrival)."""
    return M.distinct_order_daily_stats(_measured(spark, root))


def repeat_inflation_daily(spark: SparkSession, root: str) -> DataFrame:
    """How much repeated order ids add to each day's counters."""
    return M.repeat_inflation_daily(_measured(spark, root))


def duplicate_orderids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids carried by more than one valid message, and whether the copies agree."""
    return M.duplicate_orderids(O.typed_orders(order_messages(spark, root, heavy_rows=True)))


def payment_outages_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the longest run of orders without a paid one among them, to spot outages of the payment service."""
    return M.payment_outages_daily(_measured(spark, root))


def approx_distinct_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct order ids per day, from fixed-size sketches."""
    return M.approx_distinct_orders_daily(_measured(spark, root))


def course_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, paid and paid revenue per day and course."""
    return M.course_daily_stats(_measured(spark, root))


def user_daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed, paid and paid revenue per day and user."""
    return M.user_daily_orders(_measured(spark, root))


def top_courses_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five courses with the most paid revenue per day."""
    return M.top_courses_daily(M.course_daily_stats(_measured(spark, root)), 5)


def order_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how late orders arrive behind their own time."""
    return M.order_lateness_report(_measured(spark, root))


# Reference SQL (DuckDB).  The validity rules of the decoder, spelled out.
TYPED_ORDERS_SQL = r"""
WITH decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL OR starts_with(value, chr(65279)) THEN false
              WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
              ELSE false END AS parsed
  FROM order_messages
), fields AS (
  SELECT topic, "partition", "offset", "timestamp", value, parsed,
         CASE WHEN parsed THEN json_extract_string(value, '$.time') END AS "time",
         CASE WHEN parsed THEN json_extract_string(value, '$.userid') END AS userid,
         CASE WHEN parsed THEN json_extract_string(value, '$.courseid') END AS courseid,
         CASE WHEN parsed THEN json_extract_string(value, '$.fee') END AS fee,
         CASE WHEN parsed THEN json_extract_string(value, '$.flag') END AS flag,
         CASE WHEN parsed THEN json_extract_string(value, '$.orderid') END AS orderid
  FROM decoded
), classified AS (
  SELECT *,
         CASE WHEN regexp_full_match(fee, '[+-]?[0-9]+') THEN TRY_CAST(fee AS BIGINT) END AS fee_long,
         CASE WHEN NOT parsed THEN 'bad_json'
              WHEN fee IS NULL OR NOT regexp_full_match(fee, '[+-]?[0-9]+')
                   OR TRY_CAST(fee AS BIGINT) IS NULL THEN 'bad_fee'
              WHEN "time" IS NULL OR length("time") < 12 THEN 'bad_time' END AS reason
  FROM fields
), typed AS (
  SELECT topic, "partition", "offset", "timestamp", "time", userid, courseid,
         fee_long AS fee, flag, orderid
  FROM classified WHERE reason IS NULL
), measured AS (
  SELECT *, substr("time", 1, 8) AS day, substr("time", 9, 2) AS hour,
         substr("time", 11, 2) AS minute,
         CASE WHEN regexp_full_match("time", '[0-9]{14}')
              THEN try_strptime("time", '%Y%m%d%H%M%S') END AS event_time,
         CAST(CASE WHEN flag = '1' THEN 1 ELSE 0 END AS BIGINT) AS paid,
         CAST(CASE WHEN flag = '1' THEN fee ELSE 0 END AS BIGINT) AS paid_fee
  FROM typed
)
"""

_STATS = "count(*) AS total, CAST(sum(paid) AS BIGINT) AS success, CAST(sum(paid_fee) AS BIGINT) AS fee"

DECODE_ORDERS_SQL = TYPED_ORDERS_SQL + """
SELECT topic, "partition", "offset", parsed, "time", userid, courseid, fee, flag, orderid FROM fields
"""

TYPED_ORDERS_ONLY_SQL = TYPED_ORDERS_SQL + "SELECT * FROM typed"

ORDER_REJECTS_SQL = TYPED_ORDERS_SQL + """
SELECT topic, "partition", "offset", "timestamp", value, reason FROM classified WHERE reason IS NOT NULL
"""

TIME_BUCKETS_SQL = TYPED_ORDERS_SQL + """
SELECT topic, "partition", "offset", day, hour, minute, event_time FROM measured
"""

ORDER_MEASURES_SQL = TYPED_ORDERS_SQL + """
SELECT topic, "partition", "offset", paid, paid_fee FROM measured
"""

PREVIEW_MESSAGES_SQL = """
SELECT topic, "partition", "offset", value FROM order_messages
ORDER BY topic, "partition", "offset" LIMIT 10
"""

DAILY_STATS_SQL = TYPED_ORDERS_SQL + f"SELECT day, {_STATS} FROM measured GROUP BY day"
HOURLY_STATS_SQL = TYPED_ORDERS_SQL + f"SELECT day, hour, {_STATS} FROM measured GROUP BY day, hour"
MINUTE_STATS_SQL = TYPED_ORDERS_SQL + f"SELECT day, hour, minute, {_STATS} FROM measured GROUP BY day, hour, minute"
DAILY_PAID_COUNT_SQL = TYPED_ORDERS_SQL + "SELECT day, CAST(sum(paid) AS BIGINT) AS success FROM measured GROUP BY day"
DAILY_PAID_FEE_SQL = TYPED_ORDERS_SQL + "SELECT day, CAST(sum(paid_fee) AS BIGINT) AS fee FROM measured GROUP BY day"

DAILY_PAID_RATIO_SQL = TYPED_ORDERS_SQL + f"""
SELECT day, total, success, success / total AS paid_ratio
FROM (SELECT day, {_STATS} FROM measured GROUP BY day)
"""
HOURLY_PAID_RATIO_SQL = TYPED_ORDERS_SQL + f"""
SELECT day, hour, total, success, success / total AS paid_ratio
FROM (SELECT day, hour, {_STATS} FROM measured GROUP BY day, hour)
"""
MINUTE_PAID_RATIO_SQL = TYPED_ORDERS_SQL + f"""
SELECT day, hour, minute, total, success, success / total AS paid_ratio
FROM (SELECT day, hour, minute, {_STATS} FROM measured GROUP BY day, hour, minute)
"""

MULTI_GRAIN_STATS_SQL = TYPED_ORDERS_SQL + f"""
SELECT 'day' AS grain, day, CAST(NULL AS VARCHAR) AS hour, CAST(NULL AS VARCHAR) AS minute, {_STATS}
FROM measured GROUP BY day
UNION ALL
SELECT 'hour', day, hour, CAST(NULL AS VARCHAR), {_STATS} FROM measured GROUP BY day, hour
UNION ALL
SELECT 'minute', day, hour, minute, {_STATS} FROM measured GROUP BY day, hour, minute
"""

CUMULATIVE_DAILY_FEE_SQL = TYPED_ORDERS_SQL + f"""
, daily AS (SELECT day, {_STATS} FROM measured GROUP BY day)
SELECT substr(day, 1, 6) AS month, day, fee, success,
       CAST(sum(fee) OVER (PARTITION BY substr(day, 1, 6) ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fee_to_date,
       CAST(sum(success) OVER (PARTITION BY substr(day, 1, 6) ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS success_to_date
FROM daily
WHERE regexp_full_match(day, '[0-9]{{8}}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
"""

PEAK_PAID_HOUR_PER_DAY_SQL = TYPED_ORDERS_SQL + f"""
, hourly AS (SELECT day, hour, {_STATS} FROM measured GROUP BY day, hour)
SELECT day, hour, success, total, fee FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY success DESC, hour ASC) AS rn FROM hourly)
WHERE rn = 1
"""

TUMBLING_WINDOW_STATS_SQL = TYPED_ORDERS_SQL + f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end, {_STATS}
FROM measured WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

SLIDING_WINDOW_STATS_SQL = TYPED_ORDERS_SQL + f"""
, starts AS (
  SELECT m.*, time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start
  FROM measured m, range(0, 4) r(k) WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, {_STATS}
FROM starts GROUP BY 1, 2
"""

DISTINCT_ORDER_DAILY_STATS_SQL = TYPED_ORDERS_SQL + f"""
, kept AS (
  SELECT * FROM measured WHERE orderid IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid
                                 ORDER BY "timestamp", topic, "partition", "offset") AS rn
    FROM measured WHERE orderid IS NOT NULL) WHERE rn = 1)
SELECT day, {_STATS} FROM kept GROUP BY day
"""

PAYMENT_OUTAGES_DAILY_SQL = TYPED_ORDERS_SQL + """
, timed AS (
  SELECT day, event_time, paid FROM measured
  WHERE event_time IS NOT NULL OR orderid IS NOT NULL
  QUALIFY orderid IS NULL OR row_number() OVER (PARTITION BY orderid ORDER BY "timestamp", topic, "partition", "offset") = 1)
, since AS (SELECT *, max(event_time) FILTER (WHERE paid = 1) OVER (ORDER BY event_time) AS last_paid
            FROM timed WHERE event_time IS NOT NULL)
, runs AS (SELECT min(day) AS day, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS orders
           FROM since WHERE last_paid IS NULL OR last_paid < event_time GROUP BY last_paid)
SELECT day, timezone('UTC', run_start) AS run_start, timezone('UTC', run_end) AS run_end, orders
FROM runs QUALIFY row_number() OVER (PARTITION BY day ORDER BY orders DESC, run_start) = 1
"""

REPEAT_INFLATION_DAILY_SQL = TYPED_ORDERS_SQL + f"""
, kept AS (
  SELECT * FROM measured WHERE orderid IS NULL
  UNION ALL
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid
                                 ORDER BY "timestamp", topic, "partition", "offset") AS rn
    FROM measured WHERE orderid IS NOT NULL) WHERE rn = 1)
, a AS (SELECT day, {_STATS} FROM measured GROUP BY day)
, d AS (SELECT day, {_STATS} FROM kept GROUP BY day)
SELECT a.day, a.total, COALESCE(d.total, 0) AS distinct_total,
       a.total - COALESCE(d.total, 0) AS extra_total,
       a.success, COALESCE(d.success, 0) AS distinct_success,
       a.success - COALESCE(d.success, 0) AS extra_success
FROM a LEFT JOIN d USING (day)
"""

DUPLICATE_ORDERIDS_SQL = TYPED_ORDERS_SQL + """
SELECT orderid, count(*) AS messages, count(DISTINCT topic) AS topics,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(DISTINCT ("time", userid, courseid, fee, flag)) = 1 AS same_content
FROM typed WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1
"""

ORDER_LATENESS_REPORT_SQL = TYPED_ORDERS_SQL + """
, lagged AS (
  SELECT day, (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS lag
  FROM measured WHERE event_time IS NOT NULL)
SELECT day, count(*) AS orders, count(*) FILTER (WHERE lag > 600) AS late_10m,
       count(*) FILTER (WHERE lag > 3600) AS late_1h, count(*) FILTER (WHERE lag < 0) AS ahead,
       max(lag) AS max_lag_seconds
FROM lagged GROUP BY day
"""

CLEAN_ORDERS_TABLE_SQL = TYPED_ORDERS_SQL + """
SELECT topic, "partition", "offset", "timestamp", "time", userid, courseid, orderid, fee, flag,
       day, hour, minute, event_time, paid, paid_fee FROM measured
"""

COURSE_DAILY_STATS_SQL = TYPED_ORDERS_SQL + f"SELECT day, courseid, {_STATS} FROM measured GROUP BY day, courseid"

TOP_COURSES_DAILY_SQL = TYPED_ORDERS_SQL + f"""
, c AS (SELECT day, courseid, {_STATS} FROM measured WHERE courseid IS NOT NULL GROUP BY day, courseid)
SELECT day, CAST(rank AS INTEGER) AS rank, courseid, fee, success, total FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY fee DESC, courseid) AS rank FROM c)
WHERE rank <= 5
"""

USER_DAILY_ORDERS_SQL = TYPED_ORDERS_SQL + f"SELECT day, userid, {_STATS} FROM measured GROUP BY day, userid"

LATE_ORDER_CORRECTIONS_SQL = TYPED_ORDERS_SQL + f"""
, first AS (SELECT day, min(published_at) AS first_published_at FROM day_publications GROUP BY day)
SELECT day, first_published_at, {_STATS} FROM measured JOIN first USING (day)
WHERE "timestamp" > first_published_at GROUP BY day, first_published_at
"""
