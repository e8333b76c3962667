"""Queries auditing the order topics and the consumer offset log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from ordertally.operators import topics as P
from ordertally.plans.orders import TYPED_ORDERS_SQL
from ordertally.session import allow_repeated_names
from ordertally.sources.tables import offset_commits, order_messages


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages per arrival day and topic, split by validation outcome."""
    return P.reject_reason_summary(O.classify_orders(order_messages(spark, root, heavy_rows=True)))


def message_field_profile_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the messages and their JSON types per arrival day and topic, to notice when a producer changes its format."""
    allow_repeated_names(spark)
    return P.message_field_profile_daily(O.decode_orders(order_messages(spark, root, heavy_rows=True)))


def arrival_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages, usable orders and payload bytes per topic and arrival minute."""
    return P.arrival_rate_per_minute(O.classify_orders(order_messages(spark, root, heavy_rows=True)))


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Current saved position of each consumer group on each partition."""
    return P.committed_offsets(offset_commits(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each consumer group is behind the log end of each partition."""
    positions = P.committed_offsets(offset_commits(spark, root))
    return P.consumer_lag(positions, order_messages(spark, root))


def offset_commit_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return P.offset_commit_regressions(offset_commits(spark, root))


def day_replay_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Where to start and stop reading each partition to recount a day, however late its orders came."""
    orders = O.with_buckets(O.typed_orders(order_messages(spark, root, heavy_rows=True)))
    return P.day_replay_ranges(order_messages(spark, root), orders)


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of offsets missing inside each partition."""
    return P.offset_gaps(order_messages(spark, root))


def partition_load(spark: SparkSession, root: str) -> DataFrame:
    """Message volume and key skew per topic partition."""
    return P.partition_load(order_messages(spark, root))


def hot_message_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten message keys with the most messages."""
    return P.hot_message_keys(order_messages(spark, root), 10)


def producer_resends(spark: SparkSession, root: str) -> DataFrame:
    """Message values delivered more than once, byte for byte, per topic."""
    return P.producer_resends(order_messages(spark, root))


def approx_distinct_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct order ids per day, from fixed-size sketches."""
    return M.approx_distinct_orders_daily(O.measured_orders(order_messages(spark, root, heavy_rows=True)))


def batch_offset_ranges_table(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges per 5-second arrival slot, computed as a backfill."""
    return P.batch_offset_ranges(order_messages(spark, root))


def restart_from_saved_offsets(spark: SparkSession, root: str, group_id: str = "hour-counter-eo") -> DataFrame:
    """Messages after the group's saved position in each partition."""
    positions = P.committed_offsets(offset_commits(spark, root).filter(F.col("group_id") == group_id))
    starts = positions.select("topic", "partition", F.col("committed_offset").alias("start"))
    return P.messages_after(order_messages(spark, root), starts)


# Reference SQL (DuckDB).
REJECT_REASON_SUMMARY_SQL = TYPED_ORDERS_SQL + """
SELECT CAST("timestamp" AS DATE) AS arrival_day, topic, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'bad_json') AS bad_json,
       count(*) FILTER (WHERE reason = 'bad_fee') AS bad_fee,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS reject_share
FROM classified GROUP BY 1, 2
"""

MESSAGE_FIELD_PROFILE_DAILY_SQL = TYPED_ORDERS_SQL + """
, objects AS (SELECT CAST("timestamp" AS DATE) AS arrival_day, topic, CAST(value AS JSON) AS value FROM fields WHERE parsed)
, totals AS (SELECT arrival_day, topic, count(*) AS n FROM objects GROUP BY 1, 2)
, members AS (SELECT arrival_day, topic, unnest(json_keys(value)) AS field, unnest(json_extract(value, '$.*')) AS member
              FROM objects)
, typed_members AS (SELECT *, CASE json_type(member) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                              WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                              ELSE 'number' END AS type FROM members)
SELECT arrival_day, topic, field, type, count(*) AS messages, CAST(count(*) AS DOUBLE) / any_value(n) AS share
FROM typed_members JOIN totals USING (arrival_day, topic) GROUP BY ALL
"""

QUARANTINE_REPAIR_SQL = TYPED_ORDERS_SQL + """
, plain AS (SELECT *, CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS text
            FROM classified WHERE reason IS NOT NULL)
, opened AS (SELECT * REPLACE (CASE WHEN NOT json_valid(text) THEN text WHEN json_type(text) <> 'ARRAY' THEN text
                                    WHEN json_array_length(text) = 1 THEN CAST(json_extract(text, '$[0]') AS VARCHAR)
                                    ELSE text END AS text) FROM plain)
, objects AS (SELECT topic, "partition", "offset", reason,
                     CASE WHEN NOT json_valid(text) THEN NULL WHEN starts_with(text, chr(65279)) THEN NULL
                          WHEN json_type(text) = 'OBJECT' THEN text END AS text FROM opened)
, read AS (SELECT *, json_extract_string(text, '$.time') AS t,
                  trim(json_extract_string(text, '$.fee'), ' ' || chr(9) || chr(10) || chr(13)) AS f FROM objects)
, judged AS (SELECT *, COALESCE(length(t) >= 12 AND regexp_full_match(f, '[+-]?[0-9]+')
                                AND TRY_CAST(f AS BIGINT) IS NOT NULL, false) AS repaired FROM read)
SELECT topic, "partition", "offset", reason, repaired, CASE WHEN repaired THEN t END AS "time",
       CASE WHEN repaired THEN json_extract_string(text, '$.userid') END AS userid,
       CASE WHEN repaired THEN json_extract_string(text, '$.courseid') END AS courseid,
       CASE WHEN repaired THEN CAST(f AS BIGINT) END AS fee,
       CASE WHEN repaired THEN json_extract_string(text, '$.flag') END AS flag,
       CASE WHEN repaired THEN json_extract_string(text, '$.orderid') END AS orderid
FROM judged
"""

ARRIVAL_RATE_PER_MINUTE_SQL = TYPED_ORDERS_SQL + """
SELECT topic, date_trunc('minute', "timestamp") AS minute_start, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       CAST(COALESCE(sum(strlen(value)), 0) AS BIGINT) AS bytes
FROM classified GROUP BY 1, 2
"""

COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM offset_commits WHERE committed_offset >= 0) WHERE rn = 1
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({COMMITTED_OFFSETS_SQL}),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM order_messages GROUP BY 1, 2)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.log_end,
       e.log_end - p.committed_offset AS offset_lag,
       (SELECT count(*) FROM order_messages m WHERE m.topic = p.topic
          AND m."partition" = p."partition" AND m."offset" >= p.committed_offset) AS messages_behind
FROM pos p JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
"""

OFFSET_COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset
           FROM offset_commits WHERE committed_offset >= 0),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                           ORDER BY committed_at, committed_offset) AS previous_offset
      FROM c)
SELECT group_id, topic, "partition", committed_at, previous_offset, committed_offset,
       previous_offset - committed_offset AS rewound
FROM l WHERE committed_offset < previous_offset
"""

OFFSET_GAPS_SQL = """
WITH n AS (SELECT topic, "partition", "offset",
                  lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
           FROM order_messages)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

PARTITION_LOAD_SQL = """
WITH k AS (SELECT topic, "partition", key, count(*) AS n FROM order_messages GROUP BY 1, 2, 3),
p AS (SELECT topic, "partition", count(*) AS messages,
             count(*) FILTER (WHERE key IS NULL) AS null_keys,
             count(DISTINCT key) AS distinct_keys,
             min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
      FROM order_messages GROUP BY 1, 2),
t AS (SELECT topic, "partition", COALESCE(max(n) FILTER (WHERE key IS NOT NULL), 0) AS top_key_messages
      FROM k GROUP BY 1, 2)
SELECT p.topic, p."partition", messages, null_keys, distinct_keys, top_key_messages,
       messages / sum(messages) OVER (PARTITION BY p.topic) AS share, first_arrival, last_arrival
FROM p JOIN t USING (topic, "partition")
"""

HOT_MESSAGE_KEYS_SQL = """
WITH k AS (SELECT key, count(*) AS messages FROM order_messages WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank, key, messages,
       messages / (SELECT count(*) FROM order_messages) AS share
FROM k ORDER BY messages DESC, key LIMIT 10
"""

PRODUCER_RESENDS_SQL = """
SELECT topic, value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM order_messages WHERE value IS NOT NULL AND value <> ''
GROUP BY topic, value HAVING count(*) > 1
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS batch_start,
       topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS n
FROM order_messages GROUP BY 1, 2, 3
"""

RESTART_FROM_SAVED_OFFSETS_SQL = f"""
WITH pos AS ({COMMITTED_OFFSETS_SQL})
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp"
FROM order_messages m JOIN pos p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE p.group_id = 'hour-counter-eo' AND m."offset" >= p.committed_offset
"""

ORDER_STREAM_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM order_messages
"""

BATCH_DELTAS_SQL = TYPED_ORDERS_SQL + """
SELECT make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS batch_start, day,
       count(*) AS total, CAST(sum(paid) AS BIGINT) AS success, CAST(sum(paid_fee) AS BIGINT) AS fee
FROM measured GROUP BY 1, 2
"""

CONSOLE_DAILY_FEE_SQL = TYPED_ORDERS_SQL + """
SELECT make_timestamptz(epoch_us("timestamp") - epoch_us("timestamp") % 5000000) AS batch_start, day,
       CAST(sum(paid_fee) AS BIGINT) AS fee
FROM measured GROUP BY 1, 2
"""

DAY_REPLAY_RANGES_SQL = TYPED_ORDERS_SQL + """
, ranges AS (SELECT day, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS orders
             FROM measured GROUP BY ALL)
SELECT r.*, count(*) AS messages FROM ranges r JOIN order_messages m
  ON m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= from_offset AND m."offset" < until_offset
GROUP BY ALL
"""

BATCH_RETENTION_SQL = f"""
WITH deltas AS ({BATCH_DELTAS_SQL}), newest AS (SELECT max(batch_start) - INTERVAL 7 DAY AS cut FROM deltas)
SELECT CASE WHEN batch_start >= cut THEN batch_start END AS batch_start, day, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(success) AS BIGINT) AS success, CAST(sum(fee) AS BIGINT) AS fee
FROM deltas, newest GROUP BY 1, 2
"""
