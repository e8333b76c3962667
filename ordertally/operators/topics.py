"""Audits of the order topics: input quality, arrival, offsets and skew.

These read the broker envelope directly.  Groupings are hash aggregations
with map-side partial sums, so the hot partition (or the reseller's key)
adds rows to the partial sums of many tasks, not to one task's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.functions.orders import BAD_FEE, BAD_JSON, BAD_TIME
from ordertally.operators.joins import small_side
from ordertally.operators.metrics import seconds_between

# Width of an arrival slot: the micro-batch interval of the counting jobs.
BATCH_SECONDS = 5


def arrival_slot(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned, half-open slot of ``seconds`` holding ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, micros))


def reject_reason_summary(classified: DataFrame) -> DataFrame:
    """Messages by arrival day and topic, split by validation outcome."""
    reason = F.col("reason")
    grouped = (classified.groupBy(F.to_date("timestamp").alias("arrival_day"), "topic")
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_if(reason.isNull()).alias("valid"),
                    F.count_if(reason == BAD_JSON).alias("bad_json"),
                    F.count_if(reason == BAD_FEE).alias("bad_fee"),
                    F.count_if(reason == BAD_TIME).alias("bad_time")))
    return grouped.withColumn(
        "reject_share",
        (F.col("messages") - F.col("valid")).cast(T.DoubleType()) / F.col("messages"))


def message_field_profile_daily(decoded: DataFrame) -> DataFrame:
    """Which fields the parsed messages carry, and with which JSON type, per arrival day and topic.

    A name that an object repeats counts once, with the type of its first value.
    Objects inside a message that repeat a name are only read if the session
    allows it (see :func:`ordertally.session.allow_repeated_names`).
    """
    members = F.from_json("value", "map<string, variant>")
    names = F.array_distinct(F.map_keys("members"))
    first_values = F.transform(names, lambda name: F.struct(name.alias("key"), F.get(F.filter(
        F.map_entries("members"), lambda entry: entry["key"] == name), F.lit(0))["value"].alias("value")))
    entries = F.when(F.size(names) == F.size("members"), F.map_entries("members")).otherwise(first_values)
    rows = (decoded.filter("parsed")
            .select(F.to_date("timestamp").alias("arrival_day"), "topic", F.explode(F.array(members)).alias("members"))
            .select("arrival_day", "topic", F.posexplode_outer(entries).alias("at", "member")))
    kind = F.regexp_extract(F.schema_of_variant("member.value"), "^[A-Z]+", 0)
    named = (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(kind))
             .otherwise("number"))
    # The first member stands for its message, as does the row of a message without members.
    opens = F.col("at").isNull() | (F.col("at") == 0)
    counted = (rows.groupBy("arrival_day", "topic", F.col("member.key").alias("field"), named.alias("type"))
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(opens).alias("opened")))
    total = F.sum("opened").over(Window.partitionBy("arrival_day", "topic"))
    return (counted.withColumn("share", F.col("messages").cast(T.DoubleType()) / total)
            .filter(F.col("field").isNotNull()).drop("opened"))


def arrival_rate_per_minute(classified: DataFrame) -> DataFrame:
    """Messages, usable orders and payload bytes per topic and arrival minute."""
    return (classified.groupBy("topic", F.date_trunc("minute", "timestamp").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reason").isNull()).alias("valid"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast(T.LongType()).alias("bytes")))


def batch_offset_ranges(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Offset range consumed per arrival slot, topic and partition."""
    return (messages.groupBy(arrival_slot(F.col("timestamp"), seconds).alias("batch_start"),
                             "topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n")))


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Latest saved position per group, topic and partition.

    Negative offsets (no position) are ignored.  The latest commit wins even
    when it rewinds; equal times go to the larger offset.  Repeated rows
    cannot change a maximum, so no deduplication pass is needed.
    """
    latest = (commits.filter(F.col("committed_offset") >= 0)
              .groupBy("group_id", "topic", "partition")
              .agg(F.max(F.struct("committed_at", "committed_offset")).alias("c")))
    return latest.select("group_id", "topic", "partition",
                         F.col("c.committed_offset").alias("committed_offset"),
                         F.col("c.committed_at").alias("committed_at"))


def consumer_lag(positions: DataFrame, messages: DataFrame, max_positions: int = 1_000_000) -> DataFrame:
    """How far each group is behind the log end of each partition.

    ``messages_behind`` counts the messages at or after the group's position.
    The positions (groups x partitions) are broadcast when their count is
    within ``max_positions``.  Every message of a partition with a position
    meets it in the join, so one aggregation over the joined rows gives both
    the partition's log end and the messages behind: one scan, partial sums
    per task, one small shuffle.
    """
    pos = small_side(positions.select("group_id", "topic", "partition", "committed_offset"),
                     max_positions)
    joined = messages.select("topic", "partition", "offset").join(pos, ["topic", "partition"])
    per_group = joined.groupBy("group_id", "topic", "partition", "committed_offset").agg(
        (F.max("offset") + 1).alias("log_end"),
        F.count_if(F.col("offset") >= F.col("committed_offset")).alias("messages_behind"))
    return per_group.select(
        "group_id", "topic", "partition", "committed_offset", "log_end",
        (F.col("log_end") - F.col("committed_offset")).alias("offset_lag"), "messages_behind")


def offset_commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the group's previous commit.

    The window runs over the commit log of one group partition (one row per
    commit), never over messages.
    """
    clean = (commits.filter(F.col("committed_offset") >= 0)
             .select("group_id", "topic", "partition", "committed_at", "committed_offset")
             .dropDuplicates())
    w = (Window.partitionBy("group_id", "topic", "partition")
         .orderBy("committed_at", "committed_offset"))
    prev = clean.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return (prev.filter(F.col("committed_offset") < F.col("previous_offset"))
            .select("group_id", "topic", "partition", "committed_at", "previous_offset",
                    "committed_offset",
                    (F.col("previous_offset") - F.col("committed_offset")).alias("rewound")))


def offset_gaps(messages: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Maximal runs of absent offsets inside each topic partition.

    Offsets are cut into buckets of ``bucket_size`` so no task sorts more
    than one bucket of one partition, however hot the partition.  Gaps
    inside a bucket come from ``lead`` within the bucket; gaps across
    buckets come from the per-bucket minimum and maximum, a table
    ``bucket_size`` times smaller than the log.
    """
    offs = messages.select("topic", "partition", "offset").withColumn(
        "_b", F.floor(F.col("offset") / F.lit(bucket_size)))
    w_in = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    inner = (offs.withColumn("_next", F.lead("offset").over(w_in))
             .filter(F.col("_next") > F.col("offset") + 1)
             .select("topic", "partition",
                     (F.col("offset") + 1).alias("gap_start"),
                     (F.col("_next") - 1).alias("gap_end")))
    spans = offs.groupBy("topic", "partition", "_b").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    w_b = Window.partitionBy("topic", "partition").orderBy("_b")
    across = (spans.withColumn("_next_lo", F.lead("_lo").over(w_b))
              .filter(F.col("_next_lo") > F.col("_hi") + 1)
              .select("topic", "partition",
                      (F.col("_hi") + 1).alias("gap_start"),
                      (F.col("_next_lo") - 1).alias("gap_end")))
    return (inner.unionByName(across)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def partition_load(messages: DataFrame) -> DataFrame:
    """Volume and key skew per topic partition."""
    per_key = (messages.groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.min("timestamp").alias("_first"),
                    F.max("timestamp").alias("_last")))
    keyed = F.col("key").isNotNull()
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("_n").cast(T.LongType()).alias("messages"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).cast(T.LongType()).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.max(F.when(keyed, F.col("_n"))), F.lit(0)).cast(T.LongType()).alias("top_key_messages"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )
    # One row per partition: the window over a topic's partitions is tiny.
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_part.select(
        "topic", "partition", "messages", "null_keys", "distinct_keys", "top_key_messages",
        (F.col("messages").cast(T.DoubleType()) / topic_total).alias("share"),
        "first_arrival", "last_arrival")


def hot_message_keys(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with most messages; ties by key text.

    The ranking is a top-n per task and one merge of ``n`` rows per task.
    """
    all_rows = messages.select(F.count(F.lit(1))).scalar()
    counts = (messages.filter(F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("messages")))
    top = counts.orderBy(F.col("messages").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("messages").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(w).cast(T.IntegerType()).alias("rank"), "key", "messages",
        (F.col("messages").cast(T.DoubleType()) / all_rows).alias("share"))


def producer_resends(messages: DataFrame) -> DataFrame:
    """Values delivered more than once, byte for byte, within a topic.

    Two phases keep the shuffle small: first the values are grouped by
    (topic, two independent hashes of the text), which moves a few bytes per
    message instead of the text; then only messages whose hashes repeat are
    grouped by their exact text.  A hash collision only adds a candidate,
    which the exact second phase drops, so the result is exact.
    """
    present = messages.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    hashed = present.withColumns({"_h1": F.xxhash64("value"), "_h2": F.hash("value")})
    candidates = (hashed.groupBy("topic", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1).drop("_n"))
    repeated = hashed.join(candidates, ["topic", "_h1", "_h2"], "left_semi")
    grouped = (repeated.groupBy("topic", "value")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.count_distinct("partition").alias("partitions"),
                    F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
                    F.min("timestamp").alias("_lo"),
                    F.max("timestamp").alias("_hi")))
    return (grouped.filter(F.col("copies") > 1)
            .select("topic", "value", "copies", "partitions",
                    F.col("_first.offset").alias("first_offset"),
                    seconds_between(F.col("_hi"), F.col("_lo")).alias("span_seconds")))


def messages_after(messages: DataFrame, starts: DataFrame, max_partitions: int = 1_000_000) -> DataFrame:
    """Messages at or after a per-partition start offset.

    ``starts`` has ``topic, partition, start``; partitions without a start
    yield nothing (consumption starts at the log end).
    """
    s = small_side(starts.select("topic", "partition", "start"), max_partitions)
    return (messages.join(s, ["topic", "partition"])
            .filter(F.col("offset") >= F.col("start"))
            .select(*messages.columns))


def messages_before(messages: DataFrame, points: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``before`` to each point: how many messages of its partition have a smaller offset.

    ``points`` has ``topic, partition, offset`` and columns of its own.  Messages
    are counted per bucket of offsets, and the buckets of a partition are added up.
    Only the messages in a point's own bucket are put in order, so a range may span
    any number of messages at no further cost.
    """
    def bucketed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_b", F.floor(F.col("offset") / bucket_size))

    keys = ["topic", "partition", "_b"]
    offsets, points = bucketed(messages.select("topic", "partition", "offset")), bucketed(points)
    counted = offsets.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    buckets = counted.unionByName(points.select(*keys, F.lit(0).alias("n"))).groupBy(*keys).agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    started = buckets.withColumn("_earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")

    near = offsets.join(points.select(*keys).distinct(), keys, "left_semi").withColumn("_n", F.lit(1))
    smaller = Window.partitionBy(*keys).orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    ranked = (near.unionByName(points.withColumn("_n", F.lit(0)), allowMissingColumns=True)
              .withColumn("_within", F.coalesce(F.sum("_n").over(smaller), F.lit(0))).filter("_n = 0"))
    return (ranked.join(started, keys).withColumn("before", F.col("_earlier") + F.col("_within"))
            .drop("_b", "_n", "_within", "_earlier"))


def day_replay_ranges(messages: DataFrame, orders: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Per day and topic partition, the offsets to read to see all of the day's orders again.

    ``messages`` counts all messages in the range, those of other days and rejected ones too.
    """
    ranges = orders.groupBy("day", "topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("orders"))
    ends = F.inline(F.array(F.struct(F.col("from_offset").alias("offset"), F.lit(-1).alias("sign")),
                            F.struct(F.col("until_offset").alias("offset"), F.lit(1).alias("sign"))))
    points = ranges.select("*", ends)
    return (messages_before(messages, points, bucket_size)
            .groupBy("day", "topic", "partition", "from_offset", "until_offset", "orders")
            .agg(F.sum(F.col("sign") * F.col("before")).alias("messages")))
