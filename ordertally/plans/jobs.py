"""Jobs run end to end on the raw tables: write jobs and streaming jobs.

Each function reads the tables under ``root``, runs the job into a new run
folder under the cluster's shared checkpoint folder, waits for it (streams
use an ``availableNow`` trigger, which consumes everything present and
stops) and returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.operators import logs as L
from ordertally.operators import orders as O
from ordertally.operators import topics as P
from ordertally.plans.counters import counter_deltas
from ordertally.session import run_dir
from ordertally.sinks import versioned as V
from ordertally.sinks.kv_store import CommandLogStore, write_counters
from ordertally.sinks.tables import OUTCOME, read_outcome, write_with_quarantine
from ordertally.sources import streams as S
from ordertally.sources.tables import (ACCESS_LINES_SCHEMA, ENVELOPE_SCHEMA, OFFSET_COMMITS_SCHEMA,
                                       access_lines, offset_commits, order_messages)
from ordertally.streaming import jobs as J
from ordertally.streaming import log_lines as LL

AVAILABLE_NOW = {"availableNow": True}

CLEAN_ORDERS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("time", T.StringType()), T.StructField("userid", T.StringType()),
    T.StructField("courseid", T.StringType()), T.StructField("orderid", T.StringType()),
    T.StructField("fee", T.LongType()), T.StructField("flag", T.StringType()),
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("paid", T.LongType()), T.StructField("paid_fee", T.LongType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
])


def _opts(path: str) -> J.JobOptions:
    return J.JobOptions(checkpoint=f"{path}/checkpoint", trigger=dict(AVAILABLE_NOW))


# --- batch write jobs -------------------------------------------------------

def write_clean_orders(messages: DataFrame, path: str) -> None:
    """Valid orders partitioned by day, and rejects with their reason, in one pass.

    A rerun over the same input replaces both tables.
    """
    rows = O.validated_rows(messages)
    write_with_quarantine(rows, path, "valid", "rejected", partition_by=["day"])


def clean_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders with buckets and measures, written as a table partitioned by day (rejects to a quarantine), read back."""
    path = run_dir(spark, "clean_orders_table")
    write_clean_orders(order_messages(spark, root, heavy_rows=True), path)
    return read_outcome(spark, path, "valid", CLEAN_ORDERS_SCHEMA).select(*CLEAN_ORDERS_SCHEMA.fieldNames())


def _typed_table(spark: SparkSession, root: str, job: str) -> str:
    """Write every message, typed or to the quarantine, into a new folder."""
    path = run_dir(spark, job)
    write_with_quarantine(O.validated_rows(order_messages(spark, root, heavy_rows=True)), path, "valid", "rejected")
    return path


def typed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Messages the counters can use, with the fee as a 64-bit integer; the others go to a quarantine."""
    return read_outcome(spark, _typed_table(spark, root, "typed_orders"), "valid", CLEAN_ORDERS_SCHEMA).select(
        "topic", "partition", "offset", "timestamp", "time", "userid", "courseid", "fee", "flag", "orderid")


def order_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of messages the counters cannot use, each with the first reason it fails."""
    return read_order_quarantine(spark, _typed_table(spark, root, "order_rejects"))


def read_order_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`write_clean_orders`."""
    return read_outcome(spark, path, "rejected", QUARANTINE_SCHEMA)


INGESTED_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ip", T.StringType()), T.StructField("client", T.StringType()),
    T.StructField("user", T.StringType()), T.StructField("datetime", T.StringType()),
    T.StructField("request", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()), T.StructField("referer", T.StringType()),
    T.StructField("agent", T.StringType()), T.StructField("event_time", T.TimestampType()),
])


def write_ingested_lines(lines: DataFrame, path: str) -> None:
    """Parse each (file, line_no) once; parsed lines and unmatched lines in one pass."""
    parsed = L.parse_access_log(L.distinct_lines(lines))
    rows = parsed.select(
        F.when(F.col("matched"), "parsed").otherwise("unmatched").alias(OUTCOME),
        *INGESTED_SCHEMA.fieldNames(),
        # the raw line is kept for unmatched lines only
        F.when(~F.col("matched"), F.col("line")).alias("line"))
    write_with_quarantine(rows, path, "parsed", "unmatched")


def access_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Access-log lines parsed once each into a table (unmatched lines to a quarantine), read back."""
    path = run_dir(spark, "access_log_ingest_job")
    write_ingested_lines(access_lines(spark, root, heavy_rows=True), path)
    return read_outcome(spark, path, "parsed", INGESTED_SCHEMA)


def read_unmatched_lines(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine written by :func:`write_ingested_lines`."""
    return read_outcome(spark, path, "unmatched", ACCESS_LINES_SCHEMA)


def write_counters_job(spark: SparkSession, root: str) -> DataFrame:
    """Plain and hash counters written to the store as absolute values."""
    store = CommandLogStore(f"{run_dir(spark, 'write_counters')}/store")
    write_counters(counter_deltas(spark, root), store, batch_id=0)
    return store.read(spark)


def publish_orders(orders: DataFrame, topic_path: str) -> None:
    """Publish encoded orders (key = user id) to a landed topic folder.

    The write returns once every task has committed its file, so every
    message is flushed before the job ends.  For Kafka, write the same
    ``key, value`` columns with ``format("kafka")``.
    """
    (O.encode_orders(orders).select("key", "value")
     .write.mode("overwrite").parquet(topic_path))


def publish_orders_to_kafka(orders: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded orders to a Kafka topic (needs the Kafka connector).

    The Kafka writer flushes its producers when each task ends, so every
    message is sent before the job returns.
    """
    (O.encode_orders(orders).select("key", "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def order_producer_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid orders published to an output topic keyed by user id, read back."""
    topic_path = f"{run_dir(spark, 'order_producer_job')}/topic"
    publish_orders(O.typed_orders(order_messages(spark, root, heavy_rows=True)), topic_path)
    return spark.read.schema("key string, value string").parquet(topic_path)


def consume_from_saved_offsets(messages: DataFrame, commits: DataFrame, group_id: str,
                               out: str, commit_log: str) -> DataFrame:
    """Consume the messages after the group's saved positions and return them.

    Positions come from ``commits`` and from ``commit_log``, where each run saves
    the next offsets after it has stored its messages as a new batch under
    ``out``.  A run that stops in between is repeated under the same batch
    number, so every message is stored once.
    """
    spark = messages.sparkSession
    own = V.read_batches(spark, commit_log, OFFSET_COMMITS_SCHEMA)
    batch_id = V.next_batch(spark, commit_log)
    positions = P.committed_offsets(
        commits.unionByName(own.drop("batch_id")).filter(F.col("group_id") == group_id))
    starts = positions.select("topic", "partition", F.col("committed_offset").alias("start"))
    V.write_batch(P.messages_after(messages, starts), out, batch_id)
    stored = V.read_batches(spark, out, ENVELOPE_SCHEMA, after=batch_id - 1).drop("batch_id")
    new_positions = (stored.groupBy("topic", "partition")
                     .agg((F.max("offset") + 1).alias("committed_offset"))
                     .select(F.lit(group_id).alias("group_id"), "topic", "partition",
                             "committed_offset", F.current_timestamp().alias("committed_at"),
                             F.lit(None).cast("string").alias("metadata")))
    V.write_batch(new_positions, commit_log, batch_id)
    return stored


def restart_from_saved_offsets_job(spark: SparkSession, root: str, group_id: str = "hour-counter-eo",
                                   folder: str | None = None) -> DataFrame:
    """The messages after the group's saved positions; the new positions are saved after the output.

    Runs that share a ``folder`` continue where the last one stopped.
    """
    run = folder or run_dir(spark, "restart_from_saved_offsets_job")
    return consume_from_saved_offsets(order_messages(spark, root), offset_commits(spark, root),
                                      group_id, f"{run}/consumed", f"{run}/commits")


# --- streaming jobs ---------------------------------------------------------

def order_stream(spark: SparkSession, root: str) -> DataFrame:
    """The order topics consumed as a stream from the first offset and landed unchanged, read back."""
    run = run_dir(spark, "order_stream")
    q = J.start_message_copy(S.order_stream(spark, root), f"{run}/messages", _opts(run))
    J.await_all([q])
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{run}/messages")


def _validation_table(spark: SparkSession, root: str, run: str) -> str:
    """Run the validation stage over the order topic."""
    table = f"{run}/validated"
    J.await_all([J.start_validation(S.order_stream(spark, root), table, _opts(f"{run}/validation"))])
    return table


def _validated(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Run the validation stage over the order topic; return the valid orders as a stream."""
    return J.validated_orders(spark, _validation_table(spark, root, run))


def quarantine_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages, mended where that needs no guess and published as orders; the others stay in quarantine."""
    run = run_dir(spark, "quarantine_repair_job")
    rejects = J.rejected_messages(spark, _validation_table(spark, root, run))
    J.await_all([J.start_repair(rejects, f"{run}/repairs", _opts(run))])
    return J.read_repairs(spark, f"{run}/repairs").select(
        "topic", "partition", "offset", "reason", "repaired", "time", "userid", "courseid", "fee", "flag", "orderid")


def daily_paid_counter_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming paid-order counters per day in the key-value store; prints each batch's daily paid fee."""
    run = run_dir(spark, "daily_paid_counter_job")
    store = CommandLogStore(f"{run}/store")
    J.await_all(J.start_daily_paid_counter(_validated(spark, root, run), store, _opts(run)))
    return store.read(spark).select("key", "value")


def _day_hour_counters(spark: SparkSession, root: str, run: str, restarts: int = 0) -> DataFrame:
    store = CommandLogStore(f"{run}/store")
    for _ in range(restarts + 1):
        J.await_all(J.start_day_hour_counter(_validated(spark, root, run), store, _opts(run)))
    return store.read(spark)


def day_hour_counter_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming day and hour counters kept in one hash per day in the key-value store."""
    return _day_hour_counters(spark, root, run_dir(spark, "day_hour_counter_job"))


def exactly_once_counter_job(spark: SparkSession, root: str) -> DataFrame:
    """The day and hour counter job, stopped and restarted on its checkpoints."""
    return _day_hour_counters(spark, root, run_dir(spark, "exactly_once_counter_job"), restarts=1)


def _totals(spark: SparkSession, root: str, name: str, restarts: int = 0) -> DataFrame:
    run = run_dir(spark, name)
    for _ in range(restarts + 1):
        J.await_all(J.start_running_totals(_validated(spark, root, run), f"{run}/totals", _opts(run)))
    return J.read_running_totals(spark, f"{run}/totals")


def running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Streaming totals per day, hour and minute that accept late orders of any age."""
    return _totals(spark, root, "running_totals")


def resumable_totals(spark: SparkSession, root: str) -> DataFrame:
    """The running totals, stopped and restarted on their saved progress."""
    return _totals(spark, root, "resumable_totals", restarts=1)


def _batch_reports(spark: SparkSession, root: str, name: str, console: bool = False) -> str:
    run = run_dir(spark, name)
    J.await_all([J.start_batch_reports(S.order_stream(spark, root), run, _opts(run), console)])
    return run


def batch_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Daily counters of each 5-second arrival batch on its own."""
    return J.read_batch_deltas(spark, _batch_reports(spark, root, "batch_deltas"))


def console_daily_fee(spark: SparkSession, root: str) -> DataFrame:
    """Paid fee per day of each 5-second arrival batch, as printed to the console."""
    run = _batch_reports(spark, root, "console_daily_fee", console=True)
    return J.read_batch_deltas(spark, run).select("batch_start", "day", "fee")


def batch_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the offset range each arrival batch consumed per topic and partition."""
    run = run_dir(spark, "batch_offset_ranges")
    J.await_all([J.start_offset_audit(S.order_stream(spark, root), run, _opts(run))])
    return J.read_batch_offsets(spark, run)


def watermarked_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Streaming 10-minute windows finalized after a 10-minute watermark."""
    run = run_dir(spark, "watermarked_window_stats")
    J.await_all([J.start_watermarked_windows(_validated(spark, root, run), f"{run}/windows", _opts(run))])
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, total bigint, success bigint, fee bigint"
    ).parquet(f"{run}/windows")


def dedup_stream_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Streaming daily counters that drop an order id repeated within a day of its first arrival."""
    run = run_dir(spark, "dedup_stream_daily_stats")
    J.await_all(J.start_dedup_daily(_validated(spark, root, run), f"{run}/daily", _opts(run)))
    return J.read_dedup_daily(spark, f"{run}/daily")


def filtered_word_count_job(spark: SparkSession, root: str, metric: Observation | None = None) -> DataFrame:
    """Streaming word count of the text lines without blacklisted words.

    How many words the blacklist removed is reported as ``removed`` of
    ``metric`` (or of the observed metric ``removed_words``) once the result is computed.
    """
    run = run_dir(spark, "filtered_word_count_job")
    J.await_all([J.start_filtered_word_count(S.table_stream(spark, root, "text_lines"),
                                             f"{run}/words", _opts(run))])
    return J.report_word_counts(spark, f"{run}/words", metric or Observation("removed_words"))


def top_paths_sliding_window(spark: SparkSession, root: str) -> DataFrame:
    """Streaming top three request paths per one-hour window sliding every 15 minutes."""
    run = run_dir(spark, "top_paths_sliding_window")
    J.await_all([J.start_top_paths(_ingested(spark, root, run), f"{run}/top", _opts(run))])
    return J.read_top_paths(spark, f"{run}/top")


def _ingested(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Write every log line once, parsed; return that table as a stream."""
    table = f"{run}/lines"
    J.await_all([LL.start_line_ingest(S.table_stream(spark, root, "access_lines"), table, _opts(f"{run}/ingest"))])
    return LL.ingested_lines(spark, table)


def visit_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming visits: each visitor's requests without a pause of 30 minutes, with the orders placed in them."""
    run = run_dir(spark, "visit_sessions_job")
    J.await_all([LL.start_visits(_ingested(spark, root, run), f"{run}/slots", _opts(run))])
    return LL.read_visits(spark, f"{run}/slots")


def log_line_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ledger of the line ranges received per log file: gaps are lost lines, ``reshipped`` counts copies."""
    run = run_dir(spark, "log_line_ledger_job")
    J.await_all([LL.start_line_ledger(S.table_stream(spark, root, "access_lines"), f"{run}/ranges", _opts(run))])
    return LL.read_line_ledger(spark, f"{run}/ranges")


def batch_retention_job(spark: SparkSession, root: str, keep_days: int = 7) -> DataFrame:
    """Streaming daily measures per arrival batch, with batches older than a week folded into one total per day."""
    run = run_dir(spark, "batch_retention_job")
    J.await_all([J.start_retained_deltas(_validated(spark, root, run), f"{run}/deltas", _opts(run), keep_days)])
    return J.read_retained_deltas(spark, f"{run}/deltas", keep_days)
