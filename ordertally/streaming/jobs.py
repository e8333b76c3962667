"""Structured Streaming jobs.

Every job takes a streaming DataFrame (from :mod:`ordertally.sources.streams`),
a checkpoint folder and output folders, and returns the started queries.
Running totals live in Spark's state store (no watermark, so an order of any
age updates its old bucket); sinks are written per micro-batch id and are
idempotent, so a batch replayed after a failure (for instance after its sink
write but before its offsets were committed) leaves the outputs unchanged.

Counting jobs run in two stages: :func:`start_validation` decodes each
message once into a table partitioned by outcome (valid orders and the
quarantine), and the stateful counters read its valid part as a stream.
Per-batch reports run as stateless queries with their own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.words import DEFAULT_BLACKLIST
from ordertally.operators import counters as C
from ordertally.operators import logs as L
from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from ordertally.operators import topics as P
from ordertally.operators import words as W
from ordertally.operators.ranking import top_n_per_group
from ordertally.sinks import versioned as V
from ordertally.sinks.console import print_rows
from ordertally.sinks.kv_store import CounterStore, write_counters
from ordertally.sources.streams import FILES_PER_BATCH

# Micro-batch interval of the live counting jobs.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}

BatchHook = Callable[[int], None]


@dataclass
class JobOptions:
    """Where a job keeps its progress and how it is triggered.

    ``after_write`` runs after a batch's sink write and before Spark records
    the batch as done; it lets operators (and tests) observe or interrupt a
    batch at the point where a crash is hardest to recover from.
    ``compact_every`` sets how often current-state sinks are snapshotted and
    ``store_writers`` caps the connections a batch opens to a counter store.
    """

    checkpoint: str
    trigger: dict = field(default_factory=lambda: dict(DEFAULT_TRIGGER))
    after_write: BatchHook | None = None
    query_name: str | None = None
    compact_every: int = 100
    store_writers: int | None = None

    def sub(self, name: str) -> "JobOptions":
        return JobOptions(f"{self.checkpoint.rstrip('/')}/{name}", self.trigger, self.after_write,
                          f"{self.query_name}-{name}" if self.query_name else None,
                          self.compact_every, self.store_writers)


def start_batches(df: DataFrame, opts: JobOptions, sink: Callable[[DataFrame, int], None],
                  mode: str = "update") -> StreamingQuery:
    """Start a query that hands each micro-batch and its id to ``sink``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        if opts.after_write is not None:
            opts.after_write(batch_id)

    writer = (df.writeStream.outputMode(mode).foreachBatch(run)
              .option("checkpointLocation", opts.checkpoint)
              .trigger(**opts.trigger))
    if opts.query_name:
        writer = writer.queryName(opts.query_name)
    return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed") from None


# --- per-batch reports -----------------------------------------------------

def start_batch_reports(messages: DataFrame, out: str, opts: JobOptions, console: bool = False,
                        seconds: int = P.BATCH_SECONDS) -> StreamingQuery:
    """Per arrival slot: daily measures, paid fee and consumed offset ranges.

    Writes ``deltas``, ``offsets`` and ``quarantine`` tables under ``out``,
    each row set under its micro-batch id (replaced if the batch is retried).
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        # each micro-batch is decoded once, then serves every output
        classified = O.classify_orders(batch).persist()
        try:
            measured = O.with_measures(O.with_buckets(O.valid_orders(classified)))
            slot = P.arrival_slot(F.col("timestamp"), seconds).alias("batch_start")
            deltas = measured.groupBy(slot, "day").agg(*M.measures())
            V.write_batch(deltas, f"{out}/deltas", batch_id)
            V.write_batch(P.batch_offset_ranges(classified, seconds), f"{out}/offsets", batch_id)
            V.write_batch(O.rejected_orders(classified), f"{out}/quarantine", batch_id)
            if console:
                print_rows(deltas.select("batch_start", "day", "fee").orderBy("batch_start", "day"),
                           batch_id, "paid fee per arrival slot and day")
        finally:
            classified.unpersist()

    return start_batches(messages, opts, sink, mode="append")


def start_offset_audit(messages: DataFrame, out: str, opts: JobOptions,
                       seconds: int = P.BATCH_SECONDS) -> StreamingQuery:
    """Only the ``offsets`` table of :func:`start_batch_reports`; no message is decoded."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        V.write_batch(P.batch_offset_ranges(batch, seconds), f"{out}/offsets", batch_id)

    return start_batches(messages, opts, sink, mode="append")


DELTAS_SCHEMA = "batch_start timestamp, day string, total bigint, success bigint, fee bigint"
OFFSETS_SCHEMA = ("batch_start timestamp, topic string, partition int, from_offset bigint, "
                  "until_offset bigint, n bigint")
QUARANTINE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                     "value string, reason string")


def read_batch_deltas(spark, out: str) -> DataFrame:
    """Per (arrival slot, day) counters, adding up the rows of every micro-batch."""
    batches = V.read_batches(spark, f"{out}/deltas", DELTAS_SCHEMA)
    return V.summed_rows(batches, ["batch_start", "day"], ["total", "success", "fee"])


def read_batch_offsets(spark, out: str) -> DataFrame:
    """Offset ranges per (arrival slot, topic, partition) over every micro-batch."""
    batches = V.read_batches(spark, f"{out}/offsets", OFFSETS_SCHEMA)
    return batches.groupBy("batch_start", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.sum("n").cast("bigint").alias("n"))


def read_quarantine(spark, path: str) -> DataFrame:
    """Every rejected message written by the job."""
    return V.read_batches(spark, path, QUARANTINE_SCHEMA).drop("batch_id")


# --- validation stage -------------------------------------------------------

VALIDATED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("time", T.StringType()), T.StructField("userid", T.StringType()),
    T.StructField("courseid", T.StringType()), T.StructField("orderid", T.StringType()),
    T.StructField("fee", T.LongType()), T.StructField("flag", T.StringType()),
    T.StructField("day", T.StringType()), T.StructField("hour", T.StringType()),
    T.StructField("minute", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("paid", T.LongType()), T.StructField("paid_fee", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


def start_validation(messages: DataFrame, table: str, opts: JobOptions) -> StreamingQuery:
    """Decode and validate every message once, into one table partitioned by outcome.

    ``outcome=valid`` holds the typed orders with their buckets and measures,
    ``outcome=rejected`` the raw messages with their reason (the quarantine).
    The file sink records each batch's files in its log, so a replayed batch
    never lands twice and readers see whole batches only.
    """
    return (O.validated_rows(messages).writeStream.outputMode("append").format("parquet")
            .partitionBy("outcome").option("path", table)
            .option("checkpointLocation", opts.checkpoint).trigger(**opts.trigger).start())


def validated_orders(spark, table: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The valid orders of a validation table, as a stream (no second decode)."""
    return _outcome_stream(spark, table, "valid", max_files_per_trigger)


def rejected_messages(spark, table: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The quarantine part of a validation table, as a stream."""
    return _outcome_stream(spark, table, "rejected", max_files_per_trigger)


def _outcome_stream(spark, table: str, outcome: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(VALIDATED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table).filter(F.col("outcome") == outcome)


def read_rejected(spark, table: str) -> DataFrame:
    """The quarantine part of a validation table."""
    rows = spark.read.schema(VALIDATED_SCHEMA).parquet(table).filter(F.col("outcome") == "rejected")
    return rows.select("topic", "partition", "offset", "timestamp", "value", "reason")


REPAIR_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, reason string, time string, "
                 "userid string, courseid string, fee bigint, flag string, orderid string, key string, value string, "
                 "repaired boolean")


def start_repair(rejects: DataFrame, table: str, opts: JobOptions) -> StreamingQuery:
    """Mend rejected messages once each, into one table partitioned by whether that worked.

    ``repaired=true`` holds the orders with the keyed messages to publish,
    ``repaired=false`` what stays in quarantine.  The file sink records its
    batches, so a repeated run publishes no message again.
    """
    return (O.repair_rejects(rejects).writeStream.outputMode("append").format("parquet")
            .partitionBy("repaired").option("path", table)
            .option("checkpointLocation", opts.checkpoint).trigger(**opts.trigger).start())


def read_repairs(spark, table: str) -> DataFrame:
    """Every rejected message with its repair; ``key`` and ``value`` are what is published, or the raw text."""
    return spark.read.schema(REPAIR_SCHEMA).parquet(table)


# --- per-batch measures with old batches folded --------------------------------

def fold_old_deltas(rows: DataFrame, keep_days: int) -> DataFrame:
    """Sum the measures per batch and day, and those of batches over ``keep_days`` before the newest per day alone."""
    newest = rows.agg(F.unix_micros(F.max("batch_start"))).first()[0] or 0
    live = F.unix_micros("batch_start") >= newest - keep_days * 86_400_000_000
    return (rows.groupBy(F.when(live, F.col("batch_start")).alias("batch_start"), "day")
            .agg(*[F.sum(c).cast(T.LongType()).alias(c) for c in ("total", "success", "fee")]))


def start_retained_deltas(orders: DataFrame, out: str, opts: JobOptions, keep_days: int = 7) -> StreamingQuery:
    """Daily measures of each 5-second arrival batch, from valid orders, with old batches folded into one total per day.

    Folded batches are deleted.  An order that belongs to one still counts, in its day's total.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        slot = P.arrival_slot(F.col("timestamp"), P.BATCH_SECONDS).alias("batch_start")
        V.write_batch(batch.groupBy(slot, "day").agg(*M.measures()), out, batch_id)
        V.fold_batches(batch.sparkSession, out, DELTAS_SCHEMA, lambda rows: fold_old_deltas(rows, keep_days),
                       batch_id, opts.compact_every)

    return start_batches(orders, opts, sink, "append")


def read_retained_deltas(spark, out: str, keep_days: int = 7) -> DataFrame:
    """The live batches and the total of all older ones per day (with a null ``batch_start``)."""
    return V.read_folded(spark, out, DELTAS_SCHEMA, lambda rows: fold_old_deltas(rows, keep_days))


# --- running totals ---------------------------------------------------------

def running_stats(orders: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Streaming multi-grain totals over valid orders: one state store keyed by grain keys."""
    return M.multi_grain_stats(orders, grains)


TOTALS_KEYS = ["grain", "day", "hour", "minute"]
TOTALS_SCHEMA = ("grain string, day string, hour string, minute string, "
                 "total bigint, success bigint, fee bigint")


def start_running_totals(orders: DataFrame, totals: str, opts: JobOptions,
                         grains: Sequence[str] = ("day", "hour", "minute")) -> list[StreamingQuery]:
    """Totals per grain over a stream of valid orders (see :func:`validated_orders`);
    each batch writes the buckets it changed."""
    stats = running_stats(orders, grains)

    def sink(batch: DataFrame, batch_id: int) -> None:
        V.write_batch(batch, totals, batch_id)
        V.compact(batch.sparkSession, totals, TOTALS_SCHEMA, TOTALS_KEYS, batch_id, opts.compact_every)

    return [start_batches(stats, opts.sub("totals"), sink)]


def read_running_totals(spark, totals: str) -> DataFrame:
    """The current totals: the latest row of each bucket."""
    return V.read_current(spark, totals, TOTALS_SCHEMA, TOTALS_KEYS)


def start_daily_paid_counter(orders: DataFrame, store: CounterStore,
                             opts: JobOptions) -> list[StreamingQuery]:
    """Paid orders per day into ``OrderCount-<day>`` counters, from a stream of
    valid orders; a stateless companion prints each batch's paid fee per day."""
    stats = running_stats(orders, ["day"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        kv = C.paid_count_kv(batch).select("key", F.lit(None).cast("string").alias("field"), "value")
        write_counters(kv, store, batch_id, opts.store_writers)

    def show_fee(batch: DataFrame, batch_id: int) -> None:
        print_rows(M.daily_paid_fee(batch).orderBy("day"), batch_id, "daily paid fee")

    return [start_batches(stats, opts.sub("counters"), sink),
            start_batches(orders, opts.sub("console"), show_fee, mode="append")]


def start_day_hour_counter(orders: DataFrame, store: CounterStore,
                           opts: JobOptions) -> list[StreamingQuery]:
    """total, success and fee per day and per hour in one hash per day, from a
    stream of valid orders."""
    stats = running_stats(orders, ["day", "hour"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_counters(C.day_hour_hash_kv(batch), store, batch_id, opts.store_writers)

    return [start_batches(stats, opts.sub("counters"), sink)]


# --- windows ----------------------------------------------------------------

def start_watermarked_windows(orders: DataFrame, out: str, opts: JobOptions,
                              size: str = "10 minutes", lateness: str = "10 minutes") -> StreamingQuery:
    """Event-time windows over a stream of valid orders, finalized once the
    watermark passes their end.

    Orders later than ``lateness`` behind the largest event time seen are
    dropped; each window is appended once, when final.
    """
    timed = orders.filter(F.col("event_time").isNotNull())
    stats = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", size).alias("w")).agg(*M.measures())
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "total", "success", "fee"))
    writer = (stats.writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", opts.checkpoint)
              .trigger(**opts.trigger))
    return writer.start()


# --- deduplication ----------------------------------------------------------

def start_dedup_daily(orders: DataFrame, out: str, opts: JobOptions,
                      horizon: str = "24 hours") -> list[StreamingQuery]:
    """Daily counters over a stream of valid orders that count an order id
    once within ``horizon`` of arrival.

    A message whose order id was already seen less than ``horizon`` earlier
    (by arrival time) is dropped; messages without an order id all count.
    Deduplication state expires with the arrival watermark, so it stays
    bounded; each batch's daily deltas are written under its batch id.
    """
    key = F.coalesce(F.col("orderid"),
                     F.concat_ws("/", F.lit("\u0000no-id"), "topic", "partition", "offset"))
    deduped = (orders.withColumn("_dedup_key", key)
               .withWatermark("timestamp", horizon)
               .dropDuplicatesWithinWatermark(["_dedup_key"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        V.write_batch(M.daily_stats(batch), out, batch_id)

    return [start_batches(deduped, opts.sub("dedup"), sink, mode="append")]


def read_dedup_daily(spark, out: str) -> DataFrame:
    """Deduplicated daily counters, adding up the micro-batches."""
    batches = V.read_batches(spark, out, "day string, total bigint, success bigint, fee bigint")
    return V.summed_rows(batches, ["day"], ["total", "success", "fee"])


# --- passthrough ------------------------------------------------------------

def start_message_copy(messages: DataFrame, out: str, opts: JobOptions) -> StreamingQuery:
    """Land every consumed message unchanged, exactly once (file sink log)."""
    return (messages.writeStream.outputMode("append").format("parquet")
            .option("path", out).option("checkpointLocation", opts.checkpoint)
            .trigger(**opts.trigger).start())


# --- words ------------------------------------------------------------------

WORDS_SCHEMA = "word string, count bigint"


def start_filtered_word_count(lines: DataFrame, out: str, opts: JobOptions,
                              blacklist: Sequence[str] = DEFAULT_BLACKLIST) -> StreamingQuery:
    """Word counts of text lines; blacklisted words are counted apart.

    State holds a count per distinct token, so the removed-token total
    (the sum over blacklisted words) is exact across restarts.  Each batch
    also reports its removed tokens as an observed metric ``removed``.
    """
    toks = W.line_tokens(lines).select("word")
    listed = F.col("word").isin(*blacklist)
    observed = toks.observe("word_filter", F.count_if(listed).alias("removed"),
                            F.count(F.lit(1)).alias("tokens"))
    counts = observed.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        V.write_batch(batch, out, batch_id)
        V.compact(batch.sparkSession, out, WORDS_SCHEMA, ["word"], batch_id, opts.compact_every)

    return start_batches(counts, opts, sink)


def read_word_counts(spark, out: str, blacklist: Sequence[str] = DEFAULT_BLACKLIST) -> tuple[DataFrame, DataFrame]:
    """(kept word counts, one-row removed total) from the job's output."""
    latest = V.read_current(spark, out, WORDS_SCHEMA, ["word"])
    listed = F.col("word").isin(*blacklist)
    kept = latest.filter(~listed)
    removed = latest.filter(listed).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("removed"))
    return kept, removed


def report_word_counts(spark, out: str, metric: Observation, blacklist: Sequence[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """Kept word counts from the job's output; ``metric`` gets the total of ``removed`` words on the way."""
    listed = F.col("word").isin(*blacklist)
    removed = F.coalesce(F.sum(F.when(listed, F.col("count"))), F.lit(0)).alias("removed")
    return V.read_current(spark, out, WORDS_SCHEMA, ["word"]).observe(metric, removed).filter(~listed)


# --- top paths per sliding window -------------------------------------------

TOP_PATHS_SCHEMA = "window_start timestamp, rank int, path string, requests bigint"


def start_top_paths(parsed: DataFrame, out: str, opts: JobOptions, n: int = 3,
                    size: str = "1 hour", slide: str = "15 minutes") -> StreamingQuery:
    """Top ``n`` request paths per sliding event-time window, kept current, from a stream of parsed lines.

    The state store counts lines per (window, path).  Counts only grow, so
    a window's new top ``n`` is the top ``n`` of its previous top ``n`` and
    the paths whose counts changed in this batch; each batch writes the new
    lists of the windows it touched.
    """
    paths = (parsed.filter(F.col("event_time").isNotNull())
             .select(F.window("event_time", size, slide).start.alias("window_start"),
                     L.request_path(F.col("request")).alias("path"))
             .filter(F.col("path").isNotNull()))
    counts = paths.groupBy("window_start", "path").agg(F.count(F.lit(1)).alias("requests"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.select("window_start", "path", "requests").persist()  # used twice below
        try:
            current = V.read_current(spark, out, TOP_PATHS_SCHEMA, ["window_start", "rank"],
                                     before=batch_id)
            touched = updated.select("window_start").distinct()
            previous = current.join(touched, "window_start", "left_semi").select(
                "window_start", "path", "requests")
            candidates = (previous.unionByName(updated)
                          .groupBy("window_start", "path").agg(F.max("requests").alias("requests")))
            top = top_n_per_group(candidates, ["window_start"],
                                  [F.col("requests").desc(), F.col("path").asc()], n, "path")
            V.write_batch(top.select("window_start", "rank", "path", "requests"), out, batch_id)
        finally:
            updated.unpersist()
        V.compact(spark, out, TOP_PATHS_SCHEMA, ["window_start", "rank"], batch_id, opts.compact_every)

    return start_batches(counts, opts, sink)


def read_top_paths(spark, out: str) -> DataFrame:
    """The current top paths of every window."""
    return V.read_current(spark, out, TOP_PATHS_SCHEMA, ["window_start", "rank"])
