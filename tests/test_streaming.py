"""Streaming jobs on landed files: stream equals batch, restarts and late data."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from ordertally.operators import metrics as M
from ordertally.operators import orders as O
from ordertally.operators import words as W
from ordertally.sinks.kv_store import CommandLogStore
from ordertally.sources.streams import table_stream
from ordertally.streaming import jobs as J
from tests.golden import BATCH_0, BATCH_1, HASHES, PAID_COUNTERS
from tests.helpers import envelope, order, rows_of

AVAILABLE_NOW = {"availableNow": True}


def land(frames, folder):
    """Land each frame as one parquet file, oldest first (one micro-batch each)."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # distinct modification times keep the order


def opts(path, hook=None, compact_every=100):
    return J.JobOptions(checkpoint=f"{path}/checkpoint", trigger=dict(AVAILABLE_NOW), after_write=hook,
                        compact_every=compact_every)


def validated(spark, root, scratch, files_per_batch=1):
    """Run the validation stage over the landed order files; the valid orders as a stream."""
    stream = table_stream(spark, root, "order_messages", max_files_per_trigger=1)
    J.await_all([J.start_validation(stream, f"{scratch}/validated", opts(f"{scratch}/validation"))])
    return J.validated_orders(spark, f"{scratch}/validated", max_files_per_trigger=files_per_batch)


def order_files(spark, scratch):
    land([envelope(spark, BATCH_0), envelope(spark, BATCH_1, start_offset=100)], f"{scratch}/in/order_messages.parquet")
    return f"{scratch}/in"


def test_stream_totals_equal_batch(spark, scratch):
    root = order_files(spark, scratch)
    orders = validated(spark, root, scratch)
    J.await_all(J.start_running_totals(orders, f"{scratch}/totals", opts(scratch, compact_every=1)))
    got = J.read_running_totals(spark, f"{scratch}/totals")
    batch = envelope(spark, BATCH_0).unionByName(envelope(spark, BATCH_1, start_offset=100))
    assert rows_of(got) == rows_of(M.multi_grain_stats(O.measured_orders(batch)))


def test_counter_job_survives_crash_after_write(spark, scratch):
    root = order_files(spark, scratch)
    store = CommandLogStore(f"{scratch}/store")
    failed = []

    def crash_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stop after the store write, before the commit")

    def run(hook=None):
        J.await_all(J.start_day_hour_counter(validated(spark, root, scratch), store, opts(scratch, hook)))

    with pytest.raises(Exception):
        run(crash_once)
    run()  # restart: batch 1 is replayed; absolute writes leave the values as they were
    run()  # a restart with nothing new changes nothing
    got = {(r["key"], r["field"]): r["value"] for r in store.read(spark).collect()}
    assert got == HASHES


def test_daily_paid_counter_and_console(spark, scratch, capsys):
    root = order_files(spark, scratch)
    store = CommandLogStore(f"{scratch}/store")
    J.await_all(J.start_daily_paid_counter(validated(spark, root, scratch), store, opts(scratch)))
    assert {r["key"]: r["value"] for r in store.read(spark).collect()} == PAID_COUNTERS
    printed = capsys.readouterr().out
    assert "20200110\t399" in printed and "20200110\t399" in printed.split("batch 1")[1]


def test_batch_reports_per_arrival_slot(spark, scratch):
    root = order_files(spark, scratch)
    stream = table_stream(spark, root, "order_messages", max_files_per_trigger=1)
    J.await_all([J.start_batch_reports(stream, scratch, opts(scratch))])
    deltas = J.read_batch_deltas(spark, scratch)
    per_day = deltas.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("total", "success", "fee")])
    batch = envelope(spark, BATCH_0).unionByName(envelope(spark, BATCH_1, start_offset=100))
    assert rows_of(per_day, ["day", "total", "success", "fee"]) == rows_of(M.daily_stats(O.measured_orders(batch)))
    offsets = J.read_batch_offsets(spark, scratch).agg(F.sum("n")).first()[0]
    assert offsets == len(BATCH_0) + len(BATCH_1)


def test_late_orders_and_watermark(spark, scratch):
    def paid(t):
        return order(f"o{t}", f"20200110{t}00", 1, 1)

    base = dt.datetime(2020, 1, 10, 4, tzinfo=dt.timezone.utc)
    frames = [envelope(spark, [paid("0001"), paid("0100")], arrival=base),
              envelope(spark, [paid("0200")], start_offset=10, arrival=base),
              envelope(spark, [paid("0002"), paid("0300")], start_offset=20, arrival=base)]
    land(frames, f"{scratch}/in/order_messages.parquet")
    q = J.start_watermarked_windows(validated(spark, f"{scratch}/in", f"{scratch}/wm"), f"{scratch}/w",
                                    opts(f"{scratch}/wm"))
    J.await_all([q])
    got = {r["window_start"].strftime("%H:%M"): r["total"] for r in spark.read.parquet(f"{scratch}/w").collect()}
    assert got == {"00:00": 1, "01:00": 1, "02:00": 1}
    # without a lateness limit the late order counts in its old window
    orders = validated(spark, f"{scratch}/in", f"{scratch}/rt")
    J.await_all(J.start_running_totals(orders, f"{scratch}/t", opts(f"{scratch}/rt")))
    minutes = J.read_running_totals(spark, f"{scratch}/t").filter("grain = 'hour' AND hour = '00'").first()
    assert minutes["total"] == 2


def test_dedup_within_horizon(spark, scratch):
    base = dt.datetime(2020, 1, 10, tzinfo=dt.timezone.utc)
    frames = [envelope(spark, BATCH_0, arrival=base),
              envelope(spark, [order("o1", "20200109235958", 100, 1)], start_offset=10,
                       arrival=base + dt.timedelta(minutes=5))]
    land(frames, f"{scratch}/in/order_messages.parquet")
    J.await_all(J.start_dedup_daily(validated(spark, f"{scratch}/in", scratch), f"{scratch}/d", opts(scratch),
                                    "1 hour"))
    got = {r["day"]: (r["total"], r["success"], r["fee"]) for r in J.read_dedup_daily(spark, f"{scratch}/d").collect()}
    assert got == {"20200109": (2, 1, 100), "20200110": (3, 2, 399)}


def test_word_count_across_restarts(spark, scratch):
    def texts(rows, start):
        return spark.createDataFrame(
            [(start + i, dt.datetime(2025, 9, 1), "chat", t) for i, t in enumerate(rows)],
            "line_id bigint, received_at timestamp, source string, text string")

    first, second = texts(["a b x", "x y"], 0), texts(["c x  A", None], 10)
    folder = f"{scratch}/in/text_lines.parquet"
    land([first], folder)
    J.await_all([J.start_filtered_word_count(table_stream(spark, f"{scratch}/in", "text_lines"), f"{scratch}/w", opts(scratch))])
    land([second], folder)
    J.await_all([J.start_filtered_word_count(table_stream(spark, f"{scratch}/in", "text_lines"), f"{scratch}/w", opts(scratch))])
    kept, removed = J.read_word_counts(spark, f"{scratch}/w")
    assert {r["word"]: r["count"] for r in kept.collect()} == {"x": 3, "y": 1, "A": 1}
    everything = first.unionByName(second)
    assert removed.first()["removed"] == W.count_blacklisted_words(everything).first()["dropped"] == 3


def test_validation_table_holds_orders_and_quarantine(spark, scratch):
    # the broken values are made up for the test
    values = BATCH_0 + ["not json", '{"time":"2020","fee":"1"}']
    land([envelope(spark, values)], f"{scratch}/in/order_messages.parquet")
    orders = validated(spark, f"{scratch}/in", scratch)
    q = orders.writeStream.format("memory").queryName("valid_orders").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.sql("SELECT count(*) FROM valid_orders").first()[0] == len(BATCH_0)
    rejected = {(r["offset"], r["reason"]) for r in J.read_rejected(spark, f"{scratch}/validated").collect()}
    assert rejected == {(5, "bad_json"), (6, "bad_time")}


@pytest.mark.parametrize("compact_every", [1, 2, 100])
def test_old_batches_are_folded_and_deleted(spark, scratch, compact_every):
    """Late orders, a crash while folding and the number of folds leave the result as it is."""
    base = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    arrivals = [base + dt.timedelta(days=d) for d in (0, 1, 9, 0, 12, 2)]  # the fourth and last belong to folded batches
    frames = [envelope(spark, [order(f"o{i}", "20250901100000", 10, 1), order(f"p{i}", "20250902100000", 1, i % 2)],
                       start_offset=10 * i, arrival=a.replace(microsecond=0)) for i, a in enumerate(arrivals)]
    land(frames, f"{scratch}/in/order_messages.parquet")
    failed = []

    def crash_once(batch_id):
        if batch_id == 3 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stop after folding, before the commit")

    def run(hook=None):
        J.await_all([J.start_retained_deltas(validated(spark, f"{scratch}/in", scratch), f"{scratch}/d",
                                             opts(scratch, hook, compact_every), keep_days=7)])

    with pytest.raises(Exception):
        run(crash_once)
    run()
    got = {(r["batch_start"] and r["batch_start"].day, r["day"]): (r["total"], r["success"], r["fee"])
           for r in J.read_retained_deltas(spark, f"{scratch}/d", 7).collect()}
    assert got == {(None, "20250901"): (4, 4, 40), (None, "20250902"): (4, 3, 3), (10, "20250901"): (1, 1, 10),
                   (10, "20250902"): (1, 0, 0), (13, "20250901"): (1, 1, 10), (13, "20250902"): (1, 0, 0)}
    left = [name for name in os.listdir(f"{scratch}/d") if "=" in name]
    assert len(left) == {1: 3, 2: 4, 100: 6}[compact_every]


def test_rejects_are_mended_and_published_once(spark, scratch):
    good = json.dumps(order("o", "20250901100000", 5, 1))
    padded, half = good.replace('"5"', '" \\t5\\n"'), good.replace('"5"', '"5.5"')
    # Made-up messages: the first five can be mended, the others can't; the last is a valid order.
    first = ["﻿" + good, f" [{good}]\n", padded, f"﻿[{padded}]", good.replace('"5"', "5").join("[]"),
             half, f"[{good},{good}]", f"[[{good}]]", "[]", "﻿﻿" + good, good.replace('"5"', '" 5"'), good[:-1], None, good]
    folder = f"{scratch}/in/order_messages.parquet"

    def repaired():
        validated(spark, f"{scratch}/in", scratch)
        J.await_all([J.start_repair(J.rejected_messages(spark, f"{scratch}/validated"), f"{scratch}/repairs", opts(scratch))])
        return J.read_repairs(spark, f"{scratch}/repairs").persist()

    land([envelope(spark, first)], folder)
    once = repaired()
    assert {r["offset"] for r in once.filter("repaired").collect()} == set(range(5))
    assert {r["value"] for r in once.filter("repaired").collect()} == {json.dumps(json.loads(good), separators=(",", ":"))}
    kept = {r["offset"]: r["value"] for r in once.filter("NOT repaired").collect()}
    assert kept == dict(enumerate(first[5:13], 5))
    assert O.repair_rejects(once.filter("NOT repaired")).filter("repaired").count() == 0
    assert rows_of(repaired()) == rows_of(once)
    land([envelope(spark, ["﻿" + good], start_offset=50)], folder)
    assert repaired().filter("repaired").count() == 6
