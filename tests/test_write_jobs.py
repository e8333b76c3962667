"""Write jobs: valid rows and their quarantine in one pass; reruns replace."""

import datetime as dt
import os

from pyspark.sql import Observation

from ordertally.plans import jobs as PJ
from ordertally.plans.words import count_blacklisted_words
from ordertally.sinks import versioned as V
from ordertally.sources.tables import ENVELOPE_SCHEMA, OFFSET_COMMITS_SCHEMA, order_messages
from tests.golden import BATCH_0
from tests.helpers import envelope


def test_clean_orders_and_quarantine(spark, scratch):
    # the bad values are made up for the test
    msgs = envelope(spark, BATCH_0 + ["not json", '{"time":"20200109","fee":"1"}', None])
    path = f"{scratch}/clean"
    for _ in range(2):  # a rerun over the same input replaces the tables
        PJ.write_clean_orders(msgs, path)
    valid = spark.read.schema(PJ.CLEAN_ORDERS_SCHEMA).option("basePath", f"{path}/outcome=valid") \
        .parquet(f"{path}/outcome=valid")
    assert valid.count() == len(BATCH_0)
    assert sorted(os.listdir(f"{path}/outcome=valid")) == ["day=20200109", "day=20200110"]
    rejects = {r["offset"]: (r["reason"], r["value"]) for r in PJ.read_order_quarantine(spark, path).collect()}
    assert rejects == {5: ("bad_json", "not json"), 6: ("bad_time", '{"time":"20200109","fee":"1"}'),
                       7: ("bad_json", None)}


def test_ingested_lines_and_unmatched(spark, scratch):
    good = '1.2.3.4 - - [01/Sep/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"'
    lines = spark.createDataFrame([("f", 1, good), ("f", 1, good), ("f", 2, "broken line"), ("f", 3, "")],
                                  "file string, line_no bigint, line string")
    path = f"{scratch}/ingest"
    PJ.write_ingested_lines(lines, path)
    parsed = spark.read.schema(PJ.INGESTED_SCHEMA).parquet(f"{path}/outcome=parsed")
    assert [(r["line_no"], r["status"]) for r in parsed.collect()] == [(1, 200)]
    unmatched = sorted((r["line_no"], r["line"]) for r in PJ.read_unmatched_lines(spark, path).collect())
    assert unmatched == [(2, "broken line"), (3, "")]


def test_a_second_run_continues_from_saved_offsets(spark, scratch):
    first = envelope(spark, BATCH_0)
    more = first.union(envelope(spark, BATCH_0[:2], start_offset=len(BATCH_0)))
    commits = spark.createDataFrame(
        [("g", "t", 0, 1, dt.datetime(2020, 1, 10), None), ("other", "t", 0, 4, dt.datetime(2020, 1, 11), None)],
        OFFSET_COMMITS_SCHEMA)
    folders = f"{scratch}/consumed", f"{scratch}/commits"
    runs = [[r["offset"] for r in PJ.consume_from_saved_offsets(m, commits, "g", *folders).orderBy("offset").collect()]
            for m in (first, more, more)]
    size = len(BATCH_0)
    assert runs == [list(range(1, size)), [size, size + 1], []]
    stored = V.read_batches(spark, folders[0], ENVELOPE_SCHEMA)
    assert sorted(r["offset"] for r in stored.collect()) == list(range(1, size + 2))


def test_typed_orders_and_quarantine_hold_every_message(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    typed, rejects = PJ.typed_orders(spark, root), PJ.order_rejects(spark, root)
    assert all("outcome=valid" in f for f in typed.inputFiles())
    assert all("outcome=rejected" in f for f in rejects.inputFiles())
    assert typed.count() + rejects.count() == order_messages(spark, root).count()


def test_word_count_reports_removed_words(spark, data_dir):
    metric = Observation()
    PJ.filtered_word_count_job(spark, f"{data_dir}/sf0.001", metric).collect()
    assert metric.get["removed"] == count_blacklisted_words(spark, f"{data_dir}/sf0.001").first()[0]
