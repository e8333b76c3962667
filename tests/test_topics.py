"""Offset audits checked against brute force on small made-up logs."""

import datetime as dt
import random

from ordertally.operators import orders as O
from ordertally.operators import topics as P
from ordertally.session import allow_repeated_names
from ordertally.sources.tables import ENVELOPE_SCHEMA, OFFSET_COMMITS_SCHEMA
from tests.helpers import envelope, rows_of

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def messages(spark, spec):
    rows = [(k, "v", t, p, o, T0 + dt.timedelta(seconds=o)) for (t, p, o, k) in spec]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def brute_gaps(offsets):
    out, s = [], sorted(offsets)
    for a, b in zip(s, s[1:]):
        if b > a + 1:
            out.append((a + 1, b - 1, b - a - 1))
    return out


def test_offset_gaps_across_buckets(spark):
    rng = random.Random(7)
    present = sorted(rng.sample(range(100, 260), 90))
    spec = [("t", 0, o, None) for o in present] + [("t", 1, o, None) for o in (5, 6, 7)]
    got = [(r["gap_start"], r["gap_end"], r["missing"])
           for r in P.offset_gaps(messages(spark, spec), bucket_size=8)
           .filter("partition = 0").orderBy("gap_start").collect()]
    assert got == brute_gaps(present)
    assert P.offset_gaps(messages(spark, spec), bucket_size=8).filter("partition = 1").count() == 0


def test_commits_lag_and_rewinds(spark):
    spec = [("t", 0, o, "k") for o in (0, 1, 2, 5, 6, 9)]
    msgs = messages(spark, spec)
    def c(group, offset, minute):
        return (group, "t", 0, offset, T0 + dt.timedelta(minutes=minute), None)

    commits = spark.createDataFrame(
        [c("g1", 2, 1), c("g1", 6, 2), c("g1", 6, 2), c("g1", 3, 3), c("g1", -1, 4),
         c("g2", 10, 1), c("g3", -1, 1)], OFFSET_COMMITS_SCHEMA)
    pos = {r["group_id"]: r["committed_offset"] for r in P.committed_offsets(commits).collect()}
    assert pos == {"g1": 3, "g2": 10}
    lag = {r["group_id"]: (r["log_end"], r["offset_lag"], r["messages_behind"])
           for r in P.consumer_lag(P.committed_offsets(commits), msgs).collect()}
    assert lag == {"g1": (10, 7, 3), "g2": (10, 0, 0)}
    rew = [(r["previous_offset"], r["committed_offset"], r["rewound"])
           for r in P.offset_commit_regressions(commits).collect()]
    assert rew == [(6, 3, 3)]


def test_partition_load_and_hot_keys(spark):
    spec = ([("t", 0, i, "hot") for i in range(6)] + [("t", 0, 10 + i, None) for i in range(2)]
            + [("t", 1, i, f"k{i}") for i in range(2)] + [("u", 0, 0, "k1")])
    msgs = messages(spark, spec)
    load = {(r["topic"], r["partition"]): (r["messages"], r["null_keys"], r["distinct_keys"],
                                           r["top_key_messages"], round(r["share"], 6))
            for r in P.partition_load(msgs).collect()}
    assert load == {("t", 0): (8, 2, 1, 6, 0.8), ("t", 1): (2, 0, 2, 1, 0.2), ("u", 0): (1, 0, 1, 1, 1.0)}
    hot = [(r["rank"], r["key"], r["messages"]) for r in P.hot_message_keys(msgs, 2).collect()]
    assert hot == [(1, "hot", 6), (2, "k1", 2)]


def test_arrival_slots(spark):
    msgs = messages(spark, [("t", 0, o, None) for o in (0, 4, 5, 9, 10)])
    got = [(r["batch_start"].second, r["from_offset"], r["until_offset"], r["n"])
           for r in P.batch_offset_ranges(msgs).orderBy("batch_start").collect()]
    assert got == [(0, 0, 5, 2), (5, 5, 10, 2), (10, 10, 11, 1)]


def test_producer_resends_are_exact(spark):
    rows = [("k", "v1", "t", 0, 1, T0), ("k", "v1", "t", 1, 7, T0 + dt.timedelta(seconds=3)),
            ("k", "v1", "u", 0, 1, T0), ("k", "v1 ", "t", 0, 2, T0), ("k", "", "t", 0, 3, T0),
            ("k", "", "t", 0, 4, T0), (None, None, "t", 0, 5, T0), (None, None, "t", 0, 6, T0)]
    msgs = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = [(r["topic"], r["value"], r["copies"], r["partitions"], r["first_offset"], r["span_seconds"])
           for r in P.producer_resends(msgs).collect()]
    assert got == [("t", "v1", 2, 2, 1, 3.0)]


def test_field_profile_reads_every_member(spark):
    allow_repeated_names(spark)
    values = ['{"fee": "1", "Fee": 1, "n": null}', '{"fee": 1.5e400, "\\u006e": [1], "o": {"x": 1, "x": 2}}', "{}",
              '{"fee": true, "fee": "1", "": false}', "[1]", '{"fee": 1} 2']  # made up; two are no objects
    day = dt.date(2020, 1, 10)
    found = P.message_field_profile_daily(O.decode_orders(envelope(spark, values)))
    want = {("fee", "string"), ("Fee", "number"), ("n", "null"), ("fee", "number"), ("n", "array"), ("o", "object"),
            ("fee", "boolean"), ("", "boolean")}
    assert rows_of(found) == sorted(((day, "t", *pair, 1, 0.25) for pair in want), key=repr)
