"""Decoding and validation of order messages, on hand-made edge messages."""

import pytest
from pyspark.sql import functions as F

from ordertally.operators import orders as O
from tests.helpers import envelope, rows_of

BASE = '{"time":"20200109120000","fee":"12","flag":"1"}'

# Each message changes the base message; the expected outcome is
# (reason, fee, paid) for accepted messages reason is None.
CASES = [
    ('{"time":"20200109120000","fee":12,"flag":1}', None, 12, 1),
    ('{"time":"20200109120000","fee":"12","flag":true}', None, 12, 0),
    ('{"time":"20200109120000","fee":"12","flag":"1.0"}', None, 12, 0),
    ('{"time":"20200109120000","fee":"12"}', None, 12, 0),
    ('{"time":"20200109120000","fee":"12","flag":"1","extra":"x"}', None, 12, 1),
    ('{"time":"20200109120000","fee":"-5","flag":"1"}', None, -5, 1),
    ('{"time":"20200109120000","fee":"+5","flag":"1"}', None, 5, 1),
    ('{"time":"202001091200","fee":"12","flag":"1"}', None, 12, 1),
    ('{"time":"20201399996100","fee":"12","flag":"1"}', None, 12, 1),
    ('{"time":"20200109120000","fee":"12.5","flag":"1"}', "bad_fee", None, None),
    ('{"time":"20200109120000","fee":" 12","flag":"1"}', "bad_fee", None, None),
    ('{"time":"20200109120000","fee":"9223372036854775808","flag":"1"}', "bad_fee", None, None),
    ('{"time":"20200109120000","fee":"12\\n","flag":"1"}', "bad_fee", None, None),
    ('{"time":"20200109120000","fee":"","flag":"1"}', "bad_fee", None, None),
    ('{"time":"20200109120000","flag":"0"}', "bad_fee", None, None),
    ("{}", "bad_fee", None, None),
    ('{"time":"2020010912","fee":"12","flag":"1"}', "bad_time", None, None),
    ('{"fee":"12","flag":"1"}', "bad_time", None, None),
    ("not json", "bad_json", None, None),
    ("", "bad_json", None, None),
    (None, "bad_json", None, None),
    ("[1,2]", "bad_json", None, None),
    ("12", "bad_json", None, None),
    ('{"time":"20200109120000","fee":"12"', "bad_json", None, None),
    ("﻿" + BASE, "bad_json", None, None),
    ("{'time':'20200109120000','fee':'12'}", "bad_json", None, None),
    (BASE + " x", "bad_json", None, None),
    (BASE + BASE, "bad_json", None, None),
    (BASE + ",", "bad_json", None, None),
    (BASE + "," + BASE, "bad_json", None, None),
    (BASE + " ]", "bad_json", None, None),
    # Made up for the test: text built to close the array that a message is parsed in.
    (BASE + "],[1", "bad_json", None, None),
    (BASE + '],"x":[1', "bad_json", None, None),
    (BASE + ',{"_end_of_value":"1"}]', "bad_json", None, None),
    (BASE[:-1] + ',"_end_of_value":{"x":[1]}}', None, 12, 1),
    ("null", "bad_json", None, None),
    (f" \n{BASE}\n ", None, 12, 1),
]


@pytest.fixture(scope="module")
def classified(spark):
    msgs = envelope(spark, [c[0] for c in CASES])
    rows = O.classify_orders(msgs).orderBy("offset").collect()
    return {r["offset"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reject_reason(classified, i):
    assert classified[i]["reason"] == CASES[i][1]


def test_typed_fee_and_paid(spark):
    accepted = [c for c in CASES if c[1] is None]
    msgs = envelope(spark, [c[0] for c in accepted])
    rows = O.measured_orders(msgs).orderBy("offset").collect()
    assert [(r["fee"], r["paid"]) for r in rows] == [(c[2], c[3]) for c in accepted]
    # unpaid orders are kept with a zero paid fee
    assert all(r["paid_fee"] == (r["fee"] if r["paid"] else 0) for r in rows)


def test_decoded_text_keeps_json_literals(spark):
    msgs = envelope(spark, ['{"time":20200109120000,"fee":12,"flag":true,"userid":" A b ","orderid":null}'])
    r = O.decode_orders(msgs).first()
    assert r["parsed"] is True
    assert (r["time"], r["fee"], r["flag"], r["userid"], r["orderid"]) == (
        "20200109120000", "12", "true", " A b ", None)


@pytest.mark.parametrize("number", ["12.50", "1e2", "-0", "1E+400", "-3.10e-2", "0.0", "12345678901234567890.10", "7", "-7"])
def test_numbers_are_taken_as_written(spark, number):
    r = O.decode_orders(envelope(spark, [f'{{"userid":"\\\\","fee" : {number} ,"orderid":{number}}}'])).first()
    assert (r["parsed"], r["userid"], r["fee"], r["orderid"]) == (True, "\\", number, number)


@pytest.mark.parametrize("text", ['{"fee":1.}', '{"fee":01.5}', '{"fee":.5}', '{"fee":1.5e}', '{"fee":+1.5}', '{"fee":1.5.5}', '{"fee":1.5 5}'])
def test_broken_numbers_are_no_json(spark, text):
    assert O.decode_orders(envelope(spark, [text])).first()["parsed"] is False


def test_numbers_within_texts_stay(spark):
    r = O.decode_orders(envelope(spark, [r'{"userid":"\"fee\":1.50,","fee":"1.50"}'])).first()
    assert (r["parsed"], r["userid"], r["fee"]) == (True, '"fee":1.50,', "1.50")


def test_unparsed_rows_have_null_fields(spark):
    r = O.decode_orders(envelope(spark, ["[1]"])).first()
    assert r["parsed"] is False
    assert all(r[f] is None for f in ("time", "userid", "courseid", "fee", "flag", "orderid"))


def test_rejects_plus_valid_is_everything(spark):
    msgs = envelope(spark, [c[0] for c in CASES])
    assert O.typed_orders(msgs).count() + O.order_rejects(msgs).count() == len(CASES)
    rejected = {r["offset"]: r["value"] for r in O.order_rejects(msgs).collect()}
    assert rejected[20] is None  # null value stays null


def test_time_buckets_without_calendar_check(spark):
    msgs = envelope(spark, [
        '{"time":"20201399996100","fee":"1","flag":"1"}',
        '{"time":"2025-09-10 12:00:00","fee":"1","flag":"1"}',
        '{"time":"202001091200","fee":"1","flag":"1"}',
        '{"time":"20200229235959","fee":"1","flag":"1"}',
        '{"time":"20200109120060","fee":"1","flag":"1"}',
        '{"time":"20200109240000","fee":"1","flag":"1"}',
    ])
    rows = O.with_buckets(O.typed_orders(msgs)).orderBy("offset").collect()
    assert [(r["day"], r["hour"], r["minute"]) for r in rows] == [
        ("20201399", "99", "61"), ("2025-09-", "10", " 1"), ("20200109", "12", "00"),
        ("20200229", "23", "59"), ("20200109", "12", "00"), ("20200109", "24", "00")]
    assert [r["event_time"] is None for r in rows] == [True, True, True, False, True, True]


def test_encode_round_trip(spark):
    msgs = envelope(spark, [
        '{"time":"20200109120000","fee":"+5","flag":"1","userid":"7","courseid":"c","orderid":"o"}',
        '{"time":"20200109120000","fee":"-49","flag":"0","orderid":"p"}',
    ])
    typed = O.typed_orders(msgs)
    encoded = O.encode_orders(typed)
    back = O.typed_orders(encoded.withColumn("timestamp", F.current_timestamp()))
    cols = ["time", "userid", "courseid", "fee", "flag", "orderid"]
    assert rows_of(back, cols) == rows_of(typed, cols)
    keys = [r["key"] for r in encoded.orderBy("offset").collect()]
    assert keys == ["7", None]
    assert '"fee":"5"' in encoded.orderBy("offset").first()["value"]


def test_strict_mode_fails_on_a_bad_message(spark):
    good = envelope(spark, [BASE])
    assert O.typed_orders(good, on_error="fail").count() == 1
    with pytest.raises(Exception, match="bad_fee"):
        O.typed_orders(envelope(spark, [BASE, '{"time":"20200109120000","fee":"x"}']),
                       on_error="fail").collect()
