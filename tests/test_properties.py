"""Generated inputs checked against plain-Python versions of the rules."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertally.operators import orders as O
from ordertally.operators import words as W
from tests.helpers import envelope

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# words drawn from the blacklist, near misses and odd spacing characters
pieces = st.sampled_from(["a", "b", "c", "A", "ab", "c.", "x", "é", " ", "  ", "\t", "\r\n", "\n",
                          " ", "　", ""])
texts = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=12).map("".join)), min_size=1, max_size=25)


def brute_tokens(text):
    return [t for t in re.split(r"[ \t\r\n]+", text or "") if t]


@SETTINGS
@given(texts=texts)
def test_tokens_match_plain_split(spark, texts):
    df = spark.createDataFrame([(i, None, "chat", t) for i, t in enumerate(texts)],
                               "line_id bigint, received_at timestamp, source string, text string")
    want = [(i, p, w) for i, t in enumerate(texts) for p, w in enumerate(brute_tokens(t))
            if w not in ("a", "b", "c")]
    got = [(r["line_id"], r["pos"], r["word"]) for r in W.drop_blacklisted_words(df).collect()]
    assert sorted(got) == sorted(want)
    counts = W.count_blacklisted_words(df).first()
    every = [w for t in texts for w in brute_tokens(t)]
    assert (counts["dropped"], counts["kept"]) == (sum(w in ("a", "b", "c") for w in every),
                                                   sum(w not in ("a", "b", "c") for w in every))


field = st.one_of(st.none(), st.text(alphabet="0123456789abc -:é\"\\", max_size=6))
orders = st.fixed_dictionaries({
    "time": st.one_of(st.none(), st.text(alphabet="0123456789", min_size=10, max_size=14)),
    "userid": field, "courseid": field,
    "fee": st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    "flag": st.sampled_from(["0", "1", "1.0", None]),
    "orderid": field,
})


@SETTINGS
@given(batch=st.lists(orders, min_size=1, max_size=25))
def test_encode_then_decode_returns_the_order(spark, batch):
    values = [json.dumps({k: (str(v) if k == "fee" else v) for k, v in o.items() if v is not None})
              for o in batch]
    typed = O.typed_orders(envelope(spark, values))
    encoded = O.encode_orders(typed)
    back = O.typed_orders(encoded.withColumn("timestamp", F.current_timestamp()))
    cols = ["time", "userid", "courseid", "fee", "flag", "orderid"]
    want = sorted((tuple(r) for r in typed.select(*cols).collect()), key=repr)
    assert sorted((tuple(r) for r in back.select(*cols).collect()), key=repr) == want
    expected_valid = [o for o in batch if o["time"] is not None and len(o["time"]) >= 12]
    assert len(want) == len(expected_valid)
