"""Decoding, validation and enrichment of order messages.

All functions take the broker envelope (``key, value, topic, partition,
offset, timestamp``) or one of the frames derived here, and are pure
DataFrame transforms, so they serve backfills and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.functions import orders as X

_PARSED = "_order"


def decode_orders(messages: DataFrame) -> DataFrame:
    """Parse each message value and take the six order fields as text.

    One row per message, repeats kept: ``topic, partition, offset, parsed``
    and the six fields (all null when ``parsed`` is false).

    The JSON is parsed once per row: the struct is produced by a generator,
    so later filters on its fields cannot be rewritten into extra parses.
    """
    parsed = X.parse_order_json(F.col("value"))
    decoded = messages.select(
        "topic", "partition", "offset", "timestamp", "value",
        F.explode(F.array(parsed)).alias(_PARSED),
    )
    ok = X.is_parsed(F.col(_PARSED), F.col("value"))
    fields = [F.when(ok, X.order_field(F.col(_PARSED), name)).alias(name) for name in X.ORDER_FIELDS]
    return decoded.select(
        "topic", "partition", "offset", "timestamp", "value",
        ok.alias("parsed"), *fields,
    )


def classify_orders(messages: DataFrame) -> DataFrame:
    """Decode and validate every message in one pass.

    Adds ``fee_long`` (the fee as bigint) and ``reason`` (null for a valid
    order, else ``bad_json``, ``bad_fee`` or ``bad_time``).
    """
    decoded = decode_orders(messages)
    return decoded.select(
        "*",
        X.fee_as_long(F.col("fee")).alias("fee_long"),
        X.reject_reason(F.col("parsed"), F.col("fee"), F.col("time")).alias("reason"),
    )


def valid_orders(classified: DataFrame) -> DataFrame:
    """The accepted rows of :func:`classify_orders`, fee typed as bigint."""
    return classified.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", "time", "userid", "courseid",
        F.col("fee_long").alias("fee"), "flag", "orderid",
    )


def rejected_orders(classified: DataFrame) -> DataFrame:
    """The rejected rows of :func:`classify_orders` with their raw value."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason",
    )


QUARANTINE = "quarantine"
FAIL = "fail"


def typed_orders(messages: DataFrame, on_error: str = QUARANTINE) -> DataFrame:
    """Valid orders with the fee as bigint; nothing is deduplicated.

    With ``on_error="quarantine"`` (the default) rejected messages are left
    out (see :func:`order_rejects`); with ``on_error="fail"`` the first
    rejected message fails the job, naming its position and reason.
    """
    classified = classify_orders(messages)
    if on_error == FAIL:
        where = F.concat_ws(" ", F.lit("rejected order message:"), F.col("reason"), F.lit("at"),
                            F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        classified = classified.withColumn(
            "reason", F.when(F.col("reason").isNotNull(), F.raise_error(where)).otherwise(F.col("reason")))
    elif on_error != QUARANTINE:
        raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}")
    return valid_orders(classified)


def order_rejects(messages: DataFrame) -> DataFrame:
    """Messages the counting jobs cannot use, with the first failing reason."""
    return rejected_orders(classify_orders(messages))


def with_buckets(orders: DataFrame) -> DataFrame:
    """Add ``day, hour, minute`` text keys and the UTC ``event_time``."""
    time = F.col("time")
    return orders.withColumns({
        "day": X.day_key(time),
        "hour": X.hour_key(time),
        "minute": X.minute_key(time),
        "event_time": X.event_time(time),
    })


def with_measures(orders: DataFrame) -> DataFrame:
    """Add ``paid`` (1 or 0) and ``paid_fee`` (fee when paid, else 0)."""
    return orders.withColumns({
        "paid": X.paid(F.col("flag")),
        "paid_fee": X.paid_fee(F.col("flag"), F.col("fee")),
    })


def measured_orders(messages: DataFrame) -> DataFrame:
    """Valid orders with bucket keys and measures: the input of every counter."""
    return with_measures(with_buckets(typed_orders(messages)))


def time_buckets(messages: DataFrame) -> DataFrame:
    """Bucket keys and event time of each valid order."""
    return with_buckets(typed_orders(messages)).select(
        "topic", "partition", "offset", "day", "hour", "minute", "event_time",
    )


def order_measures(messages: DataFrame) -> DataFrame:
    """paid and paid_fee of each valid order."""
    return with_measures(typed_orders(messages)).select(
        "topic", "partition", "offset", "paid", "paid_fee",
    )


def clean_orders(messages: DataFrame) -> DataFrame:
    """Valid orders joined one-to-one with their buckets and measures."""
    return measured_orders(messages).select(
        "topic", "partition", "offset", "timestamp", "time", "userid", "courseid",
        "orderid", "fee", "flag", "day", "hour", "minute", "event_time", "paid", "paid_fee",
    )


VALIDATED_COLUMNS = (
    "topic", "partition", "offset", "timestamp", "time", "userid", "courseid", "orderid",
    "fee", "flag", "day", "hour", "minute", "event_time", "paid", "paid_fee",
)


def validated_rows(messages: DataFrame) -> DataFrame:
    """Every message once, decoded once, tagged ``outcome`` ``valid`` or ``rejected``.

    Valid rows carry the typed order with its buckets and measures; rejected
    rows carry the raw value and the reason.  Written as one table
    partitioned by outcome, this is both the clean order table and its
    quarantine.
    """
    classified = with_measures(with_buckets(classify_orders(messages).withColumn("fee", F.col("fee_long"))))
    ok = F.col("reason").isNull()
    kept = ("topic", "partition", "offset", "timestamp")
    return classified.select(
        F.when(ok, "valid").otherwise("rejected").alias("outcome"),
        *[F.col(c) if c in kept else F.when(ok, F.col(c)).alias(c) for c in VALIDATED_COLUMNS],
        # the raw text is kept for rejects only
        F.when(~ok, F.col("value")).alias("value"), "reason")


def encode_orders(orders: DataFrame) -> DataFrame:
    """Render valid orders as keyed messages of six string fields.

    The key is the user id, so a user's orders stay in one partition of the
    output topic.
    """
    return orders.select(
        "topic", "partition", "offset",
        F.col("userid").alias("key"),
        X.order_json(F.col("time"), F.col("userid"), F.col("courseid"),
                     F.col("fee"), F.col("flag"), F.col("orderid")).alias("value"),
    )


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Mend the rejected messages that need no guess: a byte-order mark, an array around the order, blanks around the fee.

    One row per message with its ``reason`` from before and ``repaired``.  A
    repaired one has its six fields and, as ``key`` and ``value``, the message to
    publish; any other keeps its ``value`` and has no fields.
    """
    mended = X.mended_value(F.col("value"))
    # As in decode_orders, a generator keeps the parse from being repeated.
    both = F.struct(mended.alias("text"), X.parse_order_json(mended).alias("parsed"))
    opened = rejects.select("*", F.explode(F.array(both)).alias("_mended"))
    parsed = F.col("_mended.parsed")
    ok = X.is_parsed(parsed, F.col("_mended.text"))
    field = {name: F.when(ok, X.order_field(parsed, name)) for name in X.ORDER_FIELDS}
    fee = X.trim_blanks(field["fee"])
    judged = opened.select(
        "topic", "partition", "offset", "timestamp", "reason", F.col("value").alias("_raw"),
        X.reject_reason(ok, fee, field["time"]).isNull().alias("repaired"),
        *[(X.fee_as_long(fee) if name == "fee" else field[name]).alias(name) for name in X.ORDER_FIELDS])
    fields = [F.when(F.col("repaired"), F.col(name)).alias(name) for name in X.ORDER_FIELDS]
    message = X.order_json(*[F.col(name) for name in X.ORDER_FIELDS])
    return judged.select(
        "topic", "partition", "offset", "timestamp", "reason", "repaired", *fields,
        F.when(F.col("repaired"), F.col("userid")).alias("key"),
        F.when(F.col("repaired"), message).otherwise(F.col("_raw")).alias("value"))


def preview_messages(messages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw values in (topic, partition, offset) order.

    Planned as a top-n per partition and one merge, never a full sort.
    """
    return (messages.select("topic", "partition", "offset", "value")
            .orderBy("topic", "partition", "offset").limit(n))
