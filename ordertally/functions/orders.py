"""Column expressions for order messages.

An order message value is a JSON object of six text fields.  A message is a
*valid order* when it parses as one JSON object, its ``fee`` is a signed
64-bit integer written with ASCII digits only, and its ``time`` holds at least
12 characters.  Other messages are rejected with the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six order fields, in the order the producer writes them.
ORDER_FIELDS = ("time", "userid", "courseid", "fee", "flag", "orderid")

# Rejection reasons, in the order they are checked.
BAD_JSON = "bad_json"
BAD_FEE = "bad_fee"
BAD_TIME = "bad_time"
REJECT_REASONS = (BAD_JSON, BAD_FEE, BAD_TIME)

# Prefixes of the key-value counters.
PAID_COUNT_PREFIX = "OrderCount-"
HASH_PREFIX = "OrderCount2-"
MEASURES = ("total", "success", "fee")

_END = "_end_of_value"
_DECODE_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in (*ORDER_FIELDS, _END)]))
# Strict JSON: no single quotes, no NaN/Infinity; malformed text gives null
# instead of failing the batch.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# The sign and digits of a JSON number with a fraction, an exponent or a minus before zero, as value of an order field.
# The parser would write such a number its own way: 12.50 as 12.5, 1e2 as 100.0.
_NUMBER_FIELD = (rf'("(?:{"|".join(ORDER_FIELDS)})"[ \t\r\n]*+:[ \t\r\n]*+)'
                 r"(-0|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))(?=[ \t\r\n,}])")

_BOM = "﻿"
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_FOURTEEN_DIGITS = r"\A[0-9]{14}\z"


def parse_order_json(value: Column) -> Column:
    """Parse a message value; read the result with :func:`is_parsed` and :func:`order_field`.

    The parser stops after the first JSON value and ignores what follows.  So
    the message is parsed as the first element of an array whose second is a
    marker, which only comes second if nothing else stands between.  The marker
    holds a hash of the message, so no message can bring its own.

    Numbers that the parser would write differently are quoted first.
    """
    literal = F.regexp_replace(value, _NUMBER_FIELD, '$1"$2"')
    wrapped = F.concat(F.lit("["), literal, F.lit(f',{{"{_END}":"'), F.xxhash64(value), F.lit('"}]'))
    return F.from_json(wrapped, _DECODE_SCHEMA, _JSON_OPTIONS)


def order_field(parsed: Column, name: str) -> Column:
    """One of the six fields as text: strings unchanged, numbers and booleans as written in the message."""
    return F.get(parsed, F.lit(0))[name]


def is_parsed(parsed: Column, value: Column) -> Column:
    """True when ``value`` is exactly one JSON object.

    Null and empty texts, arrays, scalars, broken text, several values and text
    after the object are not, nor is text led by a byte-order mark.
    """
    return F.coalesce(
        (F.size(parsed) == 2)
        & F.get(parsed, F.lit(0)).isNotNull()
        & (F.get(parsed, F.lit(1))[_END] == F.xxhash64(value).cast(T.StringType()))
        & ~value.startswith(_BOM), F.lit(False))


def mended_value(value: Column) -> Column:
    """The value without a leading byte-order mark and without an array around its only element.

    What stands in the brackets is one element exactly if it parses as one
    object, which :func:`is_parsed` tells.
    """
    plain = F.when(value.startswith(_BOM), F.substr(value, F.lit(2))).otherwise(value)
    trimmed = trim_blanks(plain)
    in_brackets = trimmed.startswith("[") & trimmed.endswith("]")
    return F.when(in_brackets, F.substr(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(plain)


def trim_blanks(text: Column) -> Column:
    """The text without spaces, tabs and line breaks at either end; other white space stays."""
    return F.btrim(text, F.lit(" \t\r\n"))


def fee_as_long(fee: Column) -> Column:
    """The fee as a bigint, or null when it is not a whole ASCII number."""
    return F.when(fee.rlike(_INTEGER_TEXT), fee.try_cast(T.LongType()))


def reject_reason(parsed_ok: Column, fee: Column, time: Column) -> Column:
    """First failing check of a decoded message, or null for a valid order."""
    return (
        F.when(~parsed_ok, F.lit(BAD_JSON))
        .when(fee_as_long(fee).isNull(), F.lit(BAD_FEE))
        .when(time.isNull() | (F.length(time) < 12), F.lit(BAD_TIME))
    )


def day_key(time: Column) -> Column:
    """Characters 1-8 of the order time, unchecked."""
    return F.substring(time, 1, 8)


def hour_key(time: Column) -> Column:
    """Characters 9-10 of the order time: an hour of that day."""
    return F.substring(time, 9, 2)


def minute_key(time: Column) -> Column:
    """Characters 11-12 of the order time."""
    return F.substring(time, 11, 2)


def event_time(time: Column) -> Column:
    """The order time as a UTC instant when it is a real yyyyMMddHHmmss value."""
    def part(start: int, length: int) -> Column:
        return F.substring(time, start, length).cast(T.IntegerType())

    stamp = F.try_make_timestamp(
        years=part(1, 4), months=part(5, 2), days=part(7, 2),
        hours=part(9, 2), mins=part(11, 2),
        secs=part(13, 2).cast(T.DecimalType(16, 6)), timezone=F.lit("UTC"),
    )
    # make_timestamp reads second 60 as a leap second (the next minute);
    # such a time is not a real one here.
    real_second = F.substring(time, 13, 2) < F.lit("60")
    return F.when(time.rlike(_FOURTEEN_DIGITS) & real_second, stamp)


def paid(flag: Column) -> Column:
    """1 when the flag is exactly the text '1', else 0."""
    return F.when(flag.eqNullSafe(F.lit("1")), F.lit(1)).otherwise(F.lit(0)).cast(T.LongType())


def paid_fee(flag: Column, fee: Column) -> Column:
    """The fee of a paid order, 0 for any other order."""
    return F.when(flag.eqNullSafe(F.lit("1")), fee).otherwise(F.lit(0)).cast(T.LongType())


def order_json(time: Column, userid: Column, courseid: Column, fee: Column,
               flag: Column, orderid: Column) -> Column:
    """Render an order as a JSON object of six string fields.

    Null fields are omitted; the fee is the decimal text of the bigint.
    """
    return F.to_json(F.struct(
        time.alias("time"),
        userid.alias("userid"),
        courseid.alias("courseid"),
        fee.cast(T.StringType()).alias("fee"),
        flag.alias("flag"),
        orderid.alias("orderid"),
    ))
