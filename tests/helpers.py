"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ordertally.sources.tables import ENVELOPE_SCHEMA


def envelope(spark: SparkSession, values, topic="t", partition=0, start_offset=0, arrival=None):
    """Messages with the given values at consecutive offsets, arriving 1 s apart."""
    arrival = arrival or dt.datetime(2020, 1, 10, tzinfo=dt.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        rows.append((None, v, topic, partition, start_offset + i, arrival + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def order(orderid, time, fee, flag, userid="u1", courseid="c1"):
    return {"time": time, "userid": userid, "courseid": courseid, "fee": str(fee),
            "flag": str(flag), "orderid": orderid}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df: DataFrame, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
