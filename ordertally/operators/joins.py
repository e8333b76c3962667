"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Bytes, written as JSON, that a broadcast side may hold.
MAX_BYTES = 256 * 1024 * 1024


def small_side(df: DataFrame, max_rows: int, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Both are measured once on the (small, pre-aggregated) side.  Beyond either
    bound the frame is returned unchanged and Spark plans a shuffle join.
    """
    size = F.octet_length(F.to_json(F.struct("*")))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and total <= max_bytes else df
