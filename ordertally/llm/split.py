"""Rows apart by a set of ids, so that only those concerned are shuffled with their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map of ids that is sent to every executor, 16 MB at most.
BITS = 1 << 27


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``doc_id`` may be among ``ids``, and all others, whose ``doc_id`` is not.

    The ids are hashed into a bitmap of fixed size, so neither part needs a
    shuffle.  The first part has every row with one of the ids and few others; with
    very many ids, more of them.  A null is none of the ids.
    """
    def place(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(BITS))

    own, other = place(F.col("of.doc_id")), place(F.col("doc_id").cast(rows.schema["doc_id"].dataType))
    marked = (ids.groupBy(F.bitmap_bucket_number(other).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(other)).alias("bits")))
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("map.bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    among = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False)) & F.col("of.doc_id").isNotNull()
    looked_up = rows.alias("of").join(F.broadcast(marked).alias("map"), F.bitmap_bucket_number(own) == F.col("map.bucket"), "left")
    columns = [F.col(f"of.`{c}`").alias(c) for c in rows.columns]  # named anew, or they would still answer to "of"
    return looked_up.filter(among).select(columns), looked_up.filter(~among).select(columns)
