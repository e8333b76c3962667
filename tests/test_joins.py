"""Which sides of a join are broadcast."""

from pyspark.sql import functions as F

from ordertally.operators.joins import small_side


def is_broadcast(spark, side):
    plan = spark.range(10).join(side, "id")._jdf.queryExecution().analyzed().toString()
    return "strategy=broadcast" in plan


def test_only_few_and_short_rows_are_broadcast(spark):
    side = spark.range(100).withColumn("word", F.repeat(F.lit("x"), F.lit(1_000)))
    assert is_broadcast(spark, small_side(side, 100))
    assert not is_broadcast(spark, small_side(side, 99))
    assert not is_broadcast(spark, small_side(side, 100, max_bytes=100_000))
    assert is_broadcast(spark, small_side(side.limit(0), 0))
