"""Streaming sources: the order topics from Kafka or from landed files.

Both give the broker envelope ``key, value, topic, partition, offset,
timestamp`` with text key and value, so every downstream transform is the
same.  Consumed positions live in the query's checkpoint, so a restarted
query resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.session import use_utc
from ordertally.sources.tables import ROW_KEYS, SCHEMAS, table_path


def kafka_order_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                       starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       min_partitions: int | None = None) -> DataFrame:
    """Subscribe to order topics on Kafka (needs the Kafka connector on the classpath).

    ``min_partitions`` splits large topic partitions across more tasks, so a
    hot partition is decoded by several cores.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("key").cast(T.StringType()).alias("key"),
        F.col("value").cast(T.StringType()).alias("value"),
        "topic", "partition", "offset", "timestamp")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


#: Landed files that one micro-batch reads at most; the others wait for the next.
FILES_PER_BATCH = 1_000


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Read a landed table as a stream of its parquet files, oldest first.

    ``<root>/<name>.parquet`` may be a folder of part files (one micro-batch
    per ``max_files_per_trigger`` files) or a single file.  A single file is
    one split, so its rows are hash-spread over the cores on their row key
    before any per-row work.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    single = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    keys = ROW_KEYS.get(name, ())
    return single.repartition(spark.sparkContext.defaultParallelism, *keys) if keys else single


def order_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """The order topics as landed broker messages, from the first file present."""
    return table_stream(spark, root, "order_messages", max_files_per_trigger)


def kafka_starting_offsets(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from saved positions (topic, partition, start).

    There is one row per topic partition, and the Kafka source holds all
    partitions on the driver in any case.
    """
    import json

    rows = positions.select("topic", "partition", "start").collect()
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start"])
    return json.dumps(spec)
