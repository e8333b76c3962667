"""Readers for the raw input tables.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Schemas are fixed, so nothing is inferred and the parquet reader can prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordertally.session import use_utc

# Broker envelope of one message on an order topic.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

OFFSET_COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

ACCESS_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

WORD_BLACKLIST_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

COUNTER_STORE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

DAY_PUBLICATIONS_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("published_by", T.StringType()),
])

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "order_messages": ENVELOPE_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "word_blacklist": WORD_BLACKLIST_SCHEMA,
    "counter_store": COUNTER_STORE_SCHEMA,
    "day_publications": DAY_PUBLICATIONS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


# Columns identifying a row (or a copy of it) in each table.
ROW_KEYS = {
    "order_messages": ("topic", "partition", "offset"),
    "offset_commits": ("group_id", "topic", "partition", "committed_at"),
    "access_lines": ("file", "line_no"),
    "text_lines": ("line_id",),
    "counter_store": ("key", "field"),
    "documents": ("doc_id",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Spread a scan over every core when the files give fewer splits than cores.

    A table stored as one row group (or one unsplittable file) is read by one
    task, which would then decode every message alone.  Such a scan is
    hash-partitioned on its row key: deterministic on retry and even however
    skewed the data.  Scans already split at least as finely as the cluster
    are returned unchanged, so large inputs pay no extra shuffle.
    """
    if not keys:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without a local context (e.g. Spark Connect)
        return df
    return df if splits >= cores else df.repartition(cores, *keys)


def read_table(spark: SparkSession, root: str, name: str, heavy_rows: bool = False) -> DataFrame:
    """Read one raw table with its fixed schema (UTC session).

    ``heavy_rows`` marks reads followed by costly per-row work (JSON
    decoding, log regexes, tokenizing); such scans are spread over all
    cores when the files split too coarsely (see :func:`spread`).
    """
    use_utc(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return spread(df, ROW_KEYS.get(name, ())) if heavy_rows else df


def order_messages(spark: SparkSession, root: str, heavy_rows: bool = False) -> DataFrame:
    return read_table(spark, root, "order_messages", heavy_rows)


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits")


def access_lines(spark: SparkSession, root: str, heavy_rows: bool = False) -> DataFrame:
    return read_table(spark, root, "access_lines", heavy_rows)


def text_lines(spark: SparkSession, root: str, heavy_rows: bool = False) -> DataFrame:
    return read_table(spark, root, "text_lines", heavy_rows)


def word_blacklist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_blacklist")


def counter_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "counter_store")


def day_publications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "day_publications")


def documents(spark: SparkSession, root: str, heavy_rows: bool = False) -> DataFrame:
    return read_table(spark, root, "documents", heavy_rows)
