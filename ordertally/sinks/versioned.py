"""Tables written per micro-batch, replayable without duplicates.

Each micro-batch writes its rows under ``batch_id=<n>`` and overwrites that
folder if the batch is retried, so a replay after a failure leaves one copy.
Readers either add the per-batch rows (deltas) or keep the row of the
latest batch per key (running totals).

:func:`fold_batches` periodically writes a snapshot ``snapshot_id=<n>`` that
sums up all batches to ``n``, such as the latest row per key.  Reading takes the
newest snapshot and the batches after it.  Batches that the snapshot before it
covers are deleted, so a table that is written for years stays as small and as
quick to read as a new one.  One older snapshot stays, for readers that have
just begun and for a batch that is repeated after a crash.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH_DIR = re.compile(r"batch_id=(\d+)$")
_SNAPSHOT_DIR = re.compile(r"snapshot_id=(\d+)$")

# Folders that this process wrote.  Only these are ever deleted; what an earlier process left behind is skipped by readers.
_written: set[str] = set()

Fold = Callable[[DataFrame], DataFrame]


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows."""
    _write(df, batch_path(root, batch_id))


def _write(df: DataFrame, path: str) -> None:
    _written.add(path)
    df.write.mode("overwrite").parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    """Delete a folder if this process wrote it."""
    if path in _written:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _written.discard(path)


def _schema(schema: T.StructType | str) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def _list(spark: SparkSession, root: str, pattern: re.Pattern) -> list[int]:
    """Ids of the complete folders matching ``pattern`` under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        m = pattern.search(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


def next_batch(spark: SparkSession, root: str) -> int:
    """The number after the last complete batch."""
    return max(_list(spark, root, _BATCH_DIR), default=-1) + 1


def _read_dirs(spark: SparkSession, root: str, prefix: str, ids: Sequence[int],
               schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not ids:
        return spark.createDataFrame([], full)
    paths = [f"{root.rstrip('/')}/{prefix}={i}" for i in ids]
    frames = [spark.read.schema(schema).parquet(p).withColumn("batch_id", F.lit(i).cast(T.LongType()))
              for p, i in zip(paths, ids)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str,
                 after: int = -1, before: int | None = None) -> DataFrame:
    """Rows of the batches with ``after < batch_id < before``, with ``batch_id``."""
    schema = _schema(schema)
    ids = [i for i in _list(spark, root, _BATCH_DIR) if i > after and (before is None or i < before)]
    if not ids:
        return _read_dirs(spark, root, "batch_id", [], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    # explicit folders: only the needed batches are listed, not the whole history
    return spark.read.schema(full).option("basePath", root).parquet(*[batch_path(root, i) for i in ids])


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch for each key (null keys group as values)."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["batch_id"]])


def read_current(spark: SparkSession, root: str, schema: T.StructType | str, keys: Sequence[str],
                 before: int | None = None) -> DataFrame:
    """Latest row per key over batches below ``before`` (all when None)."""
    return read_folded(spark, root, schema, _latest(keys), before)


def _latest(keys: Sequence[str]) -> Fold:
    return lambda rows: latest_rows(rows, keys).drop("batch_id")


def read_folded(spark: SparkSession, root: str, schema: T.StructType | str, fold: Fold,
                before: int | None = None) -> DataFrame:
    """``fold`` over the rows of all batches below ``before`` (all when None), which carry their ``batch_id``.

    Reads the newest snapshot and only the batches written after it, so folding
    what was folded before must give the same.  With ``before``, the snapshot is
    older than the last batch wanted, so that a replayed batch can rewrite its own
    snapshot without reading it.  ``before`` must lie after the last snapshot but
    one, as older batches are gone.
    """
    schema = _schema(schema)
    snaps = [i for i in _list(spark, root, _SNAPSHOT_DIR) if before is None or i < before - 1]
    base = snaps[-1] if snaps else -1
    parts = read_batches(spark, root, schema, after=base, before=before)
    if snaps:
        parts = _read_dirs(spark, root, "snapshot_id", [base], schema).unionByName(parts)
    return fold(parts)


def compact(spark: SparkSession, root: str, schema: T.StructType | str, keys: Sequence[str],
            batch_id: int, every: int) -> None:
    """Every ``every`` batches, snapshot the current rows as of ``batch_id``."""
    fold_batches(spark, root, schema, _latest(keys), batch_id, every)


def fold_batches(spark: SparkSession, root: str, schema: T.StructType | str, fold: Fold, batch_id: int, every: int) -> None:
    """Every ``every`` batches, write what ``fold`` makes of all rows so far, and delete what is no longer read."""
    if every <= 0 or batch_id % every != every - 1:
        return
    older = [i for i in _list(spark, root, _SNAPSHOT_DIR) if i < batch_id]
    _write(read_folded(spark, root, schema, fold, before=batch_id + 1), snapshot_path(root, batch_id))
    if older:
        for covered in [i for i in _list(spark, root, _BATCH_DIR) if i <= older[-1]]:
            _delete(spark, batch_path(root, covered))
        for replaced in older[:-1]:
            _delete(spark, snapshot_path(root, replaced))


def summed_rows(batches: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Per-key sums of the per-batch rows."""
    return batches.groupBy(*keys).agg(*[F.sum(c).cast(T.LongType()).alias(c) for c in sums])
