"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ordertally.session import run_dir


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared folder and read it back.

    What follows starts from the written files, so it neither repeats the work
    nor depends on the executors that did it.
    """
    return _written(frame, run_dir(frame.sparkSession, name))


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like :func:`saved` whose tables go when the block ends.

    What leaves the block must be saved elsewhere or collected by then.
    """
    folder, numbers = run_dir(spark, name), count()
    try:
        yield lambda frame: _written(frame, f"{folder}/{next(numbers)}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
