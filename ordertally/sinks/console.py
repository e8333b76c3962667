"""Printing small per-batch reports to standard output."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, batch_id: int, title: str, out=None) -> None:
    """Print each row of an aggregated batch report, streamed from the executors."""
    out = out or sys.stdout
    print(f"-- {title} batch {batch_id}", file=out)
    for row in df.toLocalIterator():
        print("  " + "\t".join("" if v is None else str(v) for v in row), file=out)
    out.flush()
