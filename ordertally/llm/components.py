"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertally.llm.saved import saved, workspace


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node with a link.

    ``links`` has the long columns ``a`` and ``b``; direction, repeats and
    loops don't matter.  Each round hangs the neighbours of a node on the
    smallest of them, first the greater neighbours, then the lesser ones, until
    every component is a star.  Rounds grow with the logarithm of the longest
    path, and no node's neighbours are gathered in one place.
    """
    with workspace(links.sparkSession, "component_rounds") as save:
        return saved(_stars(links, save), "components")


def _stars(links: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rounds of :func:`connected_components`, each written by ``save``."""
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("u > v").distinct())
    before = None
    while True:
        edges = save(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).distinct())
