"""Word blacklist filtering and counting.

Counting never explodes lines into token rows: per-line array functions
count tokens inside generated code and only the sums are shuffled.  Token
rows are produced only where tokens are the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertally.functions.words import DEFAULT_BLACKLIST, count_listed, tokens
from ordertally.operators.joins import small_side


def line_tokens(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per non-empty token: ``id, pos, word`` (pos counts from 0)."""
    return lines.select(
        F.col(id_col).alias(id_col),
        F.posexplode(tokens(F.col("text"))).alias("pos", "word"),
    ).withColumn("pos", F.col("pos").cast(T.IntegerType()))


def drop_blacklisted_words(lines: DataFrame, blacklist: Sequence[str] = DEFAULT_BLACKLIST,
                           id_col: str = "line_id") -> DataFrame:
    """Tokens not on the (literal) blacklist; matching is exact and whole-token."""
    return line_tokens(lines, id_col).filter(~F.col("word").isin(*blacklist))


def count_blacklisted_words(lines: DataFrame, blacklist: Sequence[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """One row: ``dropped`` listed tokens and ``kept`` other tokens."""
    toks = tokens(F.col("text"))
    per_line = lines.select(F.size(toks).alias("_all"),
                            count_listed(toks, tuple(blacklist)).alias("_dropped"))
    sums = per_line.agg(F.sum("_dropped").alias("d"), F.sum("_all").alias("a"))
    return sums.select(
        F.coalesce(F.col("d"), F.lit(0)).cast(T.LongType()).alias("dropped"),
        F.coalesce(F.col("a") - F.col("d"), F.lit(0)).cast(T.LongType()).alias("kept"))


def blacklisted_counts_by_word(lines: DataFrame, blacklist: Sequence[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """One row per listed word with the number of tokens equal to it."""
    toks = tokens(F.col("text"))
    words = list(dict.fromkeys(blacklist))
    per_line = lines.select(*[count_listed(toks, (w,)).alias(f"_w{i}") for i, w in enumerate(words)])
    sums = per_line.agg(*[F.coalesce(F.sum(f"_w{i}"), F.lit(0)).cast(T.LongType()).alias(f"_w{i}")
                          for i in range(len(words))])
    pairs = F.array(*[F.struct(F.lit(w).alias("word"), F.col(f"_w{i}").alias("dropped"))
                      for i, w in enumerate(words)])
    return sums.select(F.inline(pairs))


def listed_words(blacklist: DataFrame) -> DataFrame:
    """Distinct listed words exactly as stored (no trimming or case folding)."""
    return blacklist.select("word").filter(F.col("word").isNotNull()).distinct()


def table_blacklist_filter(lines: DataFrame, blacklist: DataFrame, max_words: int = 1_000_000) -> DataFrame:
    """Tokens not listed in a blacklist table.

    The list is broadcast when its distinct size is within ``max_words``;
    otherwise Spark plans a shuffle anti join (with AQE splitting hot words).
    """
    listed = small_side(listed_words(blacklist), max_words)
    return line_tokens(lines).join(listed, "word", "left_anti").select("line_id", "pos", "word")


def table_blacklist_counts(lines: DataFrame, blacklist: DataFrame, max_words: int = 1_000_000) -> DataFrame:
    """Per distinct listed word, the number of tokens equal to it (0 if none)."""
    words = listed_words(blacklist)
    listed = small_side(words, max_words)
    hits = (line_tokens(lines).join(listed, "word", "left_semi")
            .groupBy("word").agg(F.count(F.lit(1)).alias("dropped")))
    return (words.join(hits, "word", "left")
            .select("word", F.coalesce(F.col("dropped"), F.lit(0)).cast(T.LongType()).alias("dropped")))


def dropped_tokens_by_source_day(lines: DataFrame, blacklist: Sequence[str] = DEFAULT_BLACKLIST) -> DataFrame:
    """Lines, tokens and blacklisted tokens per text source and UTC day."""
    toks = tokens(F.col("text"))
    per_line = lines.select("source", F.to_date("received_at").alias("day"),
                            F.size(toks).alias("_all"),
                            count_listed(toks, tuple(blacklist)).alias("_dropped"))
    grouped = per_line.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_all").cast(T.LongType()).alias("tokens"),
        F.sum("_dropped").cast(T.LongType()).alias("dropped"))
    return grouped.withColumn(
        "dropped_share", F.try_divide(F.col("dropped").cast(T.DoubleType()), F.col("tokens")))
