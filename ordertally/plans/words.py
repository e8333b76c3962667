"""Word blacklist queries over ``text_lines``, ``word_blacklist`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators import words as W
from ordertally.sources.tables import documents, text_lines, word_blacklist


def drop_blacklisted_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the text lines without the default blacklist words."""
    return W.drop_blacklisted_words(text_lines(spark, root, heavy_rows=True))


def count_blacklisted_words(spark: SparkSession, root: str) -> DataFrame:
    """Removed and kept token counts for the default blacklist."""
    return W.count_blacklisted_words(text_lines(spark, root, heavy_rows=True))


def blacklisted_counts_by_word(spark: SparkSession, root: str) -> DataFrame:
    """How often each default blacklist word was removed."""
    return W.blacklisted_counts_by_word(text_lines(spark, root, heavy_rows=True))


def table_blacklist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of the text lines without the words listed in the blacklist table."""
    return W.table_blacklist_filter(text_lines(spark, root, heavy_rows=True), word_blacklist(spark, root))


def table_blacklist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Removed tokens per entry of the blacklist table."""
    return W.table_blacklist_counts(text_lines(spark, root, heavy_rows=True), word_blacklist(spark, root))


def dropped_tokens_by_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and removed tokens per text source and day."""
    return W.dropped_tokens_by_source_day(text_lines(spark, root, heavy_rows=True))


def documents_blacklist_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept and removed tokens of the default blacklist over whole documents."""
    docs = documents(spark, root, heavy_rows=True).select(F.col("doc_id").alias("line_id"), "text")
    return W.count_blacklisted_words(docs)


# Reference SQL (DuckDB): tokens from a regex split, empty tokens dropped.
_TOKENS_SQL = r"""
WITH toks AS (
  SELECT line_id, source, received_at, text,
         list_filter(regexp_split_to_array(COALESCE(text, ''), '[ \t\r\n]+'), lambda x: x <> '') AS t
  FROM text_lines
), flat AS (
  SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word FROM toks
)
"""

DROP_BLACKLISTED_WORDS_SQL = _TOKENS_SQL + "SELECT line_id, pos, word FROM flat WHERE word NOT IN ('a', 'b', 'c')"

COUNT_BLACKLISTED_WORDS_SQL = _TOKENS_SQL + """
SELECT CAST(count(*) FILTER (WHERE word IN ('a', 'b', 'c')) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE word NOT IN ('a', 'b', 'c')) AS BIGINT) AS kept FROM flat
"""

BLACKLISTED_COUNTS_BY_WORD_SQL = _TOKENS_SQL + """
SELECT w.word, CAST(count(f.word) AS BIGINT) AS dropped
FROM (VALUES ('a'), ('b'), ('c')) w(word) LEFT JOIN flat f ON f.word = w.word GROUP BY w.word
"""

TABLE_BLACKLIST_FILTER_SQL = _TOKENS_SQL + """
SELECT line_id, pos, word FROM flat WHERE word NOT IN (SELECT word FROM word_blacklist WHERE word IS NOT NULL)
"""

TABLE_BLACKLIST_COUNTS_SQL = _TOKENS_SQL + """
SELECT w.word, CAST(count(f.word) AS BIGINT) AS dropped
FROM (SELECT DISTINCT word FROM word_blacklist WHERE word IS NOT NULL) w
LEFT JOIN flat f ON f.word = w.word GROUP BY w.word
"""

DROPPED_TOKENS_BY_SOURCE_DAY_SQL = _TOKENS_SQL + """
SELECT source, CAST(received_at AS DATE) AS day, count(*) AS lines,
       CAST(sum(len(t)) AS BIGINT) AS tokens,
       CAST(sum(len(list_filter(t, lambda x: x IN ('a', 'b', 'c')))) AS BIGINT) AS dropped,
       CASE WHEN sum(len(t)) > 0
            THEN sum(len(list_filter(t, lambda x: x IN ('a', 'b', 'c')))) / sum(len(t)) END AS dropped_share
FROM toks GROUP BY 1, 2
"""

DOCUMENTS_BLACKLIST_COUNTS_SQL = r"""
WITH toks AS (
  SELECT list_filter(regexp_split_to_array(COALESCE(text, ''), '[ \t\r\n]+'), lambda x: x <> '') AS t
  FROM documents)
SELECT CAST(sum(len(list_filter(t, lambda x: x IN ('a', 'b', 'c')))) AS BIGINT) AS dropped,
       CAST(sum(len(list_filter(t, lambda x: x NOT IN ('a', 'b', 'c')))) AS BIGINT) AS kept
FROM toks
"""

FILTERED_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT word, count(*) AS count FROM flat WHERE word NOT IN ('a', 'b', 'c') GROUP BY word
"""
