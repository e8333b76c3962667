"""Prepare a text corpus for training: keep known languages, drop repeats, mask secrets, pack.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)`` and
returns a DataFrame; all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import language, near_duplicates, packing, repeated_lines, secret_scan
from ordertally.llm.queries import table, tokenizer_file
from ordertally.llm.saved import saved, workspace
from ordertally.llm.split import split_by_ids

#: Bytes of text that are encoded together; few, since executors still hold memory of the stages before.
PACKING_BLOCK = 4_000_000


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _nested(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the other columns as one, ``row``, so that none is taken for a column that a stage adds."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("row"))


def _flat(nested: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that went into :func:`_nested`."""
    return nested.select([F.col("text" if c == "text" else f"row.`{c}`") for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents whose language can't be told; without a known language to learn from, all stay."""
    dictionaries = language.learn(docs.select("text", "lang"))
    if not dictionaries:
        return docs
    told = language.identify(_nested(docs).withColumn("whole", F.col("text")), dictionaries)
    return _flat(told.filter("NOT rejected").withColumnRenamed("whole", "text"), docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete runs of lines that an earlier document has, and documents of which nothing is left."""
    shortened = repeated_lines.drop_repeated_lines(_nested(docs))
    return _with_lengths(_flat(shortened.filter("deleted_lines = 0 OR text != ''"), docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A row that is there several times, with one id and text, stays once.
    """
    found = saved(near_duplicates.near_duplicates(docs), "near_duplicates")
    dropped = found.filter("doc_id != component_id").select("doc_id").distinct()
    repeated = found.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    concerned, others = split_by_ids(docs, dropped.union(repeated))
    kept = concerned.join(dropped, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])
    return others.union(kept.dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mask."""
    return _with_lengths(secret_scan.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training windows."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), block_bytes=PACKING_BLOCK)


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each on what the one before wrote."""
    docs = table(spark, root, "documents")
    *early, (name, prepare), (_, finish) = STAGES
    with workspace(spark, "corpus_stages") as save:
        for _, stage in early:
            docs = save(stage(spark, docs, root))
        docs = saved(prepare(spark, docs, root), name)
    return finish(spark, docs, root)
