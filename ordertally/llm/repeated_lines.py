"""Removal of line runs that an earlier place of the corpus already holds.

A document is a sequence of line ids.  Suffixes of these sequences are ranked
by distributed prefix doubling: suffixes that agree on their first 2^k lines
share a rank, and pairs of ranks 2^k lines apart give the ranks for 2^(k+1).
Suffixes of one rank are an interval of the suffix array with a common prefix
of that length.  Two overlapping ranks identify a run of any length, so the
shortest runs with enough words are grouped the same way.  Overlapping and
adjoining runs that recur make up the maximal repeated runs; all copies but the
first are deleted.

Only lines that occur more than once, in stretches long enough to matter, are
ranked, and doubling stops at the longest run that is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.saved import saved, workspace
from ordertally.llm.split import split_by_ids

#: Words that a repeated run must have to be deleted.
MIN_WORDS = 50


#: A line reaches to the next line that has a word, so blank lines belong to the one before.
LINE_BREAK = r"\n(?=[^\S\n]*\S)"
#: White space within a line that is more than one blank; single blanks are left alone, as they are most of all.
WIDE_SPACE = r"[^\S\n]{2,}|[^\S\n ]"


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line with a word: its number from 0, two hashes as its id, and its words.

    White space of any kind and width counts as one blank.
    """
    def described(text: Column) -> Column:
        return F.struct(F.xxhash64(text).alias("id"), F.hash(text).alias("id2"),
                        F.when(text != "", F.size(F.split(text, " "))).otherwise(0).alias("words"))

    # Trimmed in a pass of its own, since a lambda works out its expressions anew at each use.
    collapsed = F.regexp_replace("text", WIDE_SPACE, " ")
    trimmed = F.transform(F.split(collapsed, LINE_BREAK), lambda line: F.btrim(line, F.lit(" \n")))
    return (documents.select("doc_id", F.xxhash64("text").alias("version"),
                             F.posexplode(F.transform(trimmed, described)).alias("line", "of"))
            .select("doc_id", "version", "line", "of.*").filter("words > 0"))


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, in unbroken stretches of at least ``min_words`` words.

    ``place`` follows the order of the corpus.  ``ahead`` and ``behind`` count
    the lines of the shortest run with enough words that starts, or ends, at the
    line; null if the stretch ends before.
    """
    repeated = lines.groupBy("id", "id2").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    document = Window.partitionBy("doc_id", "version")
    stretch = Window.partitionBy("doc_id", "version", "stretch")
    active = (lines.join(repeated, ["id", "id2"]).dropDuplicates(["doc_id", "version", "line"])
              .withColumn("stretch", F.col("line") - F.row_number().over(document.orderBy("line")))
              .withColumn("end", F.sum("words").over(stretch.orderBy("line")))
              .withColumn("total", F.sum("words").over(stretch))
              .filter(F.col("total") >= min_words)
              .withColumn("start", F.col("end") - F.col("words")))
    reach = min_words - 1
    ahead = F.count("*").over(stretch.orderBy("start").rangeBetween(0, reach))
    behind = F.count("*").over(stretch.orderBy("end").rangeBetween(-reach, 0))
    return (active.withColumn("ahead", F.when(F.col("total") - F.col("start") >= min_words, ahead))
            .withColumn("behind", F.when(F.col("end") >= min_words, behind))
            .select("doc_id", "version", "line", "id", "id2", "ahead", "behind")
            .orderBy("doc_id", "version", "line").withColumn("place", F.monotonically_increasing_id()))


def _first_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``first``, the first place with the same keys; rows without a like are dropped."""
    groups = rows.groupBy(*keys).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    return rows.join(groups.filter("first < last").drop("last"), keys)


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that occurred before: ``doc_id``, ``version`` (a hash of the text), ``low`` and ``high``.

    Lines are counted from 0.  Every run has at least ``min_words`` words; runs
    may overlap.
    """
    with workspace(documents.sparkSession, "repeated_lines") as save:
        return saved(_found_runs(documents, min_words, save), "line_runs")


def _found_runs(documents: DataFrame, min_words: int, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The runs of :func:`repeated_runs`, from tables that ``save`` keeps until they are read."""
    places = save(_stretches(save(_lines(documents)), min_words))
    ahead = places.select("doc_id", "version", "line", F.col("ahead").alias("lines"))
    behind = places.select("doc_id", "version", F.expr("line - behind + 1").alias("line"), "behind")
    runs = ahead.union(behind).filter("lines IS NOT NULL").distinct()
    longest = places.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0

    ranked = _first_places(places.select("doc_id", "version", "line", "place", "id", "id2"), ["id", "id2"])
    length, found = 1, []
    while length <= max(1, longest):
        # Here a rank stands for `length` lines, and two of them for a run of up to twice as many.
        ranked = save(ranked.select("doc_id", "version", "line", "place", F.col("first").alias("rank")))
        ending = ranked.select("doc_id", "version", F.col("line").alias("second"), F.col("rank").alias("rank2"))
        spans = (runs.filter(F.col("lines").between(length, 2 * length - 1)).join(ranked, ["doc_id", "version", "line"])
                 .withColumn("second", F.col("line") + F.col("lines") - length)
                 .join(ending, ["doc_id", "version", "second"]))
        # Runs are few; written out, no length is planned together with all the others.
        found.append(save(_first_places(spans, ["rank", "rank2", "lines"]).filter("first < place")
                          .select("doc_id", "version", F.col("line").alias("low"),
                                  (F.col("line") + F.col("lines") - 1).alias("high"))))
        following = F.min("rank").over(Window.partitionBy("doc_id", "version").orderBy("line").rangeBetween(length, length))
        ranked = _first_places(ranked.withColumn("rank2", following).filter("rank2 IS NOT NULL"), ["rank", "rank2"]).drop("rank")
        length *= 2
    return reduce(DataFrame.union, found)


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every line that lies in a run of at least ``min_words`` words found earlier in the corpus.

    Documents are read in the order of ``doc_id``, and the first copy of a run
    stays.  All columns come back, with the shortened ``text`` and a new column
    ``deleted_lines`` (one of that name is replaced).  A document whose lines are
    all deleted has an empty text; null texts and texts without repeats stay
    as they are.  Repeated rows of one ``doc_id`` and text are no
    copies of each other.
    """
    document = Window.partitionBy("doc_id", "version").orderBy("low", "high")
    before = F.max("high").over(document.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeated_runs(documents, min_words)
    maximal = (runs.withColumn("run", F.when(F.col("low") <= before + 1, 0).otherwise(1))
               .withColumn("run", F.sum("run").over(document.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("doc_id", "version", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
               .groupBy("doc_id", "version").agg(F.collect_list(F.struct("low", "high")).alias("runs")))
    count = F.aggregate("found.runs", F.lit(0), lambda total, run: total + (run["high"] - run["low"] + 1).cast("int"))
    kept = F.filter(F.split("of.text", LINE_BREAK), lambda line, i: ~F.exists(
        "found.runs", lambda run: i.between(run["low"], run["high"])))
    text = F.when(F.col("found.runs").isNull(), F.col("of.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    same = (F.col("of.doc_id") == F.col("found.doc_id")) & (F.xxhash64("of.text") == F.col("found.version"))
    columns = [c for c in documents.columns if c != "deleted_lines"]
    concerned, others = split_by_ids(documents, runs)
    shortened = (concerned.alias("of").join(maximal.alias("found"), same, "left")
                 .select(*[text if c == "text" else F.col(f"of.`{c}`") for c in columns],
                         F.coalesce(count, F.lit(0)).alias("deleted_lines")))
    return others.select(*[F.col(f"`{c}`") for c in columns], F.lit(0).alias("deleted_lines")).union(shortened)
