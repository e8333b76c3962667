"""Document fingerprints from chains of content words that follow common words.

Running text is full of function words; menus, tables and boilerplate are not.
Wherever a content word directly follows a common word, that spot gives a
signature: the common word, the content word and the next content word.  Where
no common word comes for a while, as in a table, content words pair up without
one, so that such texts can be compared too.  The set of all signatures is the fingerprint, and fingerprints are compared by
Jaccard similarity.  :func:`pairs_alike` searches a whole corpus for similar
ones; it only compares sets of similar length that share a rare signature.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.common_words import COMMON_WORDS
from ordertally.llm.saved import saved

#: Content words in a row after which the next needs no common word before it.
BARE = 4
#: Documents per bucket of neighbouring ids, on average.
BUCKET = 512


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _chains(words: Column) -> Column:
    """Signatures of an array of words."""
    tagged = F.transform(words, lambda word: F.struct(word.alias("word"), word.isin(COMMON_WORDS).alias("common")))

    def places(tags: Column) -> Column:
        return F.filter(F.transform(tags, lambda x, i: F.when(~x["common"] & (x["word"] != ""), i)),
                        lambda i: i.isNotNull())

    def signatures(tags: Column, content: Column) -> Column:
        def signature(i: Column, k: Column) -> Column:
            word, follower = F.get(tags, i)["word"], F.get(tags, F.get(content, k + 1))["word"]
            before = F.get(tags, i - 1)
            bare = F.coalesce(F.get(content, k - BARE) == i - BARE, i == k)
            return (F.when(before["common"], F.hash(before["word"], word, follower))
                    .when(bare, F.hash(word, follower)))
        return F.filter(F.transform(content, signature), lambda x: x.isNotNull())

    return _let(tagged, lambda tags: _let(places(tags), lambda content: signatures(tags, content)))


def signature_set(text: Column) -> Column:
    """Sorted distinct signatures of a whole text, as integers.

    A text without content words has one signature, of all of it.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_sort(_let(F.array_distinct(_let(words, _chains)),
                             lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(text)))))


def as_text(signatures: Column) -> Column:
    """A fingerprint as words of eight hexadecimal digits."""
    return F.array_join(F.transform(signatures, lambda x: F.lower(F.right(F.concat(F.lit("0000000"), F.hex(x)), F.lit(8)))), " ")


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets; 0 without a comparison if their sizes rule out ``at_least``."""
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    exact = _let(F.size(F.array_intersect(left, right)), lambda common: common / (F.size(left) + F.size(right) - common))
    return F.when(small >= large * at_least, exact).otherwise(0.0)


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by descending ``doc_id``; the first follows the last.

    Ids are cut into buckets of about ``BUCKET`` documents.  Each bucket also
    gets the head of the one below as its last row, so a row finds its successor
    in its own bucket.  Only the list of bucket numbers is ordered in one place.
    Rows of one id follow each other by a hash of their text.
    """
    low, high, total = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, (high - low + 1) * BUCKET // total) if total else 1
    rows = documents.withColumns({"_bucket": F.floor((F.col("doc_id") - F.lit(low)) / width).cast("long"),
                                  "_order": F.xxhash64("text"), "_guest": F.lit(False)})
    place = F.struct("doc_id", "_order")
    heads = rows.groupBy("_bucket").agg(F.max_by(F.struct(*documents.columns), place).alias("head"))
    below = Window.orderBy(F.desc("_bucket"))
    numbers = rows.select("_bucket").distinct()
    successor = numbers.withColumn("_next", F.coalesce(
        F.lead("_bucket").over(below), F.first("_bucket").over(below)))
    guests = (successor.join(heads.withColumnRenamed("_bucket", "_next"), "_next")
              .select("head.*", "_bucket", F.lit(0).cast("long").alias("_order"), F.lit(True).alias("_guest")))
    bucket = Window.partitionBy("_bucket").orderBy("_guest", F.desc("doc_id"), F.desc("_order"))
    return (rows.unionByName(guests).withColumns({f"next_{c}": F.lead(c).over(bucket) for c in columns})
            .filter(~F.col("_guest")).drop("_bucket", "_order", "_guest"))


def fingerprints(documents: DataFrame) -> DataFrame:
    """Add ``signatures``, the fingerprint of the whole ``text``, to ``doc_id`` and ``text``.

    A null text counts as empty; equal texts have equal fingerprints.  Other columns are dropped.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.withColumn("signatures", signature_set(F.col("text")))


def pairs_alike(fingerprinted: DataFrame, at_least: float = 0.5) -> DataFrame:
    """All pairs of documents whose ``signatures`` have a likeness of ``at_least``, which is over 0 and up to 1.

    Returns ``doc_id``, ``like_id`` and ``likeness``.  Documents with equal
    fingerprints are paired with the one of the smallest id, and only that one
    is paired with others.

    Two sets that are alike share one of their rarest signatures, if each gives
    as many as it may lack in the other, and one more.  Set lengths are cut into
    bands so wide that the partners of a set lie in its own band or the next.
    """
    margin = 1e-9  # keeps rounding from losing pairs that just reach the threshold
    band = F.floor(F.log(F.col("size").cast("double")) / (margin - math.log(at_least) * (1 + margin)))
    sets = saved(fingerprinted.groupBy("signatures").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
                 .withColumn("key", F.monotonically_increasing_id()), "fingerprints")
    members = sets.select("key", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    frequency = members.groupBy("signature").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("key").orderBy("n", "signature")
    given = F.col("size") - F.ceil(F.col("size") * at_least - margin) + 1
    rare = (members.join(frequency, "signature").withColumn("place", F.row_number().over(rarest))
            .filter((F.col("place") <= given) & (F.col("n") > 1)).select("signature", "key", "size", band.alias("band")))

    larger = rare.select("signature", F.col("key").alias("key2"), F.col("size").alias("size2"),
                         F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"))
    candidates = (rare.join(larger, ["signature", "band"])
                  .filter((F.struct("size", "key") < F.struct("size2", "key2")) & (F.col("size") >= F.col("size2") * at_least - margin))
                  .select("key", "key2").distinct())
    second = sets.select(F.col("key").alias("key2"), F.col("id").alias("id2"), F.col("signatures").alias("signatures2"))
    found = (candidates.join(sets, "key").join(second, "key2")
             .select(F.least("id", "id2").alias("doc_id"), F.greatest("id", "id2").alias("like_id"),
                     likeness(F.col("signatures"), F.col("signatures2"), at_least - margin).alias("likeness"))
             .filter(F.col("likeness") >= at_least))
    copies = (fingerprinted.select("doc_id", "signatures").join(sets.filter("copies > 1").select("signatures", "id"), "signatures")
              .filter("doc_id != id").select(F.col("id").alias("doc_id"), F.col("doc_id").alias("like_id"), F.lit(1.0).alias("likeness")))
    return found.union(copies)
