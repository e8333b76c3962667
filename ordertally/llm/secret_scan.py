"""Secrets in texts: a broad search, and a random forest that removes its false positives.

The search takes every long token of letters and digits, and every value that is
assigned to the name of a credential, whatever it looks like.  The forest judges a
finding by its length, the changes between kinds of characters, the share of it
that a dictionary covers, whether it is part of a path, and the words before it.
It learns from labelled findings; :func:`label_findings` labels the clear ones
by rule, and the forest carries that over to the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm.common_words import COMMON_WORDS
from ordertally.llm.saved import saved
from ordertally.llm.split import split_by_ids

#: Labelled findings that the forest learns from, at most.
SAMPLE = 20_000
TREES, DEPTH, SEED = 20, 6, 11

#: Characters before a token that count as its neighbourhood.
BEFORE = 32
_BEFORE = rf"(?<=((?s:\A.{{0,{BEFORE - 1}}}|.{{{BEFORE}}})))"
#: A token of 16 characters or more with a digit; this and the next pattern give what is before it, and the token.
_TOKEN = rf"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*+[0-9])(?=[A-Za-z0-9+/_\-]{{16}}){_BEFORE}([A-Za-z0-9+/_\-]++={{0,2}})"
# The name of a credential up to the sign that assigns a value; "tokens", "tokenizer" and "author" are none.
_NAMED = (r"(?i:token(?!s|i[sz])|secret|passw|passphrase|pwd|api.?key|access.?key|auth(?!or(?!i[sz]))|credential|bearer|"
          r"private.?key)[\w.\-]{0,16}[\\\"'`\])]{0,3}[ \t]{0,8}(?::=|=>|==|[:=])")
_SCHEME = r"(?:(?i:bearer|basic|token)[ \t]+)?+"
#: A value assigned to such a name: all between quotes, or up to white space without closing punctuation.
_VALUE = (rf"(?::=|=>|==|[:=])(?<={_NAMED})[ \t]*+{_SCHEME}[\"'`]?+{_BEFORE}("
          r"(?<=\")(?!\")[^\n]+?(?<!\\)(?=\")|(?<=')(?!')[^\n]+?(?<!\\)(?=')|(?<=`)[^`\n]+(?=`)|"
          r"[^\s\"'`][^\s\"'`]*(?<![,;.)\]}>\\]))")
# Values that stand for a secret or for none: variables, calls, types and the like.  Common words count as such too.
_PLACEHOLDER = (r"^(?:\$\{.*|\$[A-Z_]+|\{\{.*|<.*|%\w?|\*+|[\w.]+[(\[].*|(?i:none|null|nil|undefined|true|false|yes|no|str|string|"
                r"text|bool|int|optional|required|empty|hidden|redacted|changeme|\[?secret\]?|x{3,}|your.*))$")
# A single word without quotes is a password only after a name that says so.
_PLAIN_WORD, _PASSWORD = r"^(\p{Ll}+|\p{Lu}\p{Ll}*)$", r"(?i)(passw|passphrase|pwd)"
_CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|auth|credential|bearer|private)"
_HARMLESS = r"(?i)(sha\d*|md5|commit|hash|digest|checksum|uuid|isbn|order|card|phone|example|version)\W*$"
_ASSIGNED = r"[=:]\W*$"
# Words that often make up long identifiers which are no secrets.
_DICTIONARY = (r"(?i)(the|and|tion|ing|for|with|from|test|example|sample|data|file|image|page|index|user|name|value|"
               r"item|date|time|version|http|www|com|html|config|default|system|service|class|type|list|get|set)")

FEATURES = ["length", "digits", "upper", "hexadecimal", "changes", "variety", "dictionary", "path",
            "credential", "harmless", "assigned", "quoted", "named", "placeholder"]


def findings(documents: DataFrame) -> DataFrame:
    """Every place of a long token with a digit or of a credential's value.

    Returns ``doc_id``, ``version`` (a hash of the text), ``row`` (a number per
    row of ``documents``), ``before`` and ``found``.  Places of a token with the
    same words before them are one.
    """
    def places(pattern: str) -> Column:
        before, found = (F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for group in (1, 2))
        return F.zip_with(before, found, lambda b, f: F.struct(b.alias("before"), f.alias("found")))

    found = F.array_distinct(F.concat(places(_TOKEN), places(_VALUE)))
    # Rows are numbered in a step of their own, or each finding would get a number.
    return (documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
            .select("doc_id", F.xxhash64("text").alias("version"), "row", F.explode(found).alias("of"))
            .select("doc_id", "version", "row", "of.*"))


def with_features(found: DataFrame) -> DataFrame:
    """Add one number per name in ``FEATURES``."""
    token, before, size = F.col("found"), F.col("before"), F.length("found")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(token, pattern, "")) / size

    kinds = reduce(lambda text, step: F.regexp_replace(text, *step),
                   [("[a-z]+", "a"), ("[A-Z]+", "b"), ("[0-9]+", "0"), ("[^ab0]+", "-")], token)
    return found.withColumns({
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "hexadecimal": share("[0-9a-fA-F]"),
        "changes": (F.length(kinds) - 1) / size,
        "variety": F.size(F.array_distinct(F.split(token, ""))) / size,
        "dictionary": share(_DICTIONARY),
        "path": (token.contains("/") | before.rlike(r"[/.\\]$")).cast("double"),
        "credential": before.rlike(_CREDENTIAL).cast("double"),
        "harmless": before.rlike(_HARMLESS).cast("double"),
        "assigned": before.rlike(_ASSIGNED).cast("double"),
        "quoted": before.rlike("[\"'`]$").cast("double"),
        "named": before.rlike(rf"{_NAMED}[ \t]*{_SCHEME}[\"'`]?$").cast("double"),
        "placeholder": (token.rlike(_PLACEHOLDER) | F.lower(token).isin(COMMON_WORDS)
                        | token.rlike(_PLAIN_WORD) & ~before.rlike("[\"'`]$") & ~before.rlike(_PASSWORD)).cast("double")})


def label_findings(found: DataFrame) -> DataFrame:
    """The clear cases among findings with features, with ``label`` 1 for a secret and 0 for none.

    What is assigned to the name of a credential is a secret, unless it is a
    placeholder; so is a mixed token close after such a name.  Plain
    numbers, tokens made of dictionary words and those that the text calls a
    checksum or the like are none.  All others are left out.
    """
    mixed = (F.col("credential") + F.col("assigned") == 2) & F.col("digits").between(0.05, 0.95) & (F.col("dictionary") < 0.3)
    secret = (F.col("placeholder") == 0) & ((F.col("named") == 1) | mixed)
    harmless = (F.col("placeholder") == 1) | (F.col("credential") == 0) & ((F.col("digits") > 0.95) | (F.col("dictionary") > 0.5) | (F.col("harmless") == 1))
    return found.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).filter("label IS NOT NULL")


def basic_findings(spark: SparkSession) -> DataFrame:
    """A few made-up findings of both kinds, so that a forest can be grown from any corpus."""
    number = F.col("id").cast("string")
    digest = F.sha1(number.cast("binary"))
    return (spark.range(0, 64, numPartitions=1).select(F.explode(F.array(
        F.struct(F.lit('token = "').alias("before"), digest.alias("found")),
        F.struct(F.lit("api_key: ").alias("before"), F.base64(F.unhex(digest)).alias("found")),
        F.struct(F.lit('password = "').alias("before"), F.concat(F.substring(F.base64(F.unhex(digest)), 1, 8), F.lit("&")).alias("found")),
        F.struct(F.lit("pwd=").alias("before"), F.translate(F.substring(digest, 1, 10), "0123456789", "ghijklmnop").alias("found")),
        F.struct(F.lit("password: ").alias("before"), F.concat(F.lit("your_password_"), number).alias("found")),
        F.struct(F.lit("commit ").alias("before"), digest.alias("found")),
        F.struct(F.lit("call ").alias("before"), F.lpad(F.abs(F.xxhash64("id")).cast("string"), 16, "7").alias("found")),
        F.struct(F.lit("see /").alias("before"), F.concat(F.lit("images/default-page-"), number).alias("found"))))
        .alias("of")).select("of.*"))


def learn(labelled: DataFrame, sample: int = SAMPLE) -> RandomForestClassificationModel:
    """Grow a forest from labelled findings with features, at most ``sample`` with the smallest hashes."""
    spark = labelled.sparkSession
    columns = [*FEATURES, "label"]
    basic = label_findings(with_features(basic_findings(spark))).select(columns)
    chosen = labelled.orderBy(F.xxhash64("before", "found"), "found").limit(sample).select(columns).union(basic)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen)
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(assembled)


def judged(found: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """Add ``probability``, from 0 to 1, that a finding is a secret, and ``secret`` where it is over one half."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
    return (forest.transform(assembled).drop("features", "rawPrediction", "prediction")
            .withColumn("probability", vector_to_array("probability")[1])
            .withColumn("secret", F.col("probability") > 0.5))


def scan(documents: DataFrame) -> DataFrame:
    """All findings of a corpus, judged by a forest that learnt from its clear cases.

    Returns ``doc_id``, ``version``, ``before``, ``found``, ``probability`` and
    ``secret``.  A token that a text repeats is one finding, judged by the place
    where it looks most like a secret.  Null and empty texts have no findings;
    repeated rows repeat theirs.
    """
    found = saved(with_features(findings(documents)), "secret_findings")
    places = judged(found, learn(label_findings(found)))
    worst = F.max(F.struct("probability", "before", "secret")).alias("worst")
    return (places.groupBy("doc_id", "version", "row", "found").agg(worst)
            .select("doc_id", "version", "worst.before", "found", "worst.probability", "worst.secret"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by a mask; all rows and columns stay.

    A secret is masked at all its places, also within longer words.  One of under 16
    characters, which may be a word of its own, is masked only where it is the
    value of a credential.
    """
    secrets = (scan(documents).filter("secret").groupBy("doc_id", "version")
               .agg(F.sort_array(F.collect_set(F.struct(F.length("found").alias("length"), "found")), asc=False).alias("secrets")))
    secrets = saved(secrets, "secrets")
    written = mask.replace("\\", r"\\").replace("$", r"\$")

    def without(text: Column, secret: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(secret["found"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        value = F.concat(F.lit(rf"({_NAMED}[ \t]*+{_SCHEME}[\"'`]?+)"), literal, F.lit(r"(?![\p{L}\p{N}])"))
        return F.when(secret["length"] < 16, F.regexp_replace(text, value, F.lit("$1" + written))).otherwise(
            F.replace(text, secret["found"], F.lit(mask)))

    # The longest first, since one secret may hold another.
    masked = F.aggregate("found.secrets", F.col("of.text"), without)
    text = F.when(F.col("found.secrets").isNull(), F.col("of.text")).otherwise(masked).alias("text")
    same = (F.col("of.doc_id") == F.col("found.doc_id")) & (F.xxhash64("of.text") == F.col("found.version"))
    concerned, others = split_by_ids(documents, secrets)
    return others.union(concerned.alias("of").join(secrets.alias("found"), same, "left")
                        .select(*[text if c == "text" else F.col(f"of.`{c}`") for c in documents.columns]))
