"""The operators applied to whole tables with production settings.

Every query takes ``(spark, root)`` and returns a DataFrame.  Tokenizer files
are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.llm import (fill_in_middle, language, merge_replay, near_duplicates, packing, piece_counts, quality,
                            repeated_lines, secret_scan, spot_signatures, toxicity, vector_codes, vector_search)
from ordertally.llm.language import held_out
from ordertally.operators.joins import small_side

#: Longest text, in tokens, that is taken whole.
TOKEN_LIMIT = 4_096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into windows of up to 1,024 tokens, with a checksum of their ids."""
    packed = packing.pack(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang")
    dictionaries = language.learn(documents.filter(~held_out(F.col("doc_id"))))
    held = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return language.identify(held, dictionaries)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = merge_replay.encode(table(spark, root, "documents"), ranks, decoded=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of 4,096 tokens."""
    documents = table(spark, root, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    counted = piece_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier place already has."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(documents)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles; one document of each is kept."""
    found = near_duplicates.near_duplicates(table(spark, root, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of two thirds of them."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    machine = quality.learn(documents, labels)
    scored = quality.score(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), machine)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every long token found in the documents, and whether it is a secret; the token itself only as a digest."""
    found = secret_scan.scan(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.sha2("found", 256).alias("found_sha256"), F.length("found").alias("length"),
                        "probability", "secret")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a version whose last third is taken from the next document.

    ``near_edited`` and ``near_next`` tell how alike the fingerprint is to that
    of the edited version and of the next document, by descending id.
    """
    marked = spot_signatures.with_next(spot_signatures.fingerprints(table(spark, root, "documents")),
                                       ["text", "signatures"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = marked.withColumn("edited", F.concat(
        F.expr("left(text, length(text) - int(floor(length(text) / 3)))"), F.substring("next_text", F.lit(1), third)))
    compared = edited.withColumn("edited_signatures", spot_signatures.signature_set(F.col("edited")))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.as_text(F.col("signatures")).alias("fingerprint"),
        spot_signatures.as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spot_signatures.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def middle_last_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut in three with the middle put last, and the text restored from that, as digests."""
    cut = fill_in_middle.rearrange(table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of two thirds of them."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").filter(~held_out(F.col("doc_id")))
    model = toxicity.learn(documents, labels)
    scored = toxicity.score(documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of eight parts for every embedding, its error, and the error of all embeddings with the same label."""
    vectors = table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn(vectors)
    codes = vector_codes.encode(vectors, books)
    errors = small_side(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), 100_000)
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")))
