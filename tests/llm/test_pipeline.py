"""The corpus pipeline from raw documents to packed windows, and its stages one by one."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordertally.llm.split import split_by_ids
from tests.llm.samples import prose

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def corpus(spark, folder, texts, lang="xx"):
    rows = [(i, text, lang, len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_keeps_what_is_new(spark, scratch):
    story, passage = prose(1, 200).split(), prose(2, 60)
    texts = [" ".join(story), " ".join([*story[:-1], "end"]), f"{passage}\n{prose(3, 80)}", f"{passage}\n{prose(4, 80)}",
             None, "", "12 34"]
    docs = corpus(spark, scratch, texts)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).persist()
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"]
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(kept[0]) == {0, 1, 2, 3}
    assert kept[1] == {0: texts[0], 1: texts[1], 2: texts[2], 3: prose(4, 80)}
    assert set(kept[2]) == {0, 2, 3} and kept[3] == kept[2]
    assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())

    packed = corpus_pipeline.run(spark, scratch).collect()
    placed = {}
    for row in packed:
        placed[row["doc_id"]] = placed.get(row["doc_id"], 0) + row["length"]
    assert placed == {row["doc_id"]: row["doc_tokens"] for row in packed} and set(placed) == {0, 2, 3}


def test_without_languages_or_documents(spark, scratch):
    docs = corpus(spark, scratch, [prose(1, 30), prose(2, 30)], None)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == {0, 1}
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_columns_of_any_name_and_repeated_rows_pass(spark, scratch):
    passage = prose(2, 60)
    texts = [prose(1, 90), f"{passage}\n{prose(3, 80)}", f"{passage}\n{prose(4, 80)}", prose(1, 90)]
    names = ["score", "lang_pred", "rejected", "deleted_lines", "_doc_id", "_version", "version", "found", "row", "whole", "of", "a.b"]
    docs = corpus(spark, scratch, texts).select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    docs = docs.union(docs.filter("doc_id = 1"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch).persist()
        assert docs.columns == columns
    rows = docs.collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 2]
    assert all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in names)


def shuffled_bytes(node):
    """Bytes that the shuffles of a plan wrote when it ran."""
    kind = node.getClass().getSimpleName()
    if kind == "ShuffleExchangeExec":
        own, below = node.metrics().apply("dataSize").value(), node.children()
    elif kind == "AdaptiveSparkPlanExec":
        return shuffled_bytes(node.executedPlan())
    else:
        own, below = 0, node.children()
    if kind.endswith("QueryStageExec"):
        return shuffled_bytes(node.plan())
    return own + sum(shuffled_bytes(below.apply(i)) for i in range(below.size()))


@pytest.mark.parametrize("stage, changed", [(corpus_pipeline.drop_repeated_passages, 1),
                                            (corpus_pipeline.keep_one_of_near_duplicates, 3),
                                            (corpus_pipeline.mask_secrets, 4)])
def test_texts_that_stay_as_they_are_are_not_shuffled(spark, scratch, stage, changed):
    passage, story = prose(2, 60), prose(5, 100)
    # The password is made up for the test.
    texts = [f"{passage}\n{prose(3, 80)}", f"{passage}\n{prose(4, 80)}", story, f"{story} end", 'password = "k3&vR9!xQ2"']
    docs = corpus(spark, scratch, [*texts, *[prose(seed, 4_000) for seed in range(10, 40)]])
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = stage(spark, docs, scratch)
        after = {r["doc_id"]: r["text"] for r in result.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {i for i in before if before[i] != after.get(i)} == {changed}
    assert 0 < shuffled_bytes(result._jdf.queryExecution().executedPlan()) < sum(map(len, before.values())) / 10


def test_split_by_ids_loses_no_row(spark):
    rows = spark.createDataFrame([(i, f"text {i}", "kept") for i in [*range(500), 7, None, None]], "doc_id int, bits string, `a.b` string")
    among, others = split_by_ids(rows, spark.createDataFrame([(i,) for i in [*range(0, 500, 7), 7, None]], "doc_id long"))
    assert among.columns == others.columns == rows.columns
    assert sorted(map(repr, among.union(others).collect())) == sorted(map(repr, rows.collect()))
    found = [r["doc_id"] for r in among.collect()]
    assert set(range(0, 500, 7)) <= set(found) and found.count(7) == 2 and len(found) < 80
