"""Word blacklist filtering on hand-made lines."""

from ordertally.operators import words as W


def lines(spark, texts):
    return spark.createDataFrame(
        [(i, None, "chat", t) for i, t in enumerate(texts)],
        "line_id bigint, received_at timestamp, source string, text string")


def test_drop_and_count(spark):
    df = lines(spark, ["a b c d", "A a  ab", "d c.", None, " \t\r\n ", "x　a a"])
    kept = [(r["line_id"], r["pos"], r["word"]) for r in W.drop_blacklisted_words(df).orderBy("line_id", "pos").collect()]
    assert kept == [(0, 3, "d"), (1, 0, "A"), (1, 2, "ab"), (2, 0, "d"), (2, 1, "c."), (5, 0, "x　a")]
    counts = W.count_blacklisted_words(df).first()
    assert (counts["dropped"], counts["kept"]) == (5, len(kept))
    by_word = {r["word"]: r["dropped"] for r in W.blacklisted_counts_by_word(df).collect()}
    assert by_word == {"a": 3, "b": 1, "c": 1}


def test_table_blacklist(spark):
    df = lines(spark, ["spam C c spam ", "c"])
    listed = spark.createDataFrame([("spam",), ("spam ",), ("C",), ("C",)], "word string")
    kept = [(r["line_id"], r["pos"], r["word"]) for r in W.table_blacklist_filter(df, listed).orderBy("line_id", "pos").collect()]
    assert kept == [(0, 2, "c"), (1, 0, "c")]
    counts = {r["word"]: r["dropped"] for r in W.table_blacklist_counts(df, listed).collect()}
    assert counts == {"spam": 2, "spam ": 0, "C": 1}


def test_source_day_share(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 9, 1, 23), "chat", "a x"), (2, dt.datetime(2025, 9, 1, 1), "chat", None)],
        "line_id bigint, received_at timestamp, source string, text string")
    r = W.dropped_tokens_by_source_day(df).first()
    assert (r["lines"], r["tokens"], r["dropped"], r["dropped_share"]) == (2, 2, 1, 0.5)
    empty = W.dropped_tokens_by_source_day(df.filter("text is null")).first()
    assert empty["dropped_share"] is None


def test_documents_token_totals(spark, data_dir):
    from ordertally.plans.words import documents_blacklist_counts

    r = documents_blacklist_counts(spark, f"{data_dir}/sf0.01").first()
    assert (r["kept"], r["dropped"]) == (387_371, 2_800)
