"""Rearranged texts against a plain rewrite, and the index of code points."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertally.llm import fill_in_middle as M
from tests.llm.samples import ODD_TEXTS, documents, prose


def expected(doc_id, text):
    """The same text cut and joined with Python's own strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    first, second, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or any(m in text for m in M.Markers()) or form % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:low], text[low:high], "<S>" + text[high:]
    if order % 100 < 20:
        return len(text), "spm", low, high - low, suffix + prefix + "<M>" + middle
    return len(text), "psm", low, high - low, prefix + suffix + "<M>" + middle


def test_texts_are_cut_at_code_points(spark):
    texts = [*ODD_TEXTS, "has <S> inside", "<P", "P>", "a<", *("é日🙂x<M" * i for i in range(60)), "ab🙂" * 40_000, prose(5, 3_000)]
    frame = documents(spark, texts).withColumn("form", F.lit("clash")).repartition(3)
    rows = (M.rearrange(frame).withColumn("restored", M.restore(F.col("output"), F.col("form"))).collect())
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "") and r["score"] == "kept"
    assert M.rearrange(frame.limit(0)).count() == 0
    nameless = documents(spark, ["abc"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert M.rearrange(nameless).first()["n"] == 3


@pytest.mark.parametrize("text", ["", "a", "é" * 5_000 + "a" * 5_000 + "🙂" * 3_000, "aé🙂" * 20_000, prose(1, 20_000)])
def test_index_is_exact(text):
    data = np.frombuffer(text.encode(), np.uint8)
    index = M.RankIndex(data)
    expected = np.cumsum([0] + [len(c.encode()) for c in text])
    assert np.array_equal(index.offsets(np.arange(len(text) + 1)), expected)
    line = np.searchsorted(index.first, np.arange(len(expected)), side="right") - 1
    predicted = index.bases[line] + index.slopes[line] * (np.arange(len(expected)) - index.first[line])
    assert np.abs(predicted - expected).max() <= M.ERROR
    assert len(index.first) < 20
