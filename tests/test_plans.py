"""Physical-plan checks: one JSON parse, pruned scans, no Python per row."""

import re

import pytest
from ordertally.plans import orders as PO
from ordertally.plans import topics as PT
from ordertally.plans import words as PW


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [PO.daily_stats, PO.multi_grain_stats, PO.sliding_window_stats,
                                   PT.reject_reason_summary,
                                   PW.count_blacklisted_words, PW.table_blacklist_filter])
def test_no_python_evaluation(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_daily_stats_parses_once_and_shuffles_once(spark, data_dir):
    df = PO.daily_stats(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert text.count("from_json(") == 1
    # one shuffle for the aggregation; a one-split sample adds one spreading shuffle
    assert text.count("Exchange hashpartitioning(day") == 1
    assert text.count("Exchange hashpartitioning") <= 2
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    columns = {field.split(":")[0] for field in read.split(",")}
    # the value, plus the row key when a one-split sample is spread over the cores
    assert "value" in columns and columns <= {"value", "topic", "partition", "offset"}


def test_counting_words_does_not_explode(spark, data_dir):
    text = plan_text(PW.count_blacklisted_words(spark, f"{data_dir}/sf0.001"))
    assert "Generate" not in text


def test_blacklist_table_is_broadcast(spark, data_dir):
    text = plan_text(PW.table_blacklist_filter(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
