"""Physical plan checks: pushed filters, pruned scans, broadcasts, top-k and no Python in the hot path."""

import os

import pytest

from quarry.plans import calls, lottery, staff, words
from tests.conftest import plan_text


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_lottery_pushes_month_filter_into_scan(spark, root):
    plan = plan_text(lottery.lottery_multiplier_histogram(spark, root))
    assert "PushedFilters: [IsNotNull(batchNum), GreaterThanOrEqual(batchNum,201601), IsNotNull(carNum)]" in plan


def test_word_count_reads_only_the_line_column(spark, root):
    plan = plan_text(words.top_words(spark, root))
    assert "ReadSchema: struct<line:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_keywords_are_broadcast(spark, root):
    plan = plan_text(words.keyword_counts(spark, root))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_no_python_evaluation_outside_partition_operators(spark, root):
    for job in (calls.calls_per_location, calls.topic_partition_summary, words.top_clean_hashed_words,
                words.word_max_random_score, staff.salary_report_by_gender, calls.callees_per_caller):
        plan = plan_text(job(spark, root))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_message_dedup_shuffles_narrow_columns(spark, root):
    # an input already split over many tasks is decoded before the deduplication shuffle
    from quarry.operators import calls as ops
    messages = spark.read.parquet(os.path.join(root, "call_messages.parquet"))
    plan = plan_text(ops.calls_per_location(ops.unique_good_calls(messages)))
    blocks = [b for b in plan.split("\n\n") if "Exchange" in b and "hashpartitioning(topic" in b]
    assert blocks
    inputs = [line for line in blocks[0].splitlines() if line.startswith("Input")][0]
    assert "value#" not in inputs


def test_few_splits_are_spread_by_position_once(spark, root):
    plan = plan_text(calls.calls_per_location(spark, root), "simple")
    assert plan.count("Exchange hashpartitioning(topic") == 1


def test_message_json_parsed_once(spark, root):
    plan = plan_text(calls.calls_per_location(spark, root))
    assert plan.count("from_json(") == 1


def test_salary_report_deduplicates_before_shuffling(spark, root):
    plan = plan_text(staff.salary_report_by_gender(spark, root), "simple")
    # partial (map-side) aggregations over all columns of each side come before their exchanges
    assert "HashAggregate(keys=[id#" in plan and "HashAggregate(keys=[salary_id#" in plan
    assert plan.count("functions=[])") >= 4


def test_empty_token_count_reuses_the_word_count_shuffle(spark, root):
    df = words.top_words_with_empty_count(spark, root)
    df.collect()
    plan = plan_text(df)
    assert "ReusedExchange" in plan
