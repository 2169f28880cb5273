"""Physical plans: one JSON parse, no Python, no shuffle for decoding; pushed-down scans."""

from __future__ import annotations

import os

from tallyflow.operators.decode import decode_transactions
from tallyflow.plans import batch
from tallyflow.sources.archive import read_archive


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_parses_once_without_python_or_shuffle(spark, small):
    df = decode_transactions(read_archive(spark, os.path.join(small, "topic_archive.parquet"), "transaction"))
    plan = plan_text(df)
    assert plan.count("from_json") == 1
    # Small archives may be spread round-robin over task slots; decoding adds no keyed shuffle.
    assert "hashpartitioning" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_topic_filter_reaches_the_scan(spark, small):
    df = read_archive(spark, os.path.join(small, "topic_archive.parquet"), "transaction").select("offset")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transaction)]" in plan
    assert "ReadSchema: struct<topic:string,offset:bigint>" in plan


def test_offset_ranges_are_pushed_down(spark, small):
    df = batch.offset_range_backfill(spark, small, ranges={0: (420, 500), 3: (800, 900)})
    plan = plan_text(df)
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(partition,0)" in pushed and "GreaterThanOrEqual" in pushed


def test_validation_shuffles_only_message_key_and_outcome(spark, small):
    plan = plan_text(batch.transaction_validation(spark, small))
    assert plan.count("Exchange hashpartitioning") == 1
