"""Latest-delivery dedup, history upsert and corrections against plain Python."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from tallyflow.plans import batch
from tallyflow.schema import TRANSACTION_FIELDS


@pytest.mark.parametrize("which", ["small", "odd"])
def test_dedup_latest(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = bf.latest_by_id(bf.decoded_messages(folder))
    got = batch.transaction_dedup_latest(spark, folder).withColumn("ms", F.unix_millis("transactionDate")).collect()
    assert len(got) == len(expected)
    for r in got:
        rec, deliveries = expected[r.transactionId]
        assert (r.partition, r.offset, r.deliveries) == (rec["partition"], rec["offset"], deliveries)
        assert r.ms == rec["transactionDate"]
        for f in TRANSACTION_FIELDS:
            if f != "transactionDate":
                assert r[f] == rec[f], f


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_upsert_precedence(spark, request, which):
    folder = request.getfixturevalue(which)
    topic = bf.latest_by_id(bf.decoded_messages(folder))
    path = os.path.join(folder, "txn_history.parquet")
    hist = duckdb.sql(
        f"""SELECT transactionId, src_partition, src_offset FROM '{path}' WHERE transactionId IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY transactionId
                                       ORDER BY landed_at DESC, src_partition DESC, src_offset DESC) = 1"""
    ).fetchall()
    expected = {t: ("history", p, o) for t, p, o in hist}
    for tid, (rec, _) in topic.items():
        expected[tid] = ("topic", rec["partition"], rec["offset"])
    got = {r.transactionId: (r.origin, r.src_partition, r.src_offset) for r in batch.history_upsert(spark, folder).collect()}
    assert got == expected


def test_as_of_excludes_later_candidates(spark, small):
    early = batch.transactions_as_of(spark, small, as_of="2026-03-10 00:00:00+00:00")
    late = batch.history_upsert(spark, small)
    assert early.count() <= late.count()
    assert early.where(F.col("origin") == "topic").join(
        late.select("transactionId"), "transactionId", "left_anti"
    ).count() == 0


def test_history_dedup_keeps_one_row_per_message(spark, odd):
    df = batch.history_dedup(spark, odd)
    assert df.count() == df.select("src_topic", "src_partition", "src_offset").distinct().count()


def test_retry_report_counts(spark, small):
    decoded = bf.decoded_messages(small)
    by_id = {}
    for r in decoded:
        if r["transactionId"] is not None:
            by_id.setdefault(r["transactionId"], []).append(r)
    expected = {
        t: (len(rs), len({tuple(x[f] for f in bf.FIELDS) for x in rs}))
        for t, rs in by_id.items()
        if len(rs) >= 2
    }
    got = {r.transactionId: (r.deliveries, r.versions) for r in batch.retry_duplicate_report(spark, small).collect()}
    assert got == expected


def test_canonical_messages_decode_back_to_the_latest_records(spark, small):
    from tallyflow.operators.decode import parse_transactions

    clean = batch.canonical_topic_republish(spark, small)
    as_messages = clean.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit("transaction.clean").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
    )
    decoded = parse_transactions(as_messages)
    assert decoded.where(F.col("error").isNotNull() | F.col("null_record")).count() == 0
    back = decoded.select(*TRANSACTION_FIELDS)
    latest = batch.transaction_dedup_latest(spark, small).select(*TRANSACTION_FIELDS)
    assert back.exceptAll(latest).count() == 0 and latest.exceptAll(back).count() == 0
    assert clean.where(F.col("key") != F.get_json_object("value", "$.transactionId")).count() == 0


def test_landing_is_idempotent(spark, small, tmp_path):
    from tallyflow.operators.current import HISTORY_COLUMNS, append_new_history
    from tallyflow.plans import inputs

    target = str(tmp_path / "history")
    inputs.history(spark, small).select(*HISTORY_COLUMNS).write.parquet(target)
    before = spark.read.parquet(target).count()
    decoded = inputs.decoded(spark, small)
    first = append_new_history(decoded, target)
    landed = first.count()
    assert landed > 0
    assert spark.read.parquet(target).count() == before + landed
    second = append_new_history(decoded, target)
    assert second.count() == 0
    assert spark.read.parquet(target).count() == before + landed
