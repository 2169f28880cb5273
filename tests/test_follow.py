"""Tables that follow the purchase stream equal a batch run after every later batch, whatever it changes."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from compare import rows_of_spark
from tallyflow.operators.current import UPSERT_COLUMNS
from tallyflow.plans import batch, inputs
from tallyflow.schema import ENVELOPE
from tallyflow.sources.parts import PartTable
from tallyflow.streaming.follow import current_table, merge_with_news, merged_records, purchase_candidates

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def purchase(offset: int, number: int, customer: str | None, at: int, total: float = 5.0, sent: int = 0, product: str = "p1"):
    """A made-up purchase of ``at`` minutes after midnight, sent ``sent`` minutes after it."""
    value = {"transactionId": f"t{number}", "productId": product, "totalAmount": total, "currency": 978.0,
             "customerId": customer, "transactionDate": (T0 + dt.timedelta(minutes=at)).isoformat()}
    return None, json.dumps(value).encode(), "transaction", 0, offset, T0 + dt.timedelta(minutes=sent), 0


def view(offset: int, customer: str, at: int, product: str = "p1"):
    value = {"event": "view", "customerId": customer, "productId": product, "at": int((T0.timestamp() + at * 60) * 1000)}
    return None, json.dumps(value).encode(), "activity", 0, offset, T0, 0


DAY = 24 * 60
BATCHES = [
    [purchase(0, 0, "a", 10), purchase(1, 1, "a", 30), purchase(2, 2, "a", 50), purchase(3, 3, "b", 58), purchase(4, 4, None, 59),
     purchase(5, 5, "a", 2 * DAY), view(0, "a", 25), view(1, "b", 1)],
    # The latest purchase of a moves to b, the one that held a session together moves away, and a retry changes nothing.
    [purchase(6, 5, "b", 3, sent=1), purchase(7, 1, "a", 300, 7.5, sent=1), purchase(8, 0, "a", 10, sent=1), view(2, "a", 49),
     purchase(9, 6, "a", 40 * DAY, sent=40 * DAY)],
    # A message 40 days behind the newest; a view that arrives after its purchase.
    [purchase(10, 7, "a", 31, sent=2), purchase(11, 6, "c", 40 * DAY, 1.0, sent=41 * DAY), view(3, "b", 50), view(0, "a", 25)],
]


def test_merging_again_changes_nothing_and_new_messages_rewrite_only_their_parts(spark, small):
    folder, path = tempfile.mkdtemp(prefix="merge-"), tempfile.mkdtemp(prefix="merge-") + "/table"
    inputs.history(spark, small).limit(0).write.parquet(f"{folder}/txn_history.parquet")
    archive = inputs.archive_path(folder)

    def merge(rows: list) -> list:
        if rows:
            spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(archive)
        merged = batch.history_upsert(spark, folder, path)
        expected = inputs.current(spark, folder)
        assert merged.columns == UPSERT_COLUMNS and rows_of_spark(merged) == rows_of_spark(expected)
        return sorted(name for name in os.listdir(f"{path}/rows"))

    assert merge([purchase(i, i, "a", i) for i in range(50)]) == ["version=0"]
    assert merge([]) == ["version=0"]
    assert merge([purchase(50, 3, "b", 5, sent=1)]) == ["version=0", "version=1"]
    assert len([name for name in os.listdir(f"{path}/rows/version=1") if name.startswith("part=")]) == 1
    changes = spark.read.parquet(f"{path}/changes/1").collect()
    assert [(row.before.customerId, row.after.customerId) for row in changes] == [("a", "b")]


def test_a_change_made_again_after_a_failure_gives_the_same_table(spark):
    schema = spark.createDataFrame([], "id STRING, n INT").schema
    table = PartTable.open(spark, tempfile.mkdtemp(prefix="parts-") + "/t", schema, "id", 3)

    def frame(rows):
        return spark.createDataFrame(rows, schema)

    table.replace(frame([("a", 0), ("b", 0)]), frame([("a", 1), ("b", 2)]), 0)
    for _ in range(2):  # the second time as after a failure
        table.replace(frame([("a", 0), ("c", 0)]), frame([("c", 3)]), 1)
        assert rows_of_spark(table.read(spark)) == [("b", 2), ("c", 3)]
    assert rows_of_spark(table.read(spark, before=1)) == [("a", 1), ("b", 2)]
    table.replace(frame([("b", 0), ("c", 0)]), frame([]), 2)
    assert table.read(spark).count() == 0 and not table.exists(spark)
    assert PartTable.open(spark, table.path, schema, "id").parts == 3


def test_records_move_once_and_tell_what_is_news(spark, tmp_path):
    table = current_table(spark, str(tmp_path / "t"), 3, fields=("transactionId", "totalAmount"))

    def merge(version, *messages):
        merged = merge_with_news(table, purchase_candidates(spark.createDataFrame(messages, ENVELOPE)), version)
        return {row.transactionId: (row.src_offset, row.news) for row in merged.collect()}

    merge(0, purchase(1, 1, "c", 0), purchase(2, 2, "c", 0), purchase(3, 3, "c", 0))
    later = (purchase(4, 1, "c", 0, sent=1, product="p2"), purchase(5, 2, "c", 0, sent=1), purchase(6, 4, "c", 0, sent=1))
    # Another product is news though the table does not keep it; the same purchase sent again is none.
    assert merge(1, *later) == {"t1": (4, True), "t2": (5, False), "t3": (3, False), "t4": (6, True)}
    assert merge(2, *later) == {"t1": (4, False), "t2": (5, False), "t3": (3, False), "t4": (6, False)}
    assert table.read(spark).count() == 4
    plan = merged_records(table, table.read(spark), table.read(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
