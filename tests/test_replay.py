"""Archive replay: bounded micro-batches, merged offset ranges, recovery of a failed batch."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tallyflow.schema import ENVELOPE
from tallyflow.streaming import replay as rep
from tallyflow.streaming.sinks import run_to_end


def message(partition: int, offset: int, topic: str = "transaction"):
    return (None, b"%d/%d" % (partition, offset), topic, partition, offset, None, 0)


def land(spark, path: str, rows: list) -> None:
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="replay test-")


def values(spark, path: str) -> list[bytes]:
    return sorted(bytes(row.value) for row in spark.read.parquet(path).collect())


def test_each_message_once_over_many_batches_with_few_ranges(spark, root, monkeypatch):
    monkeypatch.setattr(rep, "OFFSET_BLOCK", 16)
    rng = random.Random(3)
    rows = [message(p, o) for p in range(3) for o in range(100) if (p, o) != (1, 50)]
    rng.shuffle(rows)
    for start in range(0, len(rows), 60):
        # Half of what came before comes again, some of it twice in one file.
        land(spark, root + "/in", rows[start:start + 60] + rng.choices(rows[:start + 60], k=40))
    batches = []

    def write(messages, batch_id):
        batches.append(batch_id)
        rep.batch_files(root + "/out", lambda rows: rows)(messages, batch_id)

    run_to_end(rep.replay_archive(spark, root + "/in", write, root + "/cp", max_files=2, available_now=True))
    assert batches == [0, 1, 2]
    assert values(spark, root + "/out") == sorted(bytes(row[1]) for row in rows)
    ranges = spark.read.parquet(f"{root}/cp/written-offsets/batch=2").collect()
    assert sorted((r["partition"], r["first"], r["last"]) for r in ranges) == [(0, 0, 99), (1, 0, 49), (1, 51, 99), (2, 0, 99)]


def test_a_failed_batch_is_written_once_by_the_next_run(spark, root):
    for start in (0, 10, 20):
        land(spark, root + "/in", [message(0, o) for o in range(start, start + 12)])
    save = rep.batch_files(root + "/out", lambda rows: rows)

    def fail_after_writing(messages, batch_id):
        save(messages, batch_id)
        if batch_id == 1:
            raise RuntimeError("the machine is gone")

    with pytest.raises(Exception, match="the machine is gone"):
        run_to_end(rep.replay_archive(spark, root + "/in", fail_after_writing, root + "/cp", max_files=1, available_now=True))
    assert len(values(spark, root + "/out")) == 22
    done = []

    def write(messages, batch_id):
        done.append(batch_id)
        save(messages, batch_id)

    for _ in range(2):
        run_to_end(rep.replay_archive(spark, root + "/in", write, root + "/cp", max_files=1, available_now=True))
    assert done == [1, 2]
    assert values(spark, root + "/out") == sorted(b"0/%d" % o for o in range(32))


def test_payloads_are_not_shuffled(spark, root):
    land(spark, root + "/in", [message(0, o % 70) for o in range(100)])
    plans = []

    def write(messages, batch_id):
        plans.append((messages._jdf.queryExecution().executedPlan().toString(), messages.count()))

    run_to_end(rep.replay_archive(spark, root + "/in", write, root + "/cp", "transaction", available_now=True))
    (plan, count), = plans
    assert count == 70
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert os.path.isdir(root + "/cp/repeated-rows/batch=0")
