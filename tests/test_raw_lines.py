"""Raw-line jobs against plain Python over the archive: text, start positions, replays."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from tallyflow.plans import batch, streams


def archive(folder):
    path = os.path.join(folder, "topic_archive.parquet")
    return duckdb.sql(
        f"""SELECT DISTINCT "partition", "offset", value, epoch_us("timestamp") AS ts
            FROM '{path}' WHERE topic = 'transaction'"""
    ).fetchall()


def line(value):
    return None if value is None else value.decode("utf-8", errors="replace")


def rows(df):
    return sorted((r.partition, r.offset, r.line) for r in df.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_raw_lines_match_python_decoding(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = sorted((p, o, line(v)) for p, o, v, _ in archive(folder))
    assert rows(streams.raw_topic_lines(spark, folder)) == expected


def test_replay_from_timestamp(spark, small):
    cut = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    cut_us = int(cut.timestamp() * 1_000_000)
    msgs = archive(small)
    starts = {}
    for p, o, _, ts in msgs:
        if ts >= cut_us:
            starts[p] = min(starts.get(p, o), o)
    expected = sorted((p, o, line(v)) for p, o, v, _ in msgs if p in starts and o >= starts[p])
    assert rows(batch.replay_from_timestamp(spark, small, start_time=cut)) == expected


def test_group_offset_resume(spark, small):
    path = os.path.join(small, "offset_commits.parquet")
    commits = duckdb.sql(
        f"""SELECT DISTINCT "partition", committed_offset, commit_ts FROM '{path}'
            WHERE group_id = 'txn-typed' AND topic = 'transaction'"""
    ).fetchall()
    latest = {}
    for p, off, ts in commits:
        if p not in latest or (ts, off) > latest[p]:
            latest[p] = (ts, off)
    msgs = archive(small)
    lowest = {}
    for p, o, _, _ in msgs:
        lowest[p] = min(lowest.get(p, o), o)
    start = {p: (latest[p][1] if p in latest and latest[p][1] >= lo else lo) for p, lo in lowest.items()}
    expected = sorted((p, o, line(v)) for p, o, v, _ in msgs if o >= start[p])
    assert rows(batch.group_offset_resume(spark, small, group="txn-typed")) == expected


def test_streaming_first_seen_keeps_one_delivery_per_id(spark, small):
    import brute_force as bf

    decoded = bf.decoded_messages(small)
    by_id = {}
    for r in decoded:
        if r["transactionId"] is not None:
            by_id.setdefault(r["transactionId"], set()).add((r["partition"], r["offset"]))
    got = streams.streaming_dedup_first_seen(spark, small).collect()
    assert sorted(r.transactionId for r in got) == sorted(by_id)
    assert all((r.partition, r.offset) in by_id[r.transactionId] for r in got)


def test_offset_range_backfill_reads_only_requested_ranges(spark, small):
    import brute_force as bf

    ranges = {0: (420, 500), 3: (2000, 10_000), 5: (300, 300)}
    expected = sorted(
        (r["partition"], r["offset"]) for r in bf.decoded_messages(small)
        if r["partition"] in ranges and ranges[r["partition"]][0] <= r["offset"] < ranges[r["partition"]][1]
    )
    got = sorted((r.partition, r.offset) for r in batch.offset_range_backfill(spark, small, ranges=ranges).collect())
    assert got == expected and len(got) > 0
