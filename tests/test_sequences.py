"""Block-wise running totals, sessions and out-of-order detection against direct computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest


from tallyflow.operators.sequences import customer_sessions, running_customer_spend
from tallyflow.operators.topic import out_of_order

BASE = dt.datetime(2026, 3, 1)
MINUTE = 60_000_000


def purchases(n=600, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One made-up customer holds a third of the rows, others are spread thin.
        cust = "hot" if rnd.random() < 0.34 else f"c{rnd.randint(0, 20)}"
        when = BASE + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        if rnd.random() < 0.05:
            cust = None
        rows.append((f"t{i:04d}", cust, rnd.choice([840.0, 978.0]), when, float(rnd.randint(1, 500)) / 4))
    # Ties on the same instant and exact 30-minute gaps.
    rows += [("t9001", "hot", 840.0, BASE, 1.0), ("t9000", "hot", 840.0, BASE, 2.0)]
    rows += [("t9002", "gap", 840.0, BASE, 1.0), ("t9003", "gap", 840.0, BASE + dt.timedelta(minutes=30), 1.0)]
    rows += [("t9004", "gap", 840.0, BASE + dt.timedelta(minutes=59, seconds=59), 1.0)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "transactionId STRING, customerId STRING, currency DOUBLE, transactionDate TIMESTAMP, totalAmount DOUBLE"
    )


@pytest.mark.parametrize("block", [MINUTE * 7, 3_600_000_000, 10**15])
def test_running_spend_matches_direct(spark, block):
    rows = purchases()
    got = {
        r.transactionId: (r.purchase_no, round(r.cumulative_spend, 6))
        for r in running_customer_spend(frame(spark, rows), block).collect()
    }
    expected = {}
    groups = {}
    for t, c, cur, when, amt in rows:
        if c is not None:
            groups.setdefault((c, cur), []).append((when, t, amt))
    for items in groups.values():
        total = 0.0
        for i, (when, t, amt) in enumerate(sorted(items)):
            total += amt
            expected[t] = (i + 1, round(total, 6))
    assert got == expected


@pytest.mark.parametrize("block", [MINUTE * 7, 3_600_000_000, 10**15])
def test_sessions_match_direct(spark, block):
    rows = purchases()
    got = sorted(
        (r.customerId, r.session_start, r.session_end, r.purchases, round(r.spend, 6))
        for r in customer_sessions(frame(spark, rows), 30, block).collect()
    )
    by_cust = {}
    for t, c, cur, when, amt in rows:
        if c is not None:
            by_cust.setdefault(c, []).append((when, amt))
    expected = []
    gap = dt.timedelta(minutes=30)
    for c, items in by_cust.items():
        items.sort()
        start, last, n, spend = None, None, 0, 0.0
        for when, amt in items:
            if last is None or when - last >= gap:
                if start is not None:
                    expected.append((c, start, last + gap, n, round(spend, 6)))
                start, n, spend = when, 0, 0.0
            last, n, spend = when, n + 1, spend + amt
        expected.append((c, start, last + gap, n, round(spend, 6)))
    assert got == sorted(expected)


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_out_of_order_matches_direct(spark, block):
    rnd = random.Random(3)
    rows = []
    for p in range(3):
        t = BASE
        for o in range(200):
            t = t + dt.timedelta(seconds=rnd.randint(-20, 60))
            rows.append(("transaction", p, o, t))
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = sorted((r.partition, r.offset, r.prior_max) for r in out_of_order(df, block).collect())
    expected = []
    for p in range(3):
        best = None
        for _, pp, o, t in [r for r in rows if r[1] == p]:
            if best is not None and t < best:
                expected.append((p, o, best))
            best = t if best is None else max(best, t)
    assert got == expected


def test_running_spend_splits_hot_customer_over_blocks(spark):
    plan = running_customer_spend(frame(spark, purchases()))._jdf.queryExecution().executedPlan().toString()
    assert "_block" in plan and "Window" in plan

