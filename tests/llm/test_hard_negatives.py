from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id long, slot int, score long, best string, anchor string"


def brute_force(rows: list[tuple], positives: int = 5, negatives: int = 10) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in usable:
        if anchor % 3:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, other_label) for i, other, other_label in usable)
        same = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for positive, limit in same:
            window = [(i, -s) for s, i, other in scored if other != label and 30 * limit <= -100 * s <= 90 * limit]
            found += [(anchor, positive, rank, i, limit, s) for rank, (i, s) in enumerate(window[:negatives], 1)]
    return sorted(found)


def mined(spark, rows: list[tuple], **settings) -> list[tuple]:
    frame = spark.createDataFrame([(*row, 1, 2, 3, "x", "y") for row in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives(frame, F.col("vec_id") % 3 == 0, **settings).collect()))


def some_rows(seed: int, n: int = 130) -> list[tuple]:
    rng = random.Random(seed)
    shared = [rng.uniform(0, 1) for _ in range(4)]
    # A third of all rows have the same vector, so most scores are ties.
    return [(i, shared if rng.random() < 0.33 else [rng.uniform(-0.3, 1) for _ in range(4)], rng.randrange(3)) for i in range(n)]


def test_equals_a_brute_force_search(spark):
    rows = some_rows(1)
    assert mined(spark, rows) == brute_force(rows)
    assert mined(spark, rows, block_anchors=7, block_rows=9, positives=3, negatives=4) == brute_force(rows, 3, 4)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = some_rows(2, 40) + [
        (60, None, 1), (63, [], 1), (66, [0.5, None, 0.5, 0.5], 1), (69, [nan] * 4, 1), (72, [inf, 0.1, 0.1, 0.1], 1),
        (75, [0.5] * 4, None), (78, [0.9], 0), (81, [0.5] * 4, 99)]
    assert mined(spark, rows) == brute_force(rows)
    repeated = mined(spark, [*rows, rows[4]])
    assert {row[:1] for row in repeated} == {row[:1] for row in mined(spark, rows)}
    assert mined(spark, []) == []


def test_very_large_components_stay_exact(spark):
    rows = [(i, [x * 1e6 if k else x for k, x in enumerate(v)], label) for i, v, label in some_rows(3, 40)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    assert mined(spark, rows) == brute_force(rows)
