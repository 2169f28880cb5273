"""Hard negatives for contrastive training, chosen by slots of the score.

An anchor's positives are the rows of its label that score highest with it.  A
positive's hard negatives are rows of other labels that score close below it:
between two shares of the positive's own score.  These windows overlap.  Their
upper limits cut the scores into slots that do not, so one pass over the rows keeps
the best few of every slot, and a window is answered by joining its slot to those
below it and cutting off what is under its lower limit.

Anchors and rows meet in blocks, each a product of two matrices.  A block passes on
a few rows for each anchor, so the final choice stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored

#: Scores that a task holds at once.
CELLS = 4_000_000


def _matrix(vectors: pd.Series, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return np.floor(rows * scale)


def _keys(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first anchor of a portion, and a key for each of its anchors and each row.

    A key is the score times the number of rows, plus the row's place from the end:
    higher scores have higher keys, and of equal scores the earlier row has.
    """
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
    largest = max(1, width) * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0)
    exact = np.int64
    if largest * len(rows) >= 2 ** 52:  # beyond what doubles hold: Python's integers are exact at any size
        exact = object
        anchors, rows = (np.array([[*map(int, row)] for row in m], object).reshape(m.shape) for m in (anchors, rows))
    place = np.arange(len(rows) - 1, -1, -1)
    step = max(1, CELLS // len(rows))
    for start in range(0, len(anchors), step):
        yield start, (anchors[start:start + step] @ rows.T).astype(exact) * len(rows) + place


def _meet(
    anchors: DataFrame, rows: DataFrame, block_anchors: int, block_rows: int,
    search: Callable[[pd.DataFrame, pd.DataFrame], Iterator[tuple]],
) -> DataFrame:
    """``anchor_id, slot, id, score`` as ``search`` finds them in every block of anchors and rows.

    Anchors are dealt into shares of about ``block_anchors``, rows into shares of at most
    about ``block_rows`` and at least a few for each core; each two shares meet in one task.
    """
    across = max(1, -(-anchors.count() // block_anchors))
    down = max(-(-rows.count() // block_rows), 4 * rows.sparkSession.sparkContext.defaultParallelism)

    def share(id_col: str, shares: int) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(shares)).cast("int")

    def each(shares: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))

    def block(some_anchors: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        meet = len(some_anchors) and len(some_rows)
        found = search(some_anchors, some_rows.sort_values("id", ignore_index=True)) if meet else []
        return pd.DataFrame(found, columns=["anchor_id", "slot", "id", "score"])

    left = anchors.withColumn("across", share("anchor_id", across)).withColumn("down", each(down))
    right = rows.withColumn("down", share("id", down)).withColumn("across", each(across))
    return left.groupBy("down", "across").cogroup(right.groupBy("down", "across")).applyInPandas(
        block, "anchor_id long, slot int, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """For each anchor the ``k`` best of every slot, as one array ordered by slot, score and id."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("best"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    lower_percent: int = 30,
    upper_percent: int = 90,
    scale: int = 256,
    block_anchors: int = 16_384,
    block_rows: int = 65_536,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down, so a score is a whole number,
    the same on every machine: the inner product with the anchor.  Higher scores come
    first, then smaller ids.  For each row where ``is_anchor`` holds, the first ``positives``
    other rows of its label are its positives.  Each has up to ``negatives`` rows of other labels
    whose scores lie between ``lower_percent`` and ``upper_percent`` of its own.

    Rows with a null id, label or vector, or a null, infinite or missing number in it, take no
    part.  Shorter vectors count as filled up with zeros.  Repeated rows are separate rows,
    except that a repeated anchor is one anchor (the one with the greatest label and vector),
    and no row of an anchor's id is its positive.  An anchor without positives or a
    positive without negatives gives no rows, as does an empty table; other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    usable = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = stored(usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "vectors")
    anchors = rows.filter("anchor").groupBy(F.col("id").alias("anchor_id")).agg(
        F.max(F.struct("label", "vector")).alias("row")).select("anchor_id", "row.*")
    rows = rows.drop("anchor")

    def same_label(some: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        ids = others["id"].to_numpy()
        groups = others.groupby("label").indices
        for label, members in some.groupby("label"):
            if label not in groups:
                continue
            at = groups[label]
            for start, keys in _keys(_matrix(members["vector"], scale), _matrix(others["vector"].iloc[at], scale)):
                for anchor, row in zip(members["anchor_id"].iloc[start:], keys):
                    for key in np.sort(row[ids[at] != anchor])[:-positives - 1:-1].tolist():
                        yield anchor, 0, ids[at[len(at) - 1 - key % len(at)]], key // len(at)

    chosen = stored(_best(_meet(anchors, rows, block_anchors, block_rows, same_label), positives), "positives")

    def other_labels(some: pd.DataFrame, others: pd.DataFrame) -> Iterator[tuple]:
        ids, labels, n = others["id"].to_numpy(), others["label"].to_numpy(), len(others)
        for start, keys in _keys(_matrix(some["vector"], scale), _matrix(others["vector"], scale)):
            part = some.iloc[start:start + len(keys)]
            for anchor, label, scores, row in zip(part["anchor_id"], part["label"], part["scores"], keys):
                row = np.sort(row[labels != label])
                scores = [int(score) for score in scores]
                uppers = [upper_percent * score // 100 for score in scores]
                lowers = [-(-lower_percent * score // 100) for score in scores]
                # Keys from low * n up to, but not including, (high + 1) * n have scores from low to high.
                for slot, (low, high) in enumerate(zip(lowers, uppers)):
                    low = max(low, uppers[slot + 1] + 1) if slot + 1 < len(uppers) else low
                    first, last = np.searchsorted(row, [low * n, (high + 1) * n])
                    for key in row[max(first, last - negatives):last][::-1].tolist():
                        yield anchor, slot, ids[n - 1 - key % n], key // n

    limits = anchors.join(chosen.select("anchor_id", F.col("best.score").alias("scores")), "anchor_id")
    slots = _best(_meet(limits, rows, block_anchors, block_rows, other_labels), negatives)
    positive = chosen.select("anchor_id", F.posexplode("best").alias("slot", "positive"))
    # Slots lie in descending order of scores, so from a positive's own slot on the array is its whole window in order.
    below = F.slice(F.filter("best", lambda row: row["slot"] >= F.col("slot")), 1, negatives)
    window = F.filter(below, lambda row: row["score"] * 100 >= F.col("positive.score") * lower_percent)
    return positive.join(slots, "anchor_id").select(
        "anchor_id", F.col("positive.id").alias("positive_id"), F.col("positive.score").alias("positive_score"),
        F.posexplode(window).alias("before", "negative"),
    ).select("anchor_id", "positive_id", (F.col("before") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
             "positive_score", F.col("negative.score").alias("negative_score"))
