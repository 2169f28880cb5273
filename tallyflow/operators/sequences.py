"""Per-customer ordered computations that stay balanced when one customer is huge.

A window partitioned by customer puts all of a customer's purchases into one
task.  When a single customer sends a large share of all messages, that task
becomes the job.  These operators split each customer's timeline into fixed
time blocks: every block is ordered on its own (window partitioned by customer
*and* block), and a small per-block summary, ordered per customer over blocks,
carries running values from earlier blocks.  The per-block summary has at most
one row per customer and active block, so even the hottest customer
contributes only as many rows as it has active hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _block(ts_col: str, block_micros: int) -> F.Column:
    return F.floor(F.unix_micros(ts_col) / F.lit(block_micros)).alias("_block")


def running_customer_spend(
    current: DataFrame, block_micros: int = HOUR_MICROS, keep: Sequence[str] = ()
) -> DataFrame:
    """Purchase number and cumulative spend within (customerId, currency).

    Rows are ordered by transactionDate, then transactionId; purchase_no
    starts at 1 and cumulative_spend includes the row itself.  The rows are
    shuffled once, by (customer, currency, block); block totals come from the
    already partitioned rows, and only the small block table moves again.
    The columns ``keep`` travel with the rows, so nothing need be joined back to them.
    """
    key = ["customerId", "currency"]
    rows = current.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull()).select(
        *key, "transactionId", "transactionDate", F.col("totalAmount").alias("_amount"),
        _block("transactionDate", block_micros), *keep,
    )
    block = Window.partitionBy(*key, "_block")
    ordered = block.orderBy("transactionDate", "transactionId")
    local = rows.select(
        *key,
        "_block",
        "transactionId",
        "transactionDate",
        F.row_number().over(ordered).alias("_rn"),
        F.sum("_amount").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
        *keep,
    )
    per_block = local.groupBy(*key, "_block").agg(F.max("_rn").alias("_n"), F.max_by("_run", "_rn").alias("_s"))
    before = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        *key,
        "_block",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior_n"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_prior_s"),
    )
    joined = local.join(carried, [*key, "_block"])
    return joined.select(
        "transactionId",
        "customerId",
        "currency",
        "transactionDate",
        (F.col("_prior_n") + F.col("_rn")).cast("long").alias("purchase_no"),
        (F.col("_prior_s") + F.col("_run")).alias("cumulative_spend"),
        *keep,
    )


def customer_sessions(latest: DataFrame, gap_minutes: int = 30, block_micros: int = HOUR_MICROS) -> DataFrame:
    """Sessions per customer: a purchase less than ``gap`` after the previous one joins its session.

    session_end is the last purchase time plus the gap.  Built as
    gaps-and-islands over time blocks so a busy customer's long sessions are
    processed by many tasks:

    1. rows are shuffled once by (customer, block) and ordered in the block;
       a purchase whose predecessor in the block is at least ``gap`` earlier
       starts a session, and each row keeps the latest such start before it;
    2. a per-block table (first and last time, last inner start) is ordered
       per customer over blocks to decide whether each block's first purchase
       starts a session and which start carries in from earlier blocks;
    3. each row's session start is its inner start, else its block's first
       purchase when that starts a session, else the carried start.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = latest.where(F.col("customerId").isNotNull() & F.col("transactionDate").isNotNull()).select(
        "customerId", "transactionDate", "totalAmount", _block("transactionDate", block_micros)
    )
    in_block = Window.partitionBy("customerId", "_block").orderBy("transactionDate")
    prev_local = F.lag("transactionDate").over(in_block)
    flagged = rows.withColumn(
        "_inner_start",
        F.when(prev_local.isNotNull() & (F.col("transactionDate") >= prev_local + gap), F.col("transactionDate")),
    )
    # A range frame includes purchases at the same instant, which always share a session.
    upto = in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn("_run_start", F.max("_inner_start").over(upto))

    blocks = local.groupBy("customerId", "_block").agg(
        F.min("transactionDate").alias("_first"),
        F.max("transactionDate").alias("_last_in_block"),
        F.max("_inner_start").alias("_last_inner"),
    )
    cust = Window.partitionBy("customerId").orderBy("_block")
    prev_last = F.lag("_last_in_block").over(cust)
    resolved = blocks.select(
        "customerId",
        "_block",
        "_last_inner",
        F.when(prev_last.isNull() | (F.col("_first") >= prev_last + gap), F.col("_first")).alias("_first_start"),
    )
    block_last_start = F.coalesce(F.col("_last_inner"), F.col("_first_start"))
    carried = resolved.select(
        "customerId",
        "_block",
        "_first_start",
        F.max(block_last_start).over(cust.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    assigned = local.join(carried, ["customerId", "_block"])
    session_start = F.coalesce(F.col("_run_start"), F.col("_first_start"), F.col("_carry"))
    return (
        assigned.groupBy("customerId", session_start.alias("session_start"))
        .agg(
            F.max("transactionDate").alias("_last"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("totalAmount").alias("spend"),
        )
        .select("customerId", "session_start", (F.col("_last") + gap).alias("session_end"), "purchases", "spend")
    )
