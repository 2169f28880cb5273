"""How late purchases and corrections change days whose books are already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.analytics import utc_date
from tallyflow.operators.current import upsert_candidates


def revenue_restatement(history: DataFrame, decoded: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Per UTC day and currency, transactions and revenue as reported at the close and as known now.

    A day closes ``grace_hours`` after its end.  Every version of a transaction is
    current from the time it is known until the next one replaces it, so a single
    pass over the versions gives the state at every day's close.
    """
    versions = upsert_candidates(history, decoded).select(
        "transactionId", "transactionDate", "currency", "totalAmount", "_rank", F.col("_rank.t").alias("known"))
    same = Window.partitionBy("transactionId").orderBy("_rank")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A message replaces all history rows, also those landed after it.
    replaced = F.least(
        F.lead("known").over(same),
        F.when(F.col("_rank.o") == 0, F.min(F.when(F.col("_rank.o") == 1, F.col("known"))).over(whole)),
    )
    day = utc_date(F.col("transactionDate"))
    closes = F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400 + (24 + grace_hours) * 3_600)
    dated = versions.withColumn("replaced", replaced).where(F.col("transactionDate").isNotNull()).select(
        day.alias("tx_date"), "currency", "totalAmount",
        ((F.col("known") <= closes) & (F.col("replaced").isNull() | (F.col("replaced") > closes))).alias("reported"),
        F.col("replaced").isNull().alias("final"),
    )

    def totals(state: str) -> list:
        amount = F.sum(F.when(F.col(state), F.col("totalAmount")))
        return [F.count_if(state).alias(f"{state}_transactions"), F.coalesce(amount, F.lit(0.0)).alias(f"{state}_revenue")]

    return dated.where("reported OR final").groupBy("tx_date", "currency").agg(*totals("reported"), *totals("final"))
