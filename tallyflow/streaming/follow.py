"""Tables that follow the purchase topic, corrections and late purchases included.

Each micro-batch is merged into a stored table with one current record per
transaction.  The merge reports every record that changed, before and after.  From
these follow the groups (a customer, an hour) whose results may differ, and only
they are computed again, by the operator that makes the whole table in batch.  So a
purchase can leave a group as well as join it, however late its message arrives,
and the tables always equal a batch run over all messages so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.operators.current import CURRENT_SCHEMA, latest_candidates, precedence, topic_candidates
from tallyflow.operators.decode import decode_transactions
from tallyflow.schema import TRANSACTION_FIELDS
from tallyflow.sources.parts import PartTable
from tallyflow.streaming.replay import WriteBatch


def current_table(
    spark: SparkSession, path: str, parts: int | None = None, fields: Sequence[str] = TRANSACTION_FIELDS
) -> PartTable:
    """A stored table with the current record of every transaction, or some ``fields`` of it.

    The fields left out are kept as one hash, ``others``, which tells when they were corrected.
    """
    left_out = {*TRANSACTION_FIELDS}.difference(fields)
    schema = StructType([field for field in CURRENT_SCHEMA if field.name not in left_out])
    return PartTable.open(spark, path, schema.add("others", "long") if left_out else schema, "transactionId", parts)


def merge_current(table: PartTable, candidates: DataFrame, version: int) -> DataFrame:
    """Merge records into a current table; returns ``transactionId, before, after`` of those that changed.

    ``candidates`` are rows of :func:`~tallyflow.operators.current.upsert_candidates`.  A record
    replaces the stored one if it takes precedence, so merging the same input again changes
    nothing.  ``before`` is null for a new transaction.  The changes are kept with the table.
    """
    spark = candidates.sparkSession
    folder = f"{table.path}/changes/{version}"
    newest = latest_candidates(candidates)
    record = F.struct(*CURRENT_SCHEMA.names)
    if table.exists(spark, version):
        newest.persist()
        stored = table.read(spark, version, table.touched(newest)).select("transactionId", record.alias("before"))
        newer = F.col("before").isNull() | (precedence("after.") > precedence("before."))
        changed = newest.select("transactionId", record.alias("after")).join(stored, "transactionId", "left").where(newer)
    else:
        changed = newest.select("transactionId", F.lit(None).cast(CURRENT_SCHEMA).alias("before"), record.alias("after"))
    changed.select("transactionId", "before", "after").write.mode("overwrite").parquet(folder)
    newest.unpersist()
    changes = spark.read.schema(StructType().add("transactionId", "string").add("before", CURRENT_SCHEMA).add(
        "after", CURRENT_SCHEMA)).parquet(folder)
    table.replace(changes, changes.select("after.*"), version)
    return changes


def merge_with_news(table: PartTable, candidates: DataFrame, version: int) -> DataFrame:
    """Merge records into a current table; returns all current records, of which ``news`` marks those added or corrected.

    This suits jobs that go on with the whole table: stored and new records meet in one shuffle, by
    part, and are written from there, marked.  :func:`merge_current` moves records more often, but
    writes only parts in which something changed.
    """
    spark = candidates.sparkSession
    names = table.schema.names
    # A hash skips nulls, so it takes in where they are.
    others = F.xxhash64(*(part for name in TRANSACTION_FIELDS if name not in names for part in (F.col(name), F.isnull(name))))
    known = candidates.withColumn("known_at", F.col("_rank.t"))
    new = (known.withColumn("others", others) if "others" in names else known).select(*names)
    if stored := table.exists(spark, version):
        new.persist()
    try:
        touched = table.touched(new) if stored else None
        old = table.read(spark, version, touched) if stored else spark.createDataFrame([], table.schema)
        table.write(merged_records(table, old, new), version, touched)
    finally:
        new.unpersist()
    written = table.written(spark, version, StructType([*table.schema.fields]).add("news", "boolean"))
    return written.unionByName(table.not_written(spark, version).withColumn("news", F.lit(False)))


def merged_records(table: PartTable, old: DataFrame, new: DataFrame) -> DataFrame:
    """The record that takes precedence for every transaction, and whether it differs from the old one."""
    both = old.withColumn("stored", F.lit(True)).unionByName(new.withColumn("stored", F.lit(False)))
    # A stored record wins over an equal one.
    order = F.struct(precedence(), "stored")
    fields = [name for name in table.schema.names if name != "transactionId"]
    content = F.struct(*(name for name in fields if name in (*TRANSACTION_FIELDS, "others")))
    merged = both.withColumn("part", table.part()).repartition("part").groupBy("part", "transactionId").agg(
        F.max_by(F.struct(*fields, content.alias("content")), order).alias("record"),
        F.max_by(content, F.when(F.col("stored"), order)).alias("before"))
    return merged.select("part", "transactionId", *(f"record.{name}" for name in fields),
                         (~F.col("before").eqNullSafe(F.col("record.content"))).alias("news"))


@dataclass(frozen=True)
class Followed:
    """A table over current purchases that is kept up to date group by group.

    ``compute`` makes the whole table from purchases.  ``reach`` has SQL expressions for the
    groups whose rows a purchase can change, and ``group`` the one for the group of a result
    row.  Rows of a group may depend on no purchase that does not reach it.
    """

    compute: Callable[[DataFrame], DataFrame]
    reach: tuple[str, ...]
    group: str

    def table(self, spark: SparkSession, path: str, parts: int | None = None) -> PartTable:
        schema = self.compute(spark.createDataFrame([], CURRENT_SCHEMA)).schema
        return PartTable.open(spark, path, StructType([*schema.fields]).add("_group", "string"), "_group", parts)

    def update(self, table: PartTable, purchases: DataFrame, groups: DataFrame, version: int) -> None:
        """Compute the given groups again from all current purchases and replace them."""
        groups = groups.persist()
        try:
            rows = self.compute(reaching(purchases, groups, self.reach)).withColumn("_group", F.expr(self.group).cast("string"))
            table.replace(groups, rows.join(groups, "_group", "left_semi"), version)
        finally:
            groups.unpersist()


def groups_of(rows: DataFrame, reach: tuple[str, ...]) -> DataFrame:
    """The different groups that some rows reach."""
    keys = F.array(*(F.expr(key).cast("string") for key in reach))
    return rows.select(F.explode(keys).alias("_group")).where("_group IS NOT NULL").distinct()


def reaching(rows: DataFrame, groups: DataFrame, reach: tuple[str, ...]) -> DataFrame:
    """The rows that reach any of the groups."""
    hits: list[Column] = []
    found = rows
    for i, key in enumerate(reach):
        hits.append(F.col(f"_hit{i}"))
        found = found.join(groups.select(F.col("_group").alias(f"_hit{i}")), F.expr(key).cast("string") == hits[i], "left")
    return found.where(F.coalesce(*hits).isNotNull()).select(*rows.columns)


def changed_records(changes: DataFrame, sides: tuple[str, ...] = ("before", "after")) -> DataFrame:
    """The records that are no longer current and those that are now, without retries that change no field."""
    before, after = (F.struct(*(f"{side}.{name}" for name in TRANSACTION_FIELDS)) for side in ("before", "after"))
    return changes.where(F.col("before").isNull() | ~before.eqNullSafe(after)).select(F.inline(F.array(*sides)))


def purchase_candidates(messages: DataFrame) -> DataFrame:
    """Purchase messages as records to merge."""
    return topic_candidates(decode_transactions(messages, keep=("partition", "offset", "timestamp")))


def merge_purchases(current: PartTable, messages: DataFrame, version: int) -> DataFrame:
    """:func:`merge_current` for purchase messages."""
    return merge_current(current, purchase_candidates(messages), version)


def follow_purchases(followed: Followed, current: PartTable, result: PartTable) -> WriteBatch:
    """Merges each micro-batch of purchase messages and updates the table that follows them."""

    def write(messages: DataFrame, batch_id: int) -> None:
        groups = groups_of(changed_records(merge_purchases(current, messages, batch_id)), followed.reach)
        followed.update(result, current.read(messages.sparkSession, batch_id + 1), groups, batch_id)

    return write
