"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size and every different block gets an
integer name.  Adjacent names are then paired, every different pair gets a name
again, and so on until each document is left with a single name.  Two documents
of equally many blocks have the same name exactly when their texts are equal.

A name is the value's hash prefix followed by the value's rank, in sort order,
among the different values that share the prefix.  Names are therefore free of
collisions, the same in every run, and found without a global numbering.  Only
the different blocks cross the network, combined before the shuffle, so a text
that a third of all documents repeat costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored

#: Bits of a name that hold the rank among values with one hash prefix.
RANK_BITS = 15


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 4096,
    key_bits: int = 48,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the largest id stays.  A null text counts as
    empty, and empty texts are equal.  Rows that repeat both id and text are one
    document.  Null ids form one group member like any other but never win
    against an id.  An empty table gives an empty result; other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), blocks.alias("blocks"))
        .withColumn("n_blocks", F.size("blocks"))
        .select("doc_id", "text_sha256", "n_blocks", F.col("n_blocks").alias("parts"),
                F.posexplode("blocks").alias("part", "value"))
    )
    level = stored(_named(rows, key_bits), "names")
    named = level.filter("parts = 1")
    while not (level := level.filter("parts > 1")).isEmpty():
        half = F.col("part") % 2
        pairs = level.groupBy(
            "doc_id", "text_sha256", "n_blocks",
            F.ceil(F.col("parts") / 2).cast("int").alias("parts"),
            F.floor(F.col("part") / 2).cast("int").alias("part"),
        ).agg(F.struct(
            F.max(F.when(half == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right"),
        ).alias("value"))
        level = stored(_named(pairs, key_bits), "names")
        named = named.unionByName(level.filter("parts = 1"))
    named = named.select("doc_id", "text_sha256", "n_blocks", "name").distinct()

    same = ["n_blocks", "name"]
    groups = stored(
        named.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1"),
        "copies",
    )
    keep_id = F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id"))
    return named.join(groups, same, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _named(rows: DataFrame, key_bits: int) -> DataFrame:
    """Replace the column ``value`` by ``name``, an integer that no other value has."""
    prefix: Column = F.shiftrightunsigned(F.xxhash64("value"), 64 - key_bits)
    keyed = rows.withColumn("prefix", prefix)
    shared = stored(
        keyed.select("prefix", "value").distinct().groupBy("prefix").count().filter("count > 1").select("prefix"),
        "shared-prefixes",
    )
    if shared.isEmpty():
        return keyed.withColumn("name", F.shiftleft("prefix", RANK_BITS)).drop("prefix", "value")
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy("value")) - 1
    ranks = stored(
        keyed.join(shared, "prefix", "left_semi").select("prefix", "value").distinct().withColumn("rank", rank),
        "ranks",
    )
    name = F.shiftleft("prefix", RANK_BITS) + F.coalesce("rank", F.lit(0))
    return keyed.join(ranks, ["prefix", "value"], "left").withColumn("name", name).drop("prefix", "value", "rank")
