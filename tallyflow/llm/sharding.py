"""Splitting a corpus into size-bounded shards by extendible hashing.

A directory is indexed by the leading bits of each row's hash.  All rows start
in one bucket; only a bucket over the byte limit is split on its next bit, so
hot regions get longer prefixes while the rest stays coarse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored


def shard_directory(hashed: DataFrame, max_bytes: int, step_bits: int = 12) -> DataFrame:
    """``entry, bits, depth, shard_bytes``: the bucket of every directory entry that holds rows.

    ``hashed`` has columns ``hash`` (long) and ``n_bytes``.  ``entry`` is a prefix of
    ``bits`` bits and ``depth`` the number of its leading bits that name the
    bucket.  Sizes are summed for ``step_bits`` more bits at a time, and only where
    a bucket is still too large.
    """
    directory, bits, open_rows = None, 0, hashed
    while directory is None or not open_rows.isEmpty():
        above, bits = bits, min(64, bits + step_bits)
        sizes = stored(
            open_rows.groupBy(_prefix("hash", bits).alias("entry"))
            .agg(F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")),
            "prefix-sizes",
        )
        # Every entry adds its bytes to the bucket it would be in at each depth.
        depths = F.sequence(F.lit(above + 1 if above else 0), F.lit(bits))
        at_depth = sizes.select("*", F.explode(depths).alias("depth")).withColumn(
            "bucket", F.expr(f"shiftrightunsigned(entry, {bits} - depth)"))
        one_hash = F.min("low") == F.max("high")
        fitting = at_depth.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"), one_hash.alias("one")
                                                          ).filter(F.col("one") | (F.col("shard_bytes") <= max_bytes))
        closed = stored(
            at_depth.join(fitting, ["depth", "bucket"])
            .groupBy("entry").agg(F.min(F.struct("depth", "shard_bytes")).alias("s"))
            .select("entry", F.lit(bits).alias("bits"), "s.depth", "s.shard_bytes"),
            "directory",
        )
        directory = closed if directory is None else directory.unionByName(closed)
        oversized = stored(sizes.join(closed, "entry", "left_anti").select("entry"), "oversized")
        open_rows = open_rows.join(oversized, _prefix("hash", bits) == F.col("entry"), "left_semi")
    return directory


def assign_shards(
    docs: DataFrame, max_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, shard, depth, n_bytes, shard_bytes``.

    ``shard`` is the bucket's bit prefix as text (empty while one bucket holds
    everything) and ``n_bytes`` the text's size in UTF-8.  Rows are hashed by id and
    text.  A shard exceeds ``max_bytes`` only if a single document, or rows that are
    equal in both, already do.  Null and empty texts have no bytes and still get a
    shard; null ids are hashed by their text.
    """
    return _assigned(docs, max_bytes, id_col, text_col).select("doc_id", "shard", "depth", "n_bytes", "shard_bytes")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every row once below ``path``, one folder ``shard=...`` for each shard of :func:`assign_shards`.

    A column ``shard`` that the rows already have gives way to the name of their shard.
    """
    shards = _assigned(docs, max_bytes, id_col, text_col).select(F.col("hash").alias("row_hash"), "shard").distinct()
    docs = docs.drop("shard")
    docs.join(shards, F.xxhash64(docs[id_col], docs[text_col]) == shards["row_hash"]).drop("row_hash").repartition(
        "shard").write.partitionBy("shard").parquet(path)


def _assigned(docs: DataFrame, max_bytes: int, id_col: str, text_col: str) -> DataFrame:
    """The rows of :func:`assign_shards` with their ``hash``, which alone decides the shard."""
    hashed = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("hash"),
                    F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")),
        "hashed",
    )
    directory = stored(shard_directory(hashed.select("hash", "n_bytes"), max_bytes), "directory")
    parts = []
    for (bits,) in sorted(directory.select("bits").distinct().collect()):
        entries = directory.filter(F.col("bits") == bits)
        parts.append(hashed.withColumn("entry", _prefix("hash", bits)).join(entries, "entry"))
    if not parts:
        parts = [hashed.withColumns({"depth": F.lit(0), "shard_bytes": F.lit(0).cast("long")})]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    bit_text = F.lpad(F.bin("hash"), 64, "0")
    # The letter keeps names text when folders are read back, and the only shard of a small corpus named.
    return whole.withColumn("shard", F.concat(F.lit("s"), F.substring(bit_text, F.lit(1), F.col("depth"))))


def _prefix(column: str, bits: int):
    return F.shiftrightunsigned(column, 64 - bits) if bits < 64 else F.col(column)
