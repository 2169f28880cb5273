"""Near duplicates by SimHash fingerprints with pigeonring filtering.

A fingerprint has 64 bits in a ring of four segments.  If two fingerprints
differ in at most ``d`` bits, then from some segment on, every chain of ``n``
consecutive segments differs in at most ``n * d / 4`` bits.  For ``d`` up to 3
the chain's first segment is then equal and the second differs in one bit at
most, so one of its halves is equal too.  Fingerprints meet on those 24 bits,
and a pair is dropped as soon as its chain exceeds the budget.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.components import connected_components
from tallyflow.llm.tables import stored


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    Words are separated by blanks and ASCII control spaces, and A-Z count as
    a-z.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter(map(digest, map(b" ".join, shingles)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint"))


def linked_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints that differ in at most ``max_distance`` (0 to 3) bits."""
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    starts = []
    for start in range(4):
        turn = 16 * start
        ring = F.col("fingerprint") if not turn else F.shiftrightunsigned("fingerprint", turn).bitwiseOR(
            F.shiftleft("fingerprint", 64 - turn))
        for half, mask in enumerate((0x00FFFFFF, 0xFF00FFFF)):
            starts.append(F.struct(F.lit(2 * start + half).alias("start"), ring.bitwiseAND(F.lit(mask)).alias("part"),
                                   ring.alias("ring")))
    keyed = distinct.select("fingerprint", F.explode(F.array(*starts)).alias("k")).select("fingerprint", "k.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    differ = F.col("l.ring").bitwiseXOR(F.col("r.ring"))
    near = (F.col("l.start") == F.col("r.start")) & (F.col("l.part") == F.col("r.part"))
    near &= F.col("l.fingerprint") < F.col("r.fingerprint")
    for chain in (2, 3):
        near &= F.bit_count(differ.bitwiseAND(F.lit((1 << 16 * chain) - 1))) <= chain * max_distance // 4
    near &= F.bit_count(differ) <= max_distance
    return left.join(right, near).select(
        F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links reach.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Equal fingerprints
    count once in the search, however many documents share them.  Repeated rows
    stay repeated, a null id never becomes a component's id unless it has no
    other, and an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = stored(grouped.join(lowest, "component").select("fingerprint", "component_id"), "components")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
