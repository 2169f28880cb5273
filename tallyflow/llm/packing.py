"""Best-fit packing of documents into training sequences, planned over length counts.

A plan needs only how many pieces there are of each length, a table of at most
``capacity`` rows however large the corpus is.  Best fit over these counts gives
patterns, each repeated many times.  Pieces then take the planned slots by their
rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.tables import stored
from tallyflow.llm.tokens import default_tokenizer, encoder


def token_pieces(
    docs: DataFrame, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces.

    Documents of up to ``capacity`` tokens are one piece.  Longer ones are cut so
    that all pieces but the first are full.
    """
    path = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text)
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends if len(ids) > capacity else [len(ids)]):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-fit decreasing over ``{length: how many}``: ``(how often, {length: pieces per sequence})``.

    Equal sequences are handled together, so the work depends on the number of
    different lengths and not on the number of pieces.
    """
    open_by_room: dict[int, list] = defaultdict(list)
    rooms: list[int] = []
    full = []

    def keep(times: int, room: int, pattern: dict[int, int]) -> None:
        if room:
            if not open_by_room[room]:
                insort(rooms, room)
            open_by_room[room].append((times, pattern))
        else:
            full.append((times, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, pattern = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            else:
                room, times, pattern = capacity, left, {}
            each = room // length
            whole = min(times, left // each)
            if whole:
                keep(whole, room - each * length, {**pattern, length: each})
                left -= whole * each
            if whole < times and left:  # fewer pieces are left than one more sequence holds
                keep(1, room - left * length, {**pattern, length: left})
                whole, left = whole + 1, 0
            if whole < times and pattern:
                keep(times - whole, room, pattern)
    return full + [group for groups in open_by_room.values() for group in groups]


def pack(pieces: DataFrame, capacity: int = 1024, shares: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id, piece`` and ``length`` (1 to ``capacity``).

    Sequences have no gaps.  Pieces of one length are ranked within ``shares``
    shares of the documents and the shares' counts are added up, so a length that
    a third of all pieces have is ranked by many tasks.  Ties (repeated rows) take
    different slots; an empty table gives an empty result.
    """
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = stored(pieces.groupBy("length", "share").count(), "length-shares")
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots, taken, first = [], defaultdict(int), 0
    for times, pattern in plan_sequences(counts, capacity):
        offset = 0
        for length, each in pattern.items():
            slots.append((length, taken[length], taken[length] + times * each, first, each, offset))
            taken[length] += times * each
            offset += each * length
        first += times
    slots = pieces.sparkSession.createDataFrame(
        slots, "length long, from_rank long, to_rank long, first long, each long, at long")

    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    place = F.col("rank") - F.col("from_rank")
    # The plan has at most a few slots for each pair of lengths, whatever the corpus holds.
    return (
        pieces.withColumn("row", F.row_number().over(within) - 1)
        .join(starts, ["length", "share"])
        .withColumn("rank", F.col("row") + F.col("before"))
        .join(F.broadcast(slots), "length")
        .filter((F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .withColumn("sequence_id", F.col("first") + F.floor(place / F.col("each")))
        .withColumn("offset", F.col("at") + (place % F.col("each")) * F.col("length"))
        .drop("share", "row", "before", "rank", "from_rank", "to_rank", "first", "each", "at")
    )


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, **columns: str) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is its token ids and an end id; null and empty texts are the
    end id alone.  Rows with a null id are packed like any other.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizer=tokenizer, **columns), "pieces")
    return pack(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.col("sequence_id").cast("long").alias("sequence_id"),
        F.col("offset").cast("long").alias("offset"))
