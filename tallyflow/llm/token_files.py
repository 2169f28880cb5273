"""Token ids of a corpus as compressed files, in id order.

A file holds segments.  Each is a row with the ids and lengths of its documents
and their token ids in the format of :mod:`~tallyflow.llm.range_coder`, whose
blocks decode independently and carry checksums.  Parquet is the container, so
any storage that Spark reaches will do and writes are committed as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.llm import range_coder
from tallyflow.llm.tables import broadcast_if_small
from tallyflow.llm.tokens import default_tokenizer, encoder

SEGMENT = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, data binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    segment_ids: int = 1 << 22,
) -> None:
    """Write every document's ids and end id below ``path``, in ascending order of the documents' ids.

    Null and empty texts are the end id alone.  Null ids come first, and rows that
    share an id follow each other.  A segment closes once it has ``segment_ids``
    ids, which bounds a task's memory.
    """
    file = tokenizer or default_tokenizer()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = encoder(file).encode, TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def close() -> pd.DataFrame:
            row = (part, number, size, doc_ids, [len(x) for x in ids], range_coder.encode(np.concatenate(ids)))
            return pd.DataFrame([row], columns=["part", "segment", "n_ids", "doc_ids", "lengths", "data"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                ids.append(encode(text))
                size += len(ids[-1])
                if size >= segment_ids:
                    yield close()
                    doc_ids, ids, size, number = [], [], 0, number + 1
        if ids:
            yield close()

    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInPandas(segments, SEGMENT)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document.

    ``start`` counts the ids of all documents before it and ``ids`` are little-endian
    unsigned 32-bit integers.  A damaged block fails the read.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each segment of millions of ids.
    starts = segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, doc_ids, lengths, data in zip(batch["first"], batch["doc_ids"], batch["lengths"], batch["data"]):
                raw = range_coder.decode(data).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(doc_ids, "Int64"),
                    "start": first + begins,
                    "ids": [raw[4 * begin:4 * end] for begin, end in zip(begins, ends)],
                })

    return segments.join(broadcast_if_small(starts), ["part", "segment"]).select(
        "first", "doc_ids", "lengths", "data").mapInPandas(documents, "doc_id long, start long, ids binary")
