"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder of tables.  All but the last return documents with their
columns unchanged.

A null text counts as empty, and rows with a null id are documents like any other.
Rows are judged by id and text together; a row repeated in both stays once after exact
copies are removed.  An empty table passes through every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.decontamination import benchmark_overlaps
from tallyflow.llm.exact_dedup import exact_duplicates
from tallyflow.llm.packing import pack_documents
from tallyflow.llm.queries import TOXIC_FROM, toxicity_model
from tallyflow.llm.simhash_dedup import near_duplicates
from tallyflow.llm.tables import read_table, stored
from tallyflow.llm.toxicity import toxicity_scorer

#: Column that holds a row's identity while a stage works.
KEY = "_document"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    score = toxicity_scorer(spark, toxicity_model(spark, sf_dir))
    return docs.filter(score("text") < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text, the one with the largest id, and one of rows that repeat an id as well."""
    key = _key()
    kept = _without(docs, exact_duplicates(docs.withColumn(KEY, key), id_col=KEY).filter("NOT kept"))
    repeated = stored(docs.groupBy(key.alias(KEY)).count().filter("count > 1").select(KEY), "repeated")
    if repeated.isEmpty():
        return kept
    rows = kept.select(F.struct(*kept.columns).alias("row"), key.alias(KEY))
    first = rows.join(repeated, KEY, "left_semi").groupBy(KEY).agg(F.first("row").alias("row")).select("row.*")
    return first.unionByName(rows.join(repeated, KEY, "left_anti").select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs.withColumn(KEY, _key()), id_col=KEY, shingle_words=3, max_distance=3)
    return _without(docs, groups.filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark passage."""
    return _without(docs, benchmark_overlaps(docs.withColumn(KEY, _key()), read_table(spark, sf_dir, "benchmark"), id_col=KEY))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in training sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written once and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)


def _key() -> Column:
    """A row's identity for the stages: its id and its text, so that rows sharing an id are judged one by one."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose keys are in ``dropped``."""
    keys = stored(dropped.select(F.col("doc_id").alias(KEY)).distinct(), "dropped")
    return docs.withColumn(KEY, _key()).join(keys, KEY, "left_anti").select(docs.columns)
