"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    hard_negatives,
    language_id,
    packing,
    periodic_runs,
    secret_scan,
    sharding,
    simhash_dedup,
    substring_dedup,
    token_files,
    toxicity,
)
from tallyflow.llm.tables import new_folder, read_table

#: Documents at or above this score count as toxic.
TOXIC_FROM = 0.7


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard; shards hold up to 64 MiB of text."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), max_bytes=64 << 20)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The model learned from the labels of documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of documents that are not held out."""
    score = toxicity.toxicity_scorer(spark, toxicity_model(spark, folder))
    scored = read_table(spark, folder, "documents").select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the credentials found in every document."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.filter("found", lambda s: s["kind"].isin(*secret_scan.STRONG))
    return found.select("doc_id", *map(of_kind, secret_scan.STRONG), F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark."""
    return decontamination.contaminated_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), capacity=1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_languages(docs.filter(~held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_distance=3).select(
        "doc_id", fingerprint, "component_id")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 13-word passages of earlier documents are removed."""
    return substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as compressed token ids and read back: their places, lengths and checksums."""
    path = new_folder(spark, "token-ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row: ten for each of its five nearest rows of the same label."""
    return hard_negatives.hard_negatives(vectors, is_anchor=F.col("vec_id") % 100 == 0)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Every conversation as training text, read back: digests of its turns and of what the model learns to write."""
    chats = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(chat_format.learned_texts(F.col("formatted"), F.col("spans")), "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, the longest of them, and digests of all runs and of the text without repetitions."""
    longest = F.try_element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        F.negative(r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(1))
    length = F.negative(F.col("longest.shorter"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs.periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
