"""Learned jobs on current transactions: fraud scoring, customer segments, recommendations.

Training and scoring run as Spark ML pipelines on executors.  Small label
vocabularies (payment methods, categories) are indexed; customer and product
ids for the recommender are numbered with a distributed ``zipWithIndex`` so no
id list passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.text import normalise_label
from tallyflow.operators.sequences import running_customer_spend
from tallyflow.session import shared_folder

TRAIN_CUTOFF = "2026-03-15 00:00:00+00:00"

#: What labels and features of the fraud model are made of.
FRAUD_INPUTS = [
    "transactionId",
    "customerId",
    "transactionDate",
    "currency",
    "totalAmount",
    "productPrice",
    "productQuantity",
    "productCategory",
    "paymentMethod",
]

NUMERIC_FEATURES = [
    "totalAmount",
    "log_amount",
    "productPrice",
    "productQuantity",
    "hour",
    "prior_purchases",
    "prior_avg_amount",
    "amount_to_prior_avg",
    "amount_gap",
    "night",
    "gift_card",
]


def fraud_labels(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Label per transaction: 1 if any matched claim is fraud, null if all matched claims are open, else 0."""
    claims = disputes.groupBy(F.col("transaction_id").alias("transactionId")).agg(
        F.max(F.coalesce(F.col("outcome") == "fraud", F.lit(False))).alias("_fraud"),
        F.count(F.col("outcome")).alias("_closed"),
    )
    joined = current.join(claims, "transactionId", "left")
    label = (
        F.when(F.col("_fraud"), 1.0)
        .when(F.col("_fraud").isNotNull() & (F.col("_closed") == 0), F.lit(None).cast("double"))
        .otherwise(0.0)
    )
    return joined.withColumn("label", label).drop("_fraud", "_closed")


def utc_hour_of_day(ts: F.Column) -> F.Column:
    """Hour of the day (0-23) in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def _habit_features() -> list:
    """Night-time purchase (00:00-04:59 UTC) and gift-card payment, as 0/1."""
    hour = utc_hour_of_day(F.col("transactionDate"))
    return [
        F.coalesce((hour < 5).cast("double"), F.lit(0.0)).alias("night"),
        F.coalesce((normalise_label("paymentMethod") == "gift_card").cast("double"), F.lit(0.0)).alias("gift_card"),
    ]


def fraud_features(current: DataFrame) -> DataFrame:
    """Features from each transaction's own fields and the same customer's earlier purchases.

    Earlier purchases come from the block-wise running totals, so a customer
    with a huge history does not land in one task.  Purchases without customer
    or date have no earlier ones.
    """
    key = ("customerId", "currency", "transactionId", "transactionDate")
    running = running_customer_spend(current, keep=[c for c in current.columns if c not in key])
    running = running.withColumn("prior_purchases", F.col("purchase_no") - 1).drop("purchase_no")
    apart = current.where(F.col("customerId").isNull() | F.col("transactionDate").isNull())
    rows = running.unionByName(apart, allowMissingColumns=True)
    prior_n = F.coalesce(F.col("prior_purchases"), F.lit(0)).cast("double")
    prior_spend = F.coalesce(F.col("cumulative_spend") - F.col("totalAmount"), F.lit(0.0))
    prior_avg = F.when(prior_n > 0, prior_spend / prior_n).otherwise(F.lit(0.0))
    expected = F.coalesce(F.col("productPrice") * F.col("productQuantity"), F.lit(0.0))
    return rows.select(
        "*",
        F.log1p(F.greatest(F.col("totalAmount"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(utc_hour_of_day(F.col("transactionDate")), F.lit(-1)).cast("double").alias("hour"),
        prior_n.alias("_prior_n"),
        prior_avg.alias("prior_avg_amount"),
        F.when(prior_avg > 0, F.col("totalAmount") / prior_avg).otherwise(F.lit(0.0)).alias("amount_to_prior_avg"),
        (F.col("totalAmount") - expected).alias("amount_gap"),
        *_habit_features(),
        normalise_label("paymentMethod").alias("payment_key"),
        normalise_label("productCategory").alias("category_key"),
        F.col("currency").cast("string").alias("currency_key"),
    ).drop("prior_purchases").withColumnRenamed("_prior_n", "prior_purchases")


def fraud_pipeline(seed: int = 11) -> Pipeline:
    """Indexing, one-hot encoding, feature assembly and a weighted random forest."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c in ("payment_key", "category_key", "currency_key")
    ]
    encoder = OneHotEncoder(
        inputCols=[i.getOutputCol() for i in indexers],
        outputCols=[f"{i.getInputCol()}_vec" for i in indexers],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + encoder.getOutputCols(), outputCol="features", handleInvalid="keep"
    )
    # A random forest of shallow-ish trees: positives are rare, and averaging
    # many trees keeps the model from memorising them.
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=200, maxDepth=6,
        minInstancesPerNode=10, seed=seed,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


def model_rows(features: DataFrame) -> DataFrame:
    """The columns of :func:`fraud_features` that training and scoring read."""
    return features.select(
        "transactionId", "transactionDate", "label", *NUMERIC_FEATURES, "payment_key", "category_key", "currency_key")


def train_fraud_model(features: DataFrame, cutoff: datetime | str = TRAIN_CUTOFF) -> PipelineModel:
    """Fit the fraud model on purchases with features and a label, dated before ``cutoff``.

    ``features`` is read once for each pass of the training.  Positives are rare,
    so each class gets half the total weight.
    """
    train = features.where(
        F.col("label").isNotNull() & (F.col("transactionDate") < F.lit(cutoff).cast("timestamp"))
    )
    rate = train.agg(F.avg("label")).scalar()
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5) / rate).otherwise(F.lit(0.5) / (F.lit(1.0) - rate))
    )
    return fraud_pipeline().fit(weighted)


def score_fraud(model: PipelineModel, features: DataFrame) -> DataFrame:
    """fraud_score in [0, 1]: the model's probability of the fraud class."""
    scored = model.transform(features)
    return scored.withColumn("fraud_score", vector_to_array(F.col("probability"))[1])


def fraud_scores(features: DataFrame, model: PipelineModel, cutoff: datetime | str = TRAIN_CUTOFF) -> DataFrame:
    """Scores of every purchase dated at or after ``cutoff``."""
    later = features.where(F.col("transactionDate") >= F.lit(cutoff).cast("timestamp"))
    return score_fraud(model, later).select("transactionId", "fraud_score")


def fraud_auc(current: DataFrame, disputes: DataFrame, scores: DataFrame) -> float:
    """Area under the ROC curve of scores against labels, over scored labelled rows."""
    labelled = fraud_labels(current, disputes).select("transactionId", "label").where(F.col("label").isNotNull())
    joined = scores.join(labelled, "transactionId")
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(joined)


# --- customer segments -----------------------------------------------------------

SEGMENT_FEATURES = ["purchases", "spend", "avg_basket", "avg_units", "card_share", "wallet_share", "gift_share"]


def customer_profiles(current: DataFrame) -> DataFrame:
    """Per customer: frequency, spend, basket size and payment mix.

    Amounts count in typical purchases of their currency (its median amount), so
    that spend in several currencies can be added up.
    """
    pm = normalise_label("paymentMethod")
    typical = current.groupBy("currency").agg(F.percentile_approx(F.abs("totalAmount"), 0.5).alias("typical"))
    amount = F.col("totalAmount") / F.when(F.col("typical") > 0, F.col("typical")).otherwise(1.0)
    return (
        current.where(F.col("customerId").isNotNull()).join(typical, "currency", "left")
        .withColumn("totalAmount", amount)
        .groupBy("customerId")
        .agg(
            F.count(F.lit(1)).cast("double").alias("purchases"),
            F.sum("totalAmount").alias("spend"),
            F.avg("totalAmount").alias("avg_basket"),
            F.avg("productQuantity").alias("avg_units"),
            F.avg((pm == "card").cast("double")).alias("card_share"),
            F.avg((pm == "wallet").cast("double")).alias("wallet_share"),
            F.avg((pm == "gift_card").cast("double")).alias("gift_share"),
        )
        .na.fill(0.0, SEGMENT_FEATURES)
    )


def customer_segments(current: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """k-means segments on standardised customer profiles (Lloyd iterations on executors)."""
    profiles = customer_profiles(current).withColumn("log_spend", F.log1p(F.greatest("spend", F.lit(0.0))))
    assembler = VectorAssembler(inputCols=[*SEGMENT_FEATURES, "log_spend"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select(
        "customerId", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES
    )


# --- recommendations ---------------------------------------------------------------


def _numbered(ids: DataFrame, name: str, number: str) -> DataFrame:
    """Distinct ids numbered 0..n-1 by a distributed zipWithIndex.

    Rows are sorted within their (hash-assigned) partitions first, so a
    partition recomputed after an executor loss gets the same numbers, and
    the numbering is checkpointed to the shared folder so every later stage
    reads one fixed mapping.
    """
    distinct = ids.select(name).distinct().sortWithinPartitions(name)
    schema = f"{name} STRING, {number} INT"
    numbered = distinct.rdd.zipWithIndex().map(lambda r: (r[0][0], int(r[1]))).toDF(schema)
    shared_folder(ids.sparkSession)
    return numbered.checkpoint(eager=True)


def _blocks(factors: DataFrame, name: str, size: int) -> DataFrame:
    """Rows of up to ``size`` ids with their factors, one after another in a flat array."""
    rows = factors.groupBy(F.floor(F.col("id") / size)).agg(F.collect_list(F.struct("id", "features")).alias("r"))
    return rows.select(F.col("r.id").alias(name), F.flatten("r.features").alias(f"{name}_factors"))


def top_columns(values: np.ndarray, k: int, width: int = 64) -> np.ndarray:
    """For each row the columns of its ``k`` greatest values, in no order.

    These lie in the ``k`` groups of ``width`` columns with the greatest maxima, so only those are searched.
    """
    rows, n = values.shape
    groups = n // width
    if groups <= k:
        return np.argpartition(values, n - k, axis=1)[:, n - k:]
    even = values[:, :groups * width].reshape(rows, width, groups)
    chosen = np.argpartition(even.max(axis=1), groups - k, axis=1)[:, groups - k:]
    columns = (chosen[:, :, None] + np.arange(width) * groups).reshape(rows, -1)
    rest = np.broadcast_to(np.arange(groups * width, n), (rows, n - groups * width))
    columns = np.hstack([columns, rest])
    top = np.argpartition(np.take_along_axis(values, columns, 1), columns.shape[1] - k, axis=1)[:, -k:]
    return np.take_along_axis(columns, top, 1)


def best_items(users: DataFrame, items: DataFrame, k: int, user_block: int = 512, item_block: int = 16_384) -> DataFrame:
    """``user, pos, item, rating``: the ``k`` items with the greatest inner product for every user, from position 0.

    Both tables have ``id`` and ``features``.  Every block of users meets every block
    of items as one matrix product, of which the best ``k`` for each user go on.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for user, left, item, right in batch[["user", "user_factors", "item", "item_factors"]].itertuples(index=False):
                ratings = left.reshape(len(user), -1) @ right.reshape(len(item), -1).T
                n = min(k, len(item))
                top = top_columns(ratings, n)
                yield pd.DataFrame({
                    "user": np.repeat(user, n), "item": item[top].ravel(), "rating": np.take_along_axis(ratings, top, 1).ravel()})

    # The blocks are few and small, but each is much work.
    dealt = _blocks(users, "user", user_block).repartition(4 * users.sparkSession.sparkContext.defaultParallelism)
    scored = dealt.crossJoin(_blocks(items, "item", item_block)).mapInPandas(score, "user int, item int, rating float")
    best = F.slice(F.sort_array(F.collect_list(F.struct("rating", "item")), asc=False), 1, k)
    return scored.groupBy("user").agg(best.alias("best")).select("user", F.posexplode("best").alias("pos", "b")).select(
        "user", "pos", "b.item", "b.rating")


def product_recommendations(current: DataFrame, k: int = 10, rank: int = 16, seed: int = 5) -> DataFrame:
    """Top ``k`` products per customer from implicit feedback (purchase counts) with ALS.

    Products a customer already bought stay eligible: repeat purchases are the
    commonest implicit signal in commerce data.
    """
    rows = current.where(F.col("customerId").isNotNull() & F.col("productId").isNotNull())
    counts = rows.groupBy("customerId", "productId").agg(F.count(F.lit(1)).cast("float").alias("n"))
    users = _numbered(counts, "customerId", "user")
    items = _numbered(counts, "productId", "item")
    ratings = counts.join(users, "customerId").join(items, "productId")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=10,
        regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=seed,
    )
    model = als.fit(ratings)
    return (
        best_items(model.userFactors, model.itemFactors, k)
        .join(users, "user")
        .join(items, "item")
        .select(
            "customerId",
            (F.col("pos") + 1).cast("int").alias("rank"),
            "productId",
            F.col("rating").cast("double").alias("score"),
        )
    )
