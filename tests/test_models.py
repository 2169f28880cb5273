"""Learned jobs: fraud ranking quality, segment assignment, recommendation lists."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tallyflow.operators import models
from tallyflow.plans import inputs
from tallyflow.plans import models as jobs
from tallyflow.schema import TRANSACTION_FIELDS
from tallyflow.streaming.sinks import new_run


def test_fraud_scores_rank_confirmed_fraud_first(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = jobs.fraud_classifier(spark, folder).cache()
    current = inputs.current(spark, folder)
    disputes = inputs.disputes(spark, folder)
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert scores.count() == scores.select("transactionId").distinct().count()
    assert models.fraud_auc(current, disputes, scores) >= 0.75


def test_every_customer_gets_one_segment(spark, small):
    seg = jobs.customer_segments(spark, small)
    customers = inputs.current(spark, small).where(F.col("customerId").isNotNull()).select("customerId").distinct()
    assert seg.count() == customers.count() == seg.select("customerId").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0


def test_recommendations_are_ranked_lists_of_known_products(spark, small):
    recs = jobs.product_recommendations(spark, small)
    per = recs.groupBy("customerId").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"), F.min("rank").alias("low"))
    assert per.where((F.col("n") > 10) | (F.col("top") != F.col("n")) | (F.col("low") != 1)).count() == 0
    known = inputs.current(spark, small).select("productId").distinct()
    assert recs.join(known, "productId", "left_anti").count() == 0


def test_stream_scores_with_training_features_and_alerts_once(spark, small, tmp_path):
    model = jobs.train_and_save_fraud_model(spark, small, str(tmp_path / "model"))
    run = new_run(spark, "fraud")
    alerts = [tuple(row) for row in jobs.fraud_score_stream(spark, small, 0.3, str(tmp_path / "model"), run).select(
        "transactionId", F.round("fraud_score", 9)).collect()]
    current = inputs.current(spark, small)
    # What the topic holds unchanged from the history is no news to the stream.
    known = inputs.history(spark, small).select(*TRANSACTION_FIELDS)
    fresh = current.where("origin = 'topic'").select(*TRANSACTION_FIELDS).exceptAll(known.distinct())
    scored = models.score_fraud(model, models.fraud_features(current)).where("fraud_score >= 0.3")
    expected = scored.join(fresh.select("transactionId"), "transactionId", "left_semi").select(
        "transactionId", F.round("fraud_score", 9)).collect()
    assert alerts and sorted(alerts) == sorted(map(tuple, expected))
    assert jobs.fraud_score_stream(spark, small, 0.3, str(tmp_path / "model"), run).count() == len(alerts)


def test_spend_is_comparable_across_currencies(spark):
    from tallyflow.operators.models import customer_profiles

    rows = [("a", 1.0, 10.0), ("a", 1.0, 10.0), ("b", 2.0, 9000.0), ("b", 2.0, 9000.0), ("c", 1.0, 20.0), ("c", 3.0, 0.0)]
    current = spark.createDataFrame(rows, "customerId string, currency double, totalAmount double").selectExpr(
        "*", "'card' AS paymentMethod", "1 AS productQuantity")
    assert {row.customerId: row.spend for row in customer_profiles(current).collect()} == {"a": 2.0, "b": 2.0, "c": 2.0}


def test_fraud_features_are_made_without_joining_purchases_to_themselves(spark, small):
    nobody = F.expr("if(productQuantity = 1, NULL, customerId)")
    current = inputs.materialised(inputs.current(spark, small, models.FRAUD_INPUTS).withColumn("customerId", nobody))
    features = models.fraud_features(current)
    assert "transactionId" not in "".join(
        line for line in features._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line)
    assert features.count() == current.count()
    apart = features.where("customerId IS NULL OR transactionDate IS NULL")
    assert apart.count() > 0 and apart.where("prior_purchases != 0 OR prior_avg_amount != 0").count() == 0


def test_best_items_are_those_of_the_whole_product(spark):
    rng = np.random.default_rng(1)
    factors = [rng.normal(size=(n, 4)).astype("float32") for n in (30, 1000)]
    users, items = (spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(side)], "id int, features array<float>")
                    for side in factors)
    expected = np.argsort(-(factors[0] @ factors[1].T), axis=1)[:, :10]
    for blocks in ((7, 90), (512, 16_384)):
        rows = models.best_items(users, items, 10, *blocks).orderBy("user", "pos").collect()
        assert [row.item for row in rows] == expected.ravel().tolist() and [row.pos for row in rows[:10]] == list(range(10))
