"""Learned jobs: fraud model training and scoring, customer segments, recommendations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import models
from tallyflow.operators.current import history_candidates
from tallyflow.plans import inputs
from tallyflow.plans.streams import replay
from tallyflow.streaming.follow import current_table, merge_with_news, purchase_candidates
from tallyflow.streaming.sinks import RunFolders, new_run

ALERTS = ("partition INT, offset BIGINT, transactionId STRING, customerId STRING, totalAmount DOUBLE, "
          "transactionDate TIMESTAMP, fraud_score DOUBLE")


def fraud_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every current purchase with its label and features, made once for all passes of training and for scoring."""
    current = inputs.current(spark, folder, models.FRAUD_INPUTS)
    labelled = inputs.materialised(models.fraud_labels(current, inputs.disputes(spark, folder)))
    return inputs.materialised(models.model_rows(models.fraud_features(labelled)))


def train_and_save_fraud_model(
    spark: SparkSession, folder: str, model_path: str, rows: DataFrame | None = None
) -> PipelineModel:
    """Train on labelled purchases before the cutoff and save the model for the scoring stream.

    ``rows`` are those of :func:`fraud_rows`, if they exist already.
    """
    model = models.train_fraud_model(fraud_rows(spark, folder) if rows is None else rows)
    model.write().overwrite().save(model_path)
    return model


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probability of every purchase dated on or after the training cutoff."""
    run = new_run(spark, "fraud_model")
    rows = fraud_rows(spark, folder)
    return models.fraud_scores(rows, train_and_save_fraud_model(spark, folder, run.sub("model"), rows))


def fraud_score_stream(
    spark: SparkSession, folder: str, threshold: float = 0.8, model_path: str | None = None, run: RunFolders | None = None
) -> DataFrame:
    """Score purchases as they arrive with the saved model; write high scores to an alert output.

    A stored table of current transactions begins with the landed history and follows the
    stream, so a purchase is scored with the features that training computes, from all that is known
    of its customer by then.  Retries are no change and a transaction alerts once.

    ``model_path`` names a model saved by :func:`train_and_save_fraud_model`;
    without one, a model is trained and saved first.  With the ``run`` of an earlier call the
    stream goes on where it stopped.
    """
    run = run or new_run(spark, "fraud_alerts")
    if model_path is None:
        model_path = run.sub("model")
        train_and_save_fraud_model(spark, folder, model_path)
    model = PipelineModel.load(model_path)
    current = current_table(spark, run.sub("current"), fields=models.FRAUD_INPUTS)
    if not current.exists(spark):
        merge_with_news(current, history_candidates(inputs.history(spark, folder)), 0)

    def write(messages: DataFrame, batch_id: int) -> None:
        session = messages.sparkSession
        purchases = merge_with_news(current, purchase_candidates(messages), batch_id + 1).select(
            *models.FRAUD_INPUTS, "src_partition", "src_offset", "news")
        alerted = session.read.schema(f"{ALERTS}, batch INT").parquet(run.output).where(F.col("batch") < batch_id)
        rows = models.fraud_features(_of_customers_with_news(purchases)).where("news")
        scored = models.score_fraud(model, rows).where(F.col("fraud_score") >= threshold).join(alerted, "transactionId", "left_anti")
        scored.select(
            F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"), "transactionId", "customerId",
            "totalAmount", "transactionDate", "fraud_score",
        ).write.mode("overwrite").parquet(f"{run.output}/batch={batch_id}")

    spark.createDataFrame([], ALERTS).write.mode("append").parquet(f"{run.output}/batch=-1")
    replay(spark, folder, "fraud", write, run)
    return spark.read.schema(ALERTS).parquet(run.output).drop("batch")


def _of_customers_with_news(purchases: DataFrame, few: int = 100_000) -> DataFrame:
    """Purchases of customers who have any news, and news without a customer.

    If these customers are many, all purchases stay: finding theirs would cost a shuffle of the table.
    """
    customers = purchases.where("news AND customerId IS NOT NULL").select(F.col("customerId").alias("_customer")).distinct()
    if customers.limit(few + 1).count() > few:
        return purchases
    found = purchases.join(F.broadcast(customers), F.col("customerId") == F.col("_customer"), "left")
    return found.where("news OR _customer IS NOT NULL").drop("_customer")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customer spending segments by k-means over frequency, spend, basket size and payment mix."""
    return models.customer_segments(inputs.materialised(inputs.current(spark, folder)))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per customer from implicit purchase feedback (ALS)."""
    bought = inputs.current(spark, folder, ("customerId", "productId"))
    return models.product_recommendations(inputs.materialised(bought))
