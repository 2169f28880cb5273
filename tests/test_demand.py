"""Baskets, forecasts and erasure on small built rows and on the test tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from tallyflow.operators.demand import basket_pairs, category_forecast
from tallyflow.operators.erasure import erase_customers, mentions
from tallyflow.plans import batch, inputs


def test_forecast_beats_repeating_last_week(spark, data_root):
    tables, first = f"{data_root}/sf0.1", date(2026, 3, 22)
    current = inputs.current(spark, tables)
    sold = current.where("transactionDate IS NOT NULL AND productCategory IS NOT NULL").groupBy(
        F.lower(F.trim("productCategory")).alias("category"), F.to_date("transactionDate").alias("day")
    ).agg(F.sum("productQuantity").alias("units")).collect()
    actual = {(row.category, row.day): row.units for row in sold}
    forecast = batch.category_demand_forecast(spark, tables).collect()
    assert len(forecast) == 7 * len({c for c, day in actual if day < first})
    ours = naive = 0.0
    for row in forecast:
        units = actual.get((row.category, row.tx_date), 0)
        ours += abs(row.units_forecast - units)
        naive += abs(actual.get((row.category, row.tx_date - timedelta(7)), 0) - units)
    assert ours <= naive


def test_forecast_of_steady_sales_is_those_sales(spark):
    rows = [(" Toys", f"2026-03-{day:02d} 12:00:00", 3) for day in range(1, 29)] + [("old", "2025-01-01 00:00:00", 9)]
    current = spark.createDataFrame(rows, "productCategory string, d string, productQuantity int").withColumn(
        "transactionDate", F.to_timestamp("d"))
    got = {(row.category, row.tx_date): row.units_forecast for row in category_forecast(current, date(2026, 3, 29)).collect()}
    days = [date(2026, 3, 29) + timedelta(i) for i in range(7)]
    assert got == {**{("toys", day): 3.0 for day in days}, **{("old", day): 0.0 for day in days}}


def test_ids_are_found_as_whole_words_in_any_bytes(spark):
    values = [b'{"customerId":"C-1"}', b"\xff\xfeC-1\x00", b"C-12", b"_C-1", "éC-1é".encode(), b"", None, b"c-1"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    assert {row.i for row in rows.where(mentions("value", ["C-1", "ü.x"])).collect()} == {0, 1, 4}


def test_erasing_twice_removes_nothing_more(spark, odd, tmp_path):
    disputes = inputs.disputes(spark, odd)
    ids = [row[0] for row in disputes.select("customer_id").dropna().distinct().orderBy("customer_id").take(2)]
    removed, kept = erase_customers(disputes, "disputes", ids, str(tmp_path / "once"))
    assert removed > 0 and removed + kept == disputes.count()
    again = spark.read.parquet(str(tmp_path / "once"))
    assert erase_customers(again, "disputes", ids, str(tmp_path / "twice")) == (0, kept)


def test_erasure_reports_every_table(spark, odd):
    report = {row.table_name: row for row in batch.customer_erasure(spark, odd).collect()}
    assert report.keys() == {"topic_archive", "txn_history", "disputes"}
    assert report["txn_history"].removed + report["txn_history"].kept == inputs.history(spark, odd).count()


def test_pairs_of_a_huge_basket_are_made_by_many_tasks(spark):
    day = date(2026, 3, 1)
    rows = [("big", day, f"p{i:03d}") for i in range(60)] + [("small", day, "p001"), ("small", day, "p000"), ("one", day, "x")]
    baskets = spark.createDataFrame(rows, "customerId string, tx_date date, productId string")
    expected = sorted([(f"p{a:03d}", f"p{b:03d}") for b in range(60) for a in range(b)] + [("p000", "p001")])
    assert sorted(map(tuple, basket_pairs(baskets, tile=7).collect())) == expected
    assert sorted(map(tuple, basket_pairs(baskets).collect())) == expected


def test_many_pairs_are_made_by_many_tasks(spark):
    rows = [(f"c{i}", date(2026, 3, 1), f"p{j:02d}") for i in range(60) for j in range(20)]
    baskets = spark.createDataFrame(rows, "customerId string, tx_date date, productId string")
    pairs = basket_pairs(baskets, pairs_per_task=300)
    assert pairs.rdd.getNumPartitions() == 60 * 190 // 300
    assert {tuple(row) for row in pairs.groupBy("product_a", "product_b").count().select("count").collect()} == {(60,)}
