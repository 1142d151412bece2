"""Properties that must hold for any input, and the shape of the physical plans."""

from __future__ import annotations

import os
import random
import re
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from stockcast.operators import forecast as fc
from stockcast.plans import backtest, movements, panel, reports
from stockcast.sources.tables import read_csv, write_csv


def dense_history(spark, products: int = 6, seed: int = 3):
    """A complete product-month panel for 2023-2025 with random positive sales, made up for the test."""
    rng = random.Random(seed)
    rows = [(f"p{k}", date(2023 + m // 12, m % 12 + 1, 1), float(rng.randint(1, 200)))
            for k in range(products) for m in range(36)]
    return spark.createDataFrame(rows, "productid string, date date, sales_units double")


def test_overall_mape_equals_means_by_horizon_and_product(spark):
    preds = backtest.all_predictions(dense_history(spark))
    overall = {r.Model: r.Overall_MAPE for r in backtest.summary(spark, preds).collect()}
    by_h = backtest.horizon_mape(preds).groupBy("Model").agg(F.avg("mape").alias("m")).collect()
    by_p = backtest.product_mape(preds).groupBy("Model").agg(F.avg("mape").alias("m")).collect()
    for r in by_h + by_p:
        assert r.m == pytest.approx(overall[r.Model], rel=1e-9)


def test_naive_equals_seasonal_at_horizon_twelve_on_a_complete_panel(spark):
    preds = backtest.split_a_predictions(dense_history(spark)).filter(F.col("horizon") == 12)
    got = {(r.Model, r.productid): r.predicted_sales for r in preds.collect()}
    for (model, product), value in got.items():
        if model == fc.NAIVE:
            assert got[(fc.SEASONAL, product)] == value


def test_test_period_values_never_change_forecasts(spark):
    history = dense_history(spark)
    changed = history.withColumn("sales_units", F.when(F.year("date") == 2025, F.lit(0.0)).otherwise(
        F.col("sales_units")))
    a = backtest.split_a_predictions(history).select("Model", "productid", "date", "predicted_sales")
    b = backtest.split_a_predictions(changed).select("Model", "productid", "date", "predicted_sales")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repartitioning_never_changes_a_result(spark):
    history = dense_history(spark)
    a = backtest.all_predictions(history)
    b = backtest.all_predictions(history.repartition(7, "date").sortWithinPartitions(F.rand(5)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_windowed_backtest_equals_join_based_backtest(spark):
    history = dense_history(spark).filter(~((F.col("productid") == "p1") & (F.month("date") == 6)))
    history = history.withColumn("sales_units", F.when(F.col("sales_units") > 190, None).otherwise(
        F.col("sales_units")))
    fast = backtest.split_a_predictions(history)
    slow = backtest.run_baselines(history, backtest.SPLIT_A, fc.BASELINE_MODELS)
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_rows_or_cartesian_products(spark, tables_small):
    plans = [
        panel.feature_rows(spark, tables_small),
        backtest.all_predictions(backtest.sales_history(spark, tables_small)),
        backtest.rolling_origin_backtest(backtest.sales_history(spark, tables_small)),
        reports.abc_classification_job(spark, tables_small),
        movements.hospital_region_demand_job(spark, tables_small),
        movements.reconcile_feed_vs_measures_job(spark, tables_small),
        movements.movement_quarantine_job(spark, tables_small),
    ]
    for df in plans:
        text = _plan(df)
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin", text)


def test_feature_chain_shuffles_the_panel_once(spark, tables_small):
    text = _plan(panel.feature_rows(spark, tables_small))
    by_product = re.findall(r"Exchange hashpartitioning\(productid#\d+, \d+\), REPARTITION_BY_COL", text)
    others = re.findall(r"Exchange hashpartitioning\((?!productid#\d+, \d+\))", text)
    assert len(by_product) == 1
    # The remaining exchanges deduplicate the two small dimension tables.
    assert len(others) == 2


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("p1", date(2024, 1, 1), 1.5), ("p2", None, None)],
                               "productid string, date date, sales_units double")
    path = os.path.join(folder, "t.csv")
    write_csv(df, path, single_file=True)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    inferred = read_csv(spark, path, date_columns=["date"])
    assert dict(inferred.dtypes)["date"] == "date"
