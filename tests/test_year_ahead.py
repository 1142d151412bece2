"""The year-ahead forecast: better than the baselines, and blind to the year it forecasts."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.operators import forecast as fc
from stockcast.operators import seasonal_model as sm
from stockcast.plans import backtest, learned
from stockcast.sources.releases import read_release
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_beats_the_moving_average(spark, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    got = learned.learned_year_ahead_forecast_job(spark, folder)
    rows = {(r.productid, r.date): r for r in got.collect()}
    average = backtest.split_a_predictions(backtest.sales_history(spark, folder)).filter(F.col("Model") == fc.MOVING_AVERAGE).collect()
    assert len(average) == len(rows) == got.count()
    errors = []
    for r in average:
        mine = rows[r.productid, r.date]
        assert mine.predicted_sales >= 0 and (mine.actual_sales, mine.horizon) == (r.actual_sales, r.horizon)
        if r.actual_sales and r.predicted_sales is not None:
            errors.append([abs(r.actual_sales - p) / abs(r.actual_sales) for p in (mine.predicted_sales, r.predicted_sales)])
    own, baseline = np.mean(errors, axis=0)
    assert own <= 0.9 * baseline
    report = {r.Model: r for r in read_release(spark, "learned_year_ahead_errors").collect()}
    assert set(report) == set(fc.BASELINE_MODELS) and report[fc.MOVING_AVERAGE].rows == len(errors)
    assert (report[fc.MOVING_AVERAGE].learned_mape, report[fc.MOVING_AVERAGE].mape) == pytest.approx((100 * own, 100 * baseline))


def test_values_of_the_forecast_year_change_no_prediction(spark, tables_small):
    history = backtest.sales_history(spark, tables_small)
    later = F.col("date") >= F.lit(date(2025, 1, 1))
    changed = history.withColumn("sales_units", F.when(later, 7 * F.col("sales_units") + 900).otherwise(F.col("sales_units")))

    def predict(rows):
        products = sm.monthly_arrays(rows, date(2023, 1, 1), date(2024, 12, 1))
        settings, _ = sm.choose_settings(products, learned.ORIGINS)
        return {(r.productid, r.date): r.predicted_sales for r in learned.learned_year_ahead(rows, products, settings)[1].collect()}

    assert predict(history) == predict(changed)


def test_fit_finds_level_growth_and_season():
    months = np.arange(-23, 1)
    sales = np.exp(5 + 0.3 * months / 12 + 0.4 * np.sin(2 * np.pi * months / 12))
    rows = np.stack([sales, np.where(months == -3, 0, sales), np.zeros(24), np.full(24, np.nan)])
    found = sm.fit_products(rows, sm.Settings(1e-6, 1e-6, 9.0))
    assert found[0] == pytest.approx([5, 0.3, 0.4, 0], abs=1e-2) and found[1] == pytest.approx([5, 0.3, 0.4, 0], abs=1e-2)
    assert np.isnan(found[2:]).all()


def test_no_history_at_all(spark):
    history = spark.createDataFrame([("a", date(2025, 1, 1), 4.0)], "productid string, date date, sales_units double")
    products = sm.monthly_arrays(history, date(2023, 1, 1), date(2024, 12, 1))
    settings, error = sm.choose_settings(products, learned.ORIGINS)
    assert error is None and learned.learned_year_ahead(history, products, settings)[1].count() == 0
