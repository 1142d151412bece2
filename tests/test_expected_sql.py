"""Every job with a plain-SQL statement of its result equals that statement run in DuckDB.

The clean small tables and the odd tables (nulls, repeated rows and keys,
dirty ids) are both checked.
"""

from __future__ import annotations

import pytest

from stockcast.plans import backtest, cleaning, movements, panel, reports
from stockcast.plans import expected_sql as ref
from tests.oracle import assert_same

CASES = [
    (panel.build_panel_job, ref.BUILD_PANEL_SQL),
    (panel.trim_panel_job, ref.TRIM_PANEL_SQL),
    (panel.panel_metrics_job, ref.PANEL_METRICS_SQL),
    (panel.feature_table_job, ref.FEATURE_TABLE_SQL),
    (panel.rows_per_product_job, ref.ROWS_PER_PRODUCT_SQL),
    (backtest.backtest_predictions_job, ref.BACKTEST_PREDICTIONS_SQL),
    (backtest.backtest_validation_job, ref.BACKTEST_VALIDATION_SQL),
    (backtest.backtest_horizon_mape_job, ref.BACKTEST_HORIZON_MAPE_SQL),
    (backtest.backtest_product_mape_job, ref.BACKTEST_PRODUCT_MAPE_SQL),
    (backtest.backtest_summary_job, ref.BACKTEST_SUMMARY_SQL),
    (backtest.mape_without_zero_actuals_job, ref.MAPE_WITHOUT_ZERO_ACTUALS_SQL),
    (backtest.prediction_errors_job, ref.PREDICTION_ERRORS_SQL),
    (backtest.forecast_naive_next_year_job, ref.FORECAST_NAIVE_NEXT_YEAR_SQL),
    (backtest.forecast_seasonal_next_year_job, ref.FORECAST_SEASONAL_NEXT_YEAR_SQL),
    (backtest.forecast_moving_average_next_year_job, ref.FORECAST_MOVING_AVERAGE_NEXT_YEAR_SQL),
    (backtest.plan_accuracy_vs_baselines_job, ref.PLAN_ACCURACY_VS_BASELINES_SQL),
    (backtest.inventory_recommendations_job, ref.INVENTORY_RECOMMENDATIONS_SQL),
    (backtest.best_baseline_per_product_job, ref.BEST_BASELINE_PER_PRODUCT_SQL),
    (backtest.rolling_origin_backtest_job, ref.ROLLING_ORIGIN_BACKTEST_SQL),
    (reports.date_parts_job, ref.DATE_PARTS_SQL),
    (reports.trailing_mean_job, ref.TRAILING_MEAN_SQL),
    (reports.group_total_job, ref.GROUP_TOTAL_SQL),
    (reports.panel_preview_job, ref.PANEL_PREVIEW_SQL),
    (reports.reorder_point_additive_job, ref.REORDER_POINT_ADDITIVE_SQL),
    (reports.quarterly_sales_job, ref.QUARTERLY_SALES_SQL),
    (reports.series_gaps_job, ref.SERIES_GAPS_SQL),
    (reports.plan_vs_actual_job, ref.PLAN_VS_ACTUAL_SQL),
    (reports.seasonality_profile_job, ref.SEASONALITY_PROFILE_SQL),
    (reports.yearly_sales_trend_job, ref.YEARLY_SALES_TREND_SQL),
    (reports.stockout_months_job, ref.STOCKOUT_MONTHS_SQL),
    (reports.top_expiration_risk_job, ref.TOP_EXPIRATION_RISK_SQL),
    (reports.revenue_rollup_job, ref.REVENUE_ROLLUP_SQL),
    (reports.short_shelf_life_exposure_job, ref.SHORT_SHELF_LIFE_EXPOSURE_SQL),
    (reports.abc_classification_job, ref.ABC_CLASSIFICATION_SQL),
    (reports.demand_intermittency_profile_job, ref.DEMAND_INTERMITTENCY_PROFILE_SQL),
    (cleaning.profile_tables_job, ref.PROFILE_TABLES_SQL),
    (cleaning.count_duplicates_job, ref.COUNT_DUPLICATES_SQL),
    (cleaning.impute_mean_job, ref.IMPUTE_MEAN_SQL),
    (cleaning.drop_null_numeric_job, ref.DROP_NULL_NUMERIC_SQL),
    (cleaning.drop_null_text_job, ref.DROP_NULL_TEXT_SQL),
    (cleaning.impute_mode_job, ref.IMPUTE_MODE_SQL),
    (cleaning.iqr_cap_job, ref.IQR_CAP_SQL),
    (cleaning.iqr_remove_job, ref.IQR_REMOVE_SQL),
    (cleaning.clean_named_table_job, ref.CLEAN_HOSPITALS_SQL),
    (cleaning.clean_product_parameters_job, ref.CLEAN_PRODUCT_PARAMETERS_SQL),
    (cleaning.clean_financial_plan_job, ref.CLEAN_FINANCIAL_PLAN_SQL),
    (cleaning.clean_measures_train_job, ref.CLEAN_MEASURES_TRAIN_SQL),
    (cleaning.clean_measures_test_job, ref.CLEAN_MEASURES_TEST_SQL),
    (cleaning.wide_to_long_measures_job, ref.WIDE_TO_LONG_MEASURES_SQL),
    (cleaning.dimension_key_conflicts_job, ref.DIMENSION_KEY_CONFLICTS_SQL),
    (cleaning.orphan_products_job, ref.ORPHAN_PRODUCTS_SQL),
    (movements.current_movements_job, ref.CURRENT_MOVEMENTS_SQL),
    (movements.movement_quarantine_job, ref.MOVEMENT_QUARANTINE_SQL),
    (movements.monthly_shipments_job, ref.MONTHLY_SHIPMENTS_SQL),
    (movements.stock_position_by_month_job, ref.STOCK_POSITION_BY_MONTH_SQL),
    (movements.late_movements_job, ref.LATE_MOVEMENTS_SQL),
    (movements.lot_recall_trace_job, ref.LOT_RECALL_TRACE_SQL),
    (movements.hospital_monthly_demand_job, ref.HOSPITAL_MONTHLY_DEMAND_SQL),
    (movements.hospital_region_demand_job, ref.HOSPITAL_REGION_DEMAND_SQL),
    (movements.reconcile_feed_vs_measures_job, ref.RECONCILE_FEED_VS_MEASURES_SQL),
    (movements.monthly_writeoffs_job, ref.MONTHLY_WRITEOFFS_SQL),
    (movements.expiring_lots_job, ref.EXPIRING_LOTS_SQL),
    (movements.lot_expiry_projection_job, ref.LOT_EXPIRY_PROJECTION_SQL),
    (movements.lot_fefo_violations_job, ref.LOT_FEFO_VIOLATIONS_SQL),
    (movements.lot_age_at_shipment_job, ref.LOT_AGE_AT_SHIPMENT_SQL),
    (movements.product_hospital_concentration_job, ref.PRODUCT_HOSPITAL_CONCENTRATION_SQL),
    (movements.stock_cover_forecast_job, ref.STOCK_COVER_FORECAST_SQL),
    (backtest.forecast_bias_job, ref.FORECAST_BIAS_SQL),
    (movements.hospital_reorder_intervals_job, ref.HOSPITAL_REORDER_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__.removesuffix("_job") for job, _ in CASES])
def test_small_tables(spark, tables_small, job, sql):
    assert_same(job(spark, tables_small), sql, tables_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__.removesuffix("_job") for job, _ in CASES])
def test_odd_tables(spark, tables_odd, job, sql):
    assert_same(job(spark, tables_odd), sql, tables_odd)
