"""Report jobs over the metrics panel, each computed from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import analytics as an
from stockcast.operators.metrics import reorder_point_additive
from stockcast.plans.panel import metrics_rows
from stockcast.sources.releases import publish


def date_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.date_parts(metrics_rows(spark, base_dir))


def trailing_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.trailing_mean(metrics_rows(spark, base_dir))


def group_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.group_total(metrics_rows(spark, base_dir))


def panel_preview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["productid", "date", "year_month", "sales_units", "inventory_level", "monthly_revenue", "reorder_point"]
    return an.preview(metrics_rows(spark, base_dir).select(*cols), 20)


def reorder_point_additive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reorder_point_additive(metrics_rows(spark, base_dir)).select(
        "productid", "date", "reorder_point", "reorder_point_additive")


def quarterly_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.quarterly_sales(metrics_rows(spark, base_dir))


def series_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.series_gaps(metrics_rows(spark, base_dir))


def plan_vs_actual_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.plan_vs_actual(metrics_rows(spark, base_dir))


def seasonality_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.seasonality_profile(metrics_rows(spark, base_dir))


def yearly_sales_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.yearly_sales_trend(metrics_rows(spark, base_dir))


def stockout_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.stockout_months(metrics_rows(spark, base_dir))


def top_expiration_risk_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_expiration_risk(metrics_rows(spark, base_dir))


def revenue_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.revenue_rollup(metrics_rows(spark, base_dir))


def short_shelf_life_exposure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.short_shelf_life_exposure(metrics_rows(spark, base_dir))


def abc_classification_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores revenue per product first: the classes read it several times."""
    written = publish(an.yearly_revenue(metrics_rows(spark, base_dir)), "yearly_revenue")
    return an.abc_classification(written)


def demand_intermittency_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.demand_intermittency(metrics_rows(spark, base_dir))

