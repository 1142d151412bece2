"""Planning jobs on the metrics panel: what to produce, and what better forecasts are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import planning as pl
from stockcast.plans.panel import metrics_rows
from stockcast.sources.releases import publish


def production_plan_next_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the production plan of each product's next twelve months."""
    return publish(pl.production_plan(metrics_rows(spark, base_dir)), "production_plan_next_year")


def planning_impact_2025_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write what 2025 would have lost and cost per product under each ordering policy, and each policy's totals."""
    replay = publish(pl.ordering_replay(metrics_rows(spark, base_dir)), "planning_impact_2025")
    publish(pl.policy_totals(replay).coalesce(1), "planning_impact_2025_totals")
    return replay
