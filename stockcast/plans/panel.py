"""Jobs from the four raw planning tables to the panel, metrics and features.

Each ``*_job(spark, base_dir)`` reads the raw tables under ``base_dir``,
writes its table beneath the session's output folder (replacing an earlier
run) and returns the written table.  The ``*_rows`` functions return the same
rows as a lazy plan, for composing further work without a write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import features as feat
from stockcast.operators import metrics as met
from stockcast.operators import panel as pan
from stockcast.sources.releases import publish, read_release, source_tag
from stockcast.sources.schemas import METRICS
from stockcast.sources.tables import read_csv, read_planning_csv, read_raw


def panel_rows(spark: SparkSession, base_dir: str, with_test: bool = True) -> DataFrame:
    """The merged product-month panel (20 columns), from the raw tables."""
    train = read_raw(spark, base_dir, "measures_train")
    test = read_raw(spark, base_dir, "measures_test") if with_test else None
    params = read_raw(spark, base_dir, "product_parameters")
    plan = read_raw(spark, base_dir, "financial_plan")
    return pan.build_panel(train, test, params, plan)


def trimmed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pan.trim_panel(panel_rows(spark, base_dir))


def metrics_split(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Metrics rows of products with one row per month, and the rejected products' rows."""
    good, rejected = met.split_repeated_dates(trimmed_rows(spark, base_dir))
    return met.add_derived_metrics(good), rejected


def metrics_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics_split(spark, base_dir)[0]


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.feature_table(metrics_rows(spark, base_dir))


def build_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the merged panel."""
    return publish(panel_rows(spark, base_dir), "panel")


def panel_from_csv_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Write the merged panel from the planning files ``<name>.csv`` in a folder."""
    tables = [read_planning_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
              for name in ("measures_train", "measures_test", "product_parameters", "financial_plan")]
    return publish(pan.build_panel(*tables), "panel_from_csv")


def trim_panel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the panel without the dimension name columns."""
    return publish(trimmed_rows(spark, base_dir), "panel_trimmed")


def panel_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the metrics table, and the products with repeated months to a reject table.

    The trimmed panel is written first and both outputs read it, so the
    measure files are unpivoted and pivoted once, not once per output.
    """
    trimmed = publish(trimmed_rows(spark, base_dir), "panel_metrics_input")
    good, rejected = met.split_repeated_dates(trimmed)
    publish(rejected, "panel_metrics_rejects")
    return publish(met.add_derived_metrics(good), "panel_metrics")


def rows_per_product(features: DataFrame, expected: int = 25) -> DataFrame:
    """Rows per product in the feature table, flagged against a full series."""
    return features.groupBy(feat.KEY).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "full", F.col("rows") == expected)


def feature_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feature table and its rows-per-product report."""
    table = publish(feature_rows(spark, base_dir), "feature_table")
    publish(rows_per_product(table), "feature_table_rows_per_product")
    return table


def rows_per_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completeness of the feature table: rows per product against the 25 of a full series."""
    return rows_per_product(feature_rows(spark, base_dir))


def features_from_csv_job(spark: SparkSession, path: str) -> DataFrame:
    """Write the feature table of a metrics CSV file, or of a folder of them.

    Dates may be any day of their month.  Where the file lacks lead-time demand,
    it is average demand times lead time; missing excess stock stays null, and
    other metrics that are missing are left out.
    """
    metrics = read_csv(spark, path, METRICS, date_columns=["date"]).withColumn("date", F.trunc("date", "month").cast("date"))
    if "excess_inventory" not in metrics.columns:
        metrics = metrics.withColumn("excess_inventory", F.lit(None).cast("double"))
    return publish(feat.feature_table(metrics), "features_from_csv")


def publish_panel(panel: DataFrame, delivery: str, name: str) -> DataFrame:
    """Publish the panel of one data delivery; those of other deliveries stay as they are."""
    return publish(panel, name, release=delivery)


def release_contents(spark: SparkSession, name: str, deliveries: list[str]) -> DataFrame:
    """Rows, products and totals per month of each published release."""
    panels = [read_release(spark, name, d).select(F.lit(d).alias("release"), "year_month", "productid", "sales_units", "inventory_level")
              for d in deliveries]
    return reduce(DataFrame.unionByName, panels).groupBy("release", "year_month").agg(
        F.count("*").alias("panel_rows"), F.count_distinct("productid").alias("products"),
        F.sum("sales_units").alias("sales_units"), F.sum("inventory_level").alias("inventory_level"))


def panel_releases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the panel without and then with the test year, and list what both releases hold."""
    name = f"panel_releases/{source_tag(base_dir)}"
    publish_panel(panel_rows(spark, base_dir, with_test=False), "2024", name)
    publish_panel(panel_rows(spark, base_dir), "2025", name)
    return release_contents(spark, name, ["2024", "2025"])
