"""Inventory metrics on the product-month panel.

Every metric is added only when its input columns exist.  Rounding is half to
even and rounded values feed the later metrics, so the order of the
``withColumns`` steps is part of the result.  Division by zero gives null.
Trailing sums run over rows, not calendar months, and include the current
month, so the annual figures carry the current month's sales and must be
lagged before they are used to predict it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import rnd, safe_div

KEY = "productid"
DATE = "date"


def series_window(key: str = KEY, date: str = DATE):
    return Window.partitionBy(key).orderBy(date)


def split_repeated_dates(panel: DataFrame, key: str = KEY, date: str = DATE) -> tuple[DataFrame, DataFrame]:
    """Separate products that have two rows in one month from the rest.

    A repeated dimension key multiplies panel rows, and a series with two rows
    per month has no defined order.  Both windows are partitioned by the
    product, so they reuse the panel's partitioning instead of shuffling.
    """
    per_date = Window.partitionBy(key, date)
    per_key = Window.partitionBy(key)
    flagged = panel.withColumn("__n", F.count(F.lit(1)).over(per_date)).withColumn(
        "__worst", F.max("__n").over(per_key))
    good = flagged.filter(F.col("__worst") == 1).drop("__n", "__worst")
    rejected = flagged.filter(F.col("__worst") > 1).drop("__n", "__worst")
    return good, rejected


def period_keys(df: DataFrame) -> DataFrame:
    """``year`` as the label's first four characters and the whole label as an integer."""
    return df.withColumns({
        "year": F.substring(F.col("year_month"), 1, 4),
        "year_month_numeric": F.col("year_month").cast("int"),
    })


def _trailing(col: str, w) -> tuple:
    frame = w.rowsBetween(-11, 0)
    return F.sum(col).over(frame), F.count(col).over(frame)


def add_derived_metrics(df: DataFrame, key: str = KEY, date: str = DATE,
                        additive_reorder_point: bool = False) -> DataFrame:
    """Period keys and the ten inventory metrics, each guarded by its inputs.

    ``additive_reorder_point`` switches the reorder point from lead-time
    demand divided by safety-stock months to lead-time demand plus safety
    stock (average monthly demand times safety-stock months).
    """
    cols = set(df.columns)
    w = series_window(key, date)
    out = period_keys(df) if "year_month" in cols else df
    steps: list[dict] = []

    def has(*names):
        return all(n in cols for n in names)

    if has("sales_units", "price_pln_per_unit"):
        steps.append({"monthly_revenue": rnd(F.col("sales_units") * F.col("price_pln_per_unit"), 2)})
    if has("inventory_level", "storage_cost_pln_per_unit_month"):
        steps.append({"inventory_carrying_cost": rnd(
            F.col("inventory_level") * F.col("storage_cost_pln_per_unit_month"), 2)})
    if has("sales_units"):
        total, n = _trailing("sales_units", w)
        steps.append({"annual_sales": F.when(n == 12, rnd(total, 0))})
        cols.add("annual_sales")
    if has("inventory_level"):
        total, n = _trailing("inventory_level", w)
        steps.append({"average_inventory": F.when(n == 12, rnd(total / 12, 0))})
        cols.add("average_inventory")
    if has("annual_sales"):
        steps.append({"average_monthly_demand": rnd(F.col("annual_sales") / 12, 0)})
        cols.add("average_monthly_demand")
    if has("inventory_level", "sales_units"):
        steps.append({"excess_inventory": F.col("inventory_level") - F.col("sales_units")})
        cols.add("excess_inventory")
    if has("annual_sales", "average_inventory"):
        steps.append({"inventory_turnover": safe_div(F.col("annual_sales"), F.col("average_inventory"))})
    if has("average_monthly_demand", "lead_time_months"):
        steps.append({"lead_time_demand": F.col("average_monthly_demand") * F.col("lead_time_months")})
        cols.add("lead_time_demand")
    if has("lead_time_demand", "safety_stock_months"):
        if additive_reorder_point:
            rop = F.col("lead_time_demand") + F.col("average_monthly_demand") * F.col("safety_stock_months")
        else:
            rop = safe_div(F.col("lead_time_demand"), F.col("safety_stock_months"))
        steps.append({"reorder_point": rnd(rop, 0)})
    if has("excess_inventory", "price_pln_per_unit"):
        steps.append({"expiration_risk": F.col("excess_inventory") * F.col("price_pln_per_unit")})
    for step in steps:
        out = out.withColumns({k: v.cast("double") for k, v in step.items()})
    return out


def reorder_point_additive(df: DataFrame) -> DataFrame:
    """Reorder point as lead-time demand plus safety stock, rounded half to even."""
    return df.withColumn("reorder_point_additive", rnd(
        F.col("lead_time_demand") + F.col("average_monthly_demand") * F.col("safety_stock_months"), 0))
