"""Calendar, lag, rolling, growth and ratio features per product-month.

Missing months are inserted first, so a row offset equals a calendar-month
offset.  All lags and frames share one window specification, which Spark
plans as a single sort and a single window operator per product partition.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import growth

KEY = "productid"
DATE = "date"

# Columns of the feature table, in output order.
BASE_COLUMNS = [
    "productid", "product_name", "year_month", "date", "inventory_level", "sales_units",
    "price_pln_per_unit", "storage_cost_pln_per_unit_month", "shelf_life_months", "lead_time_months",
    "safety_stock_months", "monthly_revenue", "inventory_carrying_cost", "annual_sales",
    "average_inventory", "average_monthly_demand", "excess_inventory", "inventory_turnover",
    "lead_time_demand", "reorder_point", "expiration_risk", "year",
]
FEATURE_COLUMNS = [
    "month", "month_sin", "month_cos", "sales_lag_1", "sales_lag_3", "sales_lag_12",
    "sales_roll_mean_3", "sales_roll_std_3", "sales_roll_mean_6", "sales_roll_std_6", "price_lag_1",
    "price_pln_per_unit_pct_change", "inventory_lag_1", "inventory_lag_3", "sales_mom_1",
    "inventory_mom_1", "sales_yoy_growth", "average_monthly_demand_safe",
    "inventory_to_avg_monthly_demand", "excess_inventory_pct_of_avg_demand", "short_shelf_life_flag",
]

WARMUP_MONTHS = 11


def fill_month_gaps(panel: DataFrame, key: str = KEY, date: str = DATE, through=None,
                    defaults: dict | None = None) -> DataFrame:
    """Insert the months missing inside each product's span as rows of nulls.

    New rows carry the key, the date and the ``year_month`` label; everything
    else is null.  Each row looks ahead to its product's next date and emits
    itself followed by the months in between, so filling is one window and
    one generator inside the product partitions: no self-join, no second
    scan and no extra exchange.  Duplicate (key, date) rows are an error
    upstream and are not repaired here.

    ``through`` (a date) also extends every series up to that month, and
    ``defaults`` gives inserted rows a value other than null per column.
    """
    w = Window.partitionBy(key).orderBy(date)
    nxt = F.lead(F.col(date)).over(w)
    if through is not None:
        nxt = F.coalesce(nxt, F.add_months(F.lit(through), 1))
    missing = F.when(
        F.months_between(nxt, F.col(date)) > 1,
        F.sequence(F.add_months(F.col(date), 1), F.add_months(nxt, -1), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    dates = F.concat(F.array(F.col(date)), missing)
    exploded = panel.withColumn("__dates", dates).select(
        "*", F.posexplode("__dates").alias("__pos", "__date"))
    original = F.col("__pos") == 0
    values = {}
    for c in panel.columns:
        if c == key:
            continue
        if c == date:
            values[c] = F.col("__date")
        elif c == "year_month":
            values[c] = F.when(original, F.col(c)).otherwise(F.date_format(F.col("__date"), "yyyyMM"))
        elif defaults and c in defaults:
            values[c] = F.when(original, F.col(c)).otherwise(F.lit(defaults[c]))
        else:
            values[c] = F.when(original, F.col(c))
    return exploded.select(key, *[values[c].alias(c) for c in panel.columns if c != key]).select(*panel.columns)


def calendar_features(df: DataFrame, date: str = DATE) -> DataFrame:
    """Integer year and month, and the month on the unit circle."""
    angle = F.lit(2 * math.pi) * F.col("month") / F.lit(12.0)
    return df.withColumns({"year": F.year(date), "month": F.month(date)}).withColumns(
        {"month_sin": F.sin(angle), "month_cos": F.cos(angle)})


def lag_roll_features(df: DataFrame, key: str = KEY, date: str = DATE, target: str = "sales_units",
                      price: str = "price_pln_per_unit", lags=(1, 3, 12), rolls=(3, 6)) -> DataFrame:
    """Lags, trailing means and deviations, growth rates and demand ratios.

    Rolling frames cover the ``n`` preceding months and exclude the current
    one; the mean skips nulls, and the sample deviation is 0 below two values.
    Growth rates are 0 when either side is null or the base is 0.
    """
    cols = set(df.columns)
    w = Window.partitionBy(key).orderBy(date)
    new: dict = {}
    for n in lags:
        new[f"sales_lag_{n}"] = F.lag(target, n).over(w)
    for n in rolls:
        frame = w.rowsBetween(-n, -1)
        new[f"sales_roll_mean_{n}"] = F.avg(target).over(frame)
        new[f"sales_roll_std_{n}"] = F.coalesce(F.stddev_samp(target).over(frame), F.lit(0.0))
    if price in cols:
        prev_price = F.lag(price, 1).over(w)
        new["price_lag_1"] = prev_price
        new[f"{price}_pct_change"] = growth(F.col(price), prev_price)
    if "inventory_level" in cols:
        new["inventory_lag_1"] = F.lag("inventory_level", 1).over(w)
        new["inventory_lag_3"] = F.lag("inventory_level", 3).over(w)
    new["sales_mom_1"] = growth(F.col(target), F.lag(target, 1).over(w))
    if "inventory_level" in cols:
        new["inventory_mom_1"] = growth(F.col("inventory_level"), F.lag("inventory_level", 1).over(w))
    new["sales_yoy_growth"] = growth(F.col(target), F.lag(target, 12).over(w))
    out = df.withColumns(new)

    demand = F.col("average_monthly_demand") if "average_monthly_demand" in cols else F.lit(None)
    safe = F.when(demand.isNull() | (demand == 0), F.lit(1.0)).otherwise(demand).cast("double")
    out = out.withColumn("average_monthly_demand_safe", safe)
    if "inventory_level" in cols:
        ratios = {"inventory_to_avg_monthly_demand": F.col("inventory_level") / F.col("average_monthly_demand_safe")}
    else:
        ratios = {"inventory_to_avg_monthly_demand": F.lit(None).cast("double")}
    if "excess_inventory" in cols:
        ratios["excess_inventory_pct_of_avg_demand"] = (
            F.col("excess_inventory") / F.col("average_monthly_demand_safe"))
    else:
        ratios["excess_inventory_pct_of_avg_demand"] = F.lit(None).cast("double")
    if "lead_time_demand" not in cols:
        lead = F.col("lead_time_months") if "lead_time_months" in cols else F.lit(0)
        ratios["lead_time_demand"] = (F.col("average_monthly_demand_safe") * lead).cast("double")
    shelf = F.col("shelf_life_months") if "shelf_life_months" in cols else F.lit(None)
    ratios["short_shelf_life_flag"] = F.when(shelf <= 6, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return out.withColumns(ratios)


def drop_warmup(df: DataFrame, months: int = WARMUP_MONTHS, key: str = KEY, date: str = DATE) -> DataFrame:
    """Drop each product's first ``months`` rows, after the features are computed."""
    w = Window.partitionBy(key).orderBy(date)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") > months).drop("__rn")


def select_features(df: DataFrame) -> DataFrame:
    """The base columns that exist, then the lag, rolling and named features."""
    cols = set(df.columns)
    base = [c for c in BASE_COLUMNS if c in cols]
    lagged = [c for c in df.columns if c.startswith("sales_lag_") or c.startswith("sales_roll_")]
    named = [c for c in FEATURE_COLUMNS if c in cols and c not in lagged]
    ordered = base + [c for c in FEATURE_COLUMNS if c in cols and (c in lagged or c in named)]
    extra_lagged = [c for c in lagged if c not in ordered]
    return df.select(*(ordered + extra_lagged))


def feature_table(metrics: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Gap filling, calendar and window features, warm-up trim and column selection."""
    filled = fill_month_gaps(metrics, key, date)
    featured = lag_roll_features(calendar_features(filled, date), key, date)
    return select_features(drop_warmup(featured, WARMUP_MONTHS, key, date))
