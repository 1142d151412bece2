"""Declared schemas of the raw tables, with their raw mixed-case headers.

Declaring the schema avoids a type-inference pass over the files and makes a
drifting file fail loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRAIN_MONTHS = [f"m{y}{m:02d}" for y in (2023, 2024) for m in range(1, 13)]
TEST_MONTHS = [f"m2025{m:02d}" for m in range(1, 13)]


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


PRODUCT_PARAMETERS = _fields([
    ("ProductID", StringType()),
    ("Product_name", StringType()),
    ("Storage_cost_PLN_per_unit_month", DoubleType()),
    ("Shelf_life_months", LongType()),
    ("Lead_time_months", LongType()),
    ("Safety_stock_months", DoubleType()),
    ("Price_PLN_per_unit", DoubleType()),
])

FINANCIAL_PLAN = _fields([
    ("ProductID", StringType()),
    ("Product_name", StringType()),
    ("Plan_2023_units", LongType()),
    ("Plan_2024_units", LongType()),
    ("Plan_2025_units", LongType()),
    ("Plan_2023_PLN", DoubleType()),
    ("Plan_2024_PLN", DoubleType()),
    ("Plan_2025_PLN", DoubleType()),
    ("Price_PLN_per_unit", DoubleType()),
])


def measures_schema(months: list[str]) -> StructType:
    """Wide measure file: id, name, measure type, then one double per month."""
    return _fields(
        [("ProductID", StringType()), ("Product_name", StringType()), ("Type", StringType())]
        + [(m, DoubleType()) for m in months]
    )


MEASURES_TRAIN = measures_schema(TRAIN_MONTHS)
MEASURES_TEST = measures_schema(TEST_MONTHS)
# The columns of a measure file that are not months.
MEASURE_IDS = ("ProductID", "Product_name", "Type")
# Tables with one column per month, for any months.
WIDE_MEASURES = ("measures_train", "measures_test")

HOSPITALS = _fields([
    ("hospital_id", LongType()),
    ("hospital_name", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("beds", IntegerType()),
])

STOCK_MOVEMENTS = _fields([
    ("movement_id", LongType()),
    ("revision", IntegerType()),
    ("productid", StringType()),
    ("hospital_id", LongType()),
    ("movement_type", StringType()),
    ("quantity", DoubleType()),
    ("unit_price", DoubleType()),
    ("lot_code", StringType()),
    ("expires_on", DateType()),
    ("event_time", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
    ("note", StringType()),
])

PRODUCTION_ORDERS = _fields([
    ("order_id", LongType()),
    ("productid", StringType()),
    ("lot_code", StringType()),
    ("ordered_on", DateType()),
    ("released_on", DateType()),
])

LINEITEM = _fields([
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
    ("l_tax", DoubleType()),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", TimestampNTZType()),
])

# The metrics table, as far as features are built from it.
METRICS = _fields(
    [(c, StringType()) for c in ("productid", "product_name", "year_month")] + [("date", DateType())]
    + [(c, LongType()) for c in ("shelf_life_months", "lead_time_months")]
    + [(c, DoubleType()) for c in (
        "inventory_level", "sales_units", "price_pln_per_unit", "storage_cost_pln_per_unit_month", "safety_stock_months",
        "monthly_revenue", "inventory_carrying_cost", "annual_sales", "average_inventory", "average_monthly_demand",
        "excess_inventory", "inventory_turnover", "lead_time_demand", "reorder_point", "expiration_risk")])

RAW_SCHEMAS = {
    "product_parameters": PRODUCT_PARAMETERS,
    "financial_plan": FINANCIAL_PLAN,
    "measures_train": MEASURES_TRAIN,
    "measures_test": MEASURES_TEST,
    "hospitals": HOSPITALS,
    "stock_movements": STOCK_MOVEMENTS,
    "production_orders": PRODUCTION_ORDERS,
    "lineitem": LINEITEM,
}

# The six tables of the business, in the order reports list them.
BUSINESS_TABLES = [
    "product_parameters",
    "financial_plan",
    "measures_train",
    "measures_test",
    "hospitals",
    "stock_movements",
]
