"""Production plans and replays of ordering policies, month by month.

Stock at the end of a month decides the next one, so a plan is a fold over a
product's months.  Each product's months are first gathered into one short
array (twelve entries); the fold then runs as a built-in array expression on
that row, and products are spread over all tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import nan_to_null
from stockcast.operators.forecast import month_index

KEY, DATE, TARGET = "productid", "date", "sales_units"
YEAR = 12


def _usable(*columns: str) -> Column:
    """Whether all columns hold a number of 0 or more."""
    known = F.lit(True)
    for c in columns:
        known = known & F.coalesce(nan_to_null(F.col(c).cast("double")) >= 0, F.lit(False))
    return known


def production_plan(metrics: DataFrame, window: int = 3) -> DataFrame:
    """What to produce in each of the 12 months after a product's latest one, and when to start.

    Demand is the sales of the same month a year before, or the mean of the last
    ``window`` months where that is missing; negative demand counts as none.
    Nothing can arrive before the lead time has passed.  From then on, each month
    receives what covers its demand and leaves the safety stock.  Demand beyond
    the stock is short: it is lost, not carried over.  Products without a stock,
    lead time or safety stock of 0 or more, or without any forecast for some
    month, have no plan.
    """
    latest_first = Window.partitionBy(KEY).orderBy(F.desc(DATE))
    recent = metrics.withColumn("__age", F.row_number().over(latest_first)).filter(F.col("__age") <= max(window, YEAR))
    latest = F.struct(DATE, "inventory_level", "lead_time_months", "safety_stock_months")
    products = recent.groupBy(KEY).agg(
        F.max(F.when(F.col("__age") == 1, latest)).alias("__latest"),
        F.avg(F.when(F.col("__age") <= window, F.col(TARGET))).alias("__mean"),
        F.map_from_entries(F.collect_list(F.struct(month_index(F.col(DATE)), TARGET))).alias("__sales"))
    products = products.select(KEY, "__latest.*", "__mean", "__sales").filter(
        _usable("inventory_level", "lead_time_months", "safety_stock_months"))

    horizons = F.sequence(F.lit(1), F.lit(YEAR))
    last = month_index(F.col(DATE))
    forecast = F.transform(horizons, lambda h: F.coalesce(F.try_element_at("__sales", last + h - YEAR), F.col("__mean")))
    products = products.withColumn("__demand", forecast).filter(~F.exists("__demand", lambda d: d.isNull()))
    lead, safety = F.col("lead_time_months"), F.col("safety_stock_months")

    def month(stock: Column, h: Column) -> Column:
        """One month of the plan, from the stock that it opens with."""
        demand = F.greatest(F.element_at("__demand", h), F.lit(0.0))
        due = F.greatest(demand + safety * demand - stock, F.lit(0.0))
        received = F.when(h <= lead, F.lit(0.0)).otherwise(due)
        short = F.greatest(demand - (stock + received), F.lit(0.0))
        return F.struct(h.alias("horizon"), demand.alias("demand"), stock.alias("opening_stock"), received.alias("receipt_units"),
                        short.alias("short_units"), (stock + received - demand + short).alias("closing_stock"))

    start = F.array(month(F.col("inventory_level").cast("double"), F.lit(1)))
    plan = F.aggregate(F.sequence(F.lit(2), F.lit(YEAR)), start,
                       lambda done, h: F.concat(done, F.array(month(F.element_at(done, -1)["closing_stock"], h))))
    rows = products.select(KEY, DATE, "lead_time_months", F.inline(plan))
    target = F.add_months(F.col(DATE), F.col("horizon"))
    started = F.when(F.col("horizon") > lead, F.add_months(F.col(DATE), (F.col("horizon") - lead).cast("int")))
    return rows.select(KEY, target.alias("month"), "horizon", "demand", "opening_stock", "receipt_units",
                       started.alias("start_month"), "short_units", "closing_stock")


def ordering_replay(metrics: DataFrame, year: int = 2025, window: int = 3) -> DataFrame:
    """Replay a year of orders under two ways to expect demand: the annual plan, and a forecast.

    ``plan`` expects a twelfth of the year's planned units each month, and
    ``forecast`` the mean of the last ``window`` months before the year.  Each
    month orders what lifts stock and open orders to the expected demand over lead
    time, safety stock and one month more; receives what was ordered a lead time
    ago; and meets the real demand as far as the stock goes.  The rest is lost.
    Products take part if they have a row in the month before the year, and on it
    all that both policies need.
    """
    before = date(year - 1, 12, 1)
    latest_first = Window.partitionBy(KEY).orderBy(F.desc(F.when(F.col(DATE) <= F.lit(before), F.col(DATE))))
    known = F.col(DATE) <= F.lit(before)
    rows = metrics.filter(F.col(DATE) < F.lit(date(year + 1, 1, 1))).withColumn("__age", F.row_number().over(latest_first))
    planned = f"plan_{year}_units"
    numbers = ["inventory_level", "price_pln_per_unit", "storage_cost_pln_per_unit_month", "lead_time_months", "safety_stock_months", planned]
    products = rows.groupBy(KEY).agg(
        F.max(F.when(F.col(DATE) == F.lit(before), F.struct(*numbers))).alias("__start"),
        F.avg(F.when(known & (F.col("__age") <= window), F.col(TARGET))).alias("forecast"),
        F.map_from_entries(F.collect_list(F.when(~known, F.struct(F.month(DATE), TARGET)))).alias("__sales"))
    products = products.select(KEY, "__start.*", "forecast", "__sales", (F.col(f"__start.{planned}") / YEAR).alias("plan"))
    products = products.filter(_usable(*numbers, "forecast")).withColumn("__policy", F.explode(F.array(*[
        F.struct(F.lit(name).alias("policy"), F.col(name).alias("expected")) for name in ("plan", "forecast")])))
    lead = F.col("lead_time_months").cast("int")
    goal = F.col("__policy.expected") * (lead + F.col("safety_stock_months") + 1)
    zero = F.lit(0.0)

    def month(state: Column, m: Column) -> Column:
        """The state after month ``m``: stock, orders by month, those still open, and the year's sums."""
        order = F.greatest(goal - state["stock"] - state["open"], zero)
        orders = F.concat(state["orders"], F.array(order))
        received = F.when(m > lead, F.element_at(orders, F.greatest(m - lead, F.lit(1)))).otherwise(zero)
        demand = F.greatest(F.coalesce(F.try_element_at("__sales", m), zero), zero)
        stock = state["stock"] + received
        left = F.greatest(stock - demand, zero)
        return F.struct(left.alias("stock"), orders.alias("orders"), (state["open"] + order - received).alias("open"),
                        (state["demand"] + demand).alias("demand"), (state["lost"] + F.greatest(demand - stock, zero)).alias("lost"),
                        (state["held"] + left).alias("held"))

    start = F.struct(F.col("inventory_level").cast("double").alias("stock"), F.array().cast("array<double>").alias("orders"), zero.alias("open"),
                     zero.alias("demand"), zero.alias("lost"), zero.alias("held"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(YEAR)), start, month)
    return products.withColumn("__end", end).select(
        F.col("__policy.policy").alias("policy"), KEY, F.col("__end.demand").alias("demand_units"), F.col("__end.lost").alias("lost_units"),
        (F.col("__end.lost") * F.col("price_pln_per_unit")).alias("lost_revenue"),
        (F.col("__end.held") * F.col("storage_cost_pln_per_unit_month")).alias("carrying_cost"))


def policy_totals(replay: DataFrame) -> DataFrame:
    """Products, demand, losses and cost of each policy."""
    sums = ("demand_units", "lost_units", "lost_revenue", "carrying_cost")
    return replay.groupBy("policy").agg(F.count("*").alias("products"), *[F.sum(c).alias(c) for c in sums])
