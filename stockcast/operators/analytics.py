"""Reports on the metrics panel: calendars, trends, seasonality, stock exposure.

Every report is a grouped aggregate or a per-product window over the panel,
so each partitions by product and combines partial aggregates before the
shuffle.  The one global ordering (ABC classes) uses a range-partitioned
running sum rather than a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import rnd, safe_div
from stockcast.operators.evaluate import EPS

KEY, DATE = "productid", "date"


def date_parts(panel: DataFrame) -> DataFrame:
    """Month, quarter and year of every panel row."""
    d = F.col(DATE)
    return panel.select(KEY, DATE, F.month(d).alias("month"), F.quarter(d).alias("quarter"), F.year(d).alias("year"))


def trailing_mean(panel: DataFrame, rows: int = 7, value: str = "sales_units",
                  name: str = "sales_7day_avg") -> DataFrame:
    """Mean of the non-null values over the current and ``rows - 1`` preceding rows of each product, to cents."""
    w = Window.partitionBy(KEY).orderBy(DATE).rowsBetween(-(rows - 1), 0)
    return panel.select(KEY, DATE, rnd(F.avg(value).over(w), 2).alias(name))


def group_total(panel: DataFrame, value: str = "sales_units", name: str = "product_total_qty") -> DataFrame:
    """The product's total over all its rows, on each row; 0 when every value is null."""
    w = Window.partitionBy(KEY)
    return panel.select(KEY, DATE, F.coalesce(F.sum(value).over(w), F.lit(0.0)).cast("double").alias(name))


def preview(panel: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in product and month order."""
    return panel.orderBy(F.asc_nulls_last(KEY), F.asc_nulls_last(DATE)).limit(n)


def quarterly_sales(panel: DataFrame) -> DataFrame:
    """Units and revenue per product and calendar quarter, with the months that reported sales."""
    return panel.groupBy(KEY, F.year(DATE).alias("year"), F.quarter(DATE).alias("quarter")).agg(
        F.sum("sales_units").alias("sales_units"),
        F.sum("monthly_revenue").alias("revenue"),
        F.count("sales_units").cast("long").alias("months"),
    )


def series_gaps(panel: DataFrame) -> DataFrame:
    """Span of each product's series, the months missing inside it and months without sales."""
    span = panel.groupBy(KEY).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("months_present"),
        F.count_distinct(DATE).alias("__distinct"),
        F.count_if(F.col("sales_units").isNull()).cast("long").alias("null_sales_months"),
    )
    calendar = F.months_between(F.col("last_date"), F.col("first_date")).cast("long") + 1
    return span.select(KEY, "first_date", "last_date", "months_present",
                       (calendar - F.col("__distinct")).cast("long").alias("months_missing"), "null_sales_months")


def plan_vs_actual(panel: DataFrame, years=(2023, 2024, 2025)) -> DataFrame:
    """The manual annual plan against actual units and revenue, per product and year."""
    year = F.year(DATE)
    planned_units = F.lit(None).cast("long")
    planned_pln = F.lit(None).cast("double")
    for y in years:
        planned_units = F.when(year == y, F.col(f"plan_{y}_units")).otherwise(planned_units)
        planned_pln = F.when(year == y, F.col(f"plan_{y}_pln")).otherwise(planned_pln)
    rows = panel.filter(year.isin(list(years))).withColumns(
        {"year": year, "__pu": planned_units, "__pp": planned_pln})
    agg = rows.groupBy(KEY, "year").agg(
        F.max("__pu").alias("planned_units"),
        F.sum("sales_units").alias("actual_units"),
        F.max("__pp").alias("planned_pln"),
        F.sum("monthly_revenue").alias("actual_revenue"),
        F.count("sales_units").cast("long").alias("months"),
    )
    err = F.lit(100.0) * F.abs(F.col("actual_units") - F.col("planned_units")) / F.greatest(
        F.abs(F.col("actual_units")), F.lit(EPS))
    return agg.select(KEY, "year", "planned_units", "actual_units", "planned_pln", "actual_revenue", "months",
                      err.alias("abs_pct_error"))


def seasonality_profile(panel: DataFrame) -> DataFrame:
    """Average sales per calendar month relative to the product's overall monthly average.

    The overall average is rebuilt from the per-month sums and counts with a
    window over the product's twelve rows, so no join is needed.
    """
    monthly = panel.filter(F.col("sales_units").isNotNull()).groupBy(KEY, F.month(DATE).alias("month")).agg(
        F.sum("sales_units").alias("__sum"), F.count("sales_units").alias("years"))
    per_product = Window.partitionBy(KEY)
    overall = F.sum("__sum").over(per_product) / F.sum("years").over(per_product)
    return monthly.select(
        KEY, "month", (F.col("__sum") / F.col("years")).alias("mean_sales"),
        safe_div(F.col("__sum") / F.col("years"), overall).alias("seasonal_index"),
        F.col("years").cast("long"))


def yearly_sales_trend(panel: DataFrame) -> DataFrame:
    """Units per product and year with growth over the directly preceding year."""
    yearly = panel.groupBy(KEY, F.year(DATE).alias("year")).agg(
        F.sum("sales_units").alias("total_sales"), F.count("sales_units").cast("long").alias("months"))
    w = Window.partitionBy(KEY).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_sales").over(w))
    return yearly.select(KEY, "year", "total_sales", "months",
                         safe_div(F.col("total_sales") - prev, prev).alias("yoy_growth"))


def stockout_months(panel: DataFrame) -> DataFrame:
    """Months ending without stock, their share of months with a stock figure, and the first one."""
    inv = F.col("inventory_level")
    agg = panel.groupBy(KEY).agg(
        F.count(inv).cast("long").alias("stock_months"),
        F.count_if(inv <= 0).cast("long").alias("stockout_months"),
        F.min(F.when(inv <= 0, F.col(DATE))).alias("first_stockout"),
    )
    return agg.select(KEY, "stock_months", "stockout_months",
                      safe_div(F.col("stockout_months").cast("double"), F.col("stock_months").cast("double"))
                      .alias("stockout_share"), "first_stockout")


def latest_rows(panel: DataFrame, columns: list[str]) -> DataFrame:
    """Each product's row with the greatest date, restricted to ``columns``."""
    latest = panel.groupBy(KEY).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(DATE)).alias("__r"))
    return latest.select(KEY, *[F.col(f"__r.{c}").alias(c) for c in columns])


def top_expiration_risk(panel: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products with the highest expiration risk in their latest month.

    The limit is the report itself.  Spark keeps a bounded top-``n`` per
    partition and merges them, so only ``n`` rows ever meet in one task; the
    rank is numbered over those ``n`` rows.
    """
    latest = latest_rows(panel, [DATE, "expiration_risk", "excess_inventory", "shelf_life_months"])
    top = latest.filter(F.col("expiration_risk").isNotNull()).orderBy(
        F.desc("expiration_risk"), F.asc(KEY)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("expiration_risk"), F.asc(KEY)))
    return top.select(rank.cast("int").alias("rank"), KEY, DATE, "expiration_risk", "excess_inventory",
                      "shelf_life_months")


def revenue_rollup(panel: DataFrame) -> DataFrame:
    """Revenue, units and carrying cost by month, by year and overall, in one rollup aggregate."""
    rolled = panel.rollup(F.year(DATE).alias("year"), F.month(DATE).alias("month")).agg(
        F.sum("monthly_revenue").alias("revenue"),
        F.sum("sales_units").alias("units"),
        F.sum("inventory_carrying_cost").alias("carrying_cost"),
        F.grouping_id().alias("__g"),
    )
    level = F.when(F.col("__g") == 0, "month").when(F.col("__g") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"),
                         "revenue", "units", "carrying_cost")


def short_shelf_life_exposure(panel: DataFrame, max_shelf_life: int = 6) -> DataFrame:
    """Stock value and months of cover of short-shelf-life products in their latest month."""
    short = panel.filter(F.col("shelf_life_months") <= max_shelf_life)
    latest = latest_rows(short, [DATE, "shelf_life_months", "inventory_level", "price_pln_per_unit",
                                 "average_monthly_demand"])
    demand = F.col("average_monthly_demand")
    safe = F.when(demand.isNull() | (demand == 0), F.lit(1.0)).otherwise(demand)
    cover = F.col("inventory_level") / safe
    return latest.select(
        KEY, DATE, "shelf_life_months", F.col("inventory_level").alias("stock"),
        (F.col("inventory_level") * F.col("price_pln_per_unit")).alias("stock_value"),
        cover.alias("months_of_cover"),
        (cover > F.col("shelf_life_months")).alias("cover_exceeds_shelf_life"))


def running_share(df: DataFrame, value: str, key: str, ranges: int | None = None) -> DataFrame:
    """Adds ``prior_share``: the sum of ``value`` over rows with more of it, over the total.

    Ties are ordered by ``key``.  Fixed boundaries, taken from the values, deal
    the rows to ranges; each range has its own running sum, to which the totals
    of the ranges above are added.  A row's range depends on its value alone, so
    the result does not depend on where the boundaries lie.  ``df`` is read
    several times and must give the same values each time: pass a stored table.
    """
    ranges = ranges or df.sparkSession.sparkContext.defaultParallelism
    cuts = df.approxQuantile(value, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    above = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<double>"), lambda c: c > F.col(value)))
    ranged = df.withColumn("__range", above)
    totals = ranged.groupBy("__range").agg(F.sum(value).alias("__part"))  # one row per range
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", F.coalesce(F.sum("__part").over(earlier), F.lit(0.0)).alias("__offset"),
                            F.sum("__part").over(Window.partitionBy(F.lit(1))).alias("__total"))
    within = Window.partitionBy("__range").orderBy(F.desc(value), F.asc(key)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__before", F.coalesce(F.sum(value).over(within), F.lit(0.0)))
    return local.join(F.broadcast(offsets), "__range").withColumn(
        "prior_share", (F.col("__offset") + F.col("__before")) / F.col("__total")).drop("__range", "__before", "__offset", "__total")


def yearly_revenue(panel: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue per product in one year."""
    return panel.filter(F.year(DATE) == year).groupBy(KEY).agg(F.sum("monthly_revenue").alias("revenue"))


def abc_classification(revenue: DataFrame, a: float = 0.80, b: float = 0.95) -> DataFrame:
    """ABC classes by revenue: A while the revenue before a product is under 80%, B under 95%.

    ``revenue`` is a stored table of one row per product.  Products without
    positive revenue are C with a null share.
    """
    positive = F.col("revenue") > 0
    ranked = running_share(revenue.filter(positive), "revenue", KEY)
    share = F.col("prior_share")
    cls = F.when(share < a, "A").when(share < b, "B").otherwise("C")
    rest = revenue.filter(~F.coalesce(positive, F.lit(False)))
    return ranked.select(KEY, "revenue", share, cls.alias("abc_class")).unionByName(
        rest.select(KEY, "revenue", F.lit(None).cast("double").alias("prior_share"), F.lit("C").alias("abc_class")))


def demand_intermittency(panel: DataFrame, adi_cut: float = 1.32, cv2_cut: float = 0.49) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy demand from the average demand interval and CV squared."""
    s = F.col("sales_units")
    agg = panel.filter(s.isNotNull()).groupBy(KEY).agg(
        F.count(s).cast("long").alias("months"),
        F.count_if(s != 0).cast("long").alias("nonzero_months"),
        F.avg(F.when(s != 0, s)).alias("__mean"),
        F.stddev_pop(F.when(s != 0, s)).alias("__std"),
    )
    adi = safe_div(F.col("months").cast("double"), F.col("nonzero_months").cast("double"))
    cv = safe_div(F.col("__std"), F.col("__mean"))
    cv2 = F.when(F.col("nonzero_months") > 0, cv * cv)
    out = agg.select(KEY, "months", "nonzero_months", adi.alias("adi"), cv2.alias("cv2"))
    pattern = (F.when(F.col("adi").isNull() | F.col("cv2").isNull(), F.lit(None))
               .when((F.col("adi") < adi_cut) & (F.col("cv2") < cv2_cut), "smooth")
               .when(F.col("adi") < adi_cut, "erratic")
               .when(F.col("cv2") < cv2_cut, "intermittent")
               .otherwise("lumpy"))
    return out.withColumn("pattern", pattern)
