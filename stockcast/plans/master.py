"""One agreed record per product, and what real production and demand say about its parameters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import clean_text, nan_to_null
from stockcast.operators.forecast import month_index
from stockcast.operators.panel import KEY, NAME, prepare_dimension
from stockcast.plans.panel import metrics_rows
from stockcast.sources.releases import publish
from stockcast.sources.tables import read_raw

# Months of buffer must have been enough for this share of tests, and a lead time for this share of orders.
COVERED, ON_TIME = 0.95, 0.9
NEGLIGIBLE = 1e-9


def product_master(parameters: DataFrame, plan: DataFrame, measures: list[DataFrame]) -> DataFrame:
    """One record per product id found in any table, each column settled by itself.

    A column takes the value that most of the product's rows have, and the
    smallest of equally frequent ones.  Names come from all tables, other columns
    from the parameters or the plan.  ``conflicts`` counts the columns on which the
    rows disagree.  Values are counted per product before they are compared, so a
    product with very many rows costs one row per distinct value.
    """
    parameters, plan, *measures = (prepare_dimension(t) for t in (parameters, plan, *measures))
    plan = plan.withColumnRenamed("price_pln_per_unit", "price_pln_per_unit_plan")
    columns = {c: t.schema[c].dataType for t in (parameters, plan) for c in t.columns if c not in (KEY, NAME)}
    names = reduce(DataFrame.unionByName, [t.select(KEY, NAME) for t in (parameters, plan, *measures)])

    def votes(table: DataFrame, chosen: list[str]) -> DataFrame:
        """A row per product, column and value: how many rows have it.  Each column has a field of its own type."""
        value = {c: nan_to_null(F.col(c)) if table.schema[c].dataType.typeName() == "double" else F.col(c) for c in chosen}
        cells = F.array(*[F.struct(F.lit(c).alias("column"), *[(value[k] if k == c else F.lit(None).cast(table.schema[k].dataType)).alias(k) for k in chosen])
                          for c in chosen])
        return table.select(KEY, F.inline(cells)).groupBy(KEY, "column", *chosen).agg(F.count("*").alias("n"))

    def settled(table: DataFrame, chosen: list[str]) -> DataFrame:
        counted = votes(table.filter(F.col(KEY).isNotNull()), chosen)

        def winner(c: str) -> Column:
            given = (F.col("column") == c) & F.col(c).isNotNull()
            most = F.min(F.when(given, F.struct((-F.col("n")).alias("n"), F.col(c).alias("value"))))
            return most["value"].alias(c)

        differing = [(F.count_if((F.col("column") == c) & F.col(c).isNotNull()) > 1).cast("int") for c in chosen]
        return counted.groupBy(KEY).agg(*[winner(c) for c in chosen], reduce(Column.__add__, differing).alias("conflicts"))

    parts = [settled(names, [NAME]), *[settled(t, [c for c in t.columns if c not in (KEY, NAME)]) for t in (parameters, plan)]]
    parts = [p.withColumnRenamed("conflicts", f"conflicts{i}") for i, p in enumerate(parts)]
    joined = parts[0].join(parts[1], KEY, "left").join(parts[2], KEY, "left")  # names hold every product
    conflicts = reduce(Column.__add__, [F.coalesce(F.col(f"conflicts{i}"), F.lit(0)) for i in range(3)])
    return joined.select(KEY, NAME, *columns, conflicts.cast("int").alias("conflicts"))


def production_lead_times(orders: DataFrame, lead_times: DataFrame) -> DataFrame:
    """How long production took per product, against the lead time that planning assumes.

    Only finished orders with dates in order count.  An order is done within n
    months if it was released by the same day n calendar months later, or by the
    end of that month if it is shorter.  Orders are counted per product and
    duration first, so a product with very many orders is no larger than others.
    """
    known = orders.filter(F.col("released_on") >= F.col("ordered_on")).select(
        clean_text(F.col("productid")).alias(KEY), F.datediff("released_on", "ordered_on").alias("days"),
        F.floor(F.months_between("released_on", "ordered_on")).cast("int").alias("whole"), "ordered_on", "released_on")
    # the fewest whole months within which the order was done, next to the months between its dates
    needed = F.when(F.col("released_on") <= F.add_months("ordered_on", F.greatest(F.col("whole") - 1, F.lit(0))), F.greatest(F.col("whole") - 1, F.lit(0)))
    needed = needed.when(F.col("released_on") <= F.add_months("ordered_on", F.col("whole")), F.col("whole")).otherwise(F.col("whole") + 1)
    counts = known.withColumn("months", needed).groupBy(KEY, "days", "months").agg(F.count("*").alias("n"))
    by_days = Window.partitionBy(KEY).orderBy("days", "months").rowsBetween(Window.unboundedPreceding, 0)
    by_months = Window.partitionBy(KEY).orderBy("months").rangeBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"upto": F.sum("n").over(by_days), "within": F.sum("n").over(by_months), "all": F.sum("n").over(Window.partitionBy(KEY))})
    upto, everything = F.col("upto"), F.col("all")
    rows = lead_times.select(F.col(KEY).alias("__id"), F.when(F.col("lead_time_months") >= 0, F.col("lead_time_months")).alias("lead_time_months"))
    joined = ranked.join(rows, F.col(KEY).eqNullSafe(F.col("__id")), "left")
    lead = F.col("lead_time_months")
    return joined.groupBy(KEY).agg(
        F.sum("n").alias("orders"),
        ((F.min(F.when(2 * upto >= everything, F.col("days"))) + F.min(F.when(2 * upto > everything, F.col("days")))) / 2).alias("median_days"),
        F.max(lead).alias("lead_time_months"),
        F.when(F.max(lead).isNotNull(), F.sum(F.when(F.col("months") > lead, F.col("n")).otherwise(0))).alias("late_orders"),
        F.min(F.when(F.col("within") >= ON_TIME * everything - NEGLIGIBLE, F.col("months"))).alias("observed_lead_time_months"))


def safety_stock_review(metrics: DataFrame, window: int = 3) -> DataFrame:
    """Whether each product's safety stock would have covered the demand over its lead time.

    Every month of the past is a test: the forecast made then, which is the mean
    of the last ``window`` months, against real sales of the lead time's months
    after it.  What they exceed the forecast by, in months of forecast demand, is
    the buffer that was needed.  Months without sales figures give no test.
    """
    latest = F.max_by(F.struct("lead_time_months", nan_to_null(F.col("safety_stock_months")).alias("safety_stock_months")), F.col("date"))
    by_month = Window.partitionBy(KEY).orderBy("__m")
    whole = Window.partitionBy(KEY)
    rows = metrics.select(KEY, "date", "sales_units", "lead_time_months", "safety_stock_months", month_index(F.col("date")).alias("__m"))
    rows = rows.withColumn("__p", latest.over(whole)).select(
        KEY, "__m", "sales_units", F.col("__p.lead_time_months").alias("lead_time_months"), F.col("__p.safety_stock_months").alias("safety_stock_months"))
    rows = rows.filter("lead_time_months > 0 AND safety_stock_months >= 0")
    # sales and known months up to each month: their differences give the months of any lead time
    upto = by_month.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "__forecast": F.avg("sales_units").over(by_month.rowsBetween(1 - window, 0)),
        "__sold": F.coalesce(F.sum("sales_units").over(upto), F.lit(0.0)), "__known": F.count("sales_units").over(upto)})
    ends = F.map_from_entries(F.collect_list(F.struct("__m", F.struct("__sold", "__known"))).over(whole))  # a product's months
    rows = rows.withColumn("__end", F.try_element_at(ends, (F.col("__m") + F.col("lead_time_months")).cast("int")))
    tests = rows.filter((F.col("__forecast") > 0) & (F.col("__end.__known") - F.col("__known") == F.col("lead_time_months")))
    need = F.greatest((F.col("__end.__sold") - F.col("__sold")) / F.col("__forecast") - F.col("lead_time_months"), F.lit(0.0))
    tests = tests.withColumn("need", need)
    enough = F.ceil(F.lit(COVERED) * F.count("*") - NEGLIGIBLE).cast("int")
    return tests.groupBy(KEY, "lead_time_months", "safety_stock_months").agg(
        F.count("*").alias("tests"), F.avg((F.col("need") <= F.col("safety_stock_months") + NEGLIGIBLE).cast("double")).alias("covered_share"),
        F.element_at(F.sort_array(F.collect_list("need")), enough).alias("needed_months"))


def _master(spark: SparkSession, base_dir: str) -> DataFrame:
    parameters, plan, *measures = (read_raw(spark, base_dir, t) for t in ("product_parameters", "financial_plan", "measures_train", "measures_test"))
    return product_master(parameters, plan, measures)


def product_master_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the master table."""
    return publish(_master(spark, base_dir), "product_master")


def production_lead_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return production_lead_times(read_raw(spark, base_dir, "production_orders"), _master(spark, base_dir))


def safety_stock_review_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return safety_stock_review(metrics_rows(spark, base_dir))
