"""Every version of the monthly shipment figures, as month closes reported them.

A month closes at 00:00 on the 4th of the next one, and each close reports all
closed months anew from what has been loaded by then.  Instead of computing every
close, each revision of a movement adds its amounts at the first close that sees
it and takes them back at the first that sees a higher revision.  Running sums of
these changes give the figures at any close.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import month_start
from stockcast.operators.movements import normalize_movements

CLOSE_DAY = 4
# Smaller differences between two closes do not count as a change.
SAME = 0.005
FIGURES = ["shipped_units", "returned_units", "net_units", "revenue"]


def close_after(month: Column) -> Column:
    """The day on which a month closes."""
    return F.date_add(F.add_months(month, 1), CLOSE_DAY - 1)


def first_close(time: Column) -> Column:
    """The first close that sees what was loaded at a time."""
    this_month = F.date_add(month_start(time), CLOSE_DAY - 1)
    return F.when(time <= this_month.cast("timestamp_ntz"), this_month).otherwise(close_after(month_start(time)))


def figures_as_reported(feed: DataFrame) -> DataFrame:
    """The figures of each product and month at every close where they first appear or change.

    ``superseded_on`` is the close of the next version, null for the newest.
    Figures of a month whose last shipment or return was corrected away become 0.
    A product with much of the feed costs one row per month, close and task.
    """
    seen = first_close(F.col("loaded_at"))
    rows = normalize_movements(feed).withColumn("seen", seen)
    higher_first = Window.partitionBy("movement_id").orderBy(F.desc("revision"))
    until = F.min("seen").over(higher_first.rangeBetween(Window.unboundedPreceding, -1))
    # copies of a revision count once, from the earliest on
    copy = F.row_number().over(Window.partitionBy("movement_id", "revision").orderBy("loaded_at"))
    rows = rows.withColumn("copy", copy).filter("copy = 1").withColumn("until", until)
    rows = rows.filter(F.col("movement_type").isin("shipment", "return") & (F.col("until").isNull() | (F.col("seen") < F.col("until"))))

    month = month_start(F.col("event_time"))
    changes = F.array(F.struct(F.lit(1).alias("sign"), F.col("seen").alias("on")), F.struct(F.lit(-1).alias("sign"), F.col("until").alias("on")))
    rows = rows.select("productid", month.alias("month"), "movement_type", "quantity", "unit_price", F.inline(changes)).filter("on IS NOT NULL")
    shipped, amount = F.col("movement_type") == "shipment", F.col("sign") * F.col("quantity")
    paid = F.coalesce(amount * F.col("unit_price"), F.lit(0.0))
    steps = rows.groupBy("productid", "month", F.greatest("on", close_after(F.col("month"))).alias("reported_on")).agg(
        F.sum("sign").alias("n"), F.sum(F.when(shipped, amount).otherwise(0.0)).alias("shipped"),
        F.sum(F.when(shipped, 0.0).otherwise(amount)).alias("returned"), F.sum(F.when(shipped, paid).otherwise(-paid)).alias("revenue"))

    by_close = Window.partitionBy("productid", "month").orderBy("reported_on")  # as many rows as there are closes
    so_far = by_close.rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("n").over(so_far)
    totals = [F.when(known == 0, 0.0).otherwise(F.sum(c).over(so_far)).alias(c) for c in ("shipped", "returned", "revenue")]
    versions = steps.select("productid", "month", "reported_on", known.alias("known"), *totals).select(
        "productid", "month", "reported_on", "known", F.col("shipped").alias("shipped_units"), F.col("returned").alias("returned_units"),
        (F.col("shipped") - F.col("returned")).alias("net_units"), "revenue")
    appeared = F.max("known").over(by_close.rowsBetween(Window.unboundedPreceding, -1))
    differs = F.greatest(*[F.abs(F.col(c) - F.lag(c).over(by_close)) for c in FIGURES]) >= SAME
    new = F.when(F.coalesce(appeared, F.lit(0)) == 0, F.col("known") > 0).otherwise(differs)
    versions = versions.withColumn("new", new).filter("new")
    return versions.select("productid", "month", "reported_on", F.lead("reported_on").over(by_close).alias("superseded_on"), *FIGURES)


def figures_at(history: DataFrame, close: date) -> DataFrame:
    """The figures that one close reported, from the table of :func:`figures_as_reported`."""
    on = F.lit(close)
    return history.filter((F.col("reported_on") <= on) & (F.col("superseded_on").isNull() | (F.col("superseded_on") > on))).select(
        "productid", "month", *FIGURES)
