"""Reports that follow production lots through time: expiry order and age at shipment.

Product ids are null where the feed has a blank one.  Joins below would lose
those, so they stand as empty texts in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import clean_text, month_start
from stockcast.operators.movements import signed_flow

LOT = ["productid", "lot_code"]
MICROS_PER_DAY = 86_400_000_000


def _no_null_products(df: DataFrame) -> DataFrame:
    return df.fillna("", ["productid"])


def _null_products(df: DataFrame) -> DataFrame:
    return df.withColumn("productid", F.nullif("productid", F.lit("")))


def _tick(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without a time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)


def least_over(points: DataFrame, spans: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each point, the least ``value`` of the spans that hold it; null if none does.

    ``points`` has whole numbers ``at``, and ``spans`` whole numbers ``lo`` and
    ``hi``, both ends included and none below 0.  Points and spans meet within
    equal ``keys``, which are never null.

    Halve the number line again and again.  At exactly one level the two ends of
    a span fall into neighbouring halves of one stretch: there it is all of the
    left half from ``lo`` on, and all of the right half up to ``hi``.  So in each
    half, the spans over a point are those that begin before it, or end after it,
    and a running minimum finds the least.  A point looks into those levels at
    which its keys have spans.  Rows grow with the levels, at most 63, and never
    with the number of spans over a point.
    """
    level = F.length(F.regexp_replace(F.bin(F.col("lo").bitwiseXOR(F.col("hi"))), "^0$", ""))

    def place(at: Column, of: Column) -> list[Column]:
        """The half that holds ``at`` at a level, and how far ``at`` lies from the middle's other side."""
        half = F.call_function("shiftright", at, F.greatest(of - 1, F.lit(0)).cast("int"))
        return [half.alias("half"), F.when(half % 2 == 0, at).otherwise(-at).alias("order")]

    ends = spans.withColumn("level", level).select(
        *keys, "level", F.col(value).alias("value"), F.explode(F.array_distinct(F.array("lo", "hi"))).alias("end"))
    ends = ends.select(*keys, "level", "value", *place(F.col("end"), F.col("level")), F.lit(None).cast("long").alias("at"))
    ends = ends.groupBy(*keys, "level", "half", "order", "at").agg(F.min("value").alias("value"))
    levels = ends.groupBy(*keys).agg(F.collect_set("level").alias("levels"))
    asked = points.join(levels, keys).select(*keys, "at", F.explode("levels").alias("level"))
    asked = asked.select(*keys, "level", F.lit(None).cast(ends.schema["value"].dataType).alias("value"),
                         *place(F.col("at"), F.col("level")), "at")
    reach = Window.partitionBy(*keys, "level", "half").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    found = asked.unionByName(ends).withColumn("value", F.min("value").over(reach)).filter(F.col("at").isNotNull())
    return found.groupBy(*keys, "at").agg(F.min("value").alias(value))


def lot_history(current: DataFrame) -> DataFrame:
    """Movements of known lots, with the lot's expiry and its stock right after each time it moved.

    Both windows have the same order, so that a task sorts its rows once.
    """
    in_time = Window.partitionBy(*LOT).orderBy("event_time")
    so_far = in_time.rangeBetween(Window.unboundedPreceding, 0)
    ever = in_time.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = current.filter(F.col("lot_code").isNotNull())
    return rows.select(*LOT, "movement_type", "quantity", "event_time", F.max("expires_on").over(ever).alias("expires_on"),
                       F.sum(signed_flow()).over(so_far).alias("stock"))


def stock_spans(history: DataFrame) -> DataFrame:
    """When each lot could be shipped: in stock and not expired, from ``lo`` to ``hi`` in microseconds.

    Stock counts from the moment after the movement that brought it up to and
    including the moment of the one that used it up.
    """
    in_time = Window.partitionBy(*LOT).orderBy("event_time")
    held = F.col("stock") > 0
    turns = history.filter(F.col("expires_on").isNotNull()).select(*LOT, "expires_on", "event_time", held.alias("held"))
    before = F.lag("held", 1, False).over(in_time)
    turns = turns.withColumn("turned", F.col("held") != before).filter("turned")
    turns = turns.withColumn("until", F.lead("event_time").over(in_time)).filter("held")
    last = (F.unix_date("expires_on").cast("long") + 1) * MICROS_PER_DAY - 1
    return turns.select("productid", "expires_on", (_tick(F.col("event_time")) + 1).alias("lo"),
                        F.least(_tick(F.col("until")), last).alias("hi")).filter("lo <= hi")


def fefo_violations(history: DataFrame) -> DataFrame:
    """Shipments that left an earlier-expiring lot of the product in stock, per product and month.

    ``history`` comes from :func:`lot_history`; it is read several times, so pass
    a stored table.  Shipments of lots without an expiry date are not judged.  A
    breach is a shipment at whose time another lot had stock left from before,
    was not expired and expires earlier than the shipped one.

    The earliest expiry in stock is looked up in two steps: per day for lots in
    stock all day, and within the day for those that come or go on it.  So the
    shipments of one product are spread by day.
    """
    history, at = _no_null_products(history), _tick(F.col("event_time"))
    shipped = history.filter((F.col("movement_type") == "shipment") & (F.col("quantity") > 0) & F.col("expires_on").isNotNull())
    shipped = shipped.groupBy("productid", F.floor(at / MICROS_PER_DAY).cast("long").alias("day"), at.alias("at"), "expires_on").agg(
        F.count("*").alias("shipments"), F.sum("quantity").alias("units"))

    first, last = (F.floor(F.col(c) / MICROS_PER_DAY).cast("long") for c in ("lo", "hi"))
    spans = stock_spans(history).withColumn("first", first).withColumn("last", last)
    starts, ends = F.col("first") * MICROS_PER_DAY, (F.col("last") + 1) * MICROS_PER_DAY - 1
    # the days that a span covers from beginning to end, and what it has of the others
    full = spans.select("productid", "expires_on", (F.col("first") + (F.col("lo") > starts).cast("int")).alias("lo"),
                        (F.col("last") - (F.col("hi") < ends).cast("int")).alias("hi")).filter("lo <= hi")
    one_day = F.array(F.struct(F.col("first").alias("day"), F.col("lo"), F.col("hi")))
    two_days = F.array(F.struct(F.col("first").alias("day"), F.col("lo"), ((F.col("first") + 1) * MICROS_PER_DAY - 1).alias("hi")),
                       F.struct(F.col("last").alias("day"), (F.col("last") * MICROS_PER_DAY).alias("lo"), F.col("hi")))
    parts = spans.select("productid", "expires_on", F.inline(F.when(F.col("first") == F.col("last"), one_day).otherwise(two_days)))
    parts = parts.filter(F.col("hi") - F.col("lo") < MICROS_PER_DAY - 1)

    days = shipped.select("productid", F.col("day").alias("at")).distinct()
    by_day = least_over(days, full, ["productid"], "expires_on").select(
        "productid", F.col("at").alias("day"), F.col("expires_on").alias("by_day"))
    by_time = least_over(shipped.select("productid", "day", "at").distinct(), parts, ["productid", "day"], "expires_on").select(
        "productid", "day", "at", F.col("expires_on").alias("by_time"))
    earliest = F.least("by_day", "by_time")  # of those that are known
    judged = shipped.join(by_day, ["productid", "day"], "left").join(by_time, ["productid", "day", "at"], "left").select(
        "productid", month_start(F.date_from_unix_date(F.col("day").cast("int"))).alias("month"), "shipments", "units",
        (earliest < F.col("expires_on")).alias("breach"))
    return _null_products(judged.groupBy("productid", "month").agg(
        F.sum("shipments").alias("shipments"),
        F.sum(F.when(F.col("breach"), F.col("shipments")).otherwise(0)).alias("breaches"),
        F.sum(F.when(F.col("breach"), F.col("units")).otherwise(0.0)).alias("breach_units")))


def lot_age_at_shipment(current: DataFrame, orders: DataFrame) -> DataFrame:
    """How old lots are when they ship, per product and month.

    A lot is released at the earliest release of its orders; its age counts in
    days from then.  Units of lots without a release are ``undated_units``, and
    those shipped before it ``premature_units``.  The mean age weighs each
    shipment by its units; it and the highest age leave both kinds out.

    Shipments are summed per lot and day before releases are joined, so neither
    several orders of a lot nor a product with much of the feed multiplies rows.
    """
    day = F.to_date("event_time")
    shipped = current.filter((F.col("movement_type") == "shipment") & F.col("lot_code").isNotNull() & (F.col("quantity") > 0))
    shipped = shipped.groupBy(*LOT, day.alias("day")).agg(F.sum("quantity").alias("units"))
    released = orders.select(clean_text(F.col("productid")).alias("productid"), "lot_code", "released_on").groupBy(*LOT).agg(
        F.min("released_on").alias("released_on"))
    rows = _no_null_products(shipped).join(_no_null_products(released), LOT, "left").select(
        "productid", month_start(F.col("day")).alias("month"), "units", F.datediff("day", "released_on").alias("age"))
    age, units = F.col("age"), F.col("units")
    return _null_products(rows.groupBy("productid", "month").agg(
        F.sum("units").alias("shipped_units"),
        F.coalesce(F.sum(F.when(age.isNull(), units)), F.lit(0.0)).alias("undated_units"),
        F.coalesce(F.sum(F.when(age < 0, units)), F.lit(0.0)).alias("premature_units"),
        (F.sum(F.when(age >= 0, age * units)) / F.sum(F.when(age >= 0, units))).alias("mean_age_days"),
        F.max(F.when(age >= 0, age)).alias("oldest_age_days")))
