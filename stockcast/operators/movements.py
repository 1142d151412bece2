"""Operators on the feed of stock movements.

The feed repeats rows, corrects them with higher revisions and delivers some
months late.  :func:`latest_revisions` reduces it to one current row per
movement; every report below starts from those rows.  Reports aggregate by
product (and month, hospital or lot) with partial aggregation before the
shuffle, so a product holding a large share of the feed costs one partial
row per task rather than one hot task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.scalars import clean_text, month_start
from stockcast.operators.features import fill_month_gaps

MOVEMENT_TYPES = ["shipment", "receipt", "return", "write_off", "adjustment"]
# Parts that the movements of one product or hospital are dealt to when joined with a dimension.
JOIN_PARTS = 16
COLUMNS = ["movement_id", "revision", "productid", "hospital_id", "movement_type", "quantity", "unit_price",
           "lot_code", "expires_on", "event_time", "loaded_at", "note"]


def normalize_movements(feed: DataFrame) -> DataFrame:
    """Trim and lower-case product ids and movement types."""
    return feed.withColumns({"productid": clean_text(F.col("productid")),
                             "movement_type": clean_text(F.col("movement_type"))})


def latest_revisions(feed: DataFrame) -> DataFrame:
    """One row per movement: the one with its highest revision.

    Copies share (movement_id, revision) and are identical, so whichever copy
    wins is the same row.  A first-row-per-group filter lets Spark cut each
    group to its top row inside every task before the shuffle.
    """
    cols = [c for c in COLUMNS if c in feed.columns]
    newest_first = Window.partitionBy("movement_id").orderBy(F.col("revision").desc())
    ranked = normalize_movements(feed).select(*cols).withColumn("__rn", F.row_number().over(newest_first))
    return ranked.filter(F.col("__rn") == 1).drop("__rn")


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start(F.col("event_time")))


def signed_flow(type_name: str = "movement_type", quantity: str = "quantity") -> Column:
    """Stock change of a movement: receipts, returns and adjustments add; shipments and write-offs remove."""
    type_col, qty = F.col(type_name), F.col(quantity)
    return (F.when(type_col.isin("receipt", "return", "adjustment"), qty)
            .when(type_col.isin("shipment", "write_off"), -qty)
            .otherwise(F.lit(0.0)))


def monthly_shipments(current: DataFrame) -> DataFrame:
    """Units shipped, returned and net, and revenue, per product and month."""
    t, q, p = F.col("movement_type"), F.col("quantity"), F.col("unit_price")
    rows = with_month(current).filter(t.isin("shipment", "return"))
    agg = rows.groupBy("productid", "month").agg(
        F.sum(F.when(t == "shipment", q)).alias("__ship"),
        F.sum(F.when(t == "return", q)).alias("__ret"),
        F.sum(F.when(t == "shipment", q * p)).alias("__rev_ship"),
        F.sum(F.when(t == "return", q * p)).alias("__rev_ret"),
    )
    zero = F.lit(0.0)
    ship, ret = F.coalesce(F.col("__ship"), zero), F.coalesce(F.col("__ret"), zero)
    return agg.select(
        "productid", "month", ship.alias("shipped_units"), ret.alias("returned_units"),
        (ship - ret).alias("net_units"),
        (F.coalesce(F.col("__rev_ship"), zero) - F.coalesce(F.col("__rev_ret"), zero)).alias("revenue"))


def stock_position_by_month(current: DataFrame, through: date = date(2025, 12, 1)) -> DataFrame:
    """Net flow per product and month and the running stock position at each month end.

    Months without movements are inserted with a zero flow from the
    product's first movement month through ``through``, inside the product
    partitions, and the position is a running sum over them.
    """
    monthly = with_month(current).filter(F.col("month") <= F.lit(through)).groupBy("productid", "month").agg(
        F.sum(signed_flow()).alias("net_flow"))
    filled = fill_month_gaps(monthly, key="productid", date="month", through=through, defaults={"net_flow": 0.0})
    w = Window.partitionBy("productid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("productid", "month", F.col("net_flow").cast("double"),
                         F.sum("net_flow").over(w).cast("double").alias("position"))


def late_movements(feed: DataFrame, close_day: int = 4) -> DataFrame:
    """Rows loaded after their event month closed (00:00 on the ``close_day`` of the next month), as they came."""
    close = F.date_add(F.add_months(month_start(F.col("event_time")), 1), close_day - 1).cast("timestamp_ntz")
    rows = feed.withColumn("close_time", close).filter(F.col("loaded_at") > F.col("close_time"))
    micros = F.timestamp_diff("MICROSECOND", F.col("close_time"), F.col("loaded_at"))
    return rows.dropDuplicates(["movement_id", "revision"]).select(
        "movement_id", "revision", "productid", "event_time", "loaded_at", "close_time",
        (micros / F.lit(86_400_000_000.0)).alias("lateness_days"))


def quarantine(current: DataFrame, parameters: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Current movements that fail validation, each with its first failing reason.

    Known products and hospitals are joined on their ids.  Each id is repeated
    once per part and movements are dealt to the parts by their own id, so that
    when a dimension is too large to broadcast, neither a product with much of
    the feed nor the movements without a hospital end up in one task.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))).alias("__part")
    products = parameters.select(clean_text(F.col("ProductID")).alias("productid")).filter(
        F.col("productid").isNotNull()).distinct().select("productid", part, F.lit(True).alias("__known_product"))
    known_hospitals = hospitals.select("hospital_id").distinct().select("hospital_id", part, F.lit(True).alias("__known_hospital"))
    rows = current.withColumn("__part", F.pmod(F.xxhash64("movement_id"), F.lit(JOIN_PARTS)).cast("int"))
    rows = rows.join(products, ["productid", "__part"], "left").join(known_hospitals, ["hospital_id", "__part"], "left")
    t, h = F.col("movement_type"), F.col("hospital_id")
    reason = (
        F.when(~F.coalesce(t.isin(MOVEMENT_TYPES), F.lit(False)), "unknown_type")
        .when(F.col("__known_product").isNull(), "unknown_product")
        .when(t.isin("shipment", "return") & h.isNull(), "missing_hospital")
        .when(h.isNotNull() & F.col("__known_hospital").isNull(), "unknown_hospital")
        .when((F.col("quantity") < 0) & (t != "adjustment"), "bad_quantity")
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "movement_id", "revision", "productid", "movement_type", "reason")


def hospital_monthly_demand(current: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Net units per hospital, product and month, with the hospital's region."""
    t, q = F.col("movement_type"), F.col("quantity")
    rows = with_month(current).filter(t.isin("shipment", "return") & F.col("hospital_id").isNotNull())
    agg = rows.groupBy("hospital_id", "productid", "month").agg(
        F.sum(F.when(t == "shipment", q).otherwise(-q)).alias("net_units"),
        F.count(F.lit(1)).cast("long").alias("movements"))
    regions = hospitals.select("hospital_id", "region").dropDuplicates(["hospital_id"])
    return agg.join(regions, "hospital_id", "left").select(
        "hospital_id", "productid", "month", "region", "net_units", "movements")


def hospital_region_demand(demand: DataFrame) -> DataFrame:
    """Net units and distinct hospitals per region and month, and per region over all months."""
    rolled = demand.rollup("region", "month").agg(
        F.sum("net_units").alias("net_units"),
        F.count_distinct("hospital_id").cast("long").alias("hospitals"),
        F.grouping_id().alias("__g"))
    return rolled.filter(F.col("__g") < 3).select(
        F.when(F.col("__g") == 0, "month").otherwise("region").alias("level"), "region", "month",
        "net_units", "hospitals")


def monthly_writeoffs(current: DataFrame) -> DataFrame:
    """Units written off per product and month, with the movements and distinct lots involved."""
    rows = with_month(current).filter(F.col("movement_type") == "write_off")
    return rows.groupBy("productid", "month").agg(
        F.sum("quantity").alias("writeoff_units"),
        F.count(F.lit(1)).cast("long").alias("movements"),
        F.count_distinct("lot_code").cast("long").alias("lots"))


def expiring_lots(current: DataFrame, horizon_end: date = date(2026, 4, 1),
                  period_end: date = date(2026, 1, 1)) -> DataFrame:
    """Lots still holding stock that expired or expire before ``horizon_end``."""
    lots = current.filter(F.col("lot_code").isNotNull()).groupBy("productid", "lot_code").agg(
        F.sum(signed_flow()).alias("net_units"), F.max("expires_on").alias("expires_on"))
    return lots.filter((F.col("net_units") > 0) & (F.col("expires_on") < F.lit(horizon_end))).select(
        "productid", "lot_code", "expires_on", "net_units", (F.col("expires_on") < F.lit(period_end)).alias("expired"))


def lot_expiry_projection(current: DataFrame, start: date = date(2026, 1, 1), demand_months: int = 3) -> DataFrame:
    """Units of each lot in stock that will be used, or expire unsold, at the recent rate of demand.

    From ``start`` on, a product's daily demand (shipments less returns of the
    ``demand_months`` before) uses up its lots in the order of their expiry.
    By the expiry of a lot the product has used the smaller of the demand until
    then and what the lots so far can give.  With S the stock of the lots up to
    each one and D the demand until its expiry, that is S plus the least D - S
    so far, if below 0: a running sum and a running minimum, and no loop over lots.

    Both run inside each month of expiry, and then over the months' totals, so no
    task has to hold all lots of a product.
    """
    t, day = F.col("movement_type"), F.to_date("event_time")
    recent = (day >= F.add_months(F.lit(start), -demand_months)) & (day < F.lit(start))
    demand = F.when(recent & (t == "shipment"), F.col("quantity")).when(recent & (t == "return"), -F.col("quantity"))
    rows = current.fillna("", ["productid"])  # a blank id, which a join would lose
    days = F.datediff(F.lit(start), F.add_months(F.lit(start), -demand_months))
    daily = rows.groupBy("productid").agg((F.greatest(F.coalesce(F.sum(demand), F.lit(0.0)), F.lit(0.0)) / days).alias("daily_demand"))
    lots = rows.filter(F.col("lot_code").isNotNull()).groupBy("productid", "lot_code").agg(
        F.sum(signed_flow()).alias("net_units"), F.max("expires_on").alias("expires_on"))
    lots = lots.filter((F.col("net_units") > 0) & (F.col("expires_on") >= F.lit(start))).join(daily, "productid")
    until = F.col("daily_demand") * (F.datediff("expires_on", F.lit(start)) + 1)
    lots = lots.withColumns({"__month": month_start(F.col("expires_on")), "__until": until})

    inside = Window.partitionBy("productid", "__month").orderBy("expires_on", "lot_code").rowsBetween(Window.unboundedPreceding, 0)
    lots = lots.withColumn("__stock", F.sum("net_units").over(inside))
    lots = lots.withColumn("__spare", F.min(F.col("__until") - F.col("__stock")).over(inside))
    months = lots.groupBy("productid", "__month").agg(F.sum("net_units").alias("__total"), F.min("__spare").alias("__least"))
    earlier = Window.partitionBy("productid").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("__before", F.coalesce(F.sum("__total").over(earlier), F.lit(0.0)))
    months = months.withColumn("__floor", F.least(F.lit(0.0), F.min(F.col("__least") - F.col("__before")).over(earlier)))
    lots = lots.join(months.select("productid", "__month", "__before", "__floor"), ["productid", "__month"])

    def used_by(stock: Column, spare: Column) -> Column:
        """Units that the product has used by then, from sums inside the month."""
        return F.col("__before") + stock + F.least(F.col("__floor"), spare - F.col("__before"))

    previous = Window.partitionBy("productid", "__month").orderBy("expires_on", "lot_code")
    before = F.coalesce(used_by(F.lag("__stock").over(previous), F.lag("__spare").over(previous)), F.col("__before") + F.col("__floor"))
    return lots.withColumn("used_units", used_by(F.col("__stock"), F.col("__spare")) - before).select(
        F.nullif("productid", F.lit("")).alias("productid"), "lot_code", "expires_on", "net_units", "daily_demand", "used_units",
        (F.col("net_units") - F.col("used_units")).alias("unsold_units"))


def product_hospital_concentration(current: DataFrame) -> DataFrame:
    """Buying hospitals per product and the share of the top one (smallest id on ties)."""
    t, q = F.col("movement_type"), F.col("quantity")
    per_pair = current.filter(t.isin("shipment", "return") & F.col("hospital_id").isNotNull()).groupBy(
        "productid", "hospital_id").agg(F.sum(F.when(t == "shipment", q).otherwise(-q)).alias("net"))
    positive = per_pair.filter(F.col("net") > 0)
    agg = positive.groupBy("productid").agg(
        F.count(F.lit(1)).cast("long").alias("hospitals"),
        F.max_by(F.struct("hospital_id", "net"), F.struct(F.col("net"), -F.col("hospital_id"))).alias("__top"),
        F.sum("net").alias("__total"))
    return agg.select("productid", "hospitals", F.col("__top.hospital_id").alias("top_hospital_id"),
                      (F.col("__top.net") / F.col("__total")).alias("top_share"))


def approx_distinct_hospitals(current: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct receiving hospitals per product and month.

    The sketch lists the ids while they are few and only then takes its full
    ``2 ** log_registers`` bytes, so the usual small group shuffles few bytes.
    The standard error is about ``1 / sqrt(2 ** log_registers)``, here 0.8%.
    """
    rows = with_month(current).filter((F.col("movement_type") == "shipment") & F.col("hospital_id").isNotNull())
    return rows.groupBy("productid", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hospital_id", log_registers)).cast("long").alias("hospitals_estimate"))


def approx_shipment_size_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipment quantity per product.

    The quantile sketch merges partial sketches, so a hot product is
    summarised on every task before the shuffle; the rank error is at most
    ``1 / accuracy`` of the product's shipments.
    """
    rows = current.filter(F.col("movement_type") == "shipment")
    agg = rows.groupBy("productid").agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return agg.select("productid", "shipments", F.col("__q")[0].alias("q50"), F.col("__q")[1].alias("q90"),
                      F.col("__q")[2].alias("q99"))


def top_products_by_units(current: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most net units shipped, ranked.

    Net units per product are summed exactly: partial aggregation reduces
    every task to one row per product before the shuffle, so the exact
    answer costs no more than a sketch here, and the top-``n`` step keeps
    only ``n`` rows per partition.
    """
    t, q = F.col("movement_type"), F.col("quantity")
    net = current.filter(t.isin("shipment", "return")).groupBy("productid").agg(
        F.sum(F.when(t == "shipment", q).otherwise(-q)).alias("net_units_estimate"))
    top = net.orderBy(F.desc("net_units_estimate"), F.asc("productid")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("net_units_estimate"), F.asc("productid")))
    return top.select(rank.cast("int").alias("rank"), "productid", "net_units_estimate")


def reconcile_feed_vs_measures(shipments: DataFrame, panel: DataFrame, start: date = date(2023, 1, 1),
                               end: date = date(2025, 12, 1)) -> DataFrame:
    """Months where net units shipped per the feed disagree with the reported sales."""
    feed = shipments.filter(F.col("month").between(F.lit(start), F.lit(end))).select(
        "productid", "month", F.col("net_units").alias("feed_units"))
    reported = panel.filter(F.col("date").between(F.lit(start), F.lit(end))).select(
        "productid", F.col("date").alias("month"), F.col("sales_units").alias("reported_units"))
    both = feed.join(reported, ["productid", "month"], "full")
    diff = F.col("feed_units") - F.col("reported_units")
    return both.select("productid", "month", "feed_units", "reported_units", diff.alias("difference")).filter(
        F.col("difference").isNull() | (F.col("difference") != 0))


def hospital_reorder_intervals(current: DataFrame, as_of=None) -> DataFrame:
    """Usual gap between shipments per hospital and product, and hospitals now overdue.

    Shipments are first reduced to distinct shipment days per (hospital,
    product), so the per-pair window is bounded by the calendar, never by the
    number of movements of a hot pair.  ``median_gap_days`` is the exact
    median of the gaps between consecutive shipment days; a pair is
    ``overdue`` when the days since its last shipment, counted to ``as_of``
    (by default the feed's latest event day), exceed twice that median.
    Pairs with a single shipment day have no gap and are left out.
    """
    ships = current.filter((F.col("movement_type") == "shipment") & F.col("hospital_id").isNotNull())
    days = ships.select("hospital_id", "productid", F.to_date("event_time").alias("day")).distinct()
    w = Window.partitionBy("hospital_id", "productid").orderBy("day")
    gaps = days.withColumn("gap", F.datediff(F.col("day"), F.lag("day").over(w)))
    pairs = gaps.groupBy("hospital_id", "productid").agg(
        F.count(F.lit(1)).cast("long").alias("shipment_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("day").alias("last_shipment"))
    if as_of is None:
        as_of = current.agg(F.max(F.to_date("event_time"))).first()[0]
    since = F.datediff(F.lit(as_of), F.col("last_shipment")).cast("long")
    return pairs.filter(F.col("shipment_days") >= 2).select(
        "hospital_id", "productid", "shipment_days", "median_gap_days", "last_shipment",
        since.alias("days_since_last"), (since > 2 * F.col("median_gap_days")).alias("overdue"))


def lot_recall_trace(current: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Units of each lot that each hospital received and sent back, and when they were shipped.

    Units whose hospital is not known form a row of their own: a recall must
    find them too.  Movements are summed per lot and hospital before hospitals'
    names are joined, so a lot with very many shipments costs a row per task.
    """
    shipped = F.col("movement_type") == "shipment"
    moved = current.filter(F.col("movement_type").isin("shipment", "return") & F.col("lot_code").isNotNull() & (F.col("quantity") != 0))
    day = F.when(shipped, F.to_date("event_time"))
    lots = moved.groupBy("productid", "lot_code", "hospital_id").agg(
        F.sum(F.when(shipped, F.col("quantity")).otherwise(0.0)).alias("shipped_units"),
        F.sum(F.when(shipped, 0.0).otherwise(F.col("quantity"))).alias("returned_units"),
        F.min(day).alias("first_shipped"), F.max(day).alias("last_shipped"))
    return lots.join(hospitals.select("hospital_id", "hospital_name", "city"), "hospital_id", "left").select(
        "productid", "lot_code", "hospital_id", "hospital_name", "city", "shipped_units", "returned_units",
        (F.col("shipped_units") - F.col("returned_units")).alias("outstanding_units"), "first_shipped", "last_shipped")
