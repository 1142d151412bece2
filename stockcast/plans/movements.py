"""Jobs over the stock movement feed.

``current_movements``, ``monthly_shipments`` and ``stock_position_by_month``
run the feed as a stream (see :mod:`stockcast.streaming.movements`).  The
other reports start from the same current rows, resolved in one batch
aggregate from the raw feed, which is equivalent and needs no stream state.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import lots
from stockcast.operators import movements as mv
from stockcast.operators import reported_figures as rf
from stockcast.plans.panel import metrics_rows
from stockcast.session import STATE_VERSION, output_path
from stockcast.sources.schemas import STOCK_MOVEMENTS
from stockcast.sources.tables import read_raw, table_path
from stockcast.streaming import movements as st
from stockcast.sources.releases import publish

FEED = "stock_movements"


def feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, FEED)


def current_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest revision per movement, resolved from the raw feed in one aggregate."""
    return mv.latest_revisions(feed_rows(spark, base_dir))


def feed_source(spark: SparkSession, base_dir: str) -> tuple[str, str | None, str]:
    """Where the feed's files lie: a folder, a file name to pick there or None for all, and a tag.

    The tag names the stream's state, so two feeds never share a log or
    checkpoint.  A folder of part files is one feed that new files extend.  A
    stream never reads a file twice, so a feed in a single file that has been
    written anew is another feed, read from its start.
    """
    path = table_path(base_dir, FEED)
    files = spark.read.schema(STOCK_MOVEMENTS).parquet(path).inputFiles()
    if [f.rpartition("/")[2] for f in files] != [f"{FEED}.parquet"]:
        return path, None, hashlib.sha1(path.encode()).hexdigest()[:12]
    version = spark.read.format("binaryFile").load(path).select("modificationTime", "length").first()
    return base_dir, f"{FEED}.parquet", hashlib.sha1(f"{path} {version}".encode()).hexdigest()[:12]


def stream_feed(spark: SparkSession, base_dir: str, derived_names: tuple[str, ...] = ()) -> dict[str, str]:
    """Run the feed stream over what ``base_dir`` holds, keeping the named derived tables current.

    Each combination of derived tables is its own stream with its own change
    log and checkpoint, so rerunning a job resumes its stream and replays
    nothing twice.
    """
    folder, pattern, tag = feed_source(spark, base_dir)
    root = f"movements/{STATE_VERSION}/{tag}/{'-'.join(derived_names) or 'current'}"
    paths = {
        "log": output_path(spark, f"{root}/current"),
        "checkpoint": output_path(spark, f"{root}/checkpoint"),
        "monthly_shipments": output_path(spark, f"{root}/monthly_shipments"),
        "stock_position": output_path(spark, f"{root}/stock_position"),
    }
    makers = {"monthly_shipments": st.monthly_shipments_table, "stock_position": st.stock_position_table}
    derived = [makers[n](paths[n]) for n in derived_names]
    st.run_movement_stream(spark, folder, paths["log"], paths["checkpoint"], derived, file_glob=pattern)
    return paths


def current_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into the change log and write the resolved current table."""
    paths = stream_feed(spark, base_dir)
    return publish(st.read_current(spark, paths["log"]), "current_movements").select(*mv.COLUMNS)


def monthly_shipments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed and keep the monthly shipment table revised month by month."""
    paths = stream_feed(spark, base_dir, ("monthly_shipments",))
    return st.read_derived(spark, paths["monthly_shipments"]).select(
        "productid", "month", "shipped_units", "returned_units", "net_units", "revenue")


def stock_position_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed and keep running month-end stock positions revised per product bucket."""
    paths = stream_feed(spark, base_dir, ("stock_position",))
    return st.read_derived(spark, paths["stock_position"]).select("productid", "month", "net_flow", "position")


def watermarked_monthly_shipments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream monthly shipments with a watermark into an append-only Parquet sink and read it back."""
    folder, pattern, tag = feed_source(spark, base_dir)
    sink = output_path(spark, f"movements/{STATE_VERSION}/{tag}/watermarked_monthly_shipments")
    stream = st.read_feed_stream(spark, folder, pattern)
    query = (st.watermarked_monthly_shipments(stream).writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", sink + "-checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink)


def movement_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current movements failing validation, written to their own table with the reason."""
    rows = mv.quarantine(current_rows(spark, base_dir), read_raw(spark, base_dir, "product_parameters"),
                         read_raw(spark, base_dir, "hospitals"))
    return publish(rows, "movement_quarantine")


def late_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows loaded after their month closed, written to a quarantine table."""
    return publish(mv.late_movements(feed_rows(spark, base_dir)), "late_movements")


def lot_recall_trace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each lot went, written so that one lot can be looked up."""
    rows = mv.lot_recall_trace(current_rows(spark, base_dir), read_raw(spark, base_dir, "hospitals"))
    return publish(rows.sort("productid", "lot_code"), "lot_recall_trace")


def hospital_monthly_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.hospital_monthly_demand(current_rows(spark, base_dir), read_raw(spark, base_dir, "hospitals"))


def hospital_region_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.hospital_region_demand(hospital_monthly_demand_job(spark, base_dir))


def reconcile_feed_vs_measures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    shipments = mv.monthly_shipments(current_rows(spark, base_dir))
    return mv.reconcile_feed_vs_measures(shipments, metrics_rows(spark, base_dir))


def monthly_writeoffs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.monthly_writeoffs(current_rows(spark, base_dir))


def expiring_lots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.expiring_lots(current_rows(spark, base_dir))


def lot_expiry_projection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lots in stock at the end of 2025 will expire unsold, and how many units."""
    return mv.lot_expiry_projection(current_rows(spark, base_dir))


def lot_fefo_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipments that left an earlier-expiring lot in stock; the history of all lots is written first and read back."""
    written = publish(lots.lot_history(current_rows(spark, base_dir)), "lot_history")
    return lots.fefo_violations(written)


def shipment_figures_as_reported_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every version of the monthly shipment figures; :func:`reported_figures.figures_at` reads one close back."""
    return publish(rf.figures_as_reported(feed_rows(spark, base_dir)), "shipment_figures_as_reported")


def lot_age_at_shipment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lots.lot_age_at_shipment(current_rows(spark, base_dir), read_raw(spark, base_dir, "production_orders"))


def product_hospital_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.product_hospital_concentration(current_rows(spark, base_dir))


def approx_distinct_hospitals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.approx_distinct_hospitals(current_rows(spark, base_dir))


def approx_shipment_size_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.approx_shipment_size_quantiles(current_rows(spark, base_dir))


def approx_top_products_by_units_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.top_products_by_units(current_rows(spark, base_dir))


def stock_cover_forecast(current: DataFrame, metrics: DataFrame, window: int = 3) -> DataFrame:
    """Months of cover from the feed's latest stock position and next month's forecast demand.

    The position is the running stock of the movement feed at the product's
    latest month; demand is the moving-average forecast (mean of the
    non-null sales among the latest ``window`` panel rows).  Cover longer
    than the shelf life means stock that will likely expire before it sells.
    Products missing from either side keep nulls.
    """
    from pyspark.sql import Window

    positions = mv.stock_position_by_month(current)
    latest_position = positions.groupBy("productid").agg(
        F.max_by(F.struct("month", "position"), F.col("month")).alias("__p"))
    latest_first = Window.partitionBy("productid").orderBy(F.col("date").desc())
    demand = metrics.withColumn("__rn", F.row_number().over(latest_first)).groupBy("productid").agg(
        F.avg(F.when(F.col("__rn") <= window, F.col("sales_units"))).alias("demand"),
        F.max_by(F.col("shelf_life_months"), F.col("date")).alias("shelf_life_months"))
    joined = latest_position.join(demand, "productid", "full")
    cover = F.when(F.col("demand") > 0, F.col("__p.position") / F.col("demand"))
    return joined.select(
        "productid", F.col("__p.month").alias("month"), F.col("__p.position").alias("position"), "demand",
        cover.alias("cover_months"), "shelf_life_months",
        (cover > F.col("shelf_life_months")).alias("exceeds_shelf_life"))


def stock_cover_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_cover_forecast(current_rows(spark, base_dir), metrics_rows(spark, base_dir))


def hospital_reorder_intervals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mv.hospital_reorder_intervals(current_rows(spark, base_dir))
