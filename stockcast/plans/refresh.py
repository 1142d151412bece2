"""Incremental jobs: merge a later year into the panel, add feature months one by one.

A marker per processed batch records progress, so replaying a batch changes
nothing and a restart continues where the job stopped.

The panel is partitioned by ``year_month``, and a batch touches only its own
months: their partitions are merged with the new rows, staged, and swapped in
with a dynamic partition overwrite.  The merge keeps the smallest value per cell,
so even a batch whose marker was lost merges to the same table.  The feature
table is kept as one folder of new rows per month; see :func:`feature_refresh`.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stockcast.operators import features as feat
from stockcast.operators import metrics as met
from stockcast.operators import panel as pan
from stockcast.plans.panel import panel_rows
from stockcast.session import STATE_VERSION, output_path
from stockcast.sources.releases import publish, read_release, source_tag
from stockcast.sources.tables import files_version, read_raw, write_parquet

PANEL_KEY = ["productid", "product_name", "year_month"]
FACT_SCHEMA = StructType([StructField("productid", StringType()), StructField("product_name", StringType()),
                          StructField("year_month", StringType()), StructField("inventory_level", DoubleType()),
                          StructField("sales_units", DoubleType())])


class BatchLog:
    """Markers of processed batches under ``<root>/_batches``."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._hfs = sc._jvm.org.apache.hadoop.fs
        self._dir = self._hfs.Path(f"{root}/_batches")
        self._fs = self._dir.getFileSystem(sc._jsc.hadoopConfiguration())

    def done(self, name: str) -> bool:
        return self._fs.exists(self._hfs.Path(self._dir, name))

    def record(self, name: str) -> None:
        self._fs.mkdirs(self._dir)
        self._fs.create(self._hfs.Path(self._dir, name), True).close()


def _swap_partitions(spark: SparkSession, rows: DataFrame, path: str, staging: str, partition: str) -> None:
    """Stage ``rows`` (which may read ``path``), then replace only their partitions of ``path``.

    The staging copy is this run's own and is removed once swapped in.
    """
    write_parquet(rows, staging)
    staged = spark.read.parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    _remove(spark, staging)


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a table partitioned by a text column with the schema of ``like``.

    The declared schema keeps labels such as ``202501`` as text instead of
    letting partition discovery turn them into numbers.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this run created."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(sc._jsc.hadoopConfiguration()).delete(p, True)


def _exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


# Panel: a later year of measures merged into the panel -------------------------------------------

def measure_facts(measures: DataFrame) -> DataFrame:
    """Pivoted measure cells of one wide file, keyed by product, name and month."""
    return pan.pivot_measures(pan.measure_cells(measures))


def merge_facts(spark: SparkSession, root: str, facts: DataFrame, batch: str) -> None:
    """Upsert measure cells by (productid, product_name, year_month), keeping the smallest value."""
    path = f"{root}/facts"
    merged = facts
    if _exists(spark, path):
        months = facts.select("year_month").distinct()
        existing = read_partitioned(spark, path, facts).join(months, "year_month", "left_semi")
        merged = existing.unionByName(facts).groupBy(*PANEL_KEY).agg(
            F.min("inventory_level").alias("inventory_level"), F.min("sales_units").alias("sales_units"))
    _swap_partitions(spark, merged, path, f"{root}/_staging/{batch}", "year_month")


def publish_panel(spark: SparkSession, root: str, base_dir: str) -> DataFrame:
    """Join the merged cells to the current dimensions and write the panel."""
    facts = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/facts").select(*FACT_SCHEMA.fieldNames())
    panel = pan.join_dimension(facts, pan.prepare_dimension(read_raw(spark, base_dir, "product_parameters")),
                               "_params")
    panel = pan.join_dimension(panel, pan.prepare_dimension(read_raw(spark, base_dir, "financial_plan")), "_plan")
    panel = panel.withColumn("date", pan.parse_year_month(F.col("year_month")))
    write_parquet(panel, f"{root}/panel")
    return spark.read.parquet(f"{root}/panel")


def apply_measure_batch(spark: SparkSession, root: str, base_dir: str, table: str) -> None:
    """Merge one wide measure file into the panel unless it was processed before."""
    log = BatchLog(spark, root)
    if log.done(table):
        return
    merge_facts(spark, root, measure_facts(read_raw(spark, base_dir, table)), table)
    publish_panel(spark, root, base_dir)
    log.record(table)


def panel_refresh_with_test_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training-year panel first, then the test year merged in as a later batch.

    Progress belongs to the files as they are: once one of them has been
    rewritten, cells already merged may be wrong, and the panel is built anew.
    """
    version = files_version(spark, base_dir, ["measures_train", "measures_test", "product_parameters", "financial_plan"])
    root = output_path(spark, f"panel_refresh/{STATE_VERSION}/{source_tag(f'{base_dir} {version}')}")
    for table in ("measures_train", "measures_test"):
        apply_measure_batch(spark, root, base_dir, table)
    return spark.read.parquet(f"{root}/panel")


# Features: one new month at a time ---------------------------------------------------------------

# Rows of a product before a new one that its metrics and features look at: a
# year of lags, and as many rows for the trailing sums.  With that many there,
# the product has also left the months that feature tables skip at its start.
STATE_ROWS = 12
# and the columns that they look at there
STATE_COLUMNS = ["productid", "date", "sales_units", "inventory_level", "price_pln_per_unit"]
# Rejected products that are few enough to be sent to every task.
FEW_PRODUCTS = 100_000


def month_digests(panel: DataFrame) -> dict[date, str]:
    """A digest of the panel's rows of each month, whatever their order."""
    one = F.xxhash64(F.to_json(F.struct(*sorted(panel.columns)))).cast("decimal(38,0)")
    rows = panel.groupBy("date").agg(F.count("*").alias("n"), F.sum(one).alias("h")).collect()  # a row per month
    return {r.date: f"{r.n} {r.h}" for r in rows}


def step_rows(recent: DataFrame, arrived: DataFrame) -> DataFrame:
    """The rows of a new month beside what the month before left (see :func:`recent_rows`).

    ``known`` marks products that an earlier month rejected, ``repeated`` those
    that have two rows in the new one, and ``previous`` is the product's latest
    date before it.  ``kept`` marks what later months need: each product's last
    rows, and of a rejected one a single row, to remember it by.
    """
    rows = arrived.withColumns({"rejected": F.lit(False), "new": F.lit(True)}).unionByName(
        recent.withColumn("new", F.lit(False)), allowMissingColumns=True)
    rows = rows.repartition("productid")  # one shuffle for all windows below
    product, new = Window.partitionBy("productid"), F.col("new")
    rows = rows.withColumn("repeated", new & (F.count(F.when(new, 1)).over(Window.partitionBy("productid", "date")) > 1))
    rows = rows.withColumns({
        "known": F.max("rejected").over(product), "repeated": F.max("repeated").over(product),
        "previous": F.max(F.when(~new, F.col("date"))).over(product), "changed": F.max("new").over(product),
        "kept": F.row_number().over(product.orderBy(F.desc("date")))})
    most = F.when(F.col("known") | F.col("repeated"), 1).otherwise(STATE_ROWS)
    return rows.withColumn("kept", F.col("kept") <= most).drop("rejected", "new")


def recent_rows(rows: DataFrame) -> DataFrame:
    """What later months need of the rows of a step; ``rejected`` marks products that have had two rows in one month."""
    columns = [c for c in STATE_COLUMNS if c in rows.columns]
    return rows.filter("kept").select(*columns, (F.col("known") | F.col("repeated")).alias("rejected"))


def new_feature_rows(rows: DataFrame, panel_columns: list[str]) -> DataFrame:
    """Feature rows a new month adds, and in rows marked ``dropped`` the products it newly rejects.

    ``rows`` comes from :func:`step_rows`, and nothing older is read.  New are the
    rows after a product's previous latest date: the month itself and any gap
    months before it.  A product whose new month repeats a date is rejected from
    then on, so its earlier rows no longer count.
    """
    changed = rows.filter("changed AND NOT known")
    features = feat.feature_table(met.add_derived_metrics(changed.filter("NOT repeated").select(*panel_columns)))
    previous = changed.groupBy("productid").agg(F.max("previous").alias("previous"))
    added = features.join(previous, "productid", "left").filter("previous IS NULL OR date > previous").drop("previous")
    dropped = changed.filter("repeated").select("productid").distinct().withColumn("dropped", F.lit(True))
    return added.withColumn("dropped", F.lit(False)).unionByName(dropped, allowMissingColumns=True)


def read_steps(spark: SparkSession, root: str, steps: list[str]) -> DataFrame:
    """The feature table that the steps add up to."""
    rows = spark.read.parquet(*[f"{root}/steps/{s}/rows" for s in steps])
    dropped = rows.filter("dropped").select("productid").distinct()
    if dropped.count() <= FEW_PRODUCTS:
        dropped = F.broadcast(dropped)  # so the table itself need not be shuffled
    return rows.filter("NOT dropped").drop("dropped").join(dropped, "productid", "left_anti").select(*rows.drop("dropped").columns)


def feature_refresh(spark: SparkSession, panel: DataFrame, name: str, start_through: date) -> DataFrame:
    """Keep the feature table of a growing panel current, month by month, and return it.

    The first step holds the features up to ``start_through``, and each later
    one what a month adds; it reads that month and each product's last rows.  A
    step is named by a digest of all months up to it.  So a month that is
    replayed, or found done after a restart, is not worked on again, and when a
    month has been corrected, added or removed, just the steps from there on are
    made anew.  After every month the list of steps that make up the table is
    published; :func:`read_features` reads it.

    ``panel`` is read once per new month: pass a stored table, partitioned by
    ``year_month``.
    """
    root = output_path(spark, name)
    log, digests = BatchLog(spark, root), month_digests(panel)
    months = [d for d in digests if d > start_through]
    later, month = [], start_through.replace(day=1)
    while months and month < max(months):
        month = _next_month(month)
        later.append(month)
    chain = hashlib.sha1(repr(sorted((d, x) for d, x in digests.items() if d <= start_through)).encode())
    steps = [f"start-{chain.hexdigest()[:16]}"]
    if not log.done(steps[0]):
        known = panel.filter(F.col("date") <= F.lit(start_through)).repartition("productid")
        good, _ = met.split_repeated_dates(known)
        first = feat.feature_table(met.add_derived_metrics(good)).withColumn("dropped", F.lit(False))
        write_parquet(first, f"{root}/steps/{steps[0]}/rows")
        nothing = known.filter("false").withColumn("rejected", F.lit(False))
        write_parquet(step_rows(nothing, known).filter("kept"), f"{root}/steps/{steps[0]}/input")
        log.record(steps[0])
    for month in later:
        chain.update(f"{month} {digests.get(month)}".encode())
        step = f"{month:%Y%m}-{chain.hexdigest()[:16]}"
        if not log.done(step):
            recent = recent_rows(spark.read.parquet(f"{root}/steps/{steps[-1]}/input"))
            arrived = panel.filter(F.col("year_month") == f"{month:%Y%m}")
            write_parquet(step_rows(recent, arrived), f"{root}/steps/{step}/input")
            rows = spark.read.parquet(f"{root}/steps/{step}/input")
            write_parquet(new_feature_rows(rows, panel.columns), f"{root}/steps/{step}/rows")
            log.record(step)
            publish(spark.createDataFrame([(s,) for s in [*steps, step]], "step string").coalesce(1), f"{name}/tables")
        steps.append(step)
    publish(spark.createDataFrame([(s,) for s in steps], "step string").coalesce(1), f"{name}/tables")
    return read_steps(spark, root, steps)


def read_features(spark: SparkSession, name: str) -> DataFrame:
    """The feature table as the last finished month left it."""
    steps = [r.step for r in read_release(spark, f"{name}/tables").collect()]
    return read_steps(spark, output_path(spark, name), steps)


def _next_month(d: date) -> date:
    return date(d.year + d.month // 12, d.month % 12 + 1, 1)


def feature_refresh_name(base_dir: str) -> str:
    """Name of the refreshed feature table of an input folder."""
    return f"feature_refresh/{STATE_VERSION}/{source_tag(base_dir)}"


def feature_refresh_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features through 2024, then each later month of the files in date order."""
    rows = pan.trim_panel(panel_rows(spark, base_dir))
    staged = output_path(spark, f"feature_refresh/input-{uuid.uuid4().hex}")
    write_parquet(rows, staged, ["year_month"])
    try:
        return feature_refresh(spark, read_partitioned(spark, staged, rows), feature_refresh_name(base_dir), date(2024, 12, 31))
    finally:
        _remove(spark, staged)
