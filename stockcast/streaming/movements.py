"""Keep movement tables current while the feed streams in.

The feed is read with Structured Streaming and a declared schema.  Each
micro-batch is reduced to its latest revision per movement and added to a
change log that is split into buckets by movement id; replaying a batch after
a restart rewrites the same files, so the log never holds a batch twice, and
the stream's checkpoint records which batches are committed.  The current
table is the log resolved to the highest revision per movement, which makes
it independent of arrival order, batch sizes and replays.

Derived tables are revised per batch, and no batch scans the whole log.  The
earlier revisions of its movements lie in the log's buckets of their ids.
What the batch changes goes to a second log that is split like the derived
table, by month or by bucket of products: the valid revision to the partition
where it belongs, and a row marked as ``gone`` to each partition that held
another revision.  So a partition's movements can be told from its own rows.
Only touched partitions are computed anew and replaced, with a dynamic
partition overwrite.  That replaces only partitions which receive rows, so one
that a correction empties gets a single row marked as not ``present``;
:func:`read_derived` leaves such rows out.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockcast.functions.scalars import month_start
from stockcast.operators import movements as mv
from stockcast.sources.schemas import STOCK_MOVEMENTS

# Parts of the change log, by a hash of the movement id.
ID_BUCKETS = 32


def read_feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The movement feed as a stream of new Parquet files in ``feed_dir``."""
    reader = spark.readStream.schema(STOCK_MOVEMENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def log_path(table: str) -> str:
    return f"{table.rstrip('/')}/log"


def changes_path(table: str, partition: str) -> str:
    return f"{table.rstrip('/')}/changes_by_{partition}"


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """All logged revisions, with the ``id_bucket`` and the ``batch`` that they lie in."""
    kept = mv.latest_revisions(spark.createDataFrame([], STOCK_MOVEMENTS)).schema
    return spark.read.schema(kept.add("id_bucket", "integer").add("batch", "long")).parquet(log_path(table))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current movements: the change log resolved to each movement's highest revision."""
    return mv.latest_revisions(read_log(spark, table))


def read_derived(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a derived table."""
    return spark.read.parquet(path).filter("present").drop("present")


@dataclass
class Derived:
    """A table kept current from the resolved movements.

    ``build`` turns current movement rows into the table; ``partition``
    names the table's partition column, and ``key_of`` gives the expression
    that computes that column from a movement row, so the partitions a batch
    touches, and the movements that feed them, can be found.
    """

    path: str
    build: Callable[[DataFrame], DataFrame]
    partition: str
    key_of: Callable[[], "F.Column"]


def month_key():
    return month_start(F.col("event_time"))


def product_bucket(column: str = "productid", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _write_batch(rows: DataFrame, path: str, partition: str, batch_id: int) -> None:
    """Add a batch to a log split by ``partition``, or replace it there.

    Rows are dealt by partition, so that each gets few files; large ones are split over tasks.
    """
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).hint("rebalance", partition)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition, "batch").parquet(path))


def _values(rows: DataFrame, column: str) -> list:
    """The distinct values of a partition column, of which there are no more than partitions."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def changes(known: DataFrame, partition: str) -> DataFrame:
    """What a partitioned log must hold so that each partition shows its own movements.

    ``known`` holds all revisions of some movements.  Returns each movement's
    highest revision in its partition and, for every other partition that one
    of its revisions belongs to, the same revision marked as ``gone``.
    """
    revisions = Window.partitionBy("movement_id").orderBy(F.col("revision").desc())
    newest = [F.first(c).over(revisions).alias(c) for c in [*mv.COLUMNS, partition]]
    rows = known.select(F.col(partition).alias("_held"), *newest)
    rows = rows.withColumn("gone", ~F.col("_held").eqNullSafe(F.col(partition))).withColumn(partition, F.col("_held"))
    return rows.drop("_held").where(F.col(partition).isNotNull()).dropDuplicates(["movement_id", partition])


@dataclass
class MovementSink:
    """``foreachBatch`` target that appends the change log and revises derived tables."""

    table: str
    derived: list[Derived] = field(default_factory=list)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        has_log = _exists(spark, log_path(self.table))
        reduced = mv.latest_revisions(batch).withColumn("id_bucket", product_bucket("movement_id", ID_BUCKETS))
        _write_batch(reduced, log_path(self.table), "id_bucket", batch_id)
        if not self.derived:
            return
        log = read_log(spark, self.table)
        known = added = log.where(F.col("batch") == batch_id)
        if has_log:
            ids = added.select(F.col("movement_id").alias("_id")).distinct()
            known = log.where(F.col("id_bucket").isin(_values(added, "id_bucket")) & (F.col("batch") <= batch_id))
            known = known.join(ids, F.col("movement_id").eqNullSafe(F.col("_id")), "left_semi")
        for d in self.derived:
            path = changes_path(self.table, d.partition)
            rows = known.withColumn(d.partition, d.key_of())
            # the first batch supersedes nothing
            rows = changes(rows, d.partition) if has_log else rows.where(F.col(d.partition).isNotNull()).withColumn("gone", F.lit(False))
            _write_batch(rows.select(*mv.COLUMNS, "gone", d.partition), path, d.partition, batch_id)
            self._revise(spark, d, path, batch_id)

    @staticmethod
    def _revise(spark: SparkSession, d: Derived, path: str, batch_id: int) -> None:
        """Compute the partitions of a derived table anew that a batch has touched."""
        if not _exists(spark, path):
            return
        logged = spark.read.parquet(path)
        keys = logged.where(F.col("batch") == batch_id).select(d.partition).distinct()
        newest_first = Window.partitionBy(d.partition, "movement_id").orderBy(F.col("revision").desc())
        rows = logged.where(F.col(d.partition).isin(_values(keys, d.partition))).withColumn("_nth", F.row_number().over(newest_first))
        rows = d.build(rows.where((F.col("_nth") == 1) & ~F.col("gone")).select(*mv.COLUMNS)).withColumn("present", F.lit(True))
        revised = keys.join(rows, d.partition, "left").fillna(False, ["present"])
        (revised.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(d.partition).parquet(d.path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def run_movement_stream(spark: SparkSession, feed_dir: str, table: str, checkpoint: str,
                        derived: list[Derived] = (), file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the movement stream; with ``available_now`` it processes what is there and stops.

    Returns the streaming query (already finished when ``available_now``).
    """
    stream = read_feed_stream(spark, feed_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(MovementSink(table, list(derived))).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def monthly_shipments_table(path: str) -> Derived:
    return Derived(path, mv.monthly_shipments, "month", month_key)


def stock_position_table(path: str, buckets: int = 64) -> Derived:
    def build(current: DataFrame) -> DataFrame:
        return mv.stock_position_by_month(current).withColumn("bucket", product_bucket(buckets=buckets))

    def key_of():
        return product_bucket(buckets=buckets)

    return Derived(path, build, "bucket", key_of)


def watermarked_monthly_shipments(feed: DataFrame, delay: str = "31 days") -> DataFrame:
    """Streaming units shipped per product and month, closed by an event-time watermark.

    The watermark follows the month of the events: once the feed has moved
    ``delay`` past the start of a month, earlier months are closed, their
    rows are emitted once, and rows that still arrive for them are dropped as
    too late.  Repeats of a (movement_id, revision) inside the watermark are
    dropped.  Corrections are counted as they arrive, so this is the
    low-latency view; the corrected monthly table is the one kept by
    :func:`monthly_shipments_table`.  All events of a month carry its start as
    their time, so ``delay`` must be a month at least to keep the running one open.
    """
    rows = mv.normalize_movements(feed).withColumn(
        "month_ts", F.date_trunc("month", F.col("event_time").cast("timestamp")))
    rows = rows.withWatermark("month_ts", delay).dropDuplicatesWithinWatermark(["movement_id", "revision"])
    shipped = rows.filter(F.col("movement_type") == "shipment")
    agg = shipped.groupBy("productid", "month_ts").agg(
        F.sum("quantity").alias("shipped_units"), F.count(F.lit(1)).cast("long").alias("movements"))
    return agg.select("productid", F.to_date("month_ts").alias("month"), "shipped_units", "movements")
