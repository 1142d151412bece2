"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from stockcast.session import output_root

# A word: a maximal run of characters other than the space and U+0009 to U+000D.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run, in the folder that all executors share."""
    return f"{output_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    a recomputation of everything before, and several readers share one result.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows as a DataFrame that executors read without Python workers."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)}), schema)


def replace_columns(df: DataFrame, row: str, **new: Column) -> DataFrame:
    """The columns nested in ``row`` with ``new`` ones added; a new one replaces its namesake."""
    old = [f.name for f in df.schema[row].dataType.fields if f.name.lower() not in {n.lower() for n in new}]
    return df.select(*[F.col(row)[c].alias(c) for c in old], *[c.alias(n) for n, c in new.items()])


def add_positions(rows: DataFrame, group: str, bucket: str, order: list[str], size: str, position: str) -> DataFrame:
    """Add each row's place in its group: the summed ``size`` of the rows before it.

    The order is by ``bucket``, then by ``order``.  No task sees a whole group:
    windows run inside one bucket, and the totals of the earlier buckets are
    added by a join on the same keys.  Callers choose so many buckets that each
    holds a bounded number of rows.  ``group`` and ``bucket`` must not be null.
    """
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, bucket).agg(F.sum(size).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(group, bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    return (
        rows.withColumn(position, F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(bases, [group, bucket])
        .withColumn(position, (F.col(position) + F.col("_base")).cast("long"))
        .drop("_base")
    )
