"""Publish tables so that readers never see half of one, nor lose the one they are reading.

Every run writes a folder of its own.  Once that is complete, an empty file is
created whose name says which folder is current; the highest number wins.  File
systems and object stores alike create an empty file in one step, so readers get
either the table as it was or the new one.  Folders of earlier runs stay, as
someone may still be reading them; whoever runs the jobs can delete old ones.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockcast.session import output_path
from stockcast.sources.tables import write_parquet


def source_tag(base_dir: str) -> str:
    """A stable name for an input folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, none if it does not exist."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def _create_empty(spark: SparkSession, file: str) -> None:
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(file)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True).close()


def _current(spark: SparkSession, name: str, release: str) -> tuple[int, str] | None:
    marks = [f.split("-", 1) for f in _files(spark, output_path(spark, f"{name}/_releases/{release}")) if f[:1].isdigit()]
    return max(((int(n), run) for n, run in marks), default=None)


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None, release: str = "current") -> DataFrame:
    """Write a table, make it the current one of its ``release``, and return it as written.

    The returned rows stay as they are, whatever is published later.  A run that
    stops before its end changes nothing for readers.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    path = output_path(spark, f"{name}/{run}")
    write_parquet(df, path, partition_by)
    last = _current(spark, name, release)
    _create_empty(spark, output_path(spark, f"{name}/_releases/{release}/{last[0] + 1 if last else 1:08d}-{run}"))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def releases(spark: SparkSession, name: str) -> list[str]:
    """The releases of a table that can be read."""
    return sorted(_files(spark, output_path(spark, f"{name}/_releases")))


def read_release(spark: SparkSession, name: str, release: str = "current") -> DataFrame:
    """The table that was last published under a release."""
    current = _current(spark, name, release)
    if current is None:
        raise FileNotFoundError(f"table {name} has no release {release}")
    return spark.read.parquet(output_path(spark, f"{name}/{current[1]}"))
