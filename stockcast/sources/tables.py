"""Readers for the raw tables and writers for job outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockcast.sources.schemas import MEASURE_IDS, RAW_SCHEMAS, WIDE_MEASURES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw Parquet table with its declared schema.

    Column pruning and filters downstream reach the Parquet scan, so a job
    that needs three columns reads three columns.  The wide measure files hold
    whatever months they hold, so their columns come from the files themselves;
    part files of one table may differ in their months.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read
    if name in WIDE_MEASURES:
        return reader.option("mergeSchema", True).parquet(table_path(base_dir, name))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def files_version(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A text that changes whenever a file of the named tables is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(base_dir, n) for n in names])
    one = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return "{} {}".format(*files.agg(F.count("*"), F.sum(one)).first())


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             date_columns: list[str] | None = None, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read a CSV file with a header row, or a folder of such files.

    With a schema, each column gets the type declared under its name, wherever it
    stands; the file may lack some.  Without one, types are inferred, which costs
    an extra pass and should be kept to exploration.  ``date_columns`` are read as
    dates of ``date_format``.  An empty field is null.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST").option("multiLine", True).option("escape", '"')
    df = reader.option("inferSchema", schema is None).csv(path)
    types = {f.name: f.dataType for f in schema or [] if f.name in df.columns and f.name not in (date_columns or [])}
    dates = {c: F.to_date(F.col(c).cast("string"), date_format) for c in date_columns or []}
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()} | dates)


# Fields that stand for a missing value in the planning files, quoted or not.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"]


def read_planning_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the planning tables from a CSV file, or a folder of files with the same header.

    Types are those of the Parquet table of that ``name``; every measure column
    besides the three identifiers is a number.  Missing-value tokens become null
    before anything is trimmed, and all else in a text survives, line breaks
    included.  A number field that is neither a number nor missing fails the job.
    """
    # With the separator given, the reader leaves line breaks inside fields alone;
    # of rows that end in CR LF, the CR is then left at the end of the last field.
    rows = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("lineSep", "\n").option("mode", "FAILFAST").csv(path))
    *first, last = rows.columns
    rows = rows.select(*[F.col(f"`{c}`") for c in first], F.regexp_replace(f"`{last}`", "\r$", "").alias(last.rstrip("\r")))
    types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[name].fields}
    if name in WIDE_MEASURES:
        types = {c: types[c] if c in MEASURE_IDS else "double" for c in rows.columns}

    def typed(column: str, kind: str) -> Column:
        text = F.when(~F.col(f"`{column}`").isin(MISSING_TOKENS), F.col(f"`{column}`"))
        if kind == "string":
            return text.alias(column)
        number = text.try_cast("double")
        value = F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint"))) if kind == "bigint" else number
        wrong = F.raise_error(F.concat(F.lit(f"{name}.{column} holds no number: "), text)).cast(kind)
        return F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).alias(column)

    return rows.select(*[typed(c, kind) for c, kind in types.items()])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing any earlier output at the path with all its partitions.

    The earlier files go first.  The new ones are published only when every
    task has finished, so a stopped run leaves no table rather than half of one.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write comma-separated text with a header row; null becomes an empty field.

    ``single_file`` gathers the rows into one part file, which only suits small
    report tables.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", "").csv(path))
